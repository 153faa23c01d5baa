"""Vectorised 64-bit hashes of words, word runs and byte runs in batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2**64."""
    size = max(SLICE_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        both = []
        for base in (int(BASE), pow(int(BASE), -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        _powers[size] = (both[0], both[1])
    up, down = _powers[size]
    return up[:n], down[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any run: see ``run_hashes``. One longer than ``data``."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs from ``starts`` to ``ends``; equal runs have equal hashes wherever they lie."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about SLICE_BYTES together, with the index of the first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def words_of(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text, the hashes, starts and ends (in bytes) of its words, split at ASCII white space."""
    for _, part in slices(texts):
        data = np.frombuffer(b"\n".join([b"", *part, b""]), np.uint8)
        edges = np.flatnonzero(np.diff(WHITE[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        hashes = run_hashes(prefix_sums(data), starts, ends)
        at = 1
        lengths = np.cumsum([1] + [len(t) + 1 for t in part])
        cuts = np.searchsorted(starts, lengths)
        for i, at in enumerate(lengths[:-1].tolist()):
            a, b = cuts[i], cuts[i + 1]
            yield hashes[a:b], starts[a:b] - at, ends[a:b] - at


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive elements; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASE + hashes[k : k + n]
    return mix(total)
