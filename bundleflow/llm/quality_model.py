"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every passage is encoded on its own;
gated attention, learned from the labels, decides how much each passage counts; the weighted sum of
encodings is scored. The model is fitted on a bounded sample of labelled documents on the driver and has
a fixed size, so scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflow.session import ship_package

PASSAGE_BYTES = 800
BUCKETS = 256
FEATURES = BUCKETS + 2
HIDDEN, GATE = 32, 16


def passages(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, one row per passage: square roots of the shares of its hashed byte pairs, how many
    different ones there are, and the logarithm of its length.

    A text is cut into equal passages of about PASSAGE_BYTES; an empty one is a single row of zeros.
    """
    for text in texts:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        count = max(1, round(len(data) / PASSAGE_BYTES))
        if len(data) < 2:
            yield np.zeros((1, FEATURES), np.float32)
            continue
        pairs = (data[:-1] << np.uint32(8)) | data[1:]
        bucket = (pairs * np.uint32(2654435761)) >> np.uint32(24)
        place = np.arange(len(pairs)) * count // len(pairs)
        found = np.bincount(place * BUCKETS + bucket, minlength=count * BUCKETS).reshape(count, BUCKETS)
        size = found.sum(axis=1, keepdims=True)
        variety = (found > 0).sum(axis=1, keepdims=True) / BUCKETS
        yield np.hstack([np.sqrt(found / size), 4 * variety, np.log(size) / 2]).astype(np.float32)


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score, as plain arrays."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, cuts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the bags that start at rows ``cuts`` of ``x``."""
        w = self.weights
        bag = np.repeat(np.arange(len(cuts)), np.diff(np.append(cuts, len(x))))
        h = np.tanh(x @ w["encode"] + w["shift"])
        tanh, gate = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (tanh * gate) @ w["weigh"]
        raw = np.exp(raw - np.maximum.reduceat(raw, cuts)[bag])
        share = raw / np.add.reduceat(raw, cuts)[bag]
        z = np.add.reduceat(h * share[:, None], cuts)
        score = 1 / (1 + np.exp(-(z @ w["score"] + w["bias"])))
        return {"bag": bag, "h": h, "tanh": tanh, "gate": gate, "share": share, "z": z, "score": score}

    def gradients(self, x: np.ndarray, cuts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, cuts)
        h, share, bag, tanh, gate = (f[k] for k in ("h", "share", "bag", "tanh", "gate"))
        error = (f["score"] - labels) / len(labels)
        dz = (error[:, None] * w["score"])[bag]
        pull = (h * dz).sum(axis=1)
        raw = share * (pull - np.add.reduceat(share * pull, cuts)[bag])
        both = raw[:, None] * w["weigh"]
        to_tanh, to_gate = both * gate * (1 - tanh**2), both * tanh * gate * (1 - gate)
        dh = (share[:, None] * dz + to_tanh @ w["attend"].T + to_gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ dh, "shift": dh.sum(axis=0), "attend": h.T @ to_tanh, "gate": h.T @ to_gate,
            "weigh": (tanh * gate).T @ raw, "score": f["z"].T @ error, "bias": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 20, rate: float = 0.005, decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam on mini-batches of 64 documents, from a fixed random start."""
    random = np.random.RandomState(0)
    shapes = {"encode": (FEATURES, HIDDEN), "attend": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "weigh": (GATE,), "score": (HIDDEN,)}
    weights = {k: random.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()}
    weights |= {"shift": np.zeros(HIDDEN), "bias": np.zeros(1)}
    model, step = AttentionModel(weights), 0
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), 64):
            chosen = order[at : at + 64]
            cuts = np.cumsum([0] + [len(bags[i]) for i in chosen[:-1]])
            step += 1
            for k, g in model.gradients(np.concatenate([bags[i] for i in chosen]), cuts, labels[chosen]).items():
                g = g + decay * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000, longest: int = 64) -> AttentionModel:
    """Fit a model on ``labels`` (doc_id, quality 0 or 1), never on held-out documents.

    At most ``sample`` labelled documents are used, chosen by a hash of their id, with up to ``longest``
    passages each, spread over the text; these two bounds limit what reaches the driver.
    """
    ship_package(documents.sparkSession)
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col("quality").cast("long").alias("quality")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [b[np.unique(np.linspace(0, len(b) - 1, longest).astype(int))] for b in passages(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b.tobytes() for b in bags], pa.binary())], ["quality", "bag"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(encode, "quality long, bag binary")
    got = rows.limit(sample).toArrow()
    rows = sorted(zip(got["bag"].to_pylist(), got["quality"].to_pylist(), strict=True))  # the same model from any row order
    return fit([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b, _ in rows], np.array([float(q) for _, q in rows]))


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every row of ``documents`` (doc_id, text), learned from ``labels`` (doc_id, quality).

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``threshold`` on). Only the text is scored: NULL and empty texts get the score of an empty passage;
    repeated rows get equal scores; without usable labels every score is near one half. Other columns are
    ignored, and labels other than 0 and 1 are not used.
    """
    model = train(documents, labels)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.forward(b, np.array([0]))["score"][0] for b in passages(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
