"""Fingerprints of documents by winnowing, for finding copied parts without comparing texts.

Every run of a few words has a hash. A window slides over these hashes and keeps the least one in it, so a small
share of the hashes stands for the text. Two texts that share a run of ``size + window - 1`` words always keep a
common hash, whatever surrounds the run. Each hash is kept with its place in the text, so a match can be located.

All steps are array functions over one row, so no text is split into rows or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A mark holds the hash of a run in its upper 31 bits and 2**31 - 1 - place in its lower ones, so that the least
#: mark has the least hash and, among equal hashes, the rightmost place.
PLACES = 2**31
NO_MARK = 2**63 - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _run_marks(words: Column, size: int) -> Column:
    """The marks of all runs of ``size`` words, in order; of fewer words, one mark for all of them."""

    def runs(hashes: Column) -> Column:
        run = lambda first, place: F.xxhash64(first, *[F.get(hashes, place + step) for step in range(1, size)])
        mark = lambda first, place: F.shiftrightunsigned(run(first, place), 33) * F.lit(PLACES) + (F.lit(PLACES - 1) - place)
        return F.slice(F.transform(hashes, mark), F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(1)))

    return _let(F.transform(words, lambda word: F.xxhash64(word)), runs)


def _window_minima(marks: Column, window: int) -> Column:
    """The least mark of every window, also of those that hang over either end, by doubling the reach."""
    least = F.concat(F.array_repeat(F.lit(NO_MARK), window - 1), marks)
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        shifted = lambda seen, step=step: F.zip_with(
            seen, F.slice(seen, F.lit(1 + step), F.size(seen)), lambda here, later: F.least(here, later)
        )
        least = _let(least, lambda seen, shifted=shifted: shifted(seen))
        reach += step
    return least


def marks(text: Column, size: int = 5, window: int = 8) -> Column:
    """The marks that winnowing keeps of ``text``, in order of their places, as an array of longs.

    Words are runs of characters other than ASCII white space, compared exactly. A text of fewer than ``size``
    words has one mark; a NULL text, or one without words, has none. Windows also hang over both ends of the
    text, so that its edges, and short texts, are represented.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    kept = _let(_run_marks(words, size), lambda all_marks: F.when(F.size(all_marks) > 0, _window_minima(all_marks, window)))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<bigint>"))


def as_text(kept: Column) -> Column:
    """Marks as ``hash:place`` separated by spaces, the hash in hexadecimal, the place as a word count from 0."""
    place = lambda mark: F.lit(PLACES - 1) - mark.bitwiseAND(F.lit(PLACES - 1))
    return F.array_join(
        F.transform(kept, lambda mark: F.concat(F.lower(F.hex(F.shiftright(mark, 31))), F.lit(":"), place(mark))), " "
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes in either fingerprint that both hold: 0 to 1; two empty ones are alike."""
    hashes = lambda kept: F.array_distinct(F.transform(kept, lambda mark: F.shiftright(mark, 31)))

    def share(pair: Column) -> Column:
        both = F.size(F.array_intersect(pair["one"], pair["other"]))
        either = F.size(pair["one"]) + F.size(pair["other"]) - both
        return F.when(either == 0, F.lit(1.0)).otherwise(both / either)

    return _let(F.struct(hashes(one).alias("one"), hashes(other).alias("other")), share)


def fingerprint_documents(documents: DataFrame, size: int = 5, window: int = 8) -> DataFrame:
    """Add ``marks`` (see :func:`marks`) to documents with a ``text``; a column of that name is replaced."""
    return documents.withColumn("marks", marks(F.col("text"), size, window))
