"""Small corpora for the operator tests; all texts, labels and credentials in these tests are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, gram int, bucket int, node int"


def words(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("abcdefghij") for _ in range(chosen.randint(2, 7))) for _ in range(count))


def corpus_texts() -> list[str | None]:
    """Ordinary texts, exact and near copies, shared passages, repeats, short, very long and odd ones."""
    base = [words(i, 40 + 15 * i) for i in range(12)]
    shared = words(99, 70)
    near = base[8].split()
    near[30] = "changed"
    return [
        *base,
        base[3],
        base[3].upper(),
        " ".join(near),
        f"{words(20, 30)} {shared} {words(21, 10)}",
        f"{shared} {words(22, 30)}",
        f"{words(23, 5)}\n{shared}\n{shared}",
        ("same line of words here\n" * 40).strip(),
        words(24, 6000),
        "É ß 漢字 🎉 tail\x0b\x0cend",
        "two words",
        "two words",
        " \t\n ",
        "",
        None,
    ]


@pytest.fixture
def corpus(spark):
    """The texts with unique ids, columns that clash with internal names, and NULLs elsewhere."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", None, "x", i, None, 1) for i, t in enumerate(corpus_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def odd_corpus(spark, corpus):
    """The corpus with NULL ids, repeated rows and one id with two texts."""
    extra = [(None, words(3, 85), None, None, None, None, None, None, None)] * 2 + [(4, "another text of this id", "en", "web", 1, None, 1, 1, 1)]
    return corpus.unionAll(corpus.filter("doc_id % 3 = 0")).unionAll(spark.createDataFrame(extra, SCHEMA))


@pytest.fixture
def empty_corpus(spark):
    return spark.createDataFrame([], SCHEMA)
