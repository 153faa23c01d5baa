"""Reject documents by fixed rules and as robust multivariate outliers of their language and source.

Each document gets a vector of transformed text statistics. Per language and source the minimum
covariance determinant estimates location and scatter of the clean majority: starting from medians,
concentration steps refit mean and covariance on the share of rows closest to the last fit, which
never raises the determinant. Rows whose Mahalanobis distance from that fit is beyond a chi-square
quantile are rejected. A source too small for a fit of its own is judged by that of its language, or
of the whole corpus.

All steps are built-in Spark SQL. A group is only ever aggregated, never gathered; what is estimated per
group is a small stored table that Spark can broadcast, so that rows need not be shuffled by group and a
source that holds a third of the corpus is no special case.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflow.llm.frames import checkpointed
from bundleflow.session import materialize

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

#: The statistics of the outlier test, each on a scale where ordinary text is roughly normal.
FEATURES = ("f_symbols", "f_word", "f_case", "f_repeat")
#: Natural spread below which a feature counts as constant: differences this small mean nothing.
FLOORS = (0.02, 0.35, 0.08, 0.1)
#: The 0.999 quantile of chi-square with a degree of freedom per feature.
CUTOFF = 18.467


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE), "")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text, plus ``lang`` and ``source``.

    Repeated five-word windows are looked for in two steps inside the row: hashes show whether any
    window can repeat, and only then are the windows themselves sorted and compared.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "lang", "source", text.alias("t"), _words(text).alias("w")
    )
    hashes = F.expr(
        "CASE WHEN size(w) > 5 THEN transform(sequence(0, size(w) - 5),"
        " i -> xxhash64(w[i], w[i+1], w[i+2], w[i+3], w[i+4])) ELSE array() END"
    )
    counted = base.select(
        "doc_id",
        "text_key",
        "lang",
        "source",
        "w",
        hashes.alias("h"),
        F.length("t").alias("chars"),
        F.length(F.translate("t", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("t", SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("t", "[^A-Z]+", "")).alias("upper"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    # Starts of windows found twice or more, in order; each covers up to the next start or five words.
    starts = F.expr(
        """CASE WHEN size(array_distinct(h)) = size(h) THEN CAST(array() AS array<int>) ELSE
        array_sort(flatten(transform(
          array(array_sort(transform(h, (x, i) -> struct(array_join(slice(w, i + 1, 5), ' ') AS s, i AS i)))),
          v -> transform(filter(v, (x, k) -> (k > 0 AND v[k - 1].s = x.s) OR (k < size(v) - 1 AND v[k + 1].s = x.s)),
                         x -> x.i)))) END"""
    )
    covered = F.expr("aggregate(r, struct(0L AS n, -5 AS last), (a, x) -> struct(a.n + least(5, x - a.last) AS n, x AS last), a -> a.n)")
    return counted.select(
        "doc_id",
        "text_key",
        "lang",
        "source",
        F.size("w").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        starts.alias("r"),
        "upper",
    ).select(
        "doc_id", "text_key", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        covered.alias("n_repeat_words"), "upper",
    )


def _features(stats: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return (
        stats.withColumn("f_symbols", F.sqrt(F.col("n_symbols") / words))
        .withColumn("f_word", F.col("word_chars") / words)
        .withColumn("f_case", F.sqrt(F.col("upper") / chars))
        .withColumn("f_repeat", F.sqrt(F.col("n_repeat_words") / words))
    )


def _cholesky(at: dict[tuple[int, int], Column], size: int) -> dict[tuple[int, int], Column]:
    """Names and expressions of the lower Cholesky factor of a symmetric matrix of columns."""
    out: dict[tuple[int, int], Column] = {}
    for i in range(size):
        for j in range(i + 1):
            rest = at[i, j]
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}")
    return out


def _widening(share: float) -> float:
    """What the covariance of the innermost ``share`` of normal rows is multiplied by to be that of all (four features)."""
    low, high = 0.0, 50.0  # half the squared distance that holds the share
    for _ in range(60):
        half = (low + high) / 2
        low, high = (half, high) if 1 - math.exp(-half) * (1 + half) < share else (low, half)
    return share / (1 - math.exp(-half) * (1 + half + half * half / 2))


def _fit(rows: DataFrame, group: list[str], wider: float) -> DataFrame:
    """Mean ``m*`` and Cholesky factor ``l**`` of the covariance of FEATURES, per group.

    The covariance is multiplied by ``wider``. The squared floors are added to the variances, so that
    constant features stay harmless.
    """
    p = range(len(FEATURES))
    pairs = [(i, j) for i in p for j in range(i + 1)]
    fit = rows.groupBy(*group).agg(
        *[F.avg(FEATURES[i]).alias(f"m{i}") for i in p],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in pairs],
    )
    at = {(i, j): F.col(f"c{i}{j}") * wider + (F.lit(FLOORS[i] ** 2) if i == j else F.lit(0.0)) for i, j in pairs}
    for (i, j), value in _cholesky(at, len(FEATURES)).items():
        fit = fit.withColumn(f"l{i}{j}", value)
    return fit.drop(*[f"c{i}{j}" for i, j in pairs])


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance, by forward substitution on ``m*`` and ``l**``."""
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("d2", sum((F.col(f"z{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0)))


def _clean_fit(rows: DataFrame, group: list[str], share: float, steps: int) -> DataFrame:
    """The fit (see _fit) of the clean ``share`` of each group, after ``steps`` concentration steps."""
    names = [F.col(f) for f in FEATURES]
    medians = [F.percentile_approx(c, F.lit(0.5), F.lit(1000)).alias(f"m{i}") for i, c in enumerate(names)]
    centre = materialize(rows.groupBy(*group).agg(*medians), "quality-centres")
    near = rows.join(centre, group).withColumn(
        "d2", sum((((c - F.col(f"m{i}")) / FLOORS[i]) ** 2 for i, c in enumerate(names)), F.lit(0.0))
    )
    for _ in range(steps):
        inside = near.groupBy(*group).agg(F.percentile_approx("d2", F.lit(share), F.lit(1000)).alias("_most"))
        inside = materialize(inside, "quality-limits")
        kept = near.join(inside, group).filter("d2 <= _most")
        fit = materialize(_fit(kept, group, _widening(share)), "quality-fit")
        near = _distance(rows.join(fit, group))
    return fit


def outliers(
    rows: DataFrame, group: list[str], share: float = 0.75, steps: int = 4, cutoff: float = CUTOFF, least: int = 50
) -> DataFrame:
    """Add ``outlier`` to ``rows`` (with the FEATURES columns) by minimum covariance determinant.

    ``share`` of each group is taken as clean, ``steps`` concentration steps refine the fit, and rows
    with a squared distance above ``cutoff`` are outliers. Groups of fewer than ``least`` rows, too
    small to estimate a covariance, are judged by the fit of the group without its last column, in the end
    by that of all rows; only if these are fewer than ``least`` too, there are no outliers. Every pass
    aggregates the group; percentiles come from mergeable summaries.
    """
    every = rows.withColumn("_all", F.lit(0))
    waiting, judged = every, []
    for level in [group[:n] or ["_all"] for n in range(len(group), -1, -1)]:
        counts = materialize(every.groupBy(*level).agg(F.count("*").alias("_n")), "quality-groups")
        last = level == ["_all"]
        now = waiting if last else waiting.join(counts.filter(F.col("_n") >= least), level, "left_semi")
        fit = _clean_fit(every.join(now.select(*level).distinct(), level, "left_semi") if judged else now, level, share, steps)
        judged.append(_distance(now.join(fit, level)).join(counts, level))
        if counts.filter(F.col("_n") < least).isEmpty():
            break
        waiting = waiting.join(counts.filter(F.col("_n") < least), level, "left_semi")
    found = reduce(DataFrame.unionByName, [j.select(*rows.columns, "d2", "_n") for j in judged])
    return found.withColumn("outlier", (F.col("_n") >= least) & (F.col("d2") > cutoff)).drop("_n")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``documents`` (doc_id, text, lang, source).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ten words, or more than a fifth of the words in
    repeated five-word windows), ``kept`` (false if ``base_failed`` or an outlier of its language and
    source), ``d2`` (the squared distance) and ``text_key``. NULL texts count as empty; NULL languages and
    sources form groups of their own; repeated rows are judged alike; other columns are ignored.
    """
    stats = text_statistics(documents).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    for name in ("lang", "source"):
        stats = stats.withColumn(name, F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")))
    stats = checkpointed(_features(stats))
    judged = outliers(stats, ["lang", "source"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("outlier")).alias("kept"), "d2", "text_key",
    )
