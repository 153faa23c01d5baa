"""Manifest loads: read CSV files, validate whole loads, append clean ones, quarantine the rest.

A *load* is one manifest file ingested at one time, identified by ``(source_file, loaded_at)``.
A load is clean when every ``size_bytes`` is NULL or a decimal integer in the signed 32-bit
range; a load with any other size is rejected whole, its valid rows too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from bundleflow.functions.sizes import size_is_valid, size_value
from bundleflow.schemas import LOAD_KEY, MANIFEST, MANIFEST_COLUMNS, MANIFEST_CSV, RAW_MANIFEST
from bundleflow.session import materialize
from bundleflow.sources.stores import path_exists

#: Rows of rejected loads as read, each with whether its own size passed.
QUARANTINE = T.StructType([*RAW_MANIFEST.fields, T.StructField("size_ok", T.BooleanType())])


def manifest_csv(
    reader: DataFrameReader | DataStreamReader, path: str, loaded_at: Column, check_header: bool = False
) -> DataFrame:
    """The raw rows of headed manifest CSV files read by ``reader``; see :func:`read_manifest_csv`."""
    rows = (
        reader.schema(T.StructType([*MANIFEST_CSV.fields, T.StructField("_malformed", T.StringType())]))
        .option("columnNameOfCorruptRecord", "_malformed")
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    values = {c: F.nullif(F.col(c), F.lit("")) for c in MANIFEST_COLUMNS}
    malformed = F.concat(F.lit("malformed line: "), F.col("_malformed"))
    values["size_bytes"] = F.coalesce(malformed, values["size_bytes"])
    return rows.select(
        F.col("_metadata.file_path").alias("source_file"),
        loaded_at.cast("timestamp").alias("loaded_at"),
        *[value.alias(c) for c, value in values.items()],
    )


def read_manifest_csv(
    spark: SparkSession,
    path: str,
    loaded_at: dt.datetime | None = None,
    check_header: bool = False,
) -> DataFrame:
    """Read headed manifest CSV files as raw loads, every column kept as text.

    Columns are taken by position, as the release job does; with ``check_header=True`` the
    header names must also match the manifest columns. Quoted fields may hold commas, doubled quotes
    and line breaks; an empty field is NULL. A line without eight fields has its text as
    ``size_bytes``, which never passes validation, so its load is rejected whole and the quarantine
    shows why. Each file becomes one load: ``source_file`` is its path and ``loaded_at`` the given
    time (default: the time of this call, the same in every job that reads the rows).
    """
    return manifest_csv(spark.read, path, F.lit(loaded_at or dt.datetime.now(dt.timezone.utc)), check_header)


def with_size_check(raw: DataFrame) -> DataFrame:
    return raw.withColumn("size_ok", size_is_valid(F.col("size_bytes")))


def load_summary(raw: DataFrame) -> DataFrame:
    """One row per load: all its rows and those whose size fails validation."""
    return (
        with_size_check(raw)
        .groupBy(*LOAD_KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(~F.col("size_ok")).alias("bad_count"),
        )
    )


def rejected_loads(raw: DataFrame) -> DataFrame:
    """Loads holding at least one failing size, with row and failure counts."""
    return load_summary(raw).where(F.col("bad_count") > 0)


def rejected_load_keys(raw: DataFrame) -> DataFrame:
    """Distinct keys of rejected loads; partial aggregation keeps the shuffle tiny."""
    return with_size_check(raw).where(~F.col("size_ok")).select(*LOAD_KEY).distinct()


def typed(raw: DataFrame) -> DataFrame:
    """Raw rows with ``size_bytes`` as bigint (only meaningful for clean loads)."""
    return raw.withColumn("size_bytes", size_value(F.col("size_bytes"))).select(
        *[f.name for f in MANIFEST.fields]
    )


def load_key() -> Column:
    """One text per load: its file and its load time in microseconds (digits only, so the
    pair is recovered unambiguously at the last separator)."""
    return F.concat_ws("|", F.col("source_file"), F.unix_micros(F.col("loaded_at")).cast("string"))


class LoadSet:
    """A fixed set of loads, stored once so that later writes cannot change it.

    The stored keys have a known size, so Spark broadcasts them when they are small and
    shuffles when they are not.
    """

    def __init__(self, rows: DataFrame):
        self.keys = materialize(rows.select(load_key().alias("_load")).distinct(), "loads")

    def keep(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.keys, load_key() == F.col("_load"), "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.keys, load_key() == F.col("_load"), "left_anti")


def clean_rows(raw: DataFrame) -> DataFrame:
    """Rows of clean loads, every occurrence kept, with typed sizes.

    Rejected loads are few (one per bad file); they are found in a first pass over three
    columns and then filtered out of the manifest in place, without a shuffle.
    """
    return typed(LoadSet(rejected_load_keys(raw)).drop(raw))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows of rejected loads, as read, flagged with whether their own size passed."""
    return with_size_check(LoadSet(rejected_load_keys(raw)).keep(raw))


#: Partition column of the stored tables: whole weeks from 1970-01-01 UTC to the load time.
LOAD_WEEK = "load_week"

#: Arriving loads: whether they are ``rejected``, and whether some of their rows are ``stored`` already.
LOADS = T.StructType(
    [T.StructField("load", T.StringType()), T.StructField(LOAD_WEEK, T.IntegerType())]
    + [T.StructField(c, T.BooleanType()) for c in ("rejected", "stored")]
)


def load_week() -> Column:
    return F.expr("CAST(unix_seconds(loaded_at) div (7 * 86400) AS int)")


def by_week(schema: T.StructType) -> T.StructType:
    """``schema`` as stored, with its partition column."""
    return T.StructType([*schema.fields, T.StructField(LOAD_WEEK, T.IntegerType())])


def stored_loads(spark: SparkSession, path: str, schema: T.StructType, weeks: list[int] | None = None) -> DataFrame:
    """The rows at ``path``, of loads from the given ``weeks`` only; a table not written yet is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(by_week(schema)).parquet(path)
    return (rows if weeks is None else rows.where(F.col(LOAD_WEEK).isin(weeks))).select(*schema.names)


def write_loads(rows: DataFrame, path: str) -> None:
    """Append rows to a stored table, partitioned by the week of their load.

    The rows of a week are gathered into few files; a week that holds most of them is still written by many tasks.
    """
    placed = rows.withColumn(LOAD_WEEK, load_week()).hint("rebalance", LOAD_WEEK)
    placed.write.mode("append").partitionBy(LOAD_WEEK).parquet(path)


def weeks_of(loads: DataFrame) -> list[int]:
    """The weeks of some loads (:data:`LOADS`); one number a week reaches the driver."""
    return sorted(row[0] for row in loads.select(LOAD_WEEK).distinct().collect() if row[0] is not None)


def judge_loads(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """The loads of ``raw`` (:data:`LOADS`); a load is rejected for any failing size, now or in an earlier part.

    Of the stored tables only the load keys of the weeks that arrive are read.
    """
    spark = raw.sparkSession
    no = F.lit(False)
    arriving = raw.select(load_key().alias("load"), load_week().alias(LOAD_WEEK), (~size_is_valid(F.col("size_bytes"))).alias("rejected"))
    arriving = arriving.groupBy("load", LOAD_WEEK).agg(F.bool_or("rejected").alias("rejected")).withColumn("stored", no)
    tables = [(path, schema) for path, schema in ((table_path, MANIFEST), (quarantine_path, QUARANTINE)) if path_exists(spark, path)]
    if not tables:
        return materialize(arriving, "loads")
    arriving = materialize(arriving, "arriving-loads")
    weeks, known = weeks_of(arriving), arriving
    for path, schema in tables:
        held = stored_loads(spark, path, schema, weeks).select(load_key().alias("load"), load_week().alias(LOAD_WEEK)).distinct()
        held = held.join(arriving.select("load"), "load", "left_semi")
        known = known.unionByName(held.withColumn("rejected", F.lit(schema is QUARANTINE)).withColumn("stored", F.lit(True)))
    return materialize(known.groupBy("load", LOAD_WEEK).agg(F.bool_or("rejected").alias("rejected"), F.bool_or("stored").alias("stored")), "loads")


def append_loads(raw: DataFrame, table_path: str, quarantine_path: str, loads: DataFrame | None = None) -> DataFrame:
    """Append the rows of clean loads to the manifest table; quarantine rejected loads whole.

    A load may arrive in parts, and a call may be repeated, also after one that stopped half
    way: a row is added unless as many copies of it are stored for its load already. When a
    later part has a failing size, the load's earlier rows are copied to the quarantine, and
    :func:`read_loaded_manifest` leaves the load out from then on. Stored rows are never
    rewritten, and only those of the weeks that arrive are read. ``loads`` is the result of
    :func:`judge_loads` if it is known already. Returns the rows appended by this call.
    """
    spark = raw.sparkSession
    # All decisions are stored before anything is written to the two tables.
    loads = judge_loads(raw, table_path, quarantine_path) if loads is None else loads
    some = loads.agg(F.bool_or("rejected").alias("rejected"), F.bool_or("stored").alias("stored")).first()
    weeks = weeks_of(loads)

    def keep(rows: DataFrame, wanted: str) -> DataFrame:
        return rows.join(loads.where(wanted).select(F.col("load").alias("_load")), load_key() == F.col("_load"), "left_semi")

    new, late = typed(keep(raw, "not rejected and not stored")), None
    bad = with_size_check(keep(raw, "rejected"))
    if some.stored:
        table, quarantine = stored_loads(spark, table_path, MANIFEST, weeks), stored_loads(spark, quarantine_path, QUARANTINE, weeks)
        late = materialize(typed(keep(raw, "stored and not rejected")).exceptAll(keep(table, "stored")), "late-rows")
        held = keep(quarantine, "rejected")
        earlier = keep(table, "rejected").withColumn("size_bytes", F.col("size_bytes").cast("string"))
        moved = with_size_check(earlier).exceptAll(held)
        bad = materialize(moved.unionAll(bad.exceptAll(held.unionAll(moved))), "late-quarantine")
    if some.rejected:
        write_loads(bad, quarantine_path)
    write_loads(new if late is None else new.unionAll(late), table_path)
    fresh = keep(stored_loads(spark, table_path, MANIFEST, weeks), "not rejected and not stored")
    return fresh if late is None else fresh.unionAll(late)


def read_loaded_manifest(spark: SparkSession, table_path: str, quarantine_path: str | None = None) -> DataFrame:
    """The persistent manifest table written by :func:`append_loads`.

    With ``quarantine_path``, loads that were rejected after some of their rows had been
    appended are left out.
    """
    table = stored_loads(spark, table_path, MANIFEST)
    if quarantine_path is None or not path_exists(spark, quarantine_path):
        return table
    return LoadSet(stored_loads(spark, quarantine_path, QUARANTINE)).drop(table)
