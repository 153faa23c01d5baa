"""The gateway's publication ledger as a flat table: imports, audits, receipts and exports.

The ledger is one row per publication, unique on ``request_token``; a join on the token
replaces the gateway's in-memory token index. Ledger files (one JSON document per gateway
instance) are parsed one document per row and exploded, so the publication map and the
token index become two tables that Spark joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflow.functions.descriptors import TOKEN_PREFIX, json_quote
from bundleflow.functions.ledger_json import descriptor_check, ledger_document
from bundleflow.session import materialize, ship_package

LEDGER_COLUMNS = ["publication_id", "request_token", "status", "descriptor", "committed_at"]

DANGLING_INDEX = "DANGLING_INDEX"
UNINDEXED = "UNINDEXED"
ID_MISMATCH = "ID_MISMATCH"

MISSING_IN_LEDGER = "MISSING_IN_LEDGER"
TOKEN_DIFFERS = "TOKEN_DIFFERS"
RECEIPT_LOST = "RECEIPT_LOST"


def parsed_files(files: DataFrame) -> DataFrame:
    """Ledger files with their parsed document; fails on content that is not a JSON object.

    The documents are stored, so that each file is parsed once, however often they are read.
    """
    ship_package(files.sparkSession)
    return materialize(
        files.select("file_id", "file_name", "written_at", ledger_document(F.col("content")).alias("_doc")), "ledger-documents"
    )


def file_publications(parsed: DataFrame) -> DataFrame:
    """One row per file and member of its publication map."""
    return parsed.select(
        "file_id", "file_name", "written_at", F.explode("_doc.publications").alias("_r")
    ).select("file_id", "file_name", "written_at", "_r.*")


def file_token_index(parsed: DataFrame) -> DataFrame:
    """One row per file and member of its token index: (file_id, token, target)."""
    return parsed.select("file_id", F.explode("_doc.token_index").alias("_e")).select(
        "file_id", "_e.token", "_e.target"
    )


def imported_publications(parsed: DataFrame) -> DataFrame:
    """Publication records with ``indexed``: the file's index maps the record's token to its key."""
    records = file_publications(parsed)
    index = file_token_index(parsed).select(
        "file_id", F.col("token").alias("request_token"), F.col("target").alias("_target")
    )
    joined = records.join(index, ["file_id", "request_token"], "left")
    indexed = F.coalesce(F.col("_target") == F.col("map_key"), F.lit(False))
    return joined.select(
        "file_id", "file_name", "written_at", "map_key", "publication_id", "request_token",
        "status", "descriptor", indexed.alias("indexed"),
    )


def index_audit(parsed: DataFrame) -> DataFrame:
    """Findings: index entries naming no record, unindexed records, ids differing from keys."""
    records = imported_publications(parsed)
    index = file_token_index(parsed)
    dangling = index.join(
        records.select("file_id", F.col("map_key").alias("target")), ["file_id", "target"], "left_anti"
    ).select(
        "file_id", F.lit(DANGLING_INDEX).alias("kind"), F.col("token").alias("request_token"),
        F.col("target").alias("map_key"),
    )
    unindexed = records.where(~F.col("indexed")).select(
        "file_id", F.lit(UNINDEXED).alias("kind"), "request_token", "map_key"
    )
    mismatch = records.where(~F.col("publication_id").eqNullSafe(F.col("map_key"))).select(
        "file_id", F.lit(ID_MISMATCH).alias("kind"), "request_token", "map_key"
    )
    return dangling.unionByName(unindexed).unionByName(mismatch)


def token_receipts(parsed: DataFrame) -> DataFrame:
    """Per file and index entry naming a record: the receipt a token lookup would return."""
    records = file_publications(parsed).select(
        "file_id", F.col("map_key").alias("target"), "publication_id", "status"
    )
    return file_token_index(parsed).join(records, ["file_id", "target"], "inner").select(
        "file_id", F.col("token").alias("request_token"), "publication_id", "status"
    )


def migrated_publications(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Publications of ledger files to add to the flat ledger, one per token new to it.

    Tokens already in the flat ledger keep their row. Among files, a record the token index
    resolves (the one the gateway would replay) wins over an unindexed one, then the most
    recently written file, then the larger file id and map key. The choice is one grouped
    ``max`` over a struct, partially aggregated before the shuffle. The record's own
    publication id is kept, falling back to its map key; ``committed_at`` is the file's
    write time. The result is unique on both token and publication id, as the ledger is.
    """
    records = imported_publications(parsed).where(F.col("request_token").isNotNull())
    fresh = records.join(ledger.select("request_token"), "request_token", "left_anti")
    best = fresh.groupBy("request_token").agg(
        F.max(
            F.struct(
                F.col("indexed"), F.col("written_at"), F.col("file_id"), F.col("map_key"),
                F.coalesce("publication_id", "map_key").alias("publication_id"),
                F.col("status"), F.col("descriptor"),
            )
        ).alias("_best")
    )
    chosen = best.select(
        F.col("_best.publication_id").alias("publication_id"),
        "request_token",
        F.col("_best.status").alias("status"),
        F.col("_best.descriptor").alias("descriptor"),
        F.col("_best.written_at").alias("committed_at"),
        F.col("_best.indexed").alias("_indexed"),
    )
    # Publication ids stay unique too: an id the flat ledger already holds is not migrated,
    # and of two tokens claiming one id the indexed, latest, then larger token wins.
    unclaimed = chosen.join(ledger.select("publication_id"), "publication_id", "left_anti")
    one_per_id = unclaimed.groupBy("publication_id").agg(
        F.max(F.struct("_indexed", "committed_at", "request_token", "status", "descriptor")).alias("_p")
    )
    return one_per_id.select(
        "publication_id",
        F.col("_p.request_token").alias("request_token"),
        F.col("_p.status").alias("status"),
        F.col("_p.descriptor").alias("descriptor"),
        F.col("_p.committed_at").alias("committed_at"),
    )


def tokens_published_twice(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tokens under which ledger files or the flat ledger hold more than one publication id.

    Returns ``request_token``, its distinct ``publication_ids`` in order, and ``descriptors``, how many
    different texts were published under it. Records without a token or an id of their own do not count.
    """
    columns = ["request_token", "publication_id", "descriptor"]
    # Equal records are merged first, so that a file imported many times costs no more than once.
    publications = file_publications(parsed).select(*columns).unionByName(ledger.select(*columns)).distinct()
    return (
        publications.where(F.col("request_token").isNotNull() & F.col("publication_id").isNotNull())
        .groupBy("request_token")
        .agg(
            F.array_sort(F.collect_set("publication_id")).alias("publication_ids"),
            F.count_distinct("descriptor").alias("descriptors"),
        )
        .where(F.size("publication_ids") > 1)
    )


def ledger_size(ledger: DataFrame) -> DataFrame:
    return ledger.agg(
        F.count(F.lit(1)).alias("publications"),
        F.count_distinct("request_token").alias("tokens"),
    )


def receipts_of(ledger: DataFrame, publication_ids: DataFrame) -> DataFrame:
    """The gateway's receipts, without descriptors, for a set of publication ids."""
    return ledger.join(
        publication_ids.select("publication_id").where(F.col("publication_id").isNotNull()),
        "publication_id",
        "left_semi",
    ).select("publication_id", "request_token", "status")


def receipts_ledger_mismatch(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Receipts the ledger lacks, receipts whose token differs, and publications never receipted."""
    by_id = ledger.select("publication_id", F.col("request_token").alias("_ledger_token"))
    matched = receipts.join(by_id, "publication_id", "left")
    missing = matched.where(F.col("_ledger_token").isNull()).select(
        F.lit(MISSING_IN_LEDGER).alias("kind"), "bundle_id", "request_token", "publication_id"
    )
    differs = matched.where(
        F.col("_ledger_token").isNotNull() & ~F.col("_ledger_token").eqNullSafe(F.col("request_token"))
    ).select(
        F.lit(TOKEN_DIFFERS).alias("kind"), "bundle_id",
        F.col("_ledger_token").alias("request_token"), "publication_id",
    )
    lost = (
        ledger.where(F.col("request_token").startswith(TOKEN_PREFIX))
        .join(receipts.select("request_token"), "request_token", "left_anti")
        .select(
            F.lit(RECEIPT_LOST).alias("kind"),
            F.expr(f"substring(request_token, {len(TOKEN_PREFIX) + 1})").alias("bundle_id"),
            "request_token",
            "publication_id",
        )
    )
    return missing.unionByName(differs).unionByName(lost)


def noncanonical_descriptors(ledger: DataFrame) -> DataFrame:
    """Stored descriptors that are not JSON, or not in their own canonical encoding."""
    ship_package(ledger.sparkSession)
    checked = ledger.select("publication_id", "descriptor", descriptor_check(F.col("descriptor")).alias("_c"))
    reason = (
        F.when(~F.col("_c.is_json"), F.lit("NOT_JSON"))
        .when(F.col("_c.canonical") != F.col("descriptor"), F.lit("NOT_CANONICAL"))
    )
    return checked.select("publication_id", reason.alias("reason"), F.col("_c.canonical").alias("canonical")).where(
        F.col("reason").isNotNull()
    )


def published_totals(ledger: DataFrame) -> DataFrame:
    """Per ledger row whose descriptor is a JSON object: its integral count and byte members."""
    ship_package(ledger.sparkSession)
    checked = ledger.select("request_token", descriptor_check(F.col("descriptor")).alias("_c"))
    return checked.where(F.col("_c.is_object")).select(
        "request_token",
        F.col("_c.artifact_count").alias("published_count"),
        F.col("_c.total_bytes").alias("published_bytes"),
    )


def bundle_drift(bundles: DataFrame, receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Published bundles whose current totals differ from the descriptor the gateway stored."""
    published = (
        bundles.select(
            "bundle_id", F.col("artifact_count").alias("current_count"),
            F.col("total_bytes").alias("current_bytes"),
        )
        .join(receipts.select("bundle_id", "request_token"), "bundle_id", "inner")
        .join(published_totals(ledger), "request_token", "inner")
    )
    same = F.col("published_count").eqNullSafe(F.col("current_count")) & F.col(
        "published_bytes"
    ).eqNullSafe(F.col("current_bytes"))
    return published.where(~same).select(
        "bundle_id", "published_count", "published_bytes", "current_count", "current_bytes"
    )


def ledger_document_lines(ledger: DataFrame) -> DataFrame:
    """The flat ledger as the gateway's JSON document, as ordered text rows.

    Rows are ``(section, key, text)``; written in that order they form the document as the
    gateway writes it (two-space indent). Section 0 opens the document, 1 holds one record
    per publication, 2 closes the map and opens the index, 3 holds one entry per token, 4
    closes. Each section's first and last keys, from one aggregate row, decide the commas,
    so no step needs the whole ledger in one task.
    """
    rows = ledger.select("publication_id", "request_token", "status", "descriptor")
    bounds = rows.agg(F.count(F.lit(1)).alias("_n"))
    last = rows.agg(
        F.struct(F.max("publication_id").alias("pub"), F.max("request_token").alias("token"))
    ).scalar()

    def quoted(c: str):
        return F.coalesce(json_quote(F.col(c)), F.lit("null"))

    record = F.concat(
        F.lit("    "), quoted("publication_id"), F.lit(": {\n"),
        F.lit('      "publication_id": '), quoted("publication_id"), F.lit(",\n"),
        F.lit('      "request_token": '), quoted("request_token"), F.lit(",\n"),
        F.lit('      "status": '), quoted("status"), F.lit(",\n"),
        F.lit('      "descriptor": '), quoted("descriptor"), F.lit("\n"),
        F.lit("    }"),
    )
    publications = rows.select(
        F.lit(1).alias("section"),
        F.col("publication_id").alias("key"),
        F.concat(record, F.when(F.col("publication_id") != last.getField("pub"), F.lit(",")).otherwise(F.lit(""))).alias("text"),
    )
    index = rows.select(
        F.lit(3).alias("section"),
        F.col("request_token").alias("key"),
        F.concat(
            F.lit("    "), quoted("request_token"), F.lit(": "), quoted("publication_id"),
            F.when(F.col("request_token") != last.getField("token"), F.lit(",")).otherwise(F.lit("")),
        ).alias("text"),
    )
    empty = F.col("_n") == 0
    frame = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("section"), F.lit("").alias("key"),
                         F.when(empty, F.lit('{\n  "publications": {},')).otherwise(F.lit('{\n  "publications": {')).alias("text")),
                F.struct(F.lit(2).alias("section"), F.lit("").alias("key"),
                         F.when(empty, F.lit('  "tokenIndex": {}')).otherwise(F.lit('  },\n  "tokenIndex": {')).alias("text")),
                F.struct(F.lit(4).alias("section"), F.lit("").alias("key"),
                         F.when(empty, F.lit("}")).otherwise(F.lit("  }\n}")).alias("text")),
            )
        ).alias("_f")
    ).select("_f.*")
    return frame.unionByName(publications).unionByName(index)


def write_ledger_document(lines: DataFrame, path: str) -> None:
    """Write document rows as text in section and key order; the part files, concatenated in
    name order, are the document."""
    lines.orderBy("section", "key").select("text").write.mode("errorifexists").text(path)
