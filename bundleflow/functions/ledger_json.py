"""Per-value helpers for JSON held in ledger tables: ledger documents and stored descriptors.

Ledger files are single JSON documents of two maps, ``publications`` (publication id to
record) and ``tokenIndex`` (token to publication id). They are parsed as JavaScript does
(the last duplicate key wins), one document per row inside Spark tasks; the rows that come
out are then joined and grouped by Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bundleflow.functions.canonical_json import JsonError, encode, parse
from bundleflow.functions.requests import as_utf8_text

RECORD_FIELDS = ["publication_id", "request_token", "status", "descriptor"]

LEDGER_DOCUMENT = T.StructType(
    [
        T.StructField(
            "publications",
            T.ArrayType(
                T.StructType(
                    [T.StructField("map_key", T.StringType())]
                    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
                )
            ),
        ),
        T.StructField(
            "token_index",
            T.ArrayType(
                T.StructType(
                    [T.StructField("token", T.StringType()), T.StructField("target", T.StringType())]
                )
            ),
        ),
    ]
)


class LedgerDocumentError(ValueError):
    """A ledger file whose content is not a JSON object."""


def _as_text(value) -> str | None:
    """A record value as stored text: strings unchanged, NULL for null, other JSON re-encoded."""
    if value is None:
        return None
    if isinstance(value, str):
        return as_utf8_text(value)
    return encode(value)


def parse_ledger_document(content: str) -> dict:
    """One ledger file's content to its publication records and token index entries."""
    try:
        doc = parse(content)
    except JsonError as err:
        raise LedgerDocumentError(f"ledger file is not JSON: {err}") from err
    if not isinstance(doc, dict):
        raise LedgerDocumentError("ledger file is not a JSON object")
    publications = doc.get("publications")
    index = doc.get("tokenIndex")
    records = []
    if isinstance(publications, dict):
        for key, record in publications.items():
            fields = record if isinstance(record, dict) else {}
            records.append(
                {"map_key": as_utf8_text(key), **{f: _as_text(fields.get(f)) for f in RECORD_FIELDS}}
            )
    entries = []
    if isinstance(index, dict):
        entries = [
            {"token": as_utf8_text(token), "target": _as_text(target)} for token, target in index.items()
        ]
    return {"publications": records, "token_index": entries}


@F.pandas_udf(LEDGER_DOCUMENT)
def _ledger_documents(contents: pd.Series) -> pd.DataFrame:
    parsed = [parse_ledger_document(c) for c in contents]
    return pd.DataFrame(
        {
            "publications": [p["publications"] for p in parsed],
            "token_index": [p["token_index"] for p in parsed],
        }
    )


def ledger_document(content: Column) -> Column:
    """Struct of the parsed document's ``publications`` and ``token_index`` arrays."""
    return _ledger_documents(content)


DESCRIPTOR_CHECK = T.StructType(
    [
        T.StructField("is_json", T.BooleanType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("is_object", T.BooleanType()),
        T.StructField("artifact_count", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
    ]
)


def _integral(value) -> int | None:
    if isinstance(value, float) and value.is_integer() and abs(value) < 2**63:
        return int(value)
    return None


def check_descriptor(text: str | None) -> tuple:
    """(is_json, canonical, is_object, artifact_count, total_bytes) of a stored descriptor."""
    if text is None:
        return (None, None, None, None, None)
    try:
        value = parse(text)
    except JsonError:
        return (False, None, False, None, None)
    canonical = encode(value)
    if not isinstance(value, dict):
        return (True, canonical, False, None, None)
    return (True, canonical, True, _integral(value.get("artifact_count")), _integral(value.get("total_bytes")))


@F.pandas_udf(DESCRIPTOR_CHECK)
def _check_descriptors(texts: pd.Series) -> pd.DataFrame:
    rows = [check_descriptor(t) for t in texts]
    out = pd.DataFrame(rows, columns=DESCRIPTOR_CHECK.fieldNames())
    for name in ("artifact_count", "total_bytes"):
        out[name] = out[name].astype("Int64")
    return out


def descriptor_check(text: Column) -> Column:
    """Struct telling whether a stored descriptor is JSON, its canonical form and its totals."""
    return _check_descriptors(text)
