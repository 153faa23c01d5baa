"""Parsing of raw gateway request bodies into the three admission fields.

A body is parsed as the gateway's JSON body parser does: an empty body counts as ``{}``; a
body whose first non-blank character is not ``{`` or ``[``, or that is not valid JSON, is
``MALFORMED_BODY``; a body over 1 MiB of UTF-8 is ``BODY_TOO_LARGE`` and is decided in the
JVM without reaching Python. Each of ``request_token``, ``signature`` and ``descriptor``
gets its JSON type; the descriptor also gets the text its signature must cover: a string
verbatim, any other value in canonical JSON.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bundleflow.functions.canonical_json import JsonError, encode, json_type, parse

# Largest body the gateway accepts, in UTF-8 bytes.
BODY_LIMIT_BYTES = 1048576

BODY_TOO_LARGE = "BODY_TOO_LARGE"
MALFORMED_BODY = "MALFORMED_BODY"
MISSING_REQUEST_TOKEN = "MISSING_REQUEST_TOKEN"
MISSING_SIGNATURE = "MISSING_SIGNATURE"
MISSING_DESCRIPTOR = "MISSING_DESCRIPTOR"

PARSED_BODY = T.StructType(
    [
        T.StructField("parse_error", T.StringType()),
        T.StructField("token_type", T.StringType()),
        T.StructField("request_token", T.StringType()),
        T.StructField("signature_type", T.StringType()),
        T.StructField("signature", T.StringType()),
        T.StructField("descriptor_type", T.StringType()),
        T.StructField("descriptor_text", T.StringType()),
    ]
)

_JSON_BLANKS = " \t\n\r"
_ABSENT = object()
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def as_utf8_text(value: str) -> str:
    """A parsed string as its UTF-8 bytes read back: a lone surrogate becomes U+FFFD."""
    if _LONE_SURROGATE.search(value):
        return _LONE_SURROGATE.sub("\ufffd", value)
    return value


def parse_body(body: str | None) -> tuple:
    """One body to the fields of :data:`PARSED_BODY`."""
    if body is None:
        return (None,) * 7
    stripped = body.lstrip(_JSON_BLANKS)
    if body == "":
        doc = {}
    elif not stripped or stripped[0] not in "{[":
        return (MALFORMED_BODY,) + (None,) * 6
    else:
        try:
            doc = parse(body)
        except JsonError:
            return (MALFORMED_BODY,) + (None,) * 6
    fields = doc if isinstance(doc, dict) else {}
    out = [None]
    for name in ("request_token", "signature", "descriptor"):
        value = fields.get(name, _ABSENT)
        if value is _ABSENT:
            out += [None, None]
            continue
        kind = json_type(value)
        if name == "descriptor":
            out += [kind, as_utf8_text(value) if kind == "string" else encode(value)]
        else:
            out += [kind, as_utf8_text(value) if kind == "string" else None]
    return tuple(out)


@F.pandas_udf(PARSED_BODY)
def _parse_bodies(bodies: pd.Series) -> pd.DataFrame:
    rows = [parse_body(b) for b in bodies]
    return pd.DataFrame(rows, columns=PARSED_BODY.fieldNames())


def parsed_body(body: Column) -> Column:
    """Struct of the parsed fields; oversized bodies are flagged without being parsed."""
    too_large = F.octet_length(body) > F.lit(BODY_LIMIT_BYTES)
    parsed = _parse_bodies(F.when(~too_large, body))
    oversized = F.struct(
        F.lit(BODY_TOO_LARGE).alias("parse_error"),
        *[F.lit(None).cast("string").alias(n) for n in PARSED_BODY.fieldNames()[1:]],
    )
    return F.when(too_large, oversized).otherwise(parsed)


def validation_error(parsed: Column | None = None) -> Column:
    """First failing check, in the gateway's order, or NULL for a valid request.

    Expects the columns of :data:`PARSED_BODY` to be present.
    """
    def present_string(kind: str, value: str) -> Column:
        return (F.col(kind) == F.lit("string")) & (F.col(value) != F.lit(""))

    return (
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(~F.coalesce(present_string("token_type", "request_token"), F.lit(False)), F.lit(MISSING_REQUEST_TOKEN))
        .when(~F.coalesce(present_string("signature_type", "signature"), F.lit(False)), F.lit(MISSING_SIGNATURE))
        .when(
            F.col("descriptor_type").isNull() | (F.col("descriptor_type") == F.lit("null")),
            F.lit(MISSING_DESCRIPTOR),
        )
    )
