"""Column expressions for descriptors, tokens, publication ids, fingerprints and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON short escapes for control characters; every other control character is \u00xx.
_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}

TOKEN_PREFIX = "token-"
PUBLICATION_PREFIX = "pub_"


def _java_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def json_quote(value: Column) -> Column:
    """``value`` as a JSON string literal, escaping quote, backslash and control characters.

    Evaluated in the JVM; rows without anything to escape skip the replacements.
    """
    escaped = F.regexp_replace(value, r"\\", _java_replacement("\\\\"))
    escaped = F.regexp_replace(escaped, '"', _java_replacement('\\"'))
    for code in range(0x20):
        char = chr(code)
        replacement = _SHORT_ESCAPES.get(char, f"\\u{code:04x}")
        escaped = F.regexp_replace(escaped, f"\\x{{{code:x}}}", _java_replacement(replacement))
    needs = value.rlike(r'[\x00-\x1f"\\]')
    body = F.when(needs, escaped).otherwise(value)
    return F.concat(F.lit('"'), body, F.lit('"'))


def json_number(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("null"))


def descriptor(
    artifact_count: Column | str = "artifact_count",
    bundle_id: Column | str = "bundle_id",
    total_bytes: Column | str = "total_bytes",
) -> Column:
    """Canonical descriptor text: sorted keys, no white space, NULL total printed as null."""
    count, bundle, total = (F.col(c) if isinstance(c, str) else c for c in (artifact_count, bundle_id, total_bytes))
    return F.concat(
        F.lit('{"artifact_count":'),
        json_number(count),
        F.lit(',"bundle_id":'),
        F.coalesce(json_quote(bundle), F.lit("null")),
        F.lit(',"total_bytes":'),
        json_number(total),
        F.lit("}"),
    )


def request_token(bundle_id: Column | str = "bundle_id") -> Column:
    """The publication request token of a bundle: ``token-`` then the bundle id."""
    bundle = F.col(bundle_id) if isinstance(bundle_id, str) else bundle_id
    return F.concat(F.lit(TOKEN_PREFIX), bundle)


def publication_id(token: Column | str = "request_token") -> Column:
    """A publication id derived from its token: ``pub_`` and 24 lowercase hex digits.

    Deriving it (rather than drawing it at random) keeps task retries and reruns stable.
    Such ids are predictable and must not be used as secrets.
    """
    tok = F.col(token) if isinstance(token, str) else token
    digest = F.sha2(F.concat(F.lit("publication:"), tok), 256)
    return F.concat(F.lit(PUBLICATION_PREFIX), F.substring(digest, 1, 24))


def fingerprint(text: Column | str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of the text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.encode(col, "UTF-8"), 256)


def text_or_null(value: Column) -> Column:
    return F.coalesce(value, F.lit("null"))


def report_lines() -> Column:
    """Array of the two report lines of a receipt row, SIGNED first then PUBLISHED."""
    signed = F.concat(
        F.lit("BUNDLE "), text_or_null(F.col("bundle_id")),
        F.lit(" SIGNED KEY="), text_or_null(F.col("key_id")),
    )
    published = F.concat(
        F.lit("BUNDLE "), text_or_null(F.col("bundle_id")),
        F.lit(" PUBLISHED RECEIPT="), text_or_null(F.col("publication_id")),
        F.lit(" TOKEN="), text_or_null(F.col("request_token")),
        F.lit(" STATUS="), text_or_null(F.col("status")),
    )
    return F.array(signed, published)
