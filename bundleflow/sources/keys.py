"""Signing-key metadata: read it and pick the key in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflow.schemas import SIGNING_KEYS

CURRENT = "current"


def read_key_files(spark: SparkSession, path: str) -> DataFrame:
    """Read key metadata from JSON files holding one object each."""
    return spark.read.schema(SIGNING_KEYS).option("multiLine", True).json(path)


class SigningKeyError(RuntimeError):
    """Raised when the key table does not name exactly one current key."""


def current_key(keys: DataFrame) -> DataFrame:
    """The one key row whose status is exactly ``current`` (case and spaces matter).

    Fails unless exactly one row is current. The key table is tiny, so at most two
    candidate rows are fetched for the check and the row is returned as a literal relation,
    cheap to broadcast wherever it is joined.
    """
    rows = keys.where(F.col("status") == F.lit(CURRENT)).select(
        *[f.name for f in SIGNING_KEYS.fields]
    ).limit(2).collect()
    if len(rows) != 1:
        raise SigningKeyError(f"expected exactly one current signing key, found {len(rows)}")
    return keys.sparkSession.createDataFrame(rows, SIGNING_KEYS)


def current_key_row(keys: DataFrame):
    return current_key(keys).first()


def key_pair(key_row, keystore: str):
    """Paths of a key row's certificate and private key inside a keystore folder.

    The certificate lies at ``<keystore>/<certificate_ref>``; its private key beside it,
    with ``.key.pem`` in place of ``.cert.pem``. A row without a certificate_ref has none.
    """
    from bundleflow.operators.signing import KeyPair, SigningError

    ref = key_row["certificate_ref"]
    if ref is None:
        raise SigningError(f"key {key_row['key_id']} has no certificate")
    cert = f"{keystore.rstrip('/')}/{ref}"
    key = cert[: -len(".cert.pem")] + ".key.pem" if cert.endswith(".cert.pem") else cert + ".key"
    return KeyPair(certificate=cert, private_key=key)
