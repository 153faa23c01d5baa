"""Detached CMS signatures, made and checked in bulk on the executors with OpenSSL.

Signatures are binary-mode (the exact UTF-8 bytes are covered) and carry no signed
attributes, so signing the same bytes with the same key always gives the same PEM text and a
retried task reproduces its output. Verification trusts exactly one certificate (no system
stores, no revocation list) and ignores validity dates and key purpose.

The work runs in ``mapInPandas`` and only distinct inputs are signed or verified. Inside a
task OpenSSL is called in-process through libcrypto (:mod:`bundleflow.functions.cms`); where
that library cannot be loaded, each value costs one short ``openssl`` process, a few in flight
per task. Keys travel
to the executors as paths readable there, never as column values. Content and signatures
are passed through pipes, so no scratch file is written.
"""

from __future__ import annotations

import os
import shutil
import subprocess
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bundleflow.functions import cms
from bundleflow.session import checkpoint_root, ship_package, spread_for_cpu

# OpenSSL processes in flight per Spark task.
PROCESSES_PER_TASK = 4


class SigningError(RuntimeError):
    """OpenSSL could not sign, or the key material is missing."""


@dataclass(frozen=True)
class KeyPair:
    """Paths, readable on every executor, of a signing key's certificate and private key."""

    certificate: str
    private_key: str | None = None


def require_file(path: str | None, what: str) -> str:
    if not path or not os.path.isfile(path):
        raise SigningError(f"{what} not found: {path}")
    return path


def _openssl() -> str:
    exe = shutil.which("openssl")
    if exe is None:
        raise SigningError("openssl is not installed on this executor")
    return exe


def sign_bytes(content: bytes, pair: KeyPair, exe: str | None = None) -> str:
    """PEM text of a detached, binary-mode CMS signature of ``content``."""
    cmd = [
        exe or _openssl(), "cms", "-sign", "-binary", "-noattr", "-outform", "PEM",
        "-signer", pair.certificate, "-inkey", pair.private_key,
    ]
    done = subprocess.run(cmd, input=content, capture_output=True, check=False)
    if done.returncode != 0 or not done.stdout:
        raise SigningError(f"openssl cms -sign failed: {done.stderr.decode(errors='replace')[:300]}")
    return done.stdout.decode("ascii")


def verify_bytes(content: bytes, signature_pem: str, certificate: str, exe: str | None = None) -> bool:
    """True when ``signature_pem`` is a valid detached signature of ``content`` by ``certificate``."""
    read_end, write_end = os.pipe()
    cmd = [
        exe or _openssl(), "cms", "-verify", "-binary", "-inform", "PEM",
        "-in", "/dev/stdin", "-content", f"/dev/fd/{read_end}",
        "-CAfile", certificate, "-certfile", certificate, "-no-CApath", "-no-CAstore",
        "-purpose", "any", "-no_check_time", "-out", os.devnull,
    ]
    try:
        proc = subprocess.Popen(
            cmd, stdin=subprocess.PIPE, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL,
            pass_fds=(read_end,),
        )
    finally:
        os.close(read_end)

    def feed() -> None:
        with os.fdopen(write_end, "wb") as pipe:
            try:
                pipe.write(content)
            except BrokenPipeError:
                pass

    writer = threading.Thread(target=feed, daemon=True)
    writer.start()
    try:
        proc.communicate(signature_pem.encode("utf-8", "replace"))
    except BrokenPipeError:
        proc.wait()
    writer.join()
    return proc.returncode == 0


def sign_many(contents: list[bytes], pairs: list[KeyPair]) -> list[str]:
    """Signatures of many contents, in-process through libcrypto when it loads, else by
    :data:`PROCESSES_PER_TASK` OpenSSL processes at a time."""
    if cms.available():
        return [cms.sign(content, pair.certificate, pair.private_key) for content, pair in zip(contents, pairs)]
    exe = _openssl()
    with ThreadPoolExecutor(PROCESSES_PER_TASK) as pool:
        return list(pool.map(lambda job: sign_bytes(job[0], job[1], exe), zip(contents, pairs)))


def verify_many(contents: list[bytes], signatures: list[str], certificate: str) -> list[bool]:
    """Verdicts for many (content, signature) pairs against one trust anchor."""
    if cms.available():
        return [cms.verify(content, sig, certificate) for content, sig in zip(contents, signatures)]
    exe = _openssl()
    with ThreadPoolExecutor(PROCESSES_PER_TASK) as pool:
        return list(pool.map(lambda job: verify_bytes(job[0], job[1], certificate, exe), zip(contents, signatures)))


def sign_column(
    df: DataFrame,
    text_col: str,
    key_col: str,
    keys: dict[str, KeyPair],
    out_col: str = "signature",
) -> DataFrame:
    """Add ``out_col``: the signature of ``text_col``'s UTF-8 bytes by the key named in ``key_col``.

    Rows whose key is not in ``keys`` or whose text is NULL get NULL. Each distinct
    (text, key) pair is signed once and joined back. Any OpenSSL failure fails the task,
    and so the job.
    """
    for pair in keys.values():
        require_file(pair.certificate, "certificate")
        require_file(pair.private_key, "private key")
    pair_key = F.sha2(
        F.concat_ws("\u0000", F.sha2(F.encode(F.col(text_col), "UTF-8"), 256), F.col(key_col)), 256
    )
    keyed = df.withColumn("_pair", pair_key)
    wanted = (
        keyed.where(F.col(text_col).isNotNull() & F.col(key_col).isin(list(keys)))
        .select("_pair", F.col(text_col).alias("_text"), F.col(key_col).alias("_key"))
        .dropDuplicates(["_pair"])
    )
    schema = T.StructType(
        [T.StructField("_pair", T.StringType()), T.StructField("_text", T.StringType()),
         T.StructField("_key", T.StringType()), T.StructField("_signature", T.StringType())]
    )
    key_map = dict(keys)
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.copy()
            batch["_signature"] = sign_many(
                [text.encode("utf-8") for text in batch["_text"]], [key_map[k] for k in batch["_key"]]
            )
            yield batch

    signed = spread_for_cpu(wanted).mapInPandas(run, schema).select("_pair", "_signature")
    return (
        keyed.join(signed, "_pair", "left")
        .withColumn(out_col, F.col("_signature"))
        .drop("_pair", "_signature")
    )


def verify_pairs(pairs: DataFrame, certificate: str) -> DataFrame:
    """For distinct (_text, _signature) rows, add ``_trusted`` from OpenSSL verification."""
    require_file(certificate, "current certificate")
    ship_package(pairs.sparkSession)
    schema = T.StructType(
        list(pairs.schema.fields) + [T.StructField("_trusted", T.BooleanType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        require_file(certificate, "current certificate")
        for batch in batches:
            batch = batch.copy()
            batch["_trusted"] = verify_many(
                [text.encode("utf-8") for text in batch["_text"]], list(batch["_signature"]), certificate
            )
            yield batch

    return spread_for_cpu(pairs).mapInPandas(run, schema)


def verify_column(
    df: DataFrame,
    text_col: str,
    signature_col: str,
    certificate: str,
    out_col: str = "trusted",
) -> DataFrame:
    """Add ``out_col``: whether ``signature_col`` verifies over ``text_col`` against ``certificate``.

    Each distinct (text, signature) pair is verified once, keyed by a SHA-256 of the pair so
    that the join back moves a 64-character key per row, not the texts. NULL text or signature gives
    false.
    """
    pair_key = F.sha2(
        F.concat_ws("\u0000", F.sha2(F.encode(F.col(text_col), "UTF-8"), 256), F.col(signature_col)),
        256,
    )
    keyed = df.withColumn("_pair", pair_key)
    pairs = (
        keyed.where(F.col(text_col).isNotNull() & F.col(signature_col).isNotNull())
        .select("_pair", F.col(text_col).alias("_text"), F.col(signature_col).alias("_signature"))
        .dropDuplicates(["_pair"])
    )
    # Verification runs once: the verdicts are checkpointed before they are joined back,
    # however often the caller reuses the result.
    checkpoint_root(df.sparkSession)
    verdicts = verify_pairs(pairs, certificate).select("_pair", "_trusted").checkpoint(eager=True)
    return (
        keyed.join(verdicts, "_pair", "left")
        .withColumn(out_col, F.coalesce(F.col("_trusted"), F.lit(False)))
        .drop("_pair", "_trusted")
    )
