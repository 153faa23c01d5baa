"""Signing, verification and publication runs with throwaway keys made by the test."""

from __future__ import annotations

import datetime as dt
import os
import subprocess

import pytest
from bundleflow.operators.signing import KeyPair, SigningError, sign_bytes, sign_column, verify_bytes, verify_column


def make_key(folder: str, name: str) -> KeyPair:
    """A throwaway self-signed RSA key, made up for the test."""
    pair = KeyPair(os.path.join(folder, f"{name}.cert.pem"), os.path.join(folder, f"{name}.key.pem"))
    subprocess.run(
        ["openssl", "req", "-x509", "-newkey", "rsa:2048", "-nodes", "-days", "2", "-subj", f"/CN={name}",
         "-keyout", pair.private_key, "-out", pair.certificate],
        check=True, capture_output=True,
    )
    return pair


@pytest.fixture(scope="module")
def keys(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("keys"))
    return make_key(folder, "current"), make_key(folder, "revoked")


def test_signatures_verify_only_for_the_exact_bytes_and_key(keys):
    current, revoked = keys
    text = '{"artifact_count":3,"bundle_id":"BND-900","total_bytes":148096}'.encode()
    sig = sign_bytes(text, current)
    assert sig == sign_bytes(text, current)
    assert verify_bytes(text, sig, current.certificate)
    assert not verify_bytes(text + b" ", sig, current.certificate)
    assert not verify_bytes(text, sign_bytes(text, revoked), current.certificate)
    made_up_pem = "-----BEGIN CMS-----\nbm90IGEgc2lnbmF0dXJl\n-----END CMS-----\n"  # not a signature
    assert not verify_bytes(text, made_up_pem, current.certificate)


def test_bulk_sign_and_verify(spark, keys):
    current, revoked = keys
    rows = [(i, f"text-{i % 3}", "cur" if i % 2 else "old") for i in range(12)] + [(99, None, "cur")]
    df = spark.createDataFrame(rows, "id long, text string, key string")
    signed = sign_column(df, "text", "key", {"cur": current, "old": revoked})
    verdicts = verify_column(signed, "text", "signature", current.certificate)
    got = {r["id"]: r["trusted"] for r in verdicts.collect()}
    assert got == {i: (i % 2 == 1) for i in range(12)} | {99: False}
    with pytest.raises(SigningError):
        verify_column(signed, "text", "signature", "/nonexistent/cert.pem")


def test_in_process_signing_matches_the_openssl_command(keys):
    from bundleflow.functions import cms

    current, revoked = keys
    assert cms.available()
    text = "désormais\n".encode()
    assert cms.sign(text, current.certificate, current.private_key) == sign_bytes(text, current)
    by_command = sign_bytes(text, revoked)
    assert cms.verify(text, sign_bytes(text, current), current.certificate)
    assert not cms.verify(text, by_command, current.certificate)
    assert verify_bytes(text, by_command, revoked.certificate) == cms.verify(text, by_command, revoked.certificate)
    assert not cms.verify(text, "", current.certificate)


def test_signatures_need_not_embed_the_certificate(keys, scratch):
    from bundleflow.functions import cms

    text = b"signed text"
    for pair, trusted in zip(keys, (True, False)):
        command = ["openssl", "cms", "-sign", "-binary", "-noattr", "-nocerts", "-outform", "PEM",
                   "-signer", pair.certificate, "-inkey", pair.private_key]
        signature = subprocess.run(command, input=text, capture_output=True, check=True).stdout.decode()
        assert verify_bytes(text, signature, keys[0].certificate) is trusted
        assert cms.verify(text, signature, keys[0].certificate) is trusted
