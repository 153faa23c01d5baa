"""Detached CMS signatures made and checked inside the Python worker through libcrypto.

This is the same OpenSSL code the ``openssl cms`` command runs, called through ``ctypes``
instead of one process per value: ``sign`` gives byte for byte the output of
``openssl cms -sign -binary -noattr -outform PEM``, and ``verify`` accepts exactly what
``openssl cms -verify -binary -purpose any -no_check_time`` accepts with the certificate as
the only trust anchor. Parsed keys and trust stores are kept per process. When libcrypto
cannot be loaded, :func:`available` is false and callers use the command instead.
"""

from __future__ import annotations

import ctypes
import ctypes.util
import threading

_P = ctypes.c_void_p
_CMS_DETACHED, _CMS_BINARY, _CMS_NOATTR = 0x40, 0x80, 0x100
_X509_V_FLAG_NO_CHECK_TIME = 0x200000
_X509_PURPOSE_ANY = 7
_BIO_CTRL_INFO = 3

_lock = threading.Lock()
_lib = None
_keys: dict[str, tuple] = {}
_stores: dict[str, tuple[int, int]] = {}


def _load():
    global _lib
    if _lib is not None:
        return _lib
    name = ctypes.util.find_library("crypto") or "libcrypto.so.3"
    lib = ctypes.CDLL(name)
    signatures = {
        "BIO_new_mem_buf": (_P, [ctypes.c_char_p, ctypes.c_int]),
        "BIO_s_mem": (_P, []),
        "BIO_new": (_P, [_P]),
        "BIO_free": (ctypes.c_int, [_P]),
        "BIO_ctrl": (ctypes.c_long, [_P, ctypes.c_int, ctypes.c_long, _P]),
        "PEM_read_bio_X509": (_P, [_P, _P, _P, _P]),
        "PEM_read_bio_PrivateKey": (_P, [_P, _P, _P, _P]),
        "PEM_read_bio_CMS": (_P, [_P, _P, _P, _P]),
        "PEM_write_bio_CMS": (ctypes.c_int, [_P, _P]),
        "CMS_sign": (_P, [_P, _P, _P, _P, ctypes.c_uint]),
        "CMS_verify": (ctypes.c_int, [_P, _P, _P, _P, _P, ctypes.c_uint]),
        "CMS_ContentInfo_free": (None, [_P]),
        "X509_STORE_new": (_P, []),
        "X509_STORE_add_cert": (ctypes.c_int, [_P, _P]),
        "X509_STORE_set_flags": (ctypes.c_int, [_P, ctypes.c_ulong]),
        "X509_STORE_set_purpose": (ctypes.c_int, [_P, ctypes.c_int]),
        "OPENSSL_sk_new_null": (_P, []),
        "OPENSSL_sk_push": (ctypes.c_int, [_P, _P]),
        "ERR_clear_error": (None, []),
    }
    for fname, (res, args) in signatures.items():
        f = getattr(lib, fname)
        f.restype, f.argtypes = res, args
    _lib = lib
    return lib


def available() -> bool:
    try:
        _load()
        return True
    except (OSError, AttributeError):
        return False


def _read_pem(path: str, reader: str):
    lib = _load()
    with open(path, "rb") as handle:
        data = handle.read()
    bio = lib.BIO_new_mem_buf(data, len(data))
    obj = getattr(lib, reader)(bio, None, None, None)
    lib.BIO_free(bio)
    if not obj:
        lib.ERR_clear_error()
        raise ValueError(f"cannot read {path}")
    return obj


def _signing_key(certificate: str, private_key: str) -> tuple:
    key = (certificate, private_key)
    with _lock:
        if key not in _keys:
            _keys[key] = (_read_pem(certificate, "PEM_read_bio_X509"), _read_pem(private_key, "PEM_read_bio_PrivateKey"))
        return _keys[key]


def _trust_store(certificate: str) -> tuple[int, int]:
    """A store that trusts ``certificate`` alone, and the same certificate as a candidate signer."""
    with _lock:
        if certificate not in _stores:
            lib = _load()
            trusted = _read_pem(certificate, "PEM_read_bio_X509")
            store = lib.X509_STORE_new()
            lib.X509_STORE_add_cert(store, trusted)
            lib.X509_STORE_set_flags(store, _X509_V_FLAG_NO_CHECK_TIME)
            lib.X509_STORE_set_purpose(store, _X509_PURPOSE_ANY)
            signers = lib.OPENSSL_sk_new_null()
            lib.OPENSSL_sk_push(signers, trusted)
            _stores[certificate] = (store, signers)
        return _stores[certificate]


def sign(content: bytes, certificate: str, private_key: str) -> str:
    """PEM text of a detached, binary-mode CMS signature without signed attributes."""
    lib = _load()
    cert, key = _signing_key(certificate, private_key)
    data = lib.BIO_new_mem_buf(content, len(content))
    cms = lib.CMS_sign(cert, key, None, data, _CMS_DETACHED | _CMS_BINARY | _CMS_NOATTR)
    lib.BIO_free(data)
    if not cms:
        lib.ERR_clear_error()
        raise RuntimeError("CMS_sign failed")
    out = lib.BIO_new(lib.BIO_s_mem())
    written = lib.PEM_write_bio_CMS(out, cms)
    pointer = ctypes.c_char_p()
    size = lib.BIO_ctrl(out, _BIO_CTRL_INFO, 0, ctypes.byref(pointer))
    text = ctypes.string_at(pointer, size).decode("ascii")
    lib.BIO_free(out)
    lib.CMS_ContentInfo_free(cms)
    if written != 1:
        raise RuntimeError("PEM_write_bio_CMS failed")
    return text


def verify(content: bytes, signature_pem: str, certificate: str) -> bool:
    """True when the signature is valid over ``content`` and chains to ``certificate``.

    The signature need not embed its signer's certificate.
    """
    lib = _load()
    store, signers = _trust_store(certificate)
    pem = signature_pem.encode("utf-8", "replace")
    bio = lib.BIO_new_mem_buf(pem, len(pem))
    cms = lib.PEM_read_bio_CMS(bio, None, None, None)
    lib.BIO_free(bio)
    if not cms:
        lib.ERR_clear_error()
        return False
    data = lib.BIO_new_mem_buf(content, len(content))
    ok = lib.CMS_verify(cms, signers, store, data, None, _CMS_BINARY)
    lib.ERR_clear_error()
    lib.BIO_free(data)
    lib.CMS_ContentInfo_free(cms)
    return ok == 1
