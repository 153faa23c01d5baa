"""Canonical JSON, as the gateway computes the bytes a structured descriptor is signed over.

The rules follow JavaScript's ``JSON.parse`` then a recursive, key-sorted ``JSON.stringify``:

* object keys sorted by UTF-16 code units at every level; the last duplicate key wins;
* array order kept; no white space;
* strings escape only quote, backslash and control characters (short forms for
  ``\\b \\f \\n \\r \\t``, ``\\u00xx`` in lowercase for the rest; lone surrogates as ``\\udxxx``);
* every number is an IEEE double printed in ECMAScript's shortest round-trip form
  (``1e3`` is ``1000``, ``1e21`` is ``1e+21``, ``1e-7`` is ``1e-7``); non-finite prints ``null``.

These helpers run inside Spark tasks (see :mod:`bundleflow.functions.requests`); they are the
per-value step that Spark's own JSON functions cannot express exactly (Spark's Variant
rejects duplicate keys and prints numbers differently).
"""

from __future__ import annotations

import json
import math
import re

JSON_TYPE_NAMES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


class JsonError(ValueError):
    """Text that JavaScript's JSON.parse would refuse."""


def _refuse_constant(name: str):
    raise JsonError(f"not JSON: {name}")


# Integers become doubles as in JavaScript; NaN and Infinity are not JSON.
_DECODER = json.JSONDecoder(
    parse_int=float, parse_float=float, parse_constant=_refuse_constant
)


def parse(text: str):
    """Parse JSON text the way JavaScript does (numbers as doubles, last duplicate key wins)."""
    try:
        return _DECODER.decode(text)
    except RecursionError:
        return _parse_deep(text)
    except ValueError as err:
        raise JsonError(str(err)) from err


_TOKEN = re.compile(
    r'[ \t\n\r]*(?:(?P<mark>[\[\]{},])|(?P<quote>")|(?P<word>true|false|null)'
    r"|(?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))"
)
_COLON = re.compile(r"[ \t\n\r]*:")
_WORDS = {"true": True, "false": False, "null": None}


def _parse_deep(text: str):
    """Parse JSON text nested too deeply for the standard decoder, with a stack of open containers.

    ``wanted`` is what may come next: a ``value`` or a ``key``, each also as the ``first`` of its
    container, which may close instead, or what follows a value (``after``).
    """
    root: list = []
    containers, keys = [root], [None]
    wanted, at = "value", 0
    while token := _TOKEN.match(text, at):
        mark, at = token["mark"], token.end()
        inside = containers[-1]
        closing = "}" if isinstance(inside, dict) else "]"
        if len(containers) > 1 and mark == closing and wanted in ("after", "first value", "first key"):
            containers.pop()
            keys.pop()
            wanted = "after"
        elif wanted == "after":
            if mark != "," or len(containers) == 1:
                raise JsonError(f"unexpected text at {at}")
            wanted = "key" if isinstance(inside, dict) else "value"
        elif wanted in ("key", "first key"):
            if not token["quote"]:
                raise JsonError(f"no key at {at}")
            keys[-1], at = _string(text, at)
            colon = _COLON.match(text, at)
            if colon is None:
                raise JsonError(f"no colon at {at}")
            wanted, at = "value", colon.end()
        else:
            if token["quote"]:
                value, at = _string(text, at)
            elif token["word"]:
                value = _WORDS[token["word"]]
            elif token["number"]:
                value = float(token["number"])
            elif mark in ("[", "{"):
                value = [] if mark == "[" else {}
            else:
                raise JsonError(f"no value at {at}")
            if isinstance(inside, dict):
                inside[keys[-1]] = value
            else:
                inside.append(value)
            wanted = "after"
            if mark:
                containers.append(value)
                keys.append(None)
                wanted = "first value" if mark == "[" else "first key"
    if wanted != "after" or len(containers) > 1 or text[at:].strip(" \t\n\r"):
        raise JsonError(f"unexpected text or end at {at}")
    return root[0]


def _string(text: str, at: int) -> tuple[str, int]:
    """The string whose opening quote ends at ``at``, and where it ends."""
    try:
        return json.decoder.scanstring(text, at, True)
    except ValueError as err:
        raise JsonError(str(err)) from err


def json_type(value) -> str:
    return JSON_TYPE_NAMES[type(value)]


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_NUMBER_PARTS = re.compile(r"(\d+)(?:\.(\d+))?(?:e([+-]?\d+))?")


def encode_string(text: str) -> str:
    """A JSON string literal as JavaScript's JSON.stringify writes it."""
    out = json.dumps(text, ensure_ascii=False)
    if _LONE_SURROGATE.search(out):
        out = _LONE_SURROGATE.sub(lambda m: f"\\u{ord(m.group()):04x}", out)
    return out


def encode_number(value: float) -> str:
    """ECMAScript Number::toString for a double, as JSON.stringify prints it."""
    if not math.isfinite(value):
        return "null"
    if value == 0:
        return "0"
    sign = "-" if value < 0 else ""
    int_part, frac, exp = _NUMBER_PARTS.fullmatch(repr(abs(value))).groups()
    digits = int_part + (frac or "")
    point = len(int_part) + int(exp or 0)
    stripped = digits.lstrip("0")
    point -= len(digits) - len(stripped)
    digits = stripped.rstrip("0")
    k, n = len(digits), point
    if k <= n <= 21:
        body = digits + "0" * (n - k)
    elif 0 < n <= 21:
        body = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        body = "0." + "0" * (-n) + digits
    else:
        e = n - 1
        mantissa = digits if k == 1 else digits[0] + "." + digits[1:]
        body = f"{mantissa}e{'+' if e > 0 else '-'}{abs(e)}"
    return sign + body


def _utf16_order(key: str) -> bytes:
    return key.encode("utf-16-be", "surrogatepass")


def encode(value) -> str:
    """Canonical encoding of a parsed JSON value of any depth.

    What is still to write waits on a stack, the next item last: finished text, marked true, or a value.
    """
    out, waiting = [], [(False, value)]
    while waiting:
        finished, item = waiting.pop()
        if finished:
            out.append(item)
        elif isinstance(item, dict):
            waiting.append((True, "}"))
            for n, key in reversed(list(enumerate(sorted(item, key=_utf16_order)))):
                waiting += [(False, item[key]), (True, ("," if n else "") + encode_string(key) + ":")]
            waiting.append((True, "{"))
        elif isinstance(item, list):
            waiting.append((True, "]"))
            for n in reversed(range(len(item))):
                waiting += [(False, item[n]), (True, "," if n else "")]
            waiting.append((True, "["))
        else:
            out.append(_encode_scalar(item))
    return "".join(out)


def _encode_scalar(value) -> str:
    if isinstance(value, str):
        return encode_string(value)
    if value is True:
        return "true"
    if value is False:
        return "false"
    if value is None:
        return "null"
    return encode_number(value)


def canonicalize(text: str) -> str:
    """Canonical encoding of JSON text; raises :class:`JsonError` on text that is not JSON."""
    return encode(parse(text))
