"""Canonical JSON and request-body parsing, checked value by value."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bundleflow.functions.canonical_json import JsonError, canonicalize, encode_number
from bundleflow.functions.requests import parse_body


@pytest.mark.parametrize(
    "value, text",
    [
        (1000.0, "1000"), (1e21, "1e+21"), (1e-7, "1e-7"), (0.000001, "0.000001"),
        (-0.0, "0"), (123456789012345680000.0, "123456789012345680000"), (1.5, "1.5"),
        (9007199254740993.0, "9007199254740992"), (-2.5e-10, "-2.5e-10"), (1e300, "1e+300"),
    ],
)
def test_numbers_print_as_javascript_does(value, text):
    assert encode_number(value) == text


def test_keys_sort_by_utf16_code_units_and_last_duplicate_wins():
    # U+1F600 sorts after U+FF5E in code points but before it in UTF-16 code units.
    doc = '{"b":1,"a":{"z":[3,1e3],"\\ud83d\\ude00":1,"\\uff5e":2},"b":2}'
    assert canonicalize(doc) == '{"a":{"z":[3,1000],"\U0001f600":1,"～":2},"b":2}'


def test_strings_escape_only_quote_backslash_and_controls():
    assert canonicalize('["\\u001f\\n\\"\\\\/\\u00e9\\u2028"]') == '["\\u001f\\n\\"\\\\/é "]'


def test_lone_surrogates_are_escaped_in_lowercase():
    assert canonicalize('"\\uD800x"') == '"\\ud800x"'


@pytest.mark.parametrize("text", ["", "{", "NaN", "[1,]", "{'a':1}", "01"])
def test_text_that_is_not_json_is_refused(text):
    with pytest.raises(JsonError):
        canonicalize(text)


json_values = st.recursive(
    st.none() | st.booleans() | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=4), inner, max_size=4),
    max_leaves=12,
)


@settings(max_examples=200, deadline=None)
@given(json_values)
def test_canonical_form_is_stable_and_means_the_same(value):
    text = json.dumps(value, indent=1)
    once = canonicalize(text)
    assert canonicalize(once) == once
    as_doubles = {"parse_int": float}
    assert json.loads(once, **as_doubles) == json.loads(text, **as_doubles)


def test_parse_body_follows_the_gateway():
    # Made-up request bodies, for the test only.
    assert parse_body("")[0] is None and parse_body("")[1] is None
    assert parse_body("[1]")[0] is None
    assert parse_body('"text"')[0] == "MALFORMED_BODY"
    assert parse_body("  ")[0] == "MALFORMED_BODY"
    assert parse_body('{"a":1')[0] == "MALFORMED_BODY"
    got = parse_body('{"request_token":1,"request_token":" t ","signature":"","descriptor":{"b":1,"a":2}}')
    assert got == (None, "string", " t ", "string", "", "object", '{"a":2,"b":1}')
    got = parse_body('{"descriptor":"{ \\"b\\": 1 }","signature":["x"]}')
    assert got == (None, None, None, "array", None, "string", '{ "b": 1 }')


def test_values_of_any_depth_are_parsed_and_encoded():
    for depth in (600, 5_000, 20_000, 200_000):
        text = '{ "b" : [1e3, "x\\n", true], "a": ' + "[{\"k\": " * depth + "null" + "}]" * depth + "}"
        want = '{"a":' + '[{"k":' * depth + "null" + "}]" * depth + ',"b":[1000,"x\\n",true]}'
        assert canonicalize(text) == want
        for broken in (text[:-1], text + "]", text.replace("null", "nul"), text.replace("null", ","), text.replace('"b" :', '"b"')):
            with pytest.raises(JsonError):
                canonicalize(broken)
