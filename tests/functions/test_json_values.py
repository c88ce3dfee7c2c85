"""Tests for strict JSON typing: quoted numbers are strings, and missing fields differ from null."""

import pytest
from pyspark.sql.functions import array, to_json

from millrace.functions import json_values as js
from tests.support.tables import apply_column_function

VALUES = ['"7"', "7", "7.0", "7e0", "9223372036854775808", "true", "null", "[7]", "{}"]


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (js.json_text, {'"7"': "7"}),
        (js.json_integer, {"7": 7}),
        (js.json_number, {"7": 7, "7.0": 7, "7e0": 7, "9223372036854775808": 2.0**63}),
        (js.json_boolean, {"true": True}),
    ],
)
def test_extractors_accept_only_matching_json_type(read, expected):
    documents = [f'{{"a": {value}}}' for value in VALUES]
    actual = apply_column_function(
        lambda x: read(js.parse_json(x), "$.a"), "string", documents
    )
    assert actual == [expected.get(value) for value in VALUES]


def test_parse_json_requires_single_complete_value():
    # Synthetic, intentionally malformed payloads.
    malformed = [
        "404 Not Found",
        "{} {}",
        "1, 2",
        "1]",
        '{"a": 1',
        "[1,]",
        "NaN",
        "",
        " ",
        None,
    ]
    actual = apply_column_function(
        lambda x: js.parse_json(x).isNotNull(), "string", [*VALUES, " {}\n", *malformed]
    )
    assert actual == [True] * (len(VALUES) + 1) + [False] * len(malformed)


def test_distinguishes_missing_field_from_json_null():
    def get_field_flags(x):
        document = js.parse_json(x)
        return array(js.has_field(document, "$.a"), js.is_json_null(document, "$.a"))

    actual = apply_column_function(
        get_field_flags, "string", ["{}", '{"a": null}', '{"a": 0}']
    )
    assert actual == [[False, False], [True, True], [True, False]]


def test_as_records_normalizes_payloads_to_arrays():
    def extract_records(x):
        return to_json(
            js.as_records(js.unwrap_envelope(js.parse_json(x), "data"), "value")
        )

    payloads = [
        "[1,2]",
        '{"data":[1]}',
        '{"a":1}',
        '{"data":5}',
        '{"data":null}',
        "cut",
    ]
    expected = ["[1,2]", "[1]", '[{"a":1}]', '[{"value":5}]', "[]", "[]"]
    assert apply_column_function(extract_records, "string", payloads) == expected
