"""Tests for text functions, including Unicode and null handling."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions import text
from tests.support.tables import apply_column_function, rows, table

TEXTS = st.lists(st.text("aZяЁéß9 '-\t\n\xa0 \U0001f600", max_size=12), min_size=30)


@pytest.mark.parametrize(
    ("operation", "expected"),
    [
        ("strip", str.strip),
        ("title", str.title),
        ("lowercase", str.lower),
        ("uppercase", str.upper),
        ("remove_whitespace", lambda value: "".join(value.split())),
    ],
)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_operations_match_python_string_methods(operation, expected, texts):
    actual = apply_column_function(
        lambda x: text.standardize_text(x, [operation]), "string", [*texts, None]
    )
    assert actual == [*map(expected, texts), None]


def test_operations_apply_in_the_order_given():
    def apply_operations(*operations):
        return apply_column_function(
            lambda x: text.standardize_text(x, operations), "string", ["Ёж a1!"]
        )

    assert apply_operations("remove_special", "strip") == ["a1"]
    assert apply_operations("strip", "remove_special") == [" a1"]


def test_unknown_operation_raises():
    with pytest.raises(ValueError, match="unknown text operation"):
        text.standardize_text("x", ["shout"])


def test_replacements_match_whole_values_and_do_not_chain():
    mapping = {"a": "b", "b": "c", None: "none"}
    actual = apply_column_function(
        lambda x: text.replace_values(x, mapping), "string", ["a", "b", "ab", "A", None]
    )
    assert actual == ["b", "c", "ab", "A", "none"]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["89160000001", "79160000001", "800", "", None]),
        (
            {"country_code": "+7"},
            ["+789160000001", "+79160000001", "+7800", "+7", None],
        ),
        (
            {"country_code": "+7", "trunk_prefix": "8", "empty_as_null": True},
            ["+79160000001", "+79160000001", "+7800", None, None],
        ),
    ],
)
def test_clean_phone(options, expected):
    # These phone numbers are synthetic.
    phones = ["8 (916) 000-00-01", "+7 916 000 00 01", "800", "none", None]
    assert (
        apply_column_function(
            lambda x: text.clean_phone(x, **options), "string", phones
        )
        == expected
    )


def test_split_uses_literal_separator_and_pads_with_null():
    df = table("x string", "a . b.c", "a", ".", None)
    assert rows(df, *text.split_text("x", ".", 2)) == [
        (None, None),
        ("", ""),
        ("a", None),
        ("a", "b"),
    ]


def test_concat_skips_nulls_unless_placeholder_is_given():
    df = table("a string, b int, `c.d` string", ("x", None, "z"))
    concat_columns = [
        text.concat_text(df.columns, "-"),
        text.concat_text(df.columns, "-", "?"),
    ]
    assert rows(df, *concat_columns) == [("x-z", "x-?-z")]


def test_full_match_rejects_trailing_newline():
    texts = ["я1", "я1\n", "я1x", "xя1", None]
    full_matches = apply_column_function(
        lambda x: text.matches(x, r"\w\d"), "string", texts
    )
    prefix_matches = apply_column_function(
        lambda x: text.matches(x, r"\w\d", whole=False), "string", texts
    )
    assert full_matches == [True, False, False, False, False]
    assert prefix_matches == [True, True, True, False, False]


def test_contains_any_is_case_insensitive_and_literal():
    texts = ["ЧАЙник", "A.B", "axb", None]
    actual = apply_column_function(
        lambda x: text.contains_any(x, ["чай", "a.b"]), "string", texts
    )
    assert actual == [True, True, False, False]
