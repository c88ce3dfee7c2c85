"""Tests that predicates return true or false, never null. Addresses and numbers are synthetic."""

import datetime as dt
from functools import partial

import pytest

from millrace.functions import predicates as p
from tests.support.tables import apply_column_function

MAY_1 = dt.datetime(2025, 5, 1)
MAY_2 = dt.datetime(2025, 5, 2)
ONE_MICROSECOND = dt.timedelta(microseconds=1)


@pytest.mark.parametrize(
    ("condition", "data_type", "passing", "failing"),
    [
        (
            p.is_email,
            "string",
            ["a.b-c@d.test", "я@д.test"],
            ["a+b@d.test", " a@d.test", "a@"],
        ),
        (p.is_email, "string", [], ["", None]),
        (
            p.is_phone,
            "string",
            ["+70000000000"],
            ["80000000000", "+700000000001", None],
        ),
        (partial(p.is_phone, pattern=r"\+1\d"), "string", ["+12 x"], ["x+12", None]),
        (partial(p.in_range, lower=0, upper=9), "int", [0, 9], [-1, 10, None]),
        (partial(p.in_range, lower=0, allow_null=True), "int", [0, None], [-1]),
        (p.in_range, "int", [1, None], []),
        (partial(p.is_allowed, allowed=["a"]), "string", ["a"], ["A", None]),
        (partial(p.is_allowed, allowed=["a", None]), "string", ["a", None], ["b"]),
        (partial(p.differs_from, other="a"), "string", ["b", None], ["a"]),
        (
            partial(p.has_all, wanted=[1, 2]),
            "array<int>",
            [[2, None, 1]],
            [[1, None], [], None],
        ),
        (
            partial(p.has_any, wanted=[1, 2]),
            "array<int>",
            [[2, None]],
            [[3, None], [], None],
        ),
        (
            partial(p.in_period, start=MAY_1.date(), end=MAY_1.date()),
            "timestamp_ntz",
            [MAY_1, MAY_2 - ONE_MICROSECOND],
            [MAY_1 - ONE_MICROSECOND, MAY_2, None],
        ),
        (
            partial(p.in_period, start=None, end=MAY_1),
            "timestamp_ntz",
            [MAY_1],
            [MAY_1 + ONE_MICROSECOND],
        ),
        (
            partial(p.in_period, start=MAY_1, end=MAY_2, include_end=False),
            "timestamp_ntz",
            [MAY_1],
            [MAY_2, None],
        ),
        (
            partial(p.in_period, start=None, end=dt.date.max),
            "date",
            [dt.date.max],
            [None],
        ),
    ],
)
def test_predicate_returns_expected_boolean(condition, data_type, passing, failing):
    expected = [True] * len(passing) + [False] * len(failing)
    assert apply_column_function(condition, data_type, passing + failing) == expected
