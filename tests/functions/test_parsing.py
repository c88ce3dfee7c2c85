"""Tests for strict string parsing: invalid input becomes null instead of failing the job."""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest

from millrace.functions import dates, parsing
from tests.support.tables import apply_column_function, rows, table

LEAP_DAY = dt.date(2024, 2, 29)
DST_GAP_TIME = dt.datetime(2025, 3, 30, 2, 30)


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [
        (
            parsing.parse_integer,
            {"+7": 7, "-007": -7},
            ["3.0", " 1", "1\n", "٣", "9" * 20],
        ),
        (parsing.parse_whole_number, {"3.00": 3, "-4": -4}, ["3.5", "3.", "1e3"]),
        (
            parsing.parse_double,
            {"1e3": 1000, ".5": 0.5},
            ["1d", "NaN", "inf", "1e999", "1,5"],
        ),
        (parsing.parse_boolean, {"TRUE": True, "false": False}, ["yes", "1"]),
        (
            partial(parsing.parse_decimal, precision=4, scale=2),
            {"2.345": Decimal("2.35"), "1E+1": 10},
            ["99.995", "1e9999999999"],
        ),
        (
            partial(parsing.parse_decimal_half_even, precision=4, scale=2),
            {"2.345": Decimal("2.34"), "2.345" + "0" * 50 + "1": Decimal("2.35")},
            ["99.995", "1e1", "9" * 50],
        ),
        (
            parsing.parse_date,
            {"2024-02-29": LEAP_DAY},
            ["2025-02-29", "2024-2-29", "0000-01-01"],
        ),
        (
            parsing.parse_mixed_date,
            dict.fromkeys(
                ["2024-02-29", "29/02/2024", "29.02.2024", "2024/02/29"], LEAP_DAY
            ),
            ["02/29/2024", "29.02.2025", "29.02.1500", "29.02.24", "29/02.2024"],
        ),
        (
            parsing.parse_timestamp,
            {"2025-03-30 02:30:00": DST_GAP_TIME},
            ["2025-03-30", "2025-03-30 24:00:00", "2025-03-30 23:59:60"],
        ),
        (parsing.parse_wall_time, {"2025-03-30T02:30:00+09:00": DST_GAP_TIME}, ["now"]),
        (
            parsing.parse_utc_time,
            dict.fromkeys(
                [
                    "2025-03-30T02:30:00Z",
                    "2025-03-30T08:00+05:30",
                    "2025-03-30T02:00:00-0030",
                ],
                DST_GAP_TIME,
            ),
            ["2025-03-30T02:30:00+25:00"],
        ),
    ],
)
def test_parses_valid_input_and_returns_null_otherwise(read, good, bad):
    expected = good | dict.fromkeys([*bad, "", None])
    assert (
        dict(zip(expected, apply_column_function(read, "string", expected))) == expected
    )


def test_date_functions_ignore_session_time_zone():
    date_funcs = [dates.date_key, dates.time_key, dates.month_label, dates.iso_text]
    df = table(
        "t timestamp_ntz", DST_GAP_TIME, dt.datetime(2025, 12, 31, 23, 59, 59, 120000)
    )
    assert rows(df, *[func("t") for func in date_funcs]) == [
        (20250330, 230, "2025-03", "2025-03-30T02:30:00"),
        (20251231, 2359, "2025-12", "2025-12-31T23:59:59.120000"),
    ]


def test_time_differences_truncate_toward_zero_and_ignore_dst():
    start = dt.datetime(2025, 3, 30, 1)
    end = dt.datetime(2025, 3, 30, 4, 0, 59, 900000)
    df = table("a timestamp_ntz, b timestamp_ntz", (start, end), (end, start))
    actual = rows(df, dates.seconds_between("a", "b"), dates.minutes_between("a", "b"))
    assert actual == [(-10859, -180), (10859, 180)]
