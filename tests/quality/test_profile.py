"""Test that column profiles are independent of the query plan chosen for the table size."""

import math

import pytest

from millrace.quality.profile import profile_columns
from tests.support.tables import assert_same_rows, table


@pytest.mark.parametrize("small_bytes", ["-1", "10m"])
def test_medians_include_duplicates_and_ignore_missing_values(configure, small_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": small_bytes})
    df = table(
        "even int, odd double, endless double, absent double",
        (1, 2.0, math.inf, None),
        (1, 2.0, math.inf, None),
        (4, 9.0, math.inf, None),
        (9, math.nan, 0.0, math.nan),
    )
    assert_same_rows(
        profile_columns(df).select("column_name", "median"),
        [("even", 2.5), ("odd", 2.0), ("endless", math.inf), ("absent", None)],
    )
