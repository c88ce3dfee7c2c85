"""Date keys and wall-clock time differences, independent of the session time zone.

These functions avoid ``date_format``, which interprets naive timestamps in the session time zone
and shifts those that fall in a daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    hour,
    left,
    length,
    lit,
    lpad,
    minute,
    month,
    replace,
    rpad,
    to_date,
    when,
    year,
)

from millrace.functions.columns import ColumnOrName, col


def to_calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return col(time).cast("date")


def date_key(time: ColumnOrName) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    date = to_calendar_date(time)
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def date_key_to_date(key: ColumnOrName) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    return to_date(lpad(col(key).cast("string"), 8, "0"), "yyyyMMdd")


def time_key(time: ColumnOrName) -> Column:
    """Return the time of day as an HHMM integer key."""
    return hour(col(time)) * 100 + minute(col(time))


def month_label(time: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``, which sorts chronologically and suits partition paths."""
    date_str = to_calendar_date(time).cast("string")
    return left(date_str, length(date_str) - 3)


def iso_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, with six fractional digits if nonzero."""
    text = replace(col(time).cast("timestamp_ntz").cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (col(end).cast("timestamp_ntz") - col(start).cast("timestamp_ntz")).cast(
        "bigint"
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", seconds_between(start, end), lit(60))
