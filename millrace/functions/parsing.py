"""Strict parsers for string columns. Invalid values become null without affecting the row.

Spark's casts are lenient: they trim, and accept ``2025-1`` as a date or ``1d`` as a number. Each
function here validates the format with a regex before casting.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    try_to_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from millrace.functions.columns import ColumnOrName, col
from millrace.functions.numbers import finite
from millrace.functions.text import matches

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
ISO_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
ISO_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"

# Date formats found in manually entered data.
MIXED_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy/MM/dd")


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as the given Spark type by dispatching to the matching parser."""
    match data_type:
        case StringType():
            return col(text)
        case IntegralType():
            return parse_integer(text, data_type.simpleString())
        case DoubleType():
            return parse_double(text)
        case DecimalType():
            return parse_decimal(text, data_type.precision, data_type.scale)
        case BooleanType():
            return parse_boolean(text)
        case DateType():
            return parse_date(text)
        case TimestampNTZType():
            return parse_timestamp(text)
    raise ValueError(f"text cannot be read as {data_type.simpleString()}")


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer; null if it overflows ``data_type``."""
    return _cast_if_matches(text, INTEGER_PATTERN, data_type)


def parse_whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer, allowing a zero fractional part: ``3.0`` is 3, ``3.5`` is null."""
    return regexp_extract(col(text), rf"\A({INTEGER_PATTERN})(?:\.0+)?\z", 1).try_cast(
        data_type
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    return finite(_cast_if_matches(text, FLOAT_PATTERN, "double"))


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a number as an exact decimal, rounding half away from zero."""
    return _cast_if_matches(text, FLOAT_PATTERN, f"decimal({precision},{scale})")


def parse_decimal_half_even(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a fixed-point number of any length as an exact decimal, rounding half to even."""
    # Digits after the rounding digit only matter if nonzero, so collapse them to a sticky digit.
    tail_pattern = rf"(?<kept>\.[0-9]{{{scale + 1}}})0*[1-9][0-9]*\z"
    truncated = regexp_replace(col(text), tail_pattern, "${kept}1")
    unrounded = _cast_if_matches(truncated, DECIMAL_PATTERN, f"decimal(38,{scale + 2})")
    return bround(unrounded, scale).try_cast(f"decimal({precision},{scale})")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if_matches(text, "(?i:true|false)", "boolean")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def parse_mixed_date(
    text: ColumnOrName, formats: Sequence[str] = MIXED_DATE_FORMATS
) -> Column:
    """Parse a date with the first matching format. Formats support ``yyyy``, ``MM`` and ``dd``."""
    candidates = []
    for date_format in formats:
        pattern = re.escape(date_format).replace("yyyy", "(?!0000)[0-9]{4}")
        pattern = re.sub("MM|dd", "[0-9]{2}", pattern)
        candidates.append(
            when(matches(text, pattern), try_to_date(col(text), date_format))
        )
    return coalesce(*candidates)


def parse_timestamp(text: ColumnOrName, allow_date: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ. ``allow_date`` accepts dates as midnight."""
    pattern = f"{DATE_PATTERN}(?: {TIME})?" if allow_date else f"{DATE_PATTERN} {TIME}"
    return _cast_if_matches(text, pattern, "timestamp_ntz")


def parse_wall_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp as wall-clock time, discarding any UTC offset."""
    without_zone = regexp_replace(
        col(text), rf"([T ]{ISO_TIME_PATTERN}){ISO_TIMEZONE_PATTERN}\z", "$1"
    )
    return _cast_if_matches(
        without_zone, f"{DATE_PATTERN}(?:[T ]{ISO_TIME_PATTERN})?", "timestamp_ntz"
    )


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp and convert it to UTC. A missing offset implies UTC."""
    offset_str = regexp_extract(
        col(text), rf"[T ]{ISO_TIME_PATTERN}([+-][0-9]{{2}}(?::?[0-9]{{2}})?)\z", 1
    )
    # "+05:30" becomes the integer 530; the sign applies to both hours and minutes.
    offset_hhmm = rpad(replace(offset_str, lit(":")), 5, "0").cast("int")
    offset_minutes = (
        call_function("div", offset_hhmm, lit(100)) * 60 + offset_hhmm % 100
    )
    offset_interval = make_dt_interval(mins=offset_minutes.cast("int"))
    return when(
        F.abs(offset_minutes) < 24 * 60, parse_wall_time(text) - offset_interval
    )


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(matches(text, pattern), col(text).try_cast(data_type))
