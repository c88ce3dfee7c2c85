"""Date and time-of-day dimensions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    month,
    quarter,
    weekofyear,
    when,
    year,
)

from millrace.functions.columns import alias_columns
from millrace.functions.dates import date_key
from millrace.operators.joins import anti_join
from millrace.sinks.store import LoadStore

# Inclusive hour range for each part of the day; all other hours are labeled Night.
DAY_PARTS = {"Morning": (6, 11), "Afternoon": (12, 17), "Evening": (18, 22)}
BUSINESS_HOURS = (9, 18)


def build_date_dimension(
    spark: SparkSession, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Return one row per date in the inclusive range, with ISO weeks and Sunday as weekday 0."""
    if last_day < first_day:
        raise ValueError(
            f"the calendar ends on {last_day}, before it starts on {first_day}"
        )
    day = date_add(lit(first_day), col("id").cast("int"))
    weekday = dayofweek(day) - 1
    columns = {
        "date_key": date_key(day),
        "full_date": day,
        "day_of_week": weekday,
        "day_name": date_format(day, "EEEE"),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
        "week_of_year": weekofyear(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "quarter": quarter(day),
        "year": year(day),
        "is_weekend": weekday.isin(0, 6),
        "is_holiday": lit(False),
        "fiscal_year": year(day),
        "fiscal_quarter": quarter(day),
    }
    return spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        *alias_columns(columns)
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Return one row per minute of the day."""
    hour = (col("id") / 60).cast("int")
    minute = (col("id") % 60).cast("int")
    day_part_labels = [
        when(hour.between(*hours), name) for name, hours in DAY_PARTS.items()
    ]
    columns = {
        "time_key": hour * 100 + minute,
        "hour": hour,
        "minute": minute,
        "time_of_day": coalesce(*day_part_labels, lit("Night")),
        "is_business_hours": hour.between(*BUSINESS_HOURS),
    }
    return spark.range(24 * 60, numPartitions=1).select(*alias_columns(columns))


def insert_missing_rows(df: DataFrame, path: str, key: str) -> DataFrame:
    """Insert rows whose key is not yet in the stored dimension, and return the full dimension."""
    store = LoadStore(df.sparkSession, path)
    with store.new_load() as load:
        load.write("rows", anti_join(df, store.read_all("rows", df.schema), key))
    return store.read_all("rows", df.schema)
