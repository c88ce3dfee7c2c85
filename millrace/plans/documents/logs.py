"""Summarise the JSON logs of task runs and table loads."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from millrace.functions.columns import literal
from millrace.functions.dates import to_calendar_date
from millrace.functions.json_values import json_integer, json_number, json_text
from millrace.functions.parsing import parse_timestamp
from millrace.plans.tables import AS_OF, read_payloads
from millrace.sources.documents import parse_json_objects


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, successes, failures, duration and records processed per DAG, task and day."""
    runs = parse_json_objects(
        read_payloads(spark, data_dir, "run_log"), name="run"
    ).select(
        json_text("run", "$.dag_id").alias("dag_id"),
        json_text("run", "$.task_id").alias("task_id"),
        to_calendar_date(parse_timestamp(json_text("run", "$.execution_date"))).alias(
            "execution_day"
        ),
        json_text("run", "$.status").alias("status"),
        json_number("run", "$.duration_seconds").alias("seconds"),
        json_integer("run", "$.records_processed").alias("records"),
    )
    return runs.groupBy("dag_id", "task_id", "execution_day").agg(
        count("*").alias("total_runs"),
        count_if(col("status") == "success").alias("successful_runs"),
        count_if(col("status") == "failed").alias("failed_runs"),
        avg("seconds").alias("avg_duration_seconds"),
        F.sum("records").alias("total_records_processed"),
    )


def load_throughput(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.datetime = AS_OF,
    lookback_hours: int = 24
) -> DataFrame:
    """Report load throughput per table over the last ``lookback_hours`` hours."""
    loads = parse_json_objects(read_payloads(spark, data_dir, "load_log"), name="load")
    loaded_at = parse_timestamp(json_text("load", "$.load_timestamp"))
    throughput = json_number("load", "$.records_per_second")
    return (
        loads.filter(loaded_at > literal(as_of - dt.timedelta(hours=lookback_hours)))
        .groupBy(json_text("load", "$.table_name").alias("table_name"))
        .agg(
            avg(throughput).alias("avg_records_per_sec"),
            F.max(throughput).alias("max_records_per_sec"),
            F.min(throughput).alias("min_records_per_sec"),
            count("*").alias("load_count"),
        )
    )
