"""Land raw responses and resolve request outcomes under the retry policy."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from millrace.functions.dates import to_calendar_date
from millrace.operators.frames import create_small_df
from millrace.plans.services.pulls import persist_response_log
from millrace.plans.tables import RUN_DATE, read_table
from millrace.session import run_concurrently
from millrace.sinks.exports import export_parquet
from millrace.sinks.partitions import write_partitions
from millrace.sources.responses import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    get_first_ok_responses,
    build_landing_rows,
    simulate_retries,
)
from millrace.sources.rest import Service, fetch
from millrace.storage import checkpoint, resolve_output_dir


def raw_response_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service | None = None,
    endpoints: Sequence[str] = (),
    output_dir: str | None = None,
    overwrite: bool = True,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Land each request's first successful response and return counts per partition.

    The output is partitioned by source and date. Existing partitions are overwritten, or left
    unchanged if ``overwrite`` is false. If ``service`` is given, ``endpoints`` are fetched from it.
    """
    partition_columns = ["source_name", "run_date"]
    responses = _fetch_responses(
        spark, data_dir, service, endpoints, output_dir, run_date
    ).select(
        "payload_id", "source_name", "request_id", "received_at", "http_status", "body"
    )
    ok_responses = get_first_ok_responses(responses).withColumn(
        "run_date", to_calendar_date("received_at")
    )
    landing_rows = build_landing_rows(ok_responses.drop("http_status"))
    landing_dir = f"{resolve_output_dir(spark, output_dir)}/raw_responses"
    write_partitions(landing_rows, landing_dir, partition_columns, overwrite)
    return (
        spark.read.schema(landing_rows.schema)
        .parquet(landing_dir)
        .fillna({"source_name": ""})
        .groupBy(partition_columns)
        .agg(
            count("*").alias("responses"),
            F.sum("records").alias("records"),
            count_if("is_raw_text").alias("raw_text_responses"),
        )
    )


def rest_retry_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service | None = None,
    endpoints: Sequence[str] = (),
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Resolve request outcomes under the retry policy and export successes and failures separately.

    If ``service`` is given, ``endpoints`` are fetched from it and its own retry policy applies.
    """
    responses = _fetch_responses(
        spark, data_dir, service, endpoints, output_dir, run_date
    )
    if service is None:
        responses = responses.filter(isnotnull("request"))
    outcomes = checkpoint(
        simulate_retries(responses, service.policy if service else policy)
    )
    details = responses.drop("request_id", "attempt", "http_status", "wait_seconds")
    final_attempts = outcomes.join(details, "payload_id")
    succeeded = col("succeeded")
    export_dir = f"{resolve_output_dir(spark, output_dir)}/requests"
    run_concurrently(
        spark,
        lambda: export_parquet(
            final_attempts.filter(succeeded), f"{export_dir}/answers", run_date
        ),
        lambda: export_parquet(
            final_attempts.filter(~succeeded), f"{export_dir}/failures", run_date
        ),
    )
    return outcomes


def _fetch_responses(
    spark: SparkSession,
    data_dir: str,
    service: Service | None,
    endpoints: Sequence[str],
    output_dir: str | None,
    run_date: dt.date,
) -> DataFrame:
    if service is None:
        return read_table(spark, data_dir, "raw_payloads")
    requests = create_small_df(
        spark, zip(endpoints, endpoints), "endpoint string, source_name string"
    )
    return persist_response_log(
        fetch(requests, service), "endpoints", output_dir, run_date
    )
