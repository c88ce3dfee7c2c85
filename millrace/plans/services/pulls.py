"""Call a live web service and log every request attempt."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    every,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from millrace.functions.numbers import total
from millrace.operators.frames import create_small_df
from millrace.plans.tables import RUN_DATE, read_payloads
from millrace.sinks.exports import export_parquet
from millrace.sources.rest import Service, fetch, fetch_paginated
from millrace.storage import resolve_output_dir


def extract_pulls(
    pulls: DataFrame,
    service: Service,
    *,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    **options,
) -> DataFrame:
    """Fetch each pull, land the successful responses and return a summary per pull.

    See :func:`millrace.sources.rest.fetch_paginated` for ``pulls`` and ``options``. The summary has
    one row per ``endpoint`` and ``pull_id``: its ``calls``, the ``pages`` and ``records`` received,
    the ``wait_seconds`` between attempts, its ``final_status`` and an ``is_complete`` flag.
    """
    export_dir = resolve_output_dir(pulls.sparkSession, output_dir)
    if "method" not in pulls.columns:
        pulls = pulls.withColumn("method", lit("GET"))
    response_log = persist_response_log(
        fetch_paginated(pulls, service, **options), "pulls", export_dir, run_date
    )
    succeeded = col("http_status").between(200, 299)
    pull_keys = ["endpoint", "pull_id"]
    attempt_order = struct("page_no", "attempt")
    ok_responses = response_log.filter(succeeded).select(
        *pull_keys, "page_no", "received_at", "records", "body"
    )
    export_parquet(ok_responses, f"{export_dir}/pulled_answers", run_date)
    return response_log.groupBy(pull_keys).agg(
        count("*").alias("calls"),
        count_if(succeeded).alias("pages"),
        total(when(succeeded, col("records"))).alias("records"),
        ceil(F.sum("wait_seconds")).alias("wait_seconds"),
        max_by("http_status", attempt_order).alias("final_status"),
        every(isnotnull("records")).alias("is_complete"),
    )


def get_response_log(
    spark: SparkSession,
    data_dir: str,
    endpoint: str,
    service: Service | None,
    output_dir: str | None,
    run_date: dt.date,
    fetch_fn: Callable[[DataFrame, Service], DataFrame] = fetch,
) -> DataFrame:
    """Return an endpoint's response log, fetched from ``service`` if given or read from staging."""
    if service is None:
        return read_payloads(spark, data_dir, endpoint)
    pull = create_small_df(spark, [(1, endpoint)], "pull_id bigint, endpoint string")
    return persist_response_log(fetch_fn(pull, service), endpoint, output_dir, run_date)


def persist_response_log(
    response_log: DataFrame, name: str, output_dir: str | None, run_date: dt.date
) -> DataFrame:
    """Write a response log as Parquet under the run date and read it back."""
    log_dir = f"{resolve_output_dir(response_log.sparkSession, output_dir)}/request_log/{name}"
    return export_parquet(response_log, log_dir, run_date).read()
