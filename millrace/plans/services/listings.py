"""Extract records from the posts and users list endpoints."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.json_values import json_integer, json_text
from millrace.plans.services.pulls import get_response_log
from millrace.plans.tables import RUN_DATE
from millrace.sinks.exports import export_json
from millrace.sources.responses import (
    explode_response_records,
    get_first_ok_responses,
    read_cursor_pages,
    read_numbered_pages,
)
from millrace.sources.rest import Service, fetch_cursor_pages, fetch_numbered_pages
from millrace.storage import resolve_output_dir


def user_columns() -> list[Column]:
    """Return expressions that extract the user fields from the JSON ``record`` column."""
    return [
        json_integer("record", "$.id").alias("user_id"),
        json_text("record", "$.email").alias("email"),
        json_text("record", "$.name").alias("full_name"),
    ]


def parse_posts(responses: DataFrame) -> DataFrame:
    """Parse the posts in each request's first successful response."""
    ok_responses = get_first_ok_responses(
        responses.select("request_id", "payload_id", "http_status", "body")
    )
    return explode_response_records(ok_responses).select(
        "request_id",
        "record_no",
        json_integer("record", "$.userId").alias("user_id"),
        json_integer("record", "$.id").alias("post_id"),
        json_text("record", "$.title").alias("title"),
        json_text("record", "$.body").alias("body"),
    )


def api_posts_export(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export the records from every successful posts request as JSON and verify the export."""
    posts = parse_posts(
        get_response_log(spark, data_dir, "posts", service, output_dir, run_date)
    )
    return export_json(
        posts, f"{resolve_output_dir(spark, output_dir)}/posts", run_date
    ).verify()


def rest_paged_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service | None = None,
    page_limit: int = 100,
    max_pages: int | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Extract posts using offset or page-number pagination, and report incomplete pulls."""
    fetch_fn = partial(fetch_numbered_pages, page_limit=page_limit, max_pages=max_pages)
    responses = get_response_log(
        spark, data_dir, "posts", service, output_dir, run_date, fetch_fn
    )
    paged_result = read_numbered_pages(responses, max_pages)
    incomplete_pulls = paged_result.pulls.filter(~col("is_complete")).select(
        "pull_id", "pages"
    )
    export_json(
        incomplete_pulls,
        f"{resolve_output_dir(spark, output_dir)}/incomplete_pulls",
        run_date,
    )
    return paged_result.records.select(
        *["pull_id", "page_no", "record_no"],
        json_integer("record", "$.id").alias("post_id"),
        json_integer("record", "$.userId").alias("user_id"),
        json_text("record", "$.title").alias("title"),
        "is_complete",
    )


def rest_cursor_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service | None = None,
    page_limit: int = 100,
    max_pages: int | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Extract user records using cursor-based pagination."""
    fetch_fn = partial(fetch_cursor_pages, page_limit=page_limit, max_pages=max_pages)
    responses = get_response_log(
        spark, data_dir, "users", service, output_dir, run_date, fetch_fn
    )
    records = read_cursor_pages(responses, max_pages)
    return records.select("pull_id", "page_no", "record_no", *user_columns())
