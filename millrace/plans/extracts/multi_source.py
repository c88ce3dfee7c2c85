"""Extract five heterogeneous sources into one table with lineage columns."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, struct

from millrace.operators.frames import create_empty_df
from millrace.operators.unions import LINEAGE_SCHEMA, union_by_name, with_lineage
from millrace.plans.extracts.database import read_active_customers
from millrace.plans.files.sales import DAILY_SALES_FILES
from millrace.plans.services.listings import parse_posts
from millrace.plans.tables import RUN_DATE, landed_files, read_payloads, read_table
from millrace.sinks.exports import export_json, export_parquet
from millrace.sources.delimited import read_delimited
from millrace.sources.tolerant import extract_all, summarize_extractions
from millrace.storage import resolve_output_dir

USER_FILES = "users/*/*.csv"


def multi_source_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Extract five sources into one table, continue if one fails, and report each source's result.

    Every row is tagged with its source and extraction timestamp. The output is not truncated.
    """

    def read_events() -> DataFrame:
        events = read_table(spark, data_dir, "web_events")
        return events.filter(col("event_date") == run_date.isoformat()).distinct()

    def read_posts() -> DataFrame:
        return parse_posts(read_payloads(spark, data_dir, "posts")).drop(
            "request_id", "record_no"
        )

    def read_csv_files(pattern: str) -> DataFrame:
        return read_delimited(
            landed_files(spark, data_dir, pattern, landing_dir)
        ).stacked()

    started_at = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    sources = {
        "postgres": lambda: read_active_customers(spark, data_dir),
        "mongodb": read_events,
        "http_api": read_posts,
        "ftp": lambda: read_csv_files(run_date.strftime(DAILY_SALES_FILES)),
        "csv_files": lambda: read_csv_files(USER_FILES),
    }
    extractions = extract_all(spark, sources)
    source_dfs = [
        with_lineage(e.rows, e.source, started_at)
        for e in extractions
        if e.rows is not None
    ]
    merged = union_by_name([create_empty_df(spark, LINEAGE_SCHEMA), *source_dfs])
    output_path = f"{resolve_output_dir(spark, output_dir)}/multi_source"
    export_parquet(merged, f"{output_path}/merged", run_date)
    results = summarize_extractions(spark, extractions)
    report = results.agg(
        F.sum("records").alias("total_records"),
        count("error").alias("failed_sources"),
        sort_array(collect_list(struct(*results.columns))).alias("sources"),
        lit(merged.columns).alias("columns"),
    )
    export_json(report, f"{output_path}/report", run_date)
    return results.drop("error")
