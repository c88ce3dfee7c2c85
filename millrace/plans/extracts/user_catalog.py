"""Merge users from the database, a web API and CSV files into one catalog."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    split,
    zeroifnull,
)

from millrace.functions.json_values import get_array_elements, is_object
from millrace.functions.parsing import parse_integer
from millrace.operators.frames import create_empty_df, create_small_df
from millrace.operators.unions import merge_by_priority, union_by_name
from millrace.plans.extracts.multi_source import USER_FILES
from millrace.plans.rules import full_name
from millrace.plans.services.listings import user_columns
from millrace.plans.tables import (
    RUN_DATE,
    current_customers,
    landed_files,
    read_payloads,
)
from millrace.session import run_concurrently
from millrace.sinks.exports import export, export_json
from millrace.sources.contents import get_cell
from millrace.sources.delimited import read_delimited
from millrace.sources.documents import with_document
from millrace.sources.responses import HTTP_OK
from millrace.sources.tolerant import (
    ExtractionResult,
    extract_all,
    summarize_extractions,
)
from millrace.storage import checkpoint, resolve_output_dir

USER_SCHEMA = "user_id bigint, email string, full_name string"
CATALOG_COLUMNS = ["email", "user_id", "full_name", "source"]
# Number of most common email domains to include in the statistics.
TOP_DOMAINS = 5


def extract_users(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> list[ExtractionResult]:
    """Extract users from each source, highest priority first; a failed source adds no rows."""

    def read_database_users() -> DataFrame:
        customers = current_customers(
            spark, data_dir, "email", "first_name", "last_name"
        )
        return customers.select(
            col("customer_id").alias("user_id"), "email", full_name().alias("full_name")
        )

    def read_api_users() -> DataFrame:
        pages = with_document(
            read_payloads(spark, data_dir, "users").filter(
                col("http_status") == HTTP_OK
            )
        )
        records = pages.select(
            explode(get_array_elements("document", "$.data")).alias("record")
        )
        return records.filter(is_object("record")).select(*user_columns())

    def read_csv_users() -> DataFrame:
        contents = read_delimited(
            landed_files(spark, data_dir, USER_FILES, landing_dir)
        )
        return contents.records().select(
            parse_integer(get_cell("user_id")).alias("user_id"),
            get_cell("email").alias("email"),
            get_cell("full_name").alias("full_name"),
        )

    return extract_all(
        spark,
        {"postgres": read_database_users, "api": read_api_users, "csv": read_csv_users},
    )


def merge_user_catalog(
    spark: SparkSession, extractions: list[ExtractionResult]
) -> DataFrame:
    """Deduplicate users by exact email, keeping the record from the highest-priority source."""
    empty_df = create_empty_df(spark, USER_SCHEMA)
    sources = {e.source: empty_df if e.rows is None else e.rows for e in extractions}
    return merge_by_priority(sources, "email", ["user_id", "full_name"]).select(
        CATALOG_COLUMNS
    )


def user_catalog_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export and verify the user catalog as JSON and CSV, and report the duplicates removed."""
    extractions = extract_users(spark, data_dir, landing_dir)
    catalog = checkpoint(merge_user_catalog(spark, extractions))
    output_path = f"{resolve_output_dir(spark, output_dir)}/user_catalog"

    def export_and_verify(file_format: str) -> int:
        catalog_export = export(
            catalog, f"{output_path}/{file_format}", file_format, run_date
        )
        catalog_export.verify(required=CATALOG_COLUMNS, unique="email")
        return catalog_export.rows

    user_count, _ = run_concurrently(
        spark, lambda: export_and_verify("json"), lambda: export_and_verify("csv")
    )
    extracted_count = sum(e.records for e in extractions)
    errors = [f"{e.source}: {e.error}" for e in extractions if e.error]
    report = create_small_df(
        spark,
        [(extracted_count, user_count, extracted_count - user_count, errors)],
        "extracted bigint, users bigint, duplicates_removed bigint, errors array<string>",
    )
    export_json(report, f"{output_path}/report", run_date)
    return catalog


def user_catalog_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export the catalog's user counts: overall, per source and for the top email domains.

    Each source's extraction result is also exported, to show when the counts are missing a source.
    """
    extractions = extract_users(spark, data_dir, landing_dir)
    catalog = merge_user_catalog(spark, extractions)
    domain = get(split("email", "@"), 1).alias("domain")
    counts = checkpoint(catalog.groupBy("source", domain).count())
    user_count = zeroifnull(F.sum("count")).alias("users")

    def count_users_by(column: str) -> DataFrame:
        non_null_counts = counts.filter(isnotnull(column))
        return non_null_counts.groupBy(
            lit(column).alias("metric"), col(column).alias("label")
        ).agg(user_count)

    statistics = union_by_name(
        [
            counts.agg(
                lit("total").alias("metric"), lit("all").alias("label"), user_count
            ),
            count_users_by("source"),
            count_users_by("domain").orderBy(desc("users"), "label").limit(TOP_DOMAINS),
        ]
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/user_catalog"
    export_json(
        summarize_extractions(spark, extractions),
        f"{output_path}/statistics_sources",
        run_date,
    )
    return export_json(statistics, f"{output_path}/statistics", run_date).read()
