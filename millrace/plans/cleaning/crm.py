"""Parse, deduplicate and segment customers from the legacy CRM's all-string dump."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    right,
    struct,
    when,
)

from millrace.functions.columns import make_struct, sum_of
from millrace.functions.numbers import Bins
from millrace.functions.parsing import (
    parse_decimal_half_even,
    parse_mixed_date,
    parse_whole_number,
)
from millrace.functions.predicates import all_not_null, is_email
from millrace.functions.text import digits_only, null_if_in, strip
from millrace.operators.conversion import strip_text_columns
from millrace.operators.duplicates import deduplicate, merge_duplicates
from millrace.operators.frames import explode_records
from millrace.operators.linkage import group_linked_rows
from millrace.operators.quantiles import with_quantile_scores
from millrace.plans.tables import AS_OF, read_table
from millrace.quality.checks import require_unique
from millrace.session import run_concurrently
from millrace.sinks.store import LoadStore
from millrace.storage import checkpoint, resolve_output_dir

# Number of trailing digits compared when matching phone numbers.
PHONE_DIGITS = 10
# Segments by total RFM score, which ranges from 3 to 15.
RFM_SEGMENTS = Bins(
    (3, 4, 6, 9, 12, 15), ("Lost", "At Risk", "Potential", "Loyal", "Champions")
)


def typed_columns() -> dict[str, Column]:
    """Return expressions that parse trimmed dates and numbers; invalid values become null."""
    return {
        "registration_date": parse_mixed_date("registration_date"),
        "last_purchase_date": parse_mixed_date("last_purchase_date"),
        "total_purchases": parse_whole_number("total_purchases", "int"),
        "total_amount_spent": parse_decimal_half_even("total_amount_spent", 10, 2),
        "age": parse_whole_number("age", "int"),
    }


def parse_customers(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by customer ID, then email, keeping the first row; parse dates and numbers."""
    unique_by_id = deduplicate(
        _normalize_dump(raw_df).filter(isnotnull("customer_id")),
        "customer_id",
        "row_no",
    )
    # Key null emails by customer ID so that those customers are not treated as duplicates.
    keyed = unique_by_id.withColumn("_apart", when(isnull("email"), col("customer_id")))
    unique_by_email = deduplicate(keyed, ["email", "_apart"], "row_no")
    return unique_by_email.withColumns(typed_columns()).drop("row_no", "_apart")


def crm_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that become null during type conversion, with their row counts."""
    failure_structs = [
        make_struct(column_name=name, text=when(parsed.isNull(), col(name)))
        for name, parsed in typed_columns().items()
    ]
    failures = explode_records(
        _normalize_dump(read_table(spark, data_dir, "crm_customers")), failure_structs
    ).dropna()
    return failures.groupBy("column_name", "text").agg(count("*").alias("row_count"))


def crm_typed_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace the typed customer table, but only if customer IDs and emails are unique."""
    customers = parse_customers(read_table(spark, data_dir, "crm_customers"))
    store = _open_typed_store(spark, output_dir)
    with store.new_load() as load:
        load.write("customers", customers)
        written = store.read("customers", [load], customers.schema)
        run_concurrently(
            spark,
            lambda: require_unique(written, "customer_id"),
            lambda: require_unique(written, "email"),
        )
    return written


def with_rfm_scores(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Add recency, frequency and monetary (RFM) metrics, their quintile scores and a segment.

    These columns are null if the last purchase date is null or after ``as_of``, or if either total
    is null or negative. Such customers are excluded from the quintile calculation.
    """
    metrics = {
        "recency": datediff(lit(as_of), "last_purchase_date"),
        "frequency": col("total_purchases"),
        "monetary": col("total_amount_spent"),
    }
    is_scorable = (
        (metrics["recency"] >= 0)
        & (metrics["frequency"] >= 0)
        & (metrics["monetary"] >= 0)
    )
    metrics_df = customers.withColumns(
        {name: when(is_scorable, v) for name, v in metrics.items()}
    )
    scores = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    total = sum_of(map(col, scores))
    return with_quantile_scores(metrics_df, scores, levels=5).withColumns(
        {
            "rfm_score": concat(*scores),
            "rfm_total": total,
            "segment": RFM_SEGMENTS.label(total),
        }
    )


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Compute RFM segments and write them to the typed customer table."""
    customers = checkpoint(
        parse_customers(read_table(spark, data_dir, "crm_customers"))
    )
    scored = with_rfm_scores(customers, as_of.date())
    store = _open_typed_store(spark, output_dir)
    with store.new_load() as load:
        load.write("customers", scored)
    rfm_columns = scored.columns[len(customers.columns) :]
    stored = store.read("customers", [load], scored.schema)
    return stored.filter(isnotnull("segment")).select("customer_id", *rfm_columns)


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer records, matching on a valid email or on name and phone."""
    grouped = _group_duplicate_customers(read_table(spark, data_dir, "crm_customers"))
    return grouped.select("row_no", "customer_id", "survivor_row_no", "group_size")


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each duplicate group into one typed row, using the first non-null value per column."""
    grouped = _group_duplicate_customers(
        _normalize_dump(read_table(spark, data_dir, "crm_customers"))
    )
    typed = grouped.withColumns(typed_columns())
    return merge_duplicates(typed, ["survivor_row_no", "group_size"], "row_no")


def _normalize_dump(raw_df: DataFrame) -> DataFrame:
    return strip_text_columns(raw_df.drop("created_at")).withColumn(
        "email", lower("email")
    )


def _group_duplicate_customers(customers: DataFrame) -> DataFrame:
    email, *name_parts = (
        null_if_in(lower(strip(c))) for c in ("email", "first_name", "last_name")
    )
    phone_digits = digits_only("phone")
    name_and_phone = struct(*name_parts, right(phone_digits, lit(PHONE_DIGITS)))
    is_complete = all_not_null(name_parts) & (length(phone_digits) >= PHONE_DIGITS)
    match_keys = [when(is_email(email), email), when(is_complete, name_and_phone)]
    return group_linked_rows(
        customers, "row_no", match_keys, "survivor_row_no", "group_size"
    )


def _open_typed_store(spark: SparkSession, output_dir: str | None) -> LoadStore:
    return LoadStore(spark, f"{resolve_output_dir(spark, output_dir)}/crm_typed")
