"""End-to-end daily pipeline from five sources to the star schema and the daily mart."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from millrace.functions.columns import alias_columns, all_of
from millrace.functions.dates import to_calendar_date, date_key_to_date
from millrace.functions.json_values import parse_json
from millrace.functions.numbers import sum_money, total
from millrace.operators.conversion import strip_text_columns
from millrace.operators.filters import filter_time_range
from millrace.operators.unions import union_by_name
from millrace.plans.loading.dimensions import (
    read_customer_snapshots,
    read_product_snapshots,
)
from millrace.plans.loading.facts import load_order_facts
from millrace.plans.marts.kpis import (
    compute_delivery_metrics,
    compute_product_metrics,
    compute_web_metrics,
)
from millrace.plans.marts.orders import (
    open_daily_mart,
    select_valid_ratings,
    get_first_order_dates_since,
    compute_order_metrics,
)
from millrace.plans.rules import catalog_checks, normalize_contact, order_checks
from millrace.plans.tables import (
    RUN_DATE,
    landed_files,
    read_orders_between,
    read_payloads,
    read_table,
)
from millrace.plans.validation.monitoring import compute_daily_quality
from millrace.quality.checks import split_valid
from millrace.quality.metrics import quality_by_group
from millrace.session import run_concurrently
from millrace.sinks.partitions import write_partitions
from millrace.sinks.store import NULL_PARTITION, Load, LoadStore
from millrace.sources.archives import decompress
from millrace.sources.contents import is_record
from millrace.sources.delimited import read_delimited
from millrace.sources.files import parse_file_name_date
from millrace.sources.responses import HTTP_OK
from millrace.storage import exists, resolve_output_dir, materialize
from millrace.warehouse.mart import DATE_COLUMN


def daily_shop_run(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract, validate and load a day, a date range or all dates; return reconciliation counts.

    The whole range is processed in a single batch. Every step restates the dates it covers, so
    reruns and restarts are idempotent and pick up late-arriving corrections.
    """
    run_dir = f"{resolve_output_dir(spark, output_dir)}/daily_run"
    return DailyPipeline(spark, data_dir, run_dir, first_day, last_day).run()


@dataclass(frozen=True)
class DailyPipeline:
    """The steps of one daily run over a date range, either end of which may be unbounded."""

    spark: SparkSession
    data_dir: str
    folder: str
    first_day: dt.date | None
    last_day: dt.date | None

    def run(self) -> DataFrame:
        """Run all steps, concurrently where independent, and return daily reconciliation counts."""
        date_range = self.first_day, self.last_day
        extracted = read_orders_between(
            self.spark, self.data_dir, *date_range, with_undated=True
        )
        orders = materialize(
            extracted.withColumn("run_day", to_calendar_date("order_date"))
        )
        sources = {"orders": self._in_range(orders), **self._other_sources()}
        valid_orders, invalid_orders = split_valid(orders, _daily_order_checks())
        facts, *_ = run_concurrently(
            self.spark,
            partial(self._load_star_schema, valid_orders),
            partial(self._update_mart, valid_orders, sources["feedback"]),
            partial(self._land, {**sources, "quarantine": invalid_orders}),
            partial(self._record_quality, sources),
        )
        return _reconcile_daily_counts(sources, facts)

    def _other_sources(self) -> dict[str, DataFrame]:
        spark, data_dir = self.spark, self.data_dir

        def filter_and_add_run_day(df: DataFrame, time_col: str) -> DataFrame:
            return self._in_range(df, time_col).withColumn(
                "run_day", to_calendar_date(time_col)
            )

        responses = read_payloads(spark, data_dir, "daily_stats").filter(
            col("http_status") == HTTP_OK
        )
        logs = landed_files(spark, data_dir, "deliveries/*/delivery_logs_*")
        file_date = parse_file_name_date(r"\Adelivery_logs_([0-9]{8})\.")
        reviews = read_table(spark, data_dir, "feedback_docs")
        return {
            "feedback": filter_and_add_run_day(reviews, "feedback_date").distinct(),
            "catalog": filter_and_add_run_day(
                read_table(spark, data_dir, "products_raw"), "catalog_date"
            ),
            "service_answers": filter_and_add_run_day(responses, "received_at"),
            "delivery_logs": self._in_range(logs.withColumn("run_day", file_date)),
        }

    def _in_range(self, df: DataFrame, time_col: str = "run_day") -> DataFrame:
        return filter_time_range(
            df.filter(isnotnull(time_col)), time_col, self.first_day, self.last_day
        )

    def _land(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables partitioned by day in one load that replaces the range's partitions."""
        store = LoadStore(self.spark, f"{self.folder}/landing")
        start = str(self.first_day or dt.date.min)
        end = str(self.last_day or dt.date.max)

        def write_table(load: Load, table: str) -> None:
            load.write(table, tables[table], "run_day")
            partitions = [
                p
                for p in store.partitions(table)
                if start <= p <= end or p == NULL_PARTITION
            ]
            load.replaces(self.spark, table, partitions)

        with store.new_load() as load:
            run_concurrently(
                self.spark, *[partial(write_table, load, table) for table in tables]
            )

    def _record_quality(self, sources: Mapping[str, DataFrame]) -> None:
        """Write data quality metrics for orders, customers, reviews and the three other sources."""
        logs = read_delimited(decompress(sources["delivery_logs"])).rows.filter(
            ~is_record()
        )
        is_readable = isnull("problem").alias("readable")
        source_checks = {
            "catalog": (sources["catalog"], catalog_checks()),
            "service_answers": (
                sources["service_answers"].select("run_day", "request_id", "body"),
                {"valid_json": parse_json("body").isNotNull()},
            ),
            "delivery_logs": (
                logs.select("run_day", "file_path", "header", is_readable),
                {"readable": col("readable")},
            ),
        }
        source_metrics = [
            quality_by_group(
                df, {"source_name": lit(name), "run_date": df.run_day}, checks
            )
            for name, (df, checks) in source_checks.items()
        ]
        table_metrics = compute_daily_quality(
            self.spark, self.data_dir, self.first_day, self.last_day
        )
        history = materialize(union_by_name([table_metrics, *source_metrics]))
        write_partitions(history, f"{self.folder}/quality_history", "run_date")

    def _load_star_schema(self, orders: DataFrame) -> DataFrame:
        """Load both dimensions through ``last_day``, then load and return the range's facts."""
        spark, data_dir = self.spark, self.data_dir
        customers = filter_time_range(
            read_customer_snapshots(spark, data_dir), "last_updated", end=self.last_day
        )
        products = filter_time_range(
            read_product_snapshots(spark, data_dir), "catalog_date", end=self.last_day
        )
        return load_order_facts(
            orders.withColumnRenamed("run_day", "order_day"),
            customers.withColumns(normalize_contact()),
            strip_text_columns(products),
            data_dir,
            self.folder,
            days=(self.first_day, self.last_day),
            run_date=self.last_day or RUN_DATE,
        )

    def _update_mart(self, orders: DataFrame, reviews: DataFrame) -> None:
        """Restate the mart for the date range, including web metrics if web events exist."""
        spark = self.spark
        data_dir = self.data_dir
        date_range = (self.first_day, self.last_day)
        orders = orders.withColumns(
            dict.fromkeys([DATE_COLUMN, "order_day"], col("run_day"))
        )
        first_order_dates = get_first_order_dates_since(
            orders, data_dir, self.first_day, *_daily_order_checks().values()
        )
        metrics = [
            compute_order_metrics(
                orders, first_order_dates, select_valid_ratings(reviews)
            ),
            compute_product_metrics(orders, data_dir, few_orders=any(date_range)),
            compute_delivery_metrics(spark, data_dir, days=date_range),
        ]
        if exists(spark, f"{data_dir}/web_events.parquet"):
            metrics.append(compute_web_metrics(spark, data_dir, date_range))
        open_daily_mart(spark, self.folder).restate(metrics, *date_range)


def _daily_order_checks() -> dict[str, Column]:
    return {**order_checks(), "has_date": isnotnull("order_date")}


def _reconcile_daily_counts(
    sources: Mapping[str, DataFrame], facts: DataFrame
) -> DataFrame:
    """Compute daily counts and revenue in one aggregation over a union of per-source measures."""

    def select_measures(df: DataFrame, **measures: Column) -> DataFrame:
        return df.select("run_day", *alias_columns(measures))

    one = lit(1)
    is_valid = all_of(_daily_order_checks().values())
    row_measures = union_by_name(
        [
            select_measures(
                sources["orders"],
                orders_extracted=one,
                orders_loaded=is_valid.cast("int"),
                orders_quarantined=(~is_valid).cast("int"),
                revenue=when(is_valid, col("total_amount")),
            ),
            select_measures(
                facts.withColumn("run_day", date_key_to_date("date_key")),
                fact_rows=one,
                facts_without_customer=isnull("customer_key").cast("int"),
            ),
            select_measures(sources["feedback"], feedback_extracted=one),
            select_measures(sources["catalog"], catalog_rows=one),
            select_measures(sources["service_answers"], api_responses=one),
            select_measures(sources["delivery_logs"], delivery_files=one),
        ]
    )
    sums = {name: total(name) for name in row_measures.columns[1:]} | {
        "revenue": sum_money("revenue")
    }
    return (
        row_measures.groupBy("run_day")
        .agg(*alias_columns(sums))
        .filter(col("orders_extracted") > 0)
    )
