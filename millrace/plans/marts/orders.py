"""Order and rating metrics for the daily mart."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    struct,
)

from millrace.functions.columns import all_of, holds
from millrace.functions.dates import to_calendar_date
from millrace.functions.numbers import sum_money, rounded_ratio
from millrace.operators.duplicates import get_latest_records
from millrace.operators.filters import filter_time_range, filter_to_range_of
from millrace.operators.joins import having_key, anti_join
from millrace.plans.rules import SHOP_STATUSES, valid_rating
from millrace.plans.tables import AS_OF, read_dated_orders, read_table
from millrace.session import run_concurrently
from millrace.sinks.change_log import TOMBSTONE_COLUMN, ChangeLog
from millrace.sinks.store import Load, LoadStore
from millrace.storage import checkpoint, resolve_output_dir, materialize
from millrace.warehouse.mart import DATE_COLUMN, DailyMart

ORDER_MEASURES = (
    *("total_orders", "total_revenue", "avg_order_value"),
    *(f"orders_{status}" for status in SHOP_STATUSES),
    *("unique_customers", "new_customers", "avg_customer_rating"),
)
_FIRST_ORDER_SCHEMA = f"customer_id bigint, {DATE_COLUMN} date"


def open_daily_mart(spark: SparkSession, warehouse_dir: str) -> DailyMart:
    """Open the daily mart stored under ``warehouse_dir``."""
    return DailyMart(spark, f"{warehouse_dir}/daily_mart")


def select_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Select each review's ID, date and rating, dropping rows with nulls or out-of-range ratings."""
    rating = valid_rating().alias("rating")
    return reviews.select(
        "feedback_id", to_calendar_date("feedback_date").alias(DATE_COLUMN), rating
    ).dropna()


def get_first_order_dates(orders: DataFrame) -> DataFrame:
    """Return each customer's first order date."""
    return orders.groupBy("customer_id").agg(F.min(DATE_COLUMN).alias(DATE_COLUMN))


def get_first_order_dates_since(
    orders: DataFrame, data_dir: str, first_day: dt.date | None, *checks: Column
) -> DataFrame:
    """Apply :func:`get_first_order_dates`, excluding customers who ordered before ``first_day``.

    ``orders`` holds the orders from ``first_day`` onward. A prior order counts only if it passes
    ``checks``. Only the historical orders of customers in ``orders`` are shuffled.
    """
    first_order_dates = get_first_order_dates(orders)
    if first_day is None:
        return first_order_dates
    history = read_table(orders.sparkSession, data_dir, "shop_orders").select(
        "order_id", "updated_at", "customer_id", "order_date", "total_amount", "status"
    )
    is_prior_order = all_of([col("order_date") < first_day, *checks])
    candidates = having_key(
        history.filter(is_prior_order), orders, "customer_id", hot_in=history
    )
    candidate_history = having_key(history, candidates, "order_id", hot_in=history)
    latest_candidates = get_latest_records(candidate_history, "order_id", "updated_at")
    return anti_join(
        first_order_dates, latest_candidates.filter(is_prior_order), "customer_id"
    )


def compute_order_metrics(
    orders: DataFrame, first_order_dates: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute ``ORDER_MEASURES`` for each date present in the current ``orders``."""
    metrics = (
        orders.filter(isnotnull(DATE_COLUMN))
        .groupBy(DATE_COLUMN)
        .agg(
            count("*").alias("total_orders"),
            sum_money("total_amount").alias("total_revenue"),
            rounded_ratio(F.sum("total_amount"), count("*"), 10, 2).alias(
                "avg_order_value"
            ),
            *[count_if(col("status") == s).alias(f"orders_{s}") for s in SHOP_STATUSES],
            count_distinct("customer_id").alias("unique_customers"),
        )
    )
    new_customers = first_order_dates.groupBy(DATE_COLUMN).agg(
        count("*").alias("new_customers")
    )
    return _with_avg_rating(
        metrics.join(new_customers, DATE_COLUMN, "left").fillna({"new_customers": 0}),
        ratings,
    )


class OrderAnalytics:
    """Incrementally maintains the mart's order metrics from batches of order states and reviews.

    The stored state consists of a few columns of each current order, the ratings, and each
    customer's first order date. A batch writes only its changes to that state, then recomputes only
    the affected dates: the old and new dates of changed orders, the dates of new reviews, and the
    old and new values of any changed first order date.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self.inputs = LoadStore(spark, f"{warehouse_dir}/daily_mart_inputs")
        self.orders = ChangeLog(self.inputs, "orders", "order_id")
        self.first_orders = ChangeLog(self.inputs, "first_orders", "customer_id")
        self.mart = open_daily_mart(spark, warehouse_dir)

    def load(self, order_states: DataFrame, reviews: DataFrame) -> None:
        """Load a batch, tolerating out-of-order data and duplicates. Resubmit it if interrupted."""
        states = order_states.select(
            *["order_id", "updated_at", "customer_id", "total_amount", "status"],
            to_calendar_date("order_date").alias(DATE_COLUMN),
        )
        batch = get_latest_records(states, "order_id", "updated_at")
        ratings = select_valid_ratings(reviews).distinct()
        with self.inputs.new_load() as load:
            (self._update if load.number else self._start)(load, batch, ratings)

    def _start(self, load: Load, batch: DataFrame, ratings: DataFrame) -> None:
        spark = self.inputs.spark
        run_concurrently(
            spark,
            lambda: self.orders.write(load, batch),
            lambda: load.write("ratings", ratings),
        )
        orders = self.orders.read(batch.schema, including=load)
        ratings = self.inputs.read("ratings", [load], ratings.schema)
        run_concurrently(
            spark,
            lambda: self.first_orders.write(
                load, get_first_order_dates(orders).dropna()
            ),
            lambda: self.mart.upsert(
                compute_order_metrics(orders, get_first_order_dates(orders), ratings)
            ),
        )

    def _update(self, load: Load, batch: DataFrame, ratings: DataFrame) -> None:
        spark = self.inputs.spark
        stored_ratings = self.inputs.read_all("ratings", ratings.schema)
        changed_orders, _ = run_concurrently(
            spark,
            lambda: materialize(self._newer_than_stored(batch)),
            lambda: load.write(
                "ratings", anti_join(ratings, stored_ratings, "feedback_id")
            ),
        )
        new_ratings = self.inputs.read("ratings", [load], ratings.schema)
        self.orders.write(load, changed_orders.select(batch.columns))
        orders = self.orders.read(batch.schema, including=load)
        first_order_changes = materialize(
            self._moved_first_orders(changed_orders, orders)
        )
        self.first_orders.write(
            load,
            first_order_changes.drop("before").withColumn(
                TOMBSTONE_COLUMN, isnull(DATE_COLUMN)
            ),
        )

        date_pairs = changed_orders.select(DATE_COLUMN, f"former.{DATE_COLUMN}").union(
            first_order_changes.select(DATE_COLUMN, "before")
        )
        affected_dates = date_pairs.toDF("now", "before").select(
            explode(array("now", "before")).alias(DATE_COLUMN)
        )
        affected_dates = materialize(
            affected_dates.union(new_ratings.select(DATE_COLUMN)).dropna().distinct()
        )
        date_range = affected_dates.agg(F.min(DATE_COLUMN), F.max(DATE_COLUMN)).first()
        if any(date_range):
            first_order_dates = self.first_orders.read(
                _FIRST_ORDER_SCHEMA, including=load
            )
            inputs = orders, first_order_dates, stored_ratings.union(new_ratings)
            filtered_inputs = [
                having_key(
                    filter_time_range(df, DATE_COLUMN, *date_range),
                    affected_dates,
                    DATE_COLUMN,
                )
                for df in inputs
            ]
            self.mart.upsert(compute_order_metrics(*filtered_inputs), affected_dates)

    def _newer_than_stored(self, batch: DataFrame) -> DataFrame:
        """Return new and updated orders, with any previous state in the ``former`` column."""
        stored = filter_to_range_of(self.orders.read(batch.schema), batch, "order_id")
        state = struct("updated_at", "customer_id", DATE_COLUMN)
        previous_states = stored.select("order_id", state.alias("former"))
        is_stale = holds(col("updated_at") <= col("former.updated_at"))
        return batch.join(previous_states, "order_id", "left").filter(~is_stale)

    def _moved_first_orders(
        self, changed_orders: DataFrame, orders: DataFrame
    ) -> DataFrame:
        """Return the changed first order dates by customer, with the previous date in ``before``.

        A customer's other orders are looked up only if an order on their stored first order date
        was reassigned to another date or customer.
        """
        key_columns = ["customer_id", DATE_COLUMN]
        stored = self.first_orders.read(_FIRST_ORDER_SCHEMA)
        is_key_unchanged = all_of(
            col(name).eqNullSafe(col("former")[name]) for name in key_columns
        )
        previous_states = changed_orders.filter(~is_key_unchanged).select("former.*")
        invalidated = materialize(having_key(stored, previous_states, key_columns))
        affected_customers = changed_orders.select(key_columns).union(invalidated)
        previous_dates = having_key(stored, affected_customers, "customer_id")
        candidates = (
            changed_orders.select(key_columns)
            .union(anti_join(previous_dates, invalidated, "customer_id"))
            .union(
                having_key(orders, invalidated, "customer_id", hot_in=orders).select(
                    key_columns
                )
            )
        )
        joined = get_first_order_dates(candidates).join(
            previous_dates.withColumnRenamed(DATE_COLUMN, "before"),
            "customer_id",
            "full",
        )
        return joined.filter(~col(DATE_COLUMN).eqNullSafe(col("before")))


def daily_analytics_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert order, revenue, status, customer and rating metrics into the daily mart."""
    analytics = OrderAnalytics(spark, resolve_output_dir(spark, output_dir))
    analytics.load(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "feedback_docs"),
    )
    return analytics.mart.read(ORDER_MEASURES)


def trailing_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.datetime = AS_OF,
    days: int = 30,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return order count, revenue and rating for the latest dates, plus trailing-period revenue.

    Reads the stored mart if ``warehouse_dir`` is given, and the source tables otherwise.
    """
    if warehouse_dir:
        measures = ["total_orders", "total_revenue", "avg_customer_rating"]
        mart = open_daily_mart(spark, warehouse_dir).read(measures)
    else:
        orders = read_dated_orders(spark, data_dir, "total_amount")
        daily_sales = orders.groupBy(col("order_day").alias(DATE_COLUMN)).agg(
            count("*").alias("total_orders"),
            sum_money("total_amount").alias("total_revenue"),
        )
        ratings = select_valid_ratings(read_table(spark, data_dir, "feedback_docs"))
        mart = checkpoint(_with_avg_rating(daily_sales, ratings))
    trailing_period = mart.filter(
        col(DATE_COLUMN) >= as_of.date() - dt.timedelta(days=days)
    )
    revenue = trailing_period.agg(F.sum("total_revenue").cast("decimal(20,2)")).scalar()
    return (
        mart.orderBy(desc(DATE_COLUMN))
        .limit(days)
        .withColumn("trailing_revenue", revenue)
    )


def _with_avg_rating(metrics: DataFrame, ratings: DataFrame) -> DataFrame:
    ratings_by_date = ratings.distinct().groupBy(DATE_COLUMN)
    rating_totals = ratings_by_date.agg(
        F.sum("rating").alias("stars"), count("*").alias("n")
    )
    avg_rating = rounded_ratio("stars", "n", 3, 2).alias("avg_customer_rating")
    return metrics.join(rating_totals, DATE_COLUMN, "left").select(
        *metrics.columns, avg_rating
    )
