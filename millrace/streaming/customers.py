"""Maintain the SCD Type 2 customer dimension from a stream of customer snapshots."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import create_empty_df
from millrace.plans.loading.dimensions import CUSTOMER_COLUMNS, open_customer_dimension
from millrace.plans.tables import SCHEMAS
from millrace.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    read_parquet_stream,
)


def stream_customer_dimension(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge incoming customer snapshots into the warehouse dimension and return all versions.

    Late-arriving snapshots are applied at the correct point in history regardless of delay, and
    may add, replace or remove versions.
    """
    source_stream = read_parquet_stream(
        spark, inbox, SCHEMAS["shop_customers"], files_per_batch
    )
    snapshots = source_stream.select(*CUSTOMER_COLUMNS)
    dimension = open_customer_dimension(spark, output_dir)
    process_available_batches(snapshots, dimension.store, dimension.merge)
    if not dimension.store.loads():
        dimension.load(create_empty_df(spark, snapshots.schema))
    return dimension.read()
