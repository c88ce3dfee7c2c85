"""Generate surrogate keys independently in each task, without a sort or a shared counter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, raise_error, spark_partition_id, when

from millrace.functions.columns import col, cols
from millrace.operators.frames import other_columns
from millrace.operators.ordering import index_in_partition
from millrace.sinks.store import Load

MAX_TASKS = 10**6
MAX_ROWS_PER_TASK = 10**8


def assign_surrogate_keys(df: DataFrame, key_column: str, load: Load) -> DataFrame:
    """Fill in missing surrogate keys, unique within the store, and put the key column first.

    A key combines the load number, the row index within the partition and the partition ID. Keys
    are nondeterministic until written, so write the result once and read them back from storage.
    """
    partition_id = F.col("_task")
    row_index = F.col("_index")
    indexed = df.withColumns(
        {"_task": spark_partition_id(), "_index": index_in_partition()}
    )
    key = when(
        (partition_id < MAX_TASKS) & (row_index < MAX_ROWS_PER_TASK),
        (row_index + load.number * MAX_ROWS_PER_TASK) * MAX_TASKS + partition_id + 1,
    ).otherwise(raise_error("too many tasks, or rows in one task, to give out keys"))
    if key_column in df.columns:
        key = coalesce(col(key_column), key)
    return indexed.select(key.alias(key_column), *cols(other_columns(df, key_column)))
