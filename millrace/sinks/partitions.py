"""Write Parquet datasets partitioned by source, date or other columns."""

from pyspark.sql import DataFrame

from millrace import storage
from millrace.functions.columns import Names, as_list, cols
from millrace.operators.joins import anti_join
from millrace.operators.skew import is_broadcastable


def rebalance_for_write(df: DataFrame, partition_by: Names) -> DataFrame:
    """Shuffle rows by the partition columns before a write, to produce few, evenly sized files.

    Rebalancing splits a large partition across several writers. It would coalesce a small table
    into one task, although its write time depends on file count rather than size, so small tables
    are repartitioned across all cores instead.
    """
    if not as_list(partition_by):
        return df
    if is_broadcastable(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *cols(partition_by)
        )
    return df.hint("rebalance", *cols(partition_by))


def write_partitions(
    df: DataFrame, path: str, partition_by: Names, overwrite: bool = True
) -> None:
    """Write the partitions present in ``df``, leaving all others unchanged.

    An existing partition is overwritten, or skipped if ``overwrite`` is false. Spark stages the
    files and commits them only after the whole job succeeds, so an interrupted write leaves no
    partially written partition.
    """
    spark = df.sparkSession
    if not overwrite and storage.exists(spark, path):
        df = anti_join(
            df,
            spark.read.schema(df.schema).parquet(path),
            partition_by,
            match_nulls=True,
        )
    writer = rebalance_for_write(df, partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=as_list(partition_by))
