"""Write to relational tables over JDBC."""

from pyspark.sql import DataFrame

from millrace.sources.database import DatabaseTable

# Number of rows per JDBC insert batch.
BATCH_SIZE = 10_000


def overwrite_staging(
    df: DataFrame, target: DatabaseTable, batch_size: int = BATCH_SIZE
) -> None:
    """Truncate a staging table, keeping its definition, and load it with batched inserts.

    Each task commits independently, so merge from staging only after this returns. If it fails,
    retry the call.
    """
    options = {
        "truncate": True,
        "batchsize": batch_size,
        "numPartitions": target.connections,
    }
    df.write.format("jdbc").options(**target.jdbc_options(), **options).save(
        mode="overwrite"
    )
