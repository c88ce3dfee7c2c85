"""Read exported document collections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, struct, to_json

from millrace.functions.columns import ColumnOrName, Names, col, cols
from millrace.functions.json_values import (
    is_object,
    allow_duplicate_json_keys,
    parse_json,
)
from millrace.functions.numbers import total
from millrace.operators.frames import Schema, compute_once
from millrace.operators.ordering import Order, sort_limit


def read_collection(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a JSON Lines export, failing on any document that does not match the schema."""
    return spark.read.json(path, schema, mode="FAILFAST")


def find(
    documents: DataFrame,
    where: Column | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    order_by: Order = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter, sort and limit documents, then select or drop fields by dotted path."""
    df = sort_limit(
        documents if where is None else documents.filter(where), order_by, limit
    )
    for path in exclude:
        root, _, nested = path.partition(".")
        df = (
            df.withColumn(root, col(root).dropFields(nested))
            if nested
            else df.drop(root)
        )
    return df.select(*[F.col(path).alias(path) for path in include]) if include else df


def with_document(
    df: DataFrame, text: ColumnOrName = "body", name: str = "document"
) -> DataFrame:
    """Parse a JSON string column once into a variant column; invalid JSON becomes null."""
    allow_duplicate_json_keys(df.sparkSession)
    return compute_once(df, name, parse_json(text))


def parse_json_objects(
    df: DataFrame, text: ColumnOrName = "body", name: str = "document"
) -> DataFrame:
    """Parse a JSON string column and keep the rows whose value is a JSON object."""
    return with_document(df, text, name).filter(is_object(name))


def collection_size(
    documents: DataFrame, size: Column | None = None, key: Names = ()
) -> DataFrame:
    """Return the number of ``documents`` and their ``total_bytes``.

    ``size`` defaults to each document's size as JSON. If ``key`` is given, documents are
    deduplicated by key and size first.
    """
    if size is None:
        size = octet_length(to_json(struct(*cols(documents.columns))))
    sizes = documents.select(*cols(key), size.alias("_bytes"))
    deduplicated = sizes.distinct() if cols(key) else sizes
    return deduplicated.agg(
        count("*").alias("documents"), total("_bytes").alias("total_bytes")
    )
