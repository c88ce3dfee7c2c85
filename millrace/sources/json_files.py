"""Read files that each contain one JSON value: an array of objects or a single object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    json_array_length,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    schema_of_variant_agg,
    when,
)

from millrace.functions.json_values import (
    is_object,
    allow_duplicate_json_keys,
    parse_json_values,
    is_json_array,
)
from millrace.operators.frames import Schema, as_schema, compute_once, flatten_structs
from millrace.sources.contents import FileContents
from millrace.sources.files import record_read_error, with_text

# JSON text up to this size cannot exceed the variant size limit.
_SAFE_SIZE_BYTES = 16 << 20


def read_json_files(files: DataFrame) -> FileContents:
    """Parse JSON files into one record per object, keeping the last value of a duplicate key.

    The variant column ``record`` holds the object for typed and nested access. Its keys form the
    ``header`` and its values, as strings, the ``fields``. A file in which a single record exceeds
    Spark's 128 MB variant limit is flagged as ``record_too_large``.
    """
    allow_duplicate_json_keys(files.sparkSession)
    values = col("_values")
    parsed = compute_once(with_text(files), "_values", parse_json_values("text"))
    is_well_formed = json_array_length(concat(lit("["), "text", lit("]"))) == 1
    is_too_large = (octet_length("text") > _SAFE_SIZE_BYTES) & is_well_formed
    error = when(
        values.isNull(),
        when(is_too_large, "record_too_large").otherwise("invalid_json"),
    ).when(~is_json_array("text") & ~is_object(get(values, 0)), "json_scalar")
    objects = F.filter(coalesce(values, array()), lambda value: is_object(value))
    with_file_row = concat(array(lit(None).cast("variant")), objects)
    string_map = col("record").try_cast("map<string,string>")
    return FileContents(
        record_read_error(parsed, error)
        .select("*", posexplode(with_file_row).alias("record_no", "record"))
        .withColumns({"header": map_keys(string_map), "fields": map_values(string_map)})
        .drop("text", "_values")
    )


def flatten_records(contents: FileContents, schema: Schema | None = None) -> DataFrame:
    """Flatten JSON records into one column per field, naming nested fields by dotted path.

    If no schema is given, it is inferred from all records, which requires an extra pass.
    """
    records = contents.records()
    if schema is None:
        [inferred] = records.agg(schema_of_variant_agg("record")).first()
        schema = (
            inferred.replace("OBJECT<", "STRUCT<") if inferred != "VOID" else "STRUCT<>"
        )
    typed = records.withColumn("record", col("record").try_cast(as_schema(schema)))
    return flatten_structs(
        typed.select(col("file_path").alias("source_file"), "record.*")
    )
