"""Typed accessors for schemaless JSON stored in Spark's ``variant`` type.

``from_json`` coerces values to its schema: the number 7 becomes the string ``"7"``, and missing
fields are indistinguishable from nulls. These functions preserve the original JSON types. Paths
use JSONPath syntax, such as ``$.main.temp`` or ``$.weather[0].description``.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    ltrim,
    schema_of_variant,
    struct,
    substring_index,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from millrace.functions.columns import ColumnOrName, col
from millrace.functions.parsing import parse_decimal, parse_utc_time

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys and keep the last value.

    The setting is session-scoped and read at query execution time, so it is left enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: ColumnOrName) -> Column:
    """Parse exactly one JSON value of up to 128 MB; null for any other input.

    Spark's parser stops after the first value, so it would parse ``404 Not Found`` as a number.
    To detect trailing content, the text is wrapped in an array with its hash as a sentinel, which
    must be parsed as the second element.
    """
    allow_duplicate_json_keys(SparkSession.active())
    sentinel = xxhash64(col(text))
    parsed = try_parse_json(
        _wrap_in_brackets(col(text), lit(","), sentinel.cast("string"))
    )
    validated = transform(
        array(parsed),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel, field(pair, "$[0]")
        ),
    )
    return validated[0]


def parse_json_values(text: ColumnOrName) -> Column:
    """Parse a JSON array into its elements, or any other JSON value into a one-element array.

    Each element is a separate variant, so the variant size limit does not apply to the whole array.
    """
    allow_duplicate_json_keys(SparkSession.active())
    text, sentinel, is_array = col(text), xxhash64(col(text)), is_json_array(text)
    array_json = when(is_array, text).otherwise(_wrap_in_brackets(text))
    wrapped_json = _wrap_in_brackets(
        array_json, lit(","), _wrap_in_brackets(sentinel.cast("string"))
    )

    def validate_and_unwrap(pair: Column) -> Column:
        values = get(pair, 0)
        parsed_sentinel = get(get(pair, 1), 0).try_cast("bigint")
        return when(
            (parsed_sentinel == sentinel) & (is_array | (array_size(values) == 1)),
            values,
        )

    parsed = from_json(wrapped_json, "array<array<variant>>", _STRICT_JSON)
    return transform(array(parsed), validate_and_unwrap)[0]


def is_json_array(text: ColumnOrName) -> Column:
    """Check whether JSON text is an array, assuming it is valid JSON."""
    return ltrim(col(text), lit(" \t\r\n")).startswith("[")


def field(value: ColumnOrName, path: str) -> Column:
    """Return the JSON value at a path, or SQL null if it is missing. JSON null is preserved."""
    return try_variant_get(col(value), path, "variant")


def has_field(value: ColumnOrName, path: str) -> Column:
    """Check whether a path exists, even if its value is JSON null."""
    return field(value, path).isNotNull()


def is_json_null(value: ColumnOrName, path: str = "$") -> Column:
    """Check whether a path exists and its value is JSON null."""
    return is_variant_null(field(value, path))


def is_object(value: ColumnOrName, path: str = "$") -> Column:
    """Check whether the value at a path is a JSON object."""
    return try_variant_get(col(value), path, "struct<_:variant>").isNotNull()


def get_array_elements(value: ColumnOrName, path: str = "$") -> Column:
    """Return the elements of the JSON array at a path; null if there is no array."""
    return try_variant_get(col(value), path, "array<variant>")


def json_text(value: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON string at a path; null for any other type."""
    return _get_typed_value(value, path, "STRING", "string")


def json_integer(value: ColumnOrName, path: str = "$") -> Column:
    """Return the 64-bit integer at a path. It must have no fractional part or exponent."""
    return _get_typed_value(value, path, "BIGINT", "bigint")


def json_boolean(value: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON boolean at a path; null for any other type."""
    return _get_typed_value(value, path, "BOOLEAN", "boolean")


def json_number(value: ColumnOrName, path: str = "$") -> Column:
    """Return any JSON number at a path as a double; null for quoted numbers and other types."""
    variant = field(value, path)
    base_type = substring_index(schema_of_variant(variant), "(", 1)
    return when(
        base_type.isin("BIGINT", "DECIMAL", "DOUBLE"), variant.try_cast("double")
    )


def get_extended_json_string(value: ColumnOrName, path: str, type_name: str) -> Column:
    """Extract the string from an Extended JSON type wrapper, such as ``{"$oid": "..."}``."""
    return json_text(value, f"{path}['${type_name}']")


def get_extended_json_decimal(
    value: ColumnOrName, path: str, precision: int, scale: int
) -> Column:
    """Read a ``$numberDecimal`` wrapper, rounding half away from zero."""
    return parse_decimal(
        get_extended_json_string(value, path, "numberDecimal"), precision, scale
    )


def get_extended_json_timestamp(value: ColumnOrName, path: str) -> Column:
    """Parse a ``$date`` wrapper as a UTC timestamp."""
    return parse_utc_time(get_extended_json_string(value, path, "date"))


def unwrap_envelope(value: ColumnOrName, envelope: str | None) -> Column:
    """Return the payload under the envelope key, or the whole response if the key is missing."""
    if envelope is None:
        return col(value)
    return coalesce(field(value, f"$['{envelope}']"), col(value))


def as_records(value: ColumnOrName, scalar_field: str | None = None) -> Column:
    """Normalize a JSON array or a single object to an array of records.

    A scalar yields no records unless ``scalar_field`` is set, which wraps it in a one-field record.
    """
    value = col(value)
    single_record = when(is_object(value), array(value))
    if scalar_field:
        is_scalar = value.isNotNull() & ~is_variant_null(value)
        single_record = single_record.when(
            is_scalar, array(to_variant_object(struct(value.alias(scalar_field))))
        )
    return coalesce(
        get_array_elements(value), single_record, array().cast("array<variant>")
    )


def _get_typed_value(
    value: ColumnOrName, path: str, json_type: str, data_type: str
) -> Column:
    variant = field(value, path)
    return when(schema_of_variant(variant) == json_type, variant.try_cast(data_type))


def _wrap_in_brackets(*parts: Column) -> Column:
    return concat(lit("["), *parts, lit("]"))
