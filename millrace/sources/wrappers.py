"""Unwrap the typed values of Extended JSON, such as ``{"$oid": "..."}``, at any depth.

A wrapper is a nested object with a single key: ``$oid``, ``$date`` or ``$numberDecimal`` with a
text, or ``$binary`` with an object that holds ``base64`` text. Its plain value is that text; a date
becomes ISO text in UTC, or null if it cannot be read.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    inline_outer,
    lit,
    map_entries,
    regexp_extract_all,
    size,
    split,
    to_json,
    transform,
    translate,
    try_parse_json,
    when,
    zip_with,
)

from millrace.functions.columns import ColumnOrName, Names, col, cols, make_struct
from millrace.functions.dates import iso_text
from millrace.functions.json_values import get_array_elements, is_object, json_text
from millrace.functions.parsing import parse_utc_time
from millrace.operators.frames import compute_once
from millrace.storage import checkpoint

# Where each kind of wrapper keeps its text.
_TEXT_PATHS = {
    "oid": "$['$oid']",
    "date": "$['$date']",
    "numberDecimal": "$['$numberDecimal']",
    "binary": "$['$binary'].base64",
}
_LEVELS_PER_PASS = 3


def find_type_wrappers(
    documents: DataFrame, keys: Names, document: str = "document"
) -> DataFrame:
    """Return the ``field_path``, ``kind`` and ``plain_value`` of each wrapper in parsed documents.

    Expressions cannot recurse, so the documents are opened level by level until none goes deeper.
    """
    nodes = documents.select(
        *cols(keys),
        lit(None).cast("string").alias("field_path"),
        lit(None).cast("struct<kind: string, text: string>").alias("wrapper"),
        col(document).alias("value"),
    )
    found, wrapper = [], F.col("wrapper")
    while not found or not nodes.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nodes = _explode_children(nodes)
        nodes = checkpoint(nodes)
        found.append(nodes.filter(wrapper.isNotNull()))
        nodes = nodes.filter(wrapper.isNull())
    listed = reduce(DataFrame.union, found)
    plain_value = _normalize_wrapper_value(wrapper).alias("plain_value")
    return listed.select(*cols(keys), "field_path", "wrapper.kind", plain_value)


def unwrap_extended_json(text: ColumnOrName) -> Column:
    """Write a valid JSON object on one line, each wrapper replaced by its plain value.

    Only the wrappers' own text is replaced, so numbers keep their digits and keys their order.
    """
    line = btrim(translate(col(text), "\r\n", ""), lit(" \t"))
    pattern = _wrapper_pattern()
    matches = regexp_extract_all(line, lit(pattern), 0)
    parsed = transform(matches, lambda match: try_parse_json(match))
    wrappers = transform(parsed, lambda value: _parse_wrapper(value))
    plain = transform(
        wrappers,
        lambda w: coalesce(
            to_json(_normalize_wrapper_value(w).cast("variant")), lit("null")
        ),
    )
    pieces = zip_with(
        split(line, pattern), plain, lambda kept, new: concat_ws("", kept, new)
    )
    return array_join(pieces, "")


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Replace each object or array by those within it; a wrapper that has been found stays."""
    value, wrapper = F.col("value"), F.col("wrapper")
    items = transform(
        get_array_elements(value),
        lambda item, n: make_struct(key=n.cast("string"), value=item),
    )
    children = when(
        wrapper.isNull(), coalesce(map_entries(_as_variant_map(value)), items)
    )
    opened = nodes.select(*cols(nodes.drop("value").columns), inline_outer(children))
    wanted = opened.filter(
        wrapper.isNotNull() | is_object(value) | get_array_elements(value).isNotNull()
    )
    placed = wanted.withColumn("field_path", concat_ws(".", "field_path", "key")).drop(
        "key"
    )
    return compute_once(placed, "wrapper", coalesce(wrapper, _parse_wrapper(value)))


def _as_variant_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _parse_wrapper(value: Column) -> Column:
    """Return a wrapper's ``kind`` and ``text``; null for any other value."""
    texts = {kind: json_text(value, path) for kind, path in _TEXT_PATHS.items()}
    readings = [
        when(t.isNotNull(), make_struct(kind=kind, text=t)) for kind, t in texts.items()
    ]
    return when(size(_as_variant_map(value)) == 1, coalesce(*readings))


def _normalize_wrapper_value(wrapper: Column) -> Column:
    text = wrapper["text"]
    in_utc = transform(array(parse_utc_time(text)), lambda time: iso_text(time))[0]
    return when(wrapper["kind"] == "date", in_utc).otherwise(text)


def _wrapper_pattern() -> str:
    """Match a nested wrapper. Quotes inside JSON strings are escaped, so none matches there."""

    def key(name: str) -> str:
        spelled = "".join(
            rf"(?:[{letter}]|\\u(?i:{ord(letter):04x}))" for letter in name
        )
        return rf'"{spelled}"\s*+:\s*+'

    string = r'"(?:[^"\\]++|\\.)*+"'
    token = flat = rf'(?:{string}|[^"{{}}\[\]]++)'
    for _ in range(_LEVELS_PER_PASS):
        token = rf"(?:{flat}|[{{\[]{token}*+[}}\]])"
    values = dict.fromkeys(_TEXT_PATHS, string)
    values["binary"] = rf'\{{(?={token}*?{key("base64")}"){token}*+\}}'
    members = [
        rf"(?:\s*+{key(f'${kind}')}{value}\s*+,?)++" for kind, value in values.items()
    ]
    return rf"(?!\A)\{{(?:{'|'.join(members)})\}}"
