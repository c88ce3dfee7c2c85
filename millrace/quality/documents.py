"""Validate JSON documents against a collection's required fields and field types."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when

from millrace.functions import json_values as js
from millrace.functions.columns import ColumnOrName, col

_TYPE_TESTS: Mapping[str, Callable[[Column, str], Column]] = {
    "string": lambda document, path: js.json_text(document, path).isNotNull(),
    "integer": lambda document, path: js.json_integer(document, path).isNotNull(),
    "number": lambda document, path: js.json_number(document, path).isNotNull(),
    "boolean": lambda document, path: js.json_boolean(document, path).isNotNull(),
    "array": lambda document, path: js.get_array_elements(document, path).isNotNull(),
    "object": js.is_object,
    "decimal": lambda document, path: js.get_extended_json_string(
        document, path, "numberDecimal"
    ).isNotNull(),
    "date": lambda document, path: js.get_extended_json_string(
        document, path, "date"
    ).isNotNull(),
}


@dataclass(frozen=True)
class FieldRule:
    """A top-level field's name, its JSON or Extended JSON type, and whether it is required."""

    name: str
    kind: str
    required: bool = True

    def __post_init__(self) -> None:
        if self.kind not in _TYPE_TESTS:
            raise ValueError(
                f"unknown field type {self.kind!r}; use {list(_TYPE_TESTS)}"
            )


def find_violations(document: ColumnOrName, rules: Sequence[FieldRule]) -> Column:
    """List a parsed document's violations in rule order: ``FIELD:missing``, ``:null`` or ``:type``.

    Any value other than a JSON object yields the single violation ``document:invalid``.
    """
    document = col(document)

    def check_field(rule: FieldRule) -> Column:
        path = f"$['{rule.name}']"
        return (
            when(
                ~js.has_field(document, path),
                f"{rule.name}:missing" if rule.required else None,
            )
            .when(js.is_json_null(document, path), f"{rule.name}:null")
            .when(~_TYPE_TESTS[rule.kind](document, path), f"{rule.name}:type")
        )

    violations = array_compact(array(*map(check_field, rules)))
    return when(js.is_object(document), violations).otherwise(lit(["document:invalid"]))
