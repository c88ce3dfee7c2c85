"""Text standardization with Unicode-aware case and whitespace handling."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat_ws,
    get,
    initcap,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    upper,
)

from millrace.functions.columns import ColumnOrName, col, cols, holds, literal

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def strip(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace. Unlike ``trim``, this handles tabs and non-breaking spaces."""
    return btrim(col(text), lit(WHITE_SPACE))


def null_if_in(text: ColumnOrName, null_values: Sequence[str] = ("",)) -> Column:
    """Replace missing-value placeholders (by default, only the empty string) with null."""
    return F.when(~col(text).isin(*null_values), col(text))


def title_case(text: ColumnOrName) -> Column:
    """Convert to title case, treating any non-letter as a word boundary.

    ``initcap`` alone only splits on spaces, so it mishandles ``O'Neil`` and ``Saint-Malo``.
    """
    words = split(col(text), r"(?<!\p{L})(?=\p{L})")
    return array_join(transform(words, lambda word: initcap(word)), "")


def fold_case(text: ColumnOrName) -> Column:
    """Case-fold a string so that variants such as ``ß`` and ``SS`` compare equal."""
    return lower(upper(lower(col(text))))


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all leading, trailing and internal whitespace."""
    return regexp_replace(col(text), r"(?U)\s+", "")


def remove_special(text: ColumnOrName) -> Column:
    """Keep only ASCII letters, ASCII digits and whitespace."""
    return regexp_replace(col(text), r"(?U)[^a-zA-Z0-9\s]+", "")


def digits_only(text: ColumnOrName) -> Column:
    """Keep only the digits 0-9."""
    return regexp_replace(col(text), "[^0-9]+", "")


TEXT_OPERATIONS = {
    "lowercase": lower,
    "uppercase": upper,
    "title": title_case,
    "strip": strip,
    "remove_whitespace": remove_whitespace,
    "remove_special": remove_special,
}


def standardize_text(text: ColumnOrName, operations: Sequence[str]) -> Column:
    """Apply named ``TEXT_OPERATIONS`` in the order given."""
    result = col(text)
    for operation in operations:
        if operation not in TEXT_OPERATIONS:
            raise ValueError(
                f"unknown text operation {operation!r}; use {list(TEXT_OPERATIONS)}"
            )
        result = TEXT_OPERATIONS[operation](result)
    return result


def replace_values(value: ColumnOrName, replacements: Mapping[Any, Any]) -> Column:
    """Replace exact matches, leaving other values as is. Join a lookup table for large mappings."""
    value = col(value)
    case_expr = None
    for old, new in replacements.items():
        when = F.when if case_expr is None else case_expr.when
        case_expr = when(value.eqNullSafe(literal(old)), literal(new))
    return value if case_expr is None else case_expr.otherwise(value)


def clean_phone(
    phone: ColumnOrName,
    country_code: str | None = None,
    *,
    keep_only_digits: bool = True,
    trunk_prefix: str | None = None,
    national_digits: int = 10,
    empty_as_null: bool = False,
) -> Column:
    """Normalize a phone number to digits and, given a country code, to international format.

    The country code is prepended unless already present. ``trunk_prefix`` is the domestic dialing
    prefix; the country code replaces it when exactly ``national_digits`` digits follow.
    """
    number = digits_only(phone) if keep_only_digits else col(phone)
    if empty_as_null:
        number = null_if_in(number)
    if not country_code:
        return number
    code = re.sub("[^0-9]", "", country_code)
    prefix_patterns = [rf"\+?{code}"]
    if trunk_prefix:
        prefix_patterns.insert(
            0, rf"{re.escape(trunk_prefix)}(?=[0-9]{{{national_digits}}}\z)"
        )
    return regexp_replace(number, rf"\A(?:{'|'.join(prefix_patterns)}|\+)?", f"+{code}")


def split_text(
    text: ColumnOrName, separator: str, count: int, regex: bool = False
) -> list[Column]:
    """Split a string and return the first ``count`` parts, stripped; missing parts are null."""
    parts = split(col(text), separator if regex else re.escape(separator))
    return [strip(get(parts, index)) for index in range(count)]


def concat_text(
    columns: Sequence[ColumnOrName],
    separator: str = " ",
    null_replacement: str | None = None,
) -> Column:
    """Concatenate columns as strings. Nulls are skipped unless ``null_replacement`` is set."""
    parts = [
        coalesce(part.cast("string"), lit(null_replacement)) for part in cols(columns)
    ]
    return concat_ws(separator, *parts)


def matches(value: ColumnOrName, pattern: str, whole: bool = True) -> Column:
    """Check for a full regex match, or a prefix match if ``whole`` is false. Null never matches.

    The value is cast to a string. ``\\w``, ``\\d`` and ``\\s`` are Unicode-aware.
    """
    end_anchor = r"\z" if whole else ""
    return holds(col(value).cast("string").rlike(rf"(?U)\A(?:{pattern}){end_anchor}"))


def contains_any(text: ColumnOrName, phrases: Sequence[str]) -> Column:
    """Check whether a string contains any of the phrases, ignoring case. Null never matches."""
    if not phrases:
        return lit(False)
    return holds(col(text).rlike("(?iu)" + "|".join(map(re.escape, phrases))))
