"""Joins that stay balanced when one key holds much of a table."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    isnotnull,
    last,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from millrace.functions.columns import ColumnOrName, Names, all_of, as_list, col, cols
from millrace.functions.predicates import all_not_null
from millrace.operators.frames import other_columns, require_columns
from millrace.operators.skew import (
    SALT_COLUMN,
    find_hot_key_hashes,
    is_broadcastable,
    add_join_salt,
)
from millrace.storage import materialize


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row, or a few, per key.

    The keys that are hot in the table ``hot_in`` are salted. Pass ``rows`` itself, or the table
    that they come from if that is cheaper to scan. It is not scanned if it or the lookup is small.

    Adaptive execution does the rest: it broadcasts a lookup whose measured size is small, and
    splits any partition that is still very large. It can split one only if both sides come straight
    from a shuffle, which a lookup that was just grouped by the key would skip. Comparing keys
    null-safely gives the join a partitioning of its own. For the same reason, do not feed one
    lookup straight into another on the same key; combine the two lookup tables first.

    Null keys match each other only with ``match_nulls``. ``where`` further limits the matches.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup is left, inner, left_semi or left_anti, not {how!r}"
        )
    keys = as_list(on)
    require_columns(rows, keys)
    require_columns(lookup, keys)
    if not match_nulls:
        lookup = lookup.filter(all_not_null(keys))
    alike = rows.select(*cols(keys)).dtypes == lookup.select(*cols(keys)).dtypes
    may_pile_up = (
        hot_in is not None
        and not is_broadcastable(hot_in)
        and not is_broadcastable(lookup)
    )
    if may_pile_up and alike and (hot := find_hot_key_hashes(hot_in, keys)):
        rows, lookup = add_join_salt(rows, lookup, keys, hot)
        keys = [*keys, SALT_COLUMN]
    renamed = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        col(key).eqNullSafe(col(other)) for key, other in renamed.items()
    )
    if where is not None:
        condition &= where
    joined = rows.join(lookup.withColumnsRenamed(renamed), condition, how)
    return joined.drop(SALT_COLUMN, *renamed.values())


def having_key(
    rows: DataFrame, other: DataFrame, on: Names, **options: Any
) -> DataFrame:
    """Keep the rows whose key occurs in ``other``; the options are those of :func:`lookup_join`."""
    return lookup_join(
        rows, other.select(*cols(on)).distinct(), on, "left_semi", **options
    )


def anti_join(
    rows: DataFrame, other: DataFrame, on: Names, **options: Any
) -> DataFrame:
    """Keep the rows whose key is not in ``other``; the options are those of :func:`lookup_join`."""
    return lookup_join(
        rows, other.select(*cols(on)).distinct(), on, "left_anti", **options
    )


def flag_key_exists(
    rows: DataFrame, other: DataFrame, on: Names, name: str, **options: Any
) -> DataFrame:
    """Flag the rows whose key occurs in ``other``; the options are those of :func:`lookup_join`."""
    keys = other.select(*cols(on)).distinct().withColumn(name, lit(True))
    return lookup_join(rows, keys, on, **options).withColumn(
        name, col(name).isNotNull()
    )


def nest_join(
    parents: DataFrame, children: DataFrame, on: Names, name: str, fields: Sequence[str]
) -> DataFrame:
    """Give each parent its children as an array of structs, sorted by ``fields``; empty if none.

    A parent's children end up in one value, so this suits documents such as an order with its
    lines. Use :func:`nest_join_in_parts` where a parent can have more than a value should hold.
    """
    # Lists do not shrink by being collected early, so the plain rows are shuffled instead.
    families = children.repartition(*cols(on)).groupBy(*cols(on))
    nested = families.agg(sort_array(collect_list(struct(*cols(fields)))).alias(name))
    joined = parents.join(nested, as_list(on), "left")
    return joined.withColumn(name, coalesce(col(name), array()))


def nest_join_in_parts(
    parents: DataFrame,
    children: DataFrame,
    on: Names,
    name: str,
    fields: Sequence[str],
    part_size: int,
) -> DataFrame:
    """Do :func:`nest_join`, but deal a large family over several rows, numbered from 0 as ``part``.

    Children are dealt by a hash of their ``fields``, on average ``part_size`` to a row at most.
    """
    counts = children.groupBy(*cols(on)).agg(
        ceil(count("*") / part_size).alias("_parts")
    )
    large = materialize(counts.filter(F.col("_parts") > 1))
    parts = coalesce("_parts", lit(1))
    dealt = lookup_join(children, large, on, hot_in=children)
    dealt = dealt.withColumn("part", pmod(xxhash64(*cols(fields)), parts))
    split = lookup_join(parents, large, on)
    split = split.withColumn("part", explode(sequence(lit(0), parts - 1))).drop(
        "_parts"
    )
    return nest_join(split, dealt, [*as_list(on), "part"], name, fields)


def as_of_day_join(
    facts: DataFrame,
    versions: DataFrame,
    on: Names,
    day: str,
    opened: str,
    how: str = "left",
    *,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Give each fact the latest version of its key that was ``opened`` on or before its ``day``.

    ``versions`` has at most one row per key and day. A range join would compare every fact of a
    key with every version of it. Here each distinct pair of key and day is resolved once, in a
    window that the calendar bounds, and facts find their pair by equality. ``pairs`` may be a
    table that has all those pairs and is cheaper to read than ``facts``.
    """
    pair = [*as_list(on), day]
    pairs = facts if pairs is None else pairs
    asked = pairs.select(*cols(pair)).distinct()
    answers = as_of_day_merge(asked, versions, on, day, opened, "inner")
    return lookup_join(facts, answers, pair, how, hot_in=pairs)


def as_of_day_merge(
    days: DataFrame,
    versions: DataFrame,
    on: Names,
    day: str,
    opened: str,
    how: str = "left",
) -> DataFrame:
    """Do :func:`as_of_day_join` in a single shuffle, for a table with one row per key and day."""
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    keys = as_list(on)
    version = struct(*cols(other_columns(versions, *keys))).alias("_version")
    openings = versions.filter(all_not_null([*keys, opened])).select(
        *cols(keys), col(opened).alias(day), lit(False).alias("_asked"), version
    )
    so_far = (
        Window.partitionBy(*cols(keys))
        .orderBy(col(day), "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answers = (
        openings.unionByName(
            days.withColumn("_asked", lit(True)), allowMissingColumns=True
        )
        .withColumn("_version", last("_version", ignorenulls=True).over(so_far))
        .filter("_asked")
    )
    if how == "inner":
        answers = answers.filter(isnotnull("_version"))
    return answers.select(*cols(days.columns), "_version.*")


def valid_at_join(
    facts: DataFrame,
    versions: DataFrame,
    on: Names,
    time: ColumnOrName,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    **options: Any,
) -> DataFrame:
    """Give each fact the version with ``valid_from <= time < valid_to``; a null end is open.

    This is for dimensions versioned by load, where a key has at most one version per load. The
    options are those of :func:`lookup_join`.
    """
    time = col(time)
    valid = (col(valid_from) <= time) & (
        col(valid_to).isNull() | (time < col(valid_to))
    )
    return lookup_join(facts, versions, on, where=valid, **options)
