"""Small combinators for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_HASH = "_key_hash"


def total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return whether all the columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct, with its fields as columns."""
    return F.inline(F.array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so the optimizer can't inline them in later filters."""
    return explode_structs([record(**columns)])


def hash_prefixed_key(key: Sequence[str]) -> list[Column | str]:
    """Prefix ``key`` with its hash to speed up sort-based grouping without changing the groups.

    Spark sorts by a prefix of the first column and compares full rows only on ties. League names
    tie frequently, whereas a hash of the full key rarely does.
    """
    return [F.xxhash64(*key).alias(KEY_HASH), *key]


def lookup_literal(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a mapping of literals, returning null if it is not found."""
    return F.coalesce(
        *[F.when(key == map_key, value) for map_key, value in mapping.items()]
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
