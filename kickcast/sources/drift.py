"""Handle schema drift by reconciling column types between a stored table and incoming rows."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import any_of

# Columns may be widened in this order. No other type change preserves the meaning of stored values.
TYPE_WIDENING_ORDER = ("int", "bigint", "double")
# A double represents every integer up to this magnitude exactly.
_MAX_EXACT_INT_IN_DOUBLE = 2**53
# The type of a column that contains only untyped nulls.
_NULL_TYPE = "void"


class TypeChange(NamedTuple):
    column: str
    stored: str
    incoming: str

    def __str__(self) -> str:
        return (
            f"{self.column} is stored as {self.stored} but arrives as {self.incoming}"
        )

    def common_type(self) -> str | None:
        types = {self.stored, self.incoming} - {_NULL_TYPE}
        if len(types) == 1:
            return types.pop()
        return (
            max(types, key=TYPE_WIDENING_ORDER.index)
            if types <= set(TYPE_WIDENING_ORDER)
            else None
        )


class TypeDriftError(TypeError):
    """Raised when stored and incoming column types cannot be reconciled losslessly."""

    def __init__(self, changes: list[TypeChange], reason: str):
        super().__init__(f"{'; '.join(map(str, changes))}: {reason}.")
        self.changes = changes


def resolve_common_types(stored: DataFrame, incoming: DataFrame) -> dict[str, str]:
    """Return the wider type for each column whose types differ, or raise ``TypeDriftError``.

    Widening is based on the schemas, so even an empty batch can trigger it. Values are only checked
    for bigint-to-double casts, where file statistics almost always avoid a full scan.
    """
    new_types = {name.lower(): dtype for name, dtype in incoming.dtypes}
    columns = [
        (name, dtype, new_types.get(name.lower(), dtype))
        for name, dtype in stored.dtypes
    ]
    changes = [TypeChange(name, old, new) for name, old, new in columns if old != new]
    if incompatible := [change for change in changes if change.common_type() is None]:
        raise TypeDriftError(incompatible, "neither type widens to the other")
    for df, type_pair in (
        (stored, ("bigint", "double")),
        (incoming, ("double", "bigint")),
    ):
        double_casts = [change for change in changes if change[1:] == type_pair]
        out_of_range = [
            ~F.col(c.column).between(
                -_MAX_EXACT_INT_IN_DOUBLE, _MAX_EXACT_INT_IN_DOUBLE
            )
            for c in double_casts
        ]
        if double_casts and not df.filter(any_of(out_of_range)).isEmpty():
            raise TypeDriftError(
                double_casts, "some whole numbers are too large for a double"
            )
    return {change.column: change.common_type() for change in changes}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    casts = {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    return df.withColumns(casts) if casts else df
