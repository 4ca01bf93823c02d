"""Key-based merges and upserts of a batch into stored rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.buckets import BucketSpec


class DuplicateKeyError(ValueError):
    """Raised when a merge source has multiple rows for the same key."""


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    duplicate = df.groupBy(*key).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"The merge key is not unique, for example {duplicate.asDict()}"
        )


def semi_join_on_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key occurs in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, key, "left_semi", null_safe=True)


def without_keys_in(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Keep the rows whose key does not occur in ``other_df`` (left anti join)."""
    return _filter_by_keys(df, other_df, key, "left_anti", null_safe)


def replace_by_key(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Drop the stored rows whose key occurs in ``batch``, then append all of ``batch``.

    The result has the columns of both sides, with missing ones filled with null. Without
    ``null_safe``, a key containing a null never matches, so such rows accumulate across runs.
    """
    retained = without_keys_in(stored, batch.select(*key).distinct(), key, null_safe)
    return retained.unionByName(batch, allowMissingColumns=True)


def replace_in_buckets(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Like ``replace_by_key``, but bucket the join by ``within`` when ``stored`` is large."""
    buckets = BucketSpec.fitting(stored)
    if not buckets.count:
        return replace_by_key(stored, batch, key)
    retained = buckets.without_keys_in(stored, batch, key, within)
    return retained.unionByName(batch, allowMissingColumns=True)


def merge_by_key(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``stored``; raise ``DuplicateKeyError`` on duplicate batch keys."""
    require_unique(batch, key)
    return replace_by_key(stored, batch, key)


def fold_by_key(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    fold: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce the batch and its matching stored rows with ``fold``; leave other rows unchanged."""
    batch_keys = batch.select(*key).distinct()
    reduced = fold(
        semi_join_on_keys(stored, batch_keys, key).unionByName(
            batch, allowMissingColumns=True
        )
    )
    return without_keys_in(stored, batch_keys, key).unionByName(reduced)


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    join_keys = other_df.select(*[F.col(name).alias(f"_key_{name}") for name in key])
    equality_op = "<=>" if null_safe else "="
    return df.join(
        join_keys,
        [F.expr(f"`{name}` {equality_op} `_key_{name}`") for name in key],
        how,
    )
