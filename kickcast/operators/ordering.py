"""Row numbering and running aggregates over data that is too large for a single task.

A plain window sends a whole group, or the whole table if unpartitioned, to one task. These
operators instead range-partition the rows into blocks of similar size, compute within each block,
and propagate a small summary to later blocks. The blocks are materialized, so that the summaries
and the rows stay consistent even when tasks are retried. Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickcast.functions.columns import KEY_HASH, hash_prefixed_key
from kickcast.parallelism import prepare_for_skew_join
from kickcast.scratch import materialize, materialize_measured

BLOCK = "_block"
# Inputs up to this row count are too small to be worth splitting into blocks.
BLOCK_ROWS = 10_000

Order = Sequence[Column | str]


def with_block_id(rows: DataFrame, order: Order) -> DataFrame:
    """Add ``BLOCK``, a range partition id that is non-decreasing in ``order``."""
    return materialize(_range_partition(rows, order))


def with_global_row_number(
    rows: DataFrame, order: Order, output_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order``, which must have no ties."""
    rows, metrics = materialize_measured(rows, rows=F.count("*"))
    if metrics["rows"] > block_rows:
        return with_block_and_row_number(rows, order, output_col).drop(BLOCK)
    single_partition = rows.coalesce(1).sortWithinPartitions(*order)
    return single_partition.withColumn(output_col, _row_index_in_partition() + 1)


def with_block_and_row_number(
    rows: DataFrame, order: Order, output_col: str
) -> DataFrame:
    """Like ``with_block_id``, but also add consecutive row numbers by ``order``, starting at 1."""
    sorted_rows = _range_partition(rows, order).sortWithinPartitions(*order)
    indexed = sorted_rows.withColumn(output_col, _row_index_in_partition())
    blocks, metrics = materialize_measured(indexed, last_block=F.max(BLOCK))
    # Collects only one count per shuffle partition.
    block_sizes = (
        dict(blocks.groupBy(BLOCK).count().collect()) if metrics["last_block"] else {}
    )
    preceding_sizes = [
        block_sizes.get(block, 0) for block in range(metrics["last_block"] or 0)
    ]
    offsets = F.lit(list(accumulate(preceding_sizes, initial=1)))
    return blocks.withColumn(output_col, F.col(output_col) + offsets[F.col(BLOCK)])


def with_running_total(
    blocks: DataFrame,
    within: Sequence[str],
    order: Order,
    output_col: str,
    weight: Column,
) -> DataFrame:
    """Add each group's cumulative sum of ``weight`` by ``order``, including the current row.

    ``blocks`` must be range-partitioned by ``order``, or by ``within`` and then ``order``.
    """
    partition_cols = [*within, BLOCK]
    offsets = (
        blocks.groupBy(*partition_cols)
        .agg(F.sum(weight).alias("_own"))
        .select(
            *partition_cols,
            F.sum("_own")
            .over(preceding_rows_window(within, [BLOCK]))
            .alias("_carried"),
        )
        .dropna(subset="_carried")
    )
    block_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.withColumn(output_col, F.sum(weight).over(block_window))
        .join(offsets, partition_cols, "left")
        .withColumn(output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0)))
        .drop(BLOCK, "_carried")
    )


def with_row_number(
    blocks: DataFrame, within: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Number each group's rows by ``order``, starting at 1; see ``with_running_total``."""
    return with_running_total(blocks, within, order, output_col, F.lit(1))


def with_last_known(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the last non-null ``values`` from the preceding rows of each row's group."""
    blocks = with_block_id(rows, [*within, *order])
    partition_cols = [*within, BLOCK]
    last_value_aggs = [
        F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias(name)
        for name, value in values.items()
    ]
    preceding_blocks = preceding_rows_window(within, [BLOCK])
    carryover_cols = {
        f"_carried_{name}": F.last(name, True).over(preceding_blocks) for name in values
    }
    # Only groups that span a block boundary carry values over, so at most one row per block remains.
    carryover = (
        blocks.groupBy(*partition_cols)
        .agg(*last_value_aggs)
        .withColumns(carryover_cols)
        .drop(*values)
        .dropna("all", subset=list(carryover_cols))
    )
    preceding_rows = preceding_rows_window(partition_cols, order)
    in_block_cols = {
        name: F.last(value, True).over(preceding_rows) for name, value in values.items()
    }
    return (
        blocks.withColumns(in_block_cols)
        .join(carryover, partition_cols, "left")
        .withColumns({name: F.coalesce(name, f"_carried_{name}") for name in values})
        .drop(BLOCK, *carryover_cols)
    )


def exact_medians(
    rows: DataFrame, within: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median of ``value_col`` without collecting its values in one task."""
    value_counts = rows.groupBy(*within, value_col).agg(F.count("*").alias("_copies"))
    blocks = with_block_id(value_counts, [*within, value_col])
    group_sizes = blocks.groupBy(*within).agg(F.sum("_copies").alias("_size"))
    ranked = with_running_total(
        blocks, within, [value_col], "_through", F.col("_copies")
    )
    # A value is in the middle if at most half of the group lies on either side of it.
    is_middle = F.col("_size").between(
        2 * (F.col("_through") - F.col("_copies")), 2 * F.col("_through")
    )
    middle_values = ranked.join(
        prepare_for_skew_join(group_sizes), list(within)
    ).filter(is_middle)
    return middle_values.groupBy(*within).agg(F.avg(value_col).alias(output_col))


def first_per_group(rows: DataFrame, within: Sequence[str], order: Order) -> DataFrame:
    """Keep each group's first row. Spark also applies this group limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(KEY_HASH, *within).orderBy(*order)
    )
    ranked = rows.select("*", hash_prefixed_key(within)[0]).withColumn(
        "_place", row_number
    )
    return ranked.filter(F.col("_place") == 1).drop("_place", KEY_HASH)


def with_range_partitioned_window(
    rows: DataFrame,
    within: Sequence[str],
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Apply ``window_fn`` over small groups, leaving the rows range-partitioned by ``within``.

    Unlike hash partitioning, this co-locates related groups, so their common columns compress well
    in the shuffle and in files. ``rows`` is read twice, since the range boundaries are sampled.
    """
    partitioned = rows.repartitionByRange(*within).select(
        "*", hash_prefixed_key(within[:2])[0]
    )
    return partitioned.withColumn(
        output_col, window_fn(Window.partitionBy(KEY_HASH, *within))
    ).drop(KEY_HASH)


def preceding_rows_window(within: Sequence[str], order: Order) -> WindowSpec:
    """Return a plain window over a group's preceding rows. Use only for small groups."""
    return (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _row_index_in_partition() -> Column:
    """Return the 0-based row index per partition: the low 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def _range_partition(rows: DataFrame, order: Order) -> DataFrame:
    return rows.repartitionByRange(*order).withColumn(BLOCK, F.spark_partition_id())
