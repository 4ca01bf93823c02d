"""Helpers for cluster utilization: concurrent jobs, input repartitioning and skewed joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate number of rows per side in each tile of a join key.
TILE_ROWS = 500


def run_concurrently(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Submit the Spark jobs of independent branches concurrently; return their results in order.

    All branches run to completion before the first failure, if any, is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(branches), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(branch))
            for branch in branches
        ]
    return [future.result() for future in futures]


def repartition_to_cores(documents: DataFrame) -> DataFrame:
    """Repartition a document scan if it has fewer partitions than there are cores to parse it.

    Large inputs already have enough partitions and are parsed without a shuffle.
    """
    if documents.isStreaming:
        return documents
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(cores)
        if documents.rdd.getNumPartitions() < cores
        else documents
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key with a potentially skewed DataFrame.

    Spark only splits a skewed join if both sides come directly from a shuffle, and it does not
    shuffle a side that is already partitioned by the join key. Coalescing to the same number of
    partitions moves no data, but discards the known output partitioning.
    """
    return aggregated_df.coalesce(shuffle_partitions(aggregated_df.sparkSession))


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on keys that may have many rows on both sides.

    Adaptive query execution detects skew by input size, but the cost of a many-to-many key is in
    its output. Each key's rows are salted and replicated into a grid of tiles that are joined
    independently. All rows of a key, on both sides, must have the same ``left_rows`` and
    ``right_rows``: the key's approximate row count on each side.
    """
    tile_keys = [*on, "left_band", "right_band"]
    # Fix the partition count, or small inputs with large outputs would be coalesced into one task.
    num_partitions = shuffle_partitions(left.sparkSession)

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_bands, num_other_bands = (
            F.ceil(F.col(f"{s}_rows") / tile_rows) for s in (side, other_side)
        )
        replicated = df.select(
            "*",
            F.pmod(F.xxhash64(*df.columns), num_bands).alias(f"{side}_band"),
            F.explode(F.sequence(F.lit(0), num_other_bands - 1)).alias(
                f"{other_side}_band"
            ),
        )
        return replicated.drop("left_rows", "right_rows").repartition(
            num_partitions, *tile_keys
        )

    joined = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("left_band", "right_band")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
