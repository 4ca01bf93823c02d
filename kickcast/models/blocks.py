"""A sparse matrix cached on the executors for repeated matrix-vector multiplication.

Nodes are indexed and partitioned into blocks, and a vector is one array per ``block``. Entries are
shuffled once, to the block of their row. During multiplication, blocks exchange only the vector
elements they need, in a precomputed order, so node keys and entries are never reshuffled.
Vector operations are SQL expressions, which are much faster to build in a loop than Python lambdas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.operators.ordering import with_global_row_number
from kickcast.scratch import materialize_measured

# Target average number of entries per block, used to choose the number of nodes per block.
BLOCK_ENTRIES = 100_000


@dataclass(frozen=True)
class BlockMatrix:
    """A matrix built by ``block_matrix``. ``blocks`` has a vector for each extra node column."""

    nodes: DataFrame
    blocks: DataFrame
    partitions: int

    def times(self, vectors: DataFrame, vector: str, coefficient: str) -> DataFrame:
        """Return ``blocks`` with a ``product`` column: the ``coefficient`` matrix times ``vector``."""
        blocks_with_vector = self.beside(
            self.blocks, vectors.selectExpr("block", f"{vector} AS _known")
        )
        values = "transform(route.slots, slot -> _known[slot])"
        message = f"struct(route.target AS block, block AS source, {values} AS numbers)"
        incoming_values = (
            blocks_with_vector.selectExpr(
                f"inline(transform(_routes, route -> {message}))"
            )
            .repartition(self.partitions, "block")
            .groupBy("block")
            .agg(
                F.expr(
                    f"flatten({_collect_sorted('source', 'numbers')}.numbers) AS _inbox"
                )
            )
        )
        term = f"entry.{coefficient} * _inbox[entry.pick]"
        row_sums = f"transform(_rows, cells -> aggregate(cells, 0D, (total, entry) -> total + {term}))"
        joined = self.blocks.join(incoming_values.hint("shuffle_hash"), "block", "left")
        return joined.selectExpr("*", f"{row_sums} AS product")

    def beside(self, blocks: DataFrame, vectors: DataFrame) -> DataFrame:
        """Co-partition and join ``vectors`` with ``blocks``, or with a product derived from them."""
        repartitioned = vectors.repartition(self.partitions, "block")
        return blocks.join(repartitioned.hint("shuffle_hash"), "block")

    def by_node(self, vectors: DataFrame) -> DataFrame:
        """Return one row per node with its element of each vector."""
        elements = F.posexplode(F.arrays_zip(*vectors.drop("block").columns))
        exploded = vectors.select("block", elements.alias("slot", "own"))
        joined = self.nodes.join(
            exploded.select("block", "slot", "own.*"), ["block", "slot"]
        )
        return joined.drop("block", "slot")


@contextmanager
def block_matrix(
    nodes: DataFrame, entries: DataFrame, block_entries: int = BLOCK_ENTRIES
) -> Iterator[BlockMatrix]:
    """Build a matrix and cache it until the context exits. Materialize any results needed later.

    ``nodes`` has one row per ``node``. If it has a ``group`` column, nodes in the same group are
    co-located, which reduces shuffle traffic without affecting products. ``entries`` has ``node``,
    ``other`` and one or more coefficient columns, and should be materialized.
    """
    order = ["group", "node"] if "group" in nodes.columns else ["node"]
    constant_cols = nodes.drop(*order).columns
    coefficient_cols = entries.drop("node", "other").columns
    indexed_nodes, node_metrics = materialize_measured(
        with_global_row_number(nodes, order, "place").drop("group"), nodes=F.count("*")
    )
    for endpoint in ("other", "node"):
        lookup = indexed_nodes.select(F.col("node").alias(endpoint), "place").hint(
            "shuffle_hash"
        )
        entries = (
            entries.join(lookup, endpoint)
            .drop(endpoint)
            .withColumnRenamed("place", endpoint)
        )
    entries, entry_metrics = materialize_measured(entries, entries=F.count("*"))
    block_size = max(
        block_entries
        * node_metrics["nodes"]
        // max(entry_metrics["entries"], node_metrics["nodes"], 1),
        1,
    )
    n_blocks = max(math.ceil(node_metrics["nodes"] / block_size), 1)
    n_partitions = max(
        n_blocks // 8, min(n_blocks, nodes.sparkSession.sparkContext.defaultParallelism)
    )

    def to_block_and_slot(index_col: str) -> dict[str, Column]:
        slot = ((F.col(index_col) - 1) % block_size).cast("int")
        return {"block": F.expr(f"({index_col} - 1) div {block_size}"), "slot": slot}

    node_slots = indexed_nodes.withColumns(to_block_and_slot("place")).drop("place")
    cells = entries.withColumns(to_block_and_slot("node"))
    # Each block receives the vector elements it needs in node order.
    input_index = F.dense_rank().over(Window.partitionBy("block").orderBy("other")) - 1
    indexed_cells = (
        cells.unionByName(
            node_slots.drop("node"), allowMissingColumns=True
        ).repartition(n_partitions, "block")
        # Node rows have a null ``other`` and take the first rank, so shift the index by one.
        .withColumn("pick", input_index - 1)
    )
    entry = F.when(F.col("other").isNotNull(), F.struct("pick", *coefficient_cols))
    matrix_rows = indexed_cells.groupBy("block", "slot").agg(
        F.sort_array(F.collect_list(entry)).alias("_rows"),
        *[F.max(name).alias(name) for name in constant_cols],
    )
    vectors = [
        F.expr(_collect_sorted("slot", name))[name].alias(name)
        for name in ["_rows", *constant_cols]
    ]
    routes = (
        cells.select(F.col("block").alias("target"), "other")
        .distinct()
        .withColumns(to_block_and_slot("other"))
        .repartition(n_partitions, "block")
        .groupBy("block", "target")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
        .groupBy("block")
        .agg(F.expr(_collect_sorted("target", "slots")).alias("_routes"))
    )
    blocks = (
        matrix_rows.groupBy("block")
        .agg(*vectors)
        .join(routes.hint("shuffle_hash"), "block", "left")
    )
    try:
        # Populate the cache so that later plans see its partitioning and avoid reshuffling it.
        blocks.persist().count()
        yield BlockMatrix(node_slots, blocks, n_partitions)
    finally:
        blocks.unpersist()


def add_scaled(vector: str, factor: float, other: str) -> str:
    """Return a SQL expression for ``vector + factor * other``."""
    return f"zip_with({vector}, {other}, (x, y) -> x + {factor}D * y)"


def dot(vector: str, other: str) -> str:
    """Return a SQL expression for a block's partial dot product."""
    return (
        f"aggregate(zip_with({vector}, {other}, (x, y) -> x * y), 0D, (x, y) -> x + y)"
    )


def peak(vector: str) -> str:
    """Return a SQL expression for a block's maximum absolute value."""
    return f"greatest(array_max({vector}), -array_min({vector}))"


def _collect_sorted(order: str, value: str) -> str:
    return f"sort_array(collect_list(struct({order}, {value})))"
