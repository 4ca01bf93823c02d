"""Align two tokenizers over a corpus and count token co-occurrences.

A *link* connects an A token and a B token whose byte ranges overlap. The first pass aligns all texts
and counts id pairs per task. A minimal perfect hash is built over the distinct pairs, and the partial
counts become dense vectors indexed by it, which are summed by tree aggregation. The second pass
aligns the texts again and looks up their links. Texts and individual links are never shuffled.

Pairs are sharded by B id, so the maximum count for each B id can be computed within one shard. The
number of pairs is bounded by vocabulary size, not corpus size. If the table is still too large for
one broadcast, shards are broadcast in sequential batches called *volumes*, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.columns import record
from kickcast.llm.documents import (
    stored,
    materialize_with_count,
    unique_column_name,
    with_results,
)
from kickcast.llm.perfect_hash import UNKNOWN, PerfectHash, build_shard
from kickcast.llm.token_links import B_BITS, Aligner, check_byte_bpe
from kickcast.llm.vocabularies import broadcast_vocabulary
from kickcast.llm.words import (
    SLICE_BYTES,
    release_memory,
    slice_udf,
    slices,
    struct_array,
)
from kickcast.scratch import IterationCheckpointer, materialize_measured

_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_LOOKUP_COLUMNS = ["n_best", "count_sum"]
_VECTOR_SCHEMA = "shard int, branch int, counts array<long>"


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B)."""

    byte_bpe_path: str
    piece_model_path: str

    def shared(self, spark: SparkSession) -> Callable[[], Aligner]:
        vocab_a, vocab_b = (
            broadcast_vocabulary(spark, path)
            for path in (self.byte_bpe_path, self.piece_model_path)
        )
        check_byte_bpe(vocab_a.value)
        return lambda: Aligner(vocab_a.value, vocab_b.value)


@dataclass(frozen=True)
class TableLimits:
    """Pairs per shard, pairs per broadcast volume, and the tree aggregation fan-in.

    Each pair takes 21 bytes in a volume. These limits bound memory use and do not affect results.
    """

    shard_pairs: int = 1 << 14
    volume_pairs: int = 1 << 21
    fan_in: int = 64


def count_links(
    docs: DataFrame, tokenizers: TokenizerPair, limits: TableLimits = TableLimits()
) -> DataFrame:
    """Count links per id pair and return a lookup table that can be saved and reused on other texts.

    The table has one row per hash ``shard``, with its ``pilots`` and slot-indexed ``keys`` and
    ``counts``. Use ``explode_link_counts`` to inspect it. Every row of ``docs`` is counted, including
    duplicates. Texts without tokens contribute nothing, and the table is empty if there are no links.
    """
    partial_counts = stored(
        _count_pairs_per_task(
            docs, tokenizers.shared(docs.sparkSession), limits.volume_pairs
        )
    )
    pairs, pair_count = materialize_with_count(partial_counts.select("key").distinct())
    # With a power-of-two shard count, a key's shard depends only on its B id.
    num_shards = 1 << (pair_count // limits.shard_pairs).bit_length()
    pairs_by_shard = pairs.withColumn(
        "shard", (F.col("key") % num_shards).cast("int")
    ).groupBy("shard")
    shard_hashes = pairs_by_shard.applyInArrow(
        _build_shard_hash, "shard int, pilots array<int>, keys array<long>"
    )
    hashes = stored(shard_hashes.withColumn("shards", F.lit(num_shards)))

    volume_results = [
        _build_count_vectors(partial_counts, volume)
        for volume in _split_into_volumes(hashes, limits)
    ]
    vectors, max_branch = volume_results[0]
    for volume_vectors, volume_max_branch in volume_results[1:]:
        vectors = vectors.union(volume_vectors)
        max_branch = max(max_branch, volume_max_branch)
    while max_branch:
        regrouped = vectors.withColumn(
            "branch", (F.col("branch") / limits.fan_in).cast("int")
        )
        vectors = regrouped.groupBy("shard", "branch").applyInArrow(
            _sum_vectors, _VECTOR_SCHEMA
        )
        max_branch //= limits.fan_in
    return stored(hashes.join(vectors.drop("branch").hint("merge"), "shard"))


def explode_link_counts(link_counts: DataFrame) -> DataFrame:
    """Explode ``count_links`` output into one row per (``a_id``, ``b_id``) with its ``count``."""
    return link_counts.select(F.inline(F.arrays_zip("keys", "counts"))).select(
        F.shiftright("keys", B_BITS).alias("a_id"),
        F.col("keys").bitwiseAND((1 << B_BITS) - 1).alias("b_id"),
        F.col("counts").alias("count"),
    )


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    link_counts: DataFrame | None = None,
    limits: TableLimits = TableLimits(),
) -> DataFrame:
    """Align each text and score its links against ``link_counts`` (computed from ``docs`` by default).

    A space is prepended for tokenizer A; tokenizer B adds its own. Special-token strings are treated
    as plain text. A group ends wherever an A token and a B token end at the same byte. Adds or replaces
    ``groups`` (ids formatted as ``a1,a2|b1;a3|b2,b3``; see ``parse_groups``), ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair has the maximum count for its B id, ties
    included) and ``count_sum``. Pairs missing from ``link_counts`` have count zero and are never best.

    Null or empty texts have no tokens and yield zero counts and an empty string. So do texts that do
    not round-trip through tokenization, such as those containing ``▁`` or invalid UTF-8. Long
    texts are aligned in full, duplicate rows get identical results, and empty input produces empty
    output.
    """
    if link_counts is None:
        link_counts = count_links(docs, tokenizers, limits)
    make_aligner = tokenizers.shared(docs.sparkSession)
    totals_col = unique_column_name(docs, "carried")
    zero = F.lit(0).cast("long")

    def accumulate_totals(result: Column) -> dict[str, Column]:
        return {
            name: F.col(totals_col)[name] + result[name] for name in _LOOKUP_COLUMNS
        }

    def build_output(result: Column) -> dict[str, Column]:
        return {
            name: result[name] for name in ["groups", *_SIZE_COLUMNS]
        } | accumulate_totals(result)

    df = docs.withColumn(totals_col, record(n_best=zero, count_sum=zero))
    checkpointer = IterationCheckpointer()
    *earlier_volumes, last_volume = _split_into_volumes(link_counts, limits)
    for volume in map(_broadcast_volume, earlier_volumes):
        alignment = _alignment_column(make_aligner, volume)
        updated_df = with_results(
            df,
            alignment,
            lambda result: {totals_col: record(**accumulate_totals(result))},
        )
        df, _ = checkpointer.store(updated_df, rows=F.count("*"))
        volume.destroy()
    return with_results(
        df,
        _alignment_column(make_aligner, _broadcast_volume(last_volume)),
        build_output,
    ).drop(totals_col)


def parse_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with ``a_ids`` and ``b_ids``."""

    def parse_ids(group: Column, side: int) -> Column:
        return F.split(F.split(group, r"\|")[side], ",").cast("array<int>")

    group_strings = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        group_strings,
        lambda group: record(a_ids=parse_ids(group, 0), b_ids=parse_ids(group, 1)),
    )


def _valid_text() -> Column:
    return F.try_validate_utf8("text")


def _count_pairs_per_task(
    docs: DataFrame, make_aligner: Callable[[], Aligner], max_pairs: int
) -> DataFrame:
    """Pre-aggregate link counts by pair in each task, flushing when the buffer exceeds ``max_pairs``."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        buffer = pa.schema({"key": pa.int64(), "links": pa.int64()}).empty_table()
        for texts in (
            batch[0][chunk] for batch in batches for chunk in slices(batch[0])
        ):
            aligner = aligner or make_aligner()
            alignment = aligner.align(texts)
            chunk_counts = pa.table(
                {"key": alignment.pair_keys(), "links": alignment.occurrences()}
            )
            pairs = pa.concat_tables([buffer, chunk_counts]).group_by(
                "key", use_threads=False
            )
            buffer = pairs.aggregate([("links", "sum")]).rename_columns(
                {"links_sum": "links"}
            )
            if len(buffer) > max_pairs:
                yield from buffer.to_batches()
                buffer = buffer[:0]
        yield from buffer.to_batches()
        aligner = alignment = None
        release_memory()

    return (
        docs.select(_valid_text())
        .mapInArrow(count_pairs, "key long, links long")
        .filter("links > 0")
    )


def _build_shard_hash(pairs: pa.Table) -> pa.Table:
    pilots, keys = build_shard(pairs["key"].to_numpy())
    return pa.table({"shard": pairs["shard"][:1], "pilots": [pilots], "keys": [keys]})


def _split_into_volumes(shards_df: DataFrame, limits: TableLimits) -> list[DataFrame]:
    """Pack consecutive shards into volumes within the size limit; an oversized shard gets its own."""
    start_shards, remaining_capacity = [0], limits.volume_pairs
    for shard, size in sorted(shards_df.select("shard", F.size("pilots")).collect()):
        if size > remaining_capacity and remaining_capacity < limits.volume_pairs:
            start_shards, remaining_capacity = [
                *start_shards,
                shard,
            ], limits.volume_pairs
        remaining_capacity -= size
    shard = F.col("shard")
    volumes = [
        shards_df.filter((shard >= low) & (shard < high))
        for low, high in pairwise(start_shards)
    ]
    return [*volumes, shards_df.filter(shard >= start_shards[-1])]


def _broadcast_volume(volume: DataFrame) -> Broadcast:
    """Broadcast a volume as a dict of concatenated shard arrays. Shards outside it have size zero."""
    table = volume.toArrow().sort_by("shard")
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    shard_ids = columns.pop("shard").to_numpy()
    num_shards = columns.pop("shards").to_numpy()
    arrays = {name: column.flatten().to_numpy() for name, column in columns.items()}
    arrays["sizes"] = np.zeros(num_shards.max(initial=1), np.int64)
    arrays["sizes"][shard_ids] = columns["keys"].value_lengths().to_numpy()
    if "counts" in arrays:
        b_ids = arrays["keys"] & (1 << B_BITS) - 1
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, arrays["counts"])
        arrays["is_best"] = arrays["counts"] == max_counts[b_ids]
    return volume.sparkSession.sparkContext.broadcast(arrays)


def _load_perfect_hash(volume: Broadcast) -> PerfectHash:
    return PerfectHash(*(volume.value[name] for name in ("sizes", "pilots", "keys")))


def _build_count_vectors(
    partial_counts: DataFrame, hashes: DataFrame
) -> tuple[DataFrame, int]:
    """Return the aggregation leaves (a dense vector per task and shard) and their max partition id."""
    volume = _broadcast_volume(hashes)

    def scatter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_hash = _load_perfect_hash(volume)
        counts = np.zeros(len(pair_hash.keys), np.int64)
        for batch in batches:
            slots = pair_hash.slots(batch["key"].to_numpy())
            np.add.at(
                counts,
                slots[slots != UNKNOWN],
                batch["links"].to_numpy()[slots != UNKNOWN],
            )
        for shard, vector in enumerate(np.split(counts, np.cumsum(pair_hash.sizes))):
            if vector.any():
                yield pa.record_batch(
                    {"shard": pa.array([shard], pa.int32()), "counts": [vector]}
                )

    vectors = partial_counts.mapInArrow(scatter_counts, "shard int, counts array<long>")
    leaves = vectors.select("shard", F.spark_partition_id().alias("branch"), "counts")
    leaves, metrics = materialize_measured(leaves, last=F.max("branch"))
    volume.destroy()
    return leaves, metrics["last"] or 0


def _sum_vectors(vectors: pa.Table) -> pa.Table:
    total = sum(vector.values.to_numpy() for vector in vectors["counts"])
    return vectors[:1].drop_columns("counts").append_column("counts", pa.array([total]))


def _alignment_column(make_aligner: Callable[[], Aligner], volume: Broadcast) -> Column:
    """Return a struct column with each text's alignment and its link statistics from one volume."""

    def make_align_fn() -> Callable[[pa.Array], pa.Array]:
        aligner = make_aligner()
        pair_hash = _load_perfect_hash(volume)
        # Unknown pairs map to an extra zero-valued slot at the end.
        counts, is_best = (
            np.append(volume.value[name], 0) for name in ("counts", "is_best")
        )

        def align_batch(texts: pa.Array) -> pa.Array:
            alignment = aligner.align(texts)
            slots = pair_hash.slots(alignment.pair_keys())
            ends_a = alignment.ends_a
            ends_b = alignment.ends_b
            link_metrics = (
                ends_a,
                ends_b,
                ends_a & ends_b,
                ends_a | ends_b,
                is_best[slots],
                counts[slots],
            )
            totals = dict(
                zip(
                    [*_SIZE_COLUMNS, *_LOOKUP_COLUMNS],
                    map(alignment.totals, link_metrics),
                )
            )
            return struct_array(groups=alignment.groups(), **totals)

        return align_batch

    totals_schema = ", ".join(
        f"{name} long" for name in [*_SIZE_COLUMNS, *_LOOKUP_COLUMNS]
    )
    return slice_udf(make_align_fn, f"groups string, {totals_schema}", SLICE_BYTES)(
        _valid_text()
    )
