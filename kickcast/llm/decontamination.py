"""Detect benchmark text in training documents using suffix arrays of the training shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import record
from kickcast.llm.documents import (
    DOC_KEY,
    join_results,
    filter_documents,
    stored,
    materialize_and_clean_up,
    with_results,
)
from kickcast.llm.shards import (
    SHARD_BYTES,
    Shard,
    split_lowercase_words,
    map_shards,
    materialize_shards,
)
from kickcast.llm.suffix_arrays import ABSENT
from kickcast.llm.words import (
    Words,
    batch_udf,
    is_run_start,
    lengths_to_offsets,
    expand_ranges,
    slice_udf,
    struct_array,
)


@dataclass(frozen=True)
class ContaminationRules:
    """Minimum match length in words, and the percentage of matched words that flags a document.

    The benchmark is broadcast in blocks of up to ``block_bytes``, which does not affect results.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    block_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Find passages that documents share verbatim with benchmark items (``item_id``, ``text``).

    Words are runs of letters and digits, with A to Z lowercased. A passage matches if it has at
    least ``window_words`` words or covers an entire shorter item. Each task builds suffix arrays
    once over the complete documents it reads, then searches them for every suffix of every item.
    A single-block benchmark is searched without a shuffle. For larger benchmarks, the arrays are
    materialized and searched one block at a time, and the results are joined back.

    Adds or replaces ``matches``, ``longest_match``, ``n_words``, ``n_hit`` (words inside a match),
    ``item_ids`` (sorted IDs of all matching items) and ``contaminated``. ``matches`` lists each
    maximal passage once, even if several items share it: its ``doc_start`` and ``length`` in
    words, and the smallest ``item_id`` and ``item_start`` at which it occurs.

    Null texts and texts without words never match, on either side. Duplicate rows get identical
    results, and items with the same ID (including null) count as one item. Empty ``docs`` produces
    no rows, and an empty benchmark produces no matches.
    """
    items = (
        benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    spark = docs.sparkSession
    results_fn = partial(_results, rules)
    blocks = _iter_benchmark_blocks(items, rules.block_bytes)
    first_block = next(blocks)
    second_block = next(blocks, None)
    if second_block is None:
        block = spark.sparkContext.broadcast(first_block)
        return with_results(
            docs, _search_texts(block, id_type, rules.window_words), results_fn
        )
    blocks = chain([first_block, second_block], blocks)
    search = partial(_search_stored_shards, docs, blocks, id_type, rules.window_words)
    return join_results(docs, materialize_and_clean_up(spark, search), results_fn)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Filter out contaminated documents, leaving the columns unchanged."""
    return filter_documents(
        docs,
        lambda df: find_contamination(df, benchmark, rules).filter("NOT contaminated"),
    )


def _results(rules: ContaminationRules, found: Column) -> dict[str, Column]:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["doc_start"] + match["length"])
        newly_covered = end - F.greatest(acc["end"], match["doc_start"])
        return record(end=end, words=acc["words"] + newly_covered)

    n_words = found["n_words"]
    matches = found["matches"]
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(matches, record(end=zero, words=zero), accumulate_coverage)[
        "words"
    ]
    return {
        "matches": matches,
        "longest_match": F.coalesce(F.array_max(matches["length"]), zero),
        "n_words": n_words,
        "n_hit": n_hit,
        "item_ids": found["item_ids"],
        "contaminated": (n_hit > 0) & (100 * n_hit >= rules.min_hit_percent * n_words),
    }


def _iter_benchmark_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Yield distinct items in blocks of up to ``block_bytes``; a single item may exceed the limit."""
    total_bytes = F.sum(F.octet_length(F.concat_ws(",", "item_id", "text")))
    n_items, total_bytes = items.agg(F.count("*"), total_bytes).first()
    if n_items <= 1 or total_bytes <= block_bytes:
        yield items.toArrow()
        return
    n_blocks = math.ceil(1.25 * total_bytes / block_bytes)
    block_expr = F.pmod(F.xxhash64(F.lit(depth), "item_id", "text"), F.lit(n_blocks))
    items = stored(items)
    for (block_id,) in items.select(block_expr).distinct().collect():
        yield from _iter_benchmark_blocks(
            items.filter(block_expr == block_id), block_bytes, depth + 1
        )


def _matches_schema(id_type: str) -> str:
    return f"array<struct<doc_start: long, length: long, item_id: {id_type}, item_start: long>>"


def _search_result_schema(id_type: str) -> str:
    """Return the schema of a text's ``n_words``, ``matches`` and ``item_ids`` for one block."""
    return f"struct<n_words: long, matches: {_matches_schema(id_type)}, item_ids: array<{id_type}>>"


def _search_texts(block: Broadcast, id_type: str, window: int) -> Column:
    def make_text_searcher() -> Callable[[pa.Array], pa.Array]:
        search = _make_shard_searcher(block, window)
        return lambda texts: search(Shard.of(texts))

    return slice_udf(make_text_searcher, _search_result_schema(id_type), SHARD_BYTES)(
        "text"
    )


def _search_stored_shards(
    docs: DataFrame, blocks: Iterable[pa.Table], id_type: str, window: int
) -> DataFrame:
    """Broadcast and search one block at a time, merging the results into one row per document."""
    shards = materialize_shards(docs)
    block_results = []
    for block in map(docs.sparkSession.sparkContext.broadcast, blocks):
        result = map_shards(
            shards,
            partial(_make_shard_searcher, block, window),
            _search_result_schema(id_type),
        )
        try:
            # The first block also supplies ``n_words`` for documents with no matches.
            block_results.append(
                stored(
                    result.filter(F.size("matches") > 0) if block_results else result
                )
            )
        finally:
            block.destroy()

    def merge_across_blocks(name: str) -> Column:
        return F.sort_array(F.flatten(F.collect_set(name))).alias(name)

    by_document = reduce(DataFrame.unionByName, block_results).groupBy(
        *DOC_KEY, "n_words"
    )
    drop_nested_udf = batch_udf(lambda: _drop_nested_matches, _matches_schema(id_type))
    return by_document.agg(
        merge_across_blocks("matches"), merge_across_blocks("item_ids")
    ).withColumns(
        {
            "matches": drop_nested_udf("matches"),
            "item_ids": F.array_distinct("item_ids"),
        }
    )


def _make_shard_searcher(block: Broadcast, window: int) -> Callable[[Shard], pa.Array]:
    ids, texts = (column.combine_chunks() for column in block.value.columns)
    distinct_ids = ids.unique().sort(null_placement="at_start")
    id_numbers = pc.index_in(ids, value_set=distinct_ids).to_numpy().astype(np.int64)
    return partial(
        _search_shard, split_lowercase_words(texts), id_numbers, distinct_ids, window
    )


def _search_shard(
    items: Words, id_numbers: np.ndarray, ids: pa.Array, window: int, shard: Shard
) -> pa.Array:
    """Search a shard for benchmark items, where item ``i`` has the ID ``ids[id_numbers[i]]``."""
    words, suffixes = shard.words, shard.suffixes
    shard_to_item_vocab = (
        pc.index_in(words.vocabulary, value_set=items.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    item_to_shard_vocab = np.full(len(items.vocabulary), ABSENT, np.int32)
    item_to_shard_vocab[shard_to_item_vocab[shard_to_item_vocab >= 0]] = np.flatnonzero(
        shard_to_item_vocab >= 0
    )
    query = np.insert(item_to_shard_vocab[items.ids], items.bounds[1:], ABSENT)
    (text_indices, doc_start), (item_indices, item_start) = _locate_word_positions(
        words
    ), _locate_word_positions(items)
    min_lengths = np.minimum(items.counts(), window)[item_indices]
    query_id_numbers = id_numbers[item_indices]
    result = suffixes.search(
        query, min_lengths, labels=query_id_numbers * len(query) + item_start
    )

    positions = np.flatnonzero(result.lengths)
    positions = positions[_exceeds_previous_ends(positions + result.lengths[positions])]
    match_id_numbers, match_item_starts = np.divmod(
        result.labels[positions], len(query)
    )
    span_fields = {
        "doc_start": doc_start[positions],
        "length": result.lengths[positions],
    }
    matches = struct_array(
        **span_fields, item_id=ids.take(match_id_numbers), item_start=match_item_starts
    )
    pair_texts, pair_id_numbers = _distinct_text_owner_pairs(
        text_indices[suffixes.order],
        result.windows[1:],
        query_id_numbers[result.windows[0]],
    )

    def group_by_text(parent_indices: np.ndarray, values: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            np.bincount(parent_indices, minlength=len(words.counts()))
        )
        return pa.ListArray.from_arrays(offsets, values)

    matches = group_by_text(text_indices[positions], matches)
    item_ids = group_by_text(pair_texts, ids.take(pair_id_numbers))
    return struct_array(n_words=words.counts(), matches=matches, item_ids=item_ids)


def _distinct_text_owner_pairs(
    text_by_rank: np.ndarray, window_ranges: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, owner) pairs from the suffix array ranges of matched windows.

    A window's owner is the benchmark item it came from. Ranges, texts and owners are each
    deduplicated before they are joined.
    """
    distinct_ranges, range_ids = np.unique(
        window_ranges[0] << 32 | window_ranges[1], return_inverse=True
    )
    parent_indices, ranks = expand_ranges(*np.divmod(distinct_ranges, 1 << 32))
    parent_indices, text_indices = np.divmod(
        np.unique(parent_indices << 32 | text_by_rank[ranks]), 1 << 32
    )
    range_ids, owners = np.divmod(np.unique(range_ids << 32 | owners), 1 << 32)
    starts, ends = (
        np.searchsorted(parent_indices, range_ids, side) for side in ("left", "right")
    )
    pairs = np.zeros(0, np.int64)
    batch_ids = np.cumsum(ends - starts) // len(text_by_rank)
    for batch_id in batch_ids[is_run_start(batch_ids)]:
        parent_indices, positions = expand_ranges(
            starts[batch_ids == batch_id], ends[batch_ids == batch_id]
        )
        pairs = np.union1d(
            pairs,
            text_indices[positions] << 32
            | owners[batch_ids == batch_id][parent_indices],
        )
    return np.divmod(pairs, 1 << 32)


def _exceeds_previous_ends(ends: np.ndarray) -> np.ndarray:
    """Return a mask of the passages that end after all preceding passages."""
    return is_run_start(np.maximum.accumulate(ends))


def _drop_nested_matches(rows: pa.Array) -> pa.Array:
    """Remove matches contained in another match from each sorted list."""
    matches = rows.flatten()
    row_indices = rows.value_parent_indices().to_numpy()
    starts = (row_indices << 32) + matches.field("doc_start").to_numpy()
    ends = starts + matches.field("length").to_numpy()
    order = np.lexsort((-ends, starts))
    maximal_indices = order[_exceeds_previous_ends(ends[order])]
    offsets = lengths_to_offsets(
        np.bincount(row_indices[maximal_indices], minlength=len(rows))
    )
    return pa.ListArray.from_arrays(offsets, matches.take(maximal_indices))


def _locate_word_positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Map each position in the concatenated texts, including end markers, to text and word indices."""
    return expand_ranges(np.zeros_like(words.counts()), words.counts() + 1)
