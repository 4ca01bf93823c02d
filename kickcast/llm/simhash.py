"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002; Manku et al., 2007)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.llm.bit_planes import unpack_bits, find_close_pairs
from kickcast.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    document_sort_key,
    filter_documents,
    stored,
    materialize_with_count,
)
from kickcast.llm.words import batch_udf, is_run_start
from kickcast.operators.components import connected_components
from kickcast.parallelism import shuffle_partitions

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINTS_PER_TASK = 200_000
_BUCKET_KEY = ["mask", "masked"]


@dataclass(frozen=True)
class SimHashRules:
    """Shingle size in words and maximum Hamming distance between linked fingerprints.

    Buckets with more than ``bucket_size`` fingerprints are split; this does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 4096


def group_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Link documents with similar fingerprints and label the connected components.

    Adds or replaces ``fingerprint`` (a 64-bit SimHash of the full text, as a long), ``component_id``
    (the lowest document id in the component) and ``is_first``, which flags one document per
    component: the one with that id, including its duplicate rows. Null texts and texts without
    words have fingerprint zero, which is matched like any other. ``component_id`` is null only if
    every id in the component is null. No matching pair is missed, and identical fingerprints are
    deduplicated before comparison. Empty input produces empty output.
    """
    fingerprint = simhash(F.col("text"), rules.shingle_words).alias("fingerprint")
    members = stored(select_key_and_text(docs).select(*DOC_KEY, fingerprint).distinct())
    edges = link_close_fingerprints(members.select("fingerprint"), rules)
    components = stored(connected_components(edges).toDF("fingerprint", "component"))

    component = F.coalesce("component", "fingerprint").alias("component")
    members = members.join(components, "fingerprint", "left")
    members = stored(members.select(*DOC_KEY, "fingerprint", component))
    first_docs = stored(
        members.groupBy("component").agg(F.min(document_sort_key()).alias("first"))
    )
    assignments = members.join(first_docs, "component").select(
        *DOC_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (document_sort_key() == F.col("first")).alias("is_first"),
    )
    output_cols = ("fingerprint", "component_id", "is_first")
    return join_results(
        docs, assignments, lambda result: {name: result[name] for name in output_cols}
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep one row for the first document in each component, with its columns unchanged."""

    def select_first_docs(df: DataFrame) -> DataFrame:
        first_docs = group_near_duplicates(df, rules).filter("is_first")
        # Checking only the ids avoids a second shuffle when the corpus has no duplicate rows.
        has_unique_ids = df.groupBy("doc_id").count().filter("count > 1").isEmpty()
        return (
            first_docs if has_unique_ids else first_docs.dropDuplicates(["fingerprint"])
        )

    return filter_documents(docs, select_first_docs)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bitwise strict majority of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts, and a text shorter than the shingle size is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        values = (_compute_fingerprint(text.as_py(), shingle_words) for text in encoded)
        return pa.array(np.fromiter(values, np.int64))

    return batch_udf(lambda: fingerprint_batch, "long")(text)


def link_close_fingerprints(
    fingerprints: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return edges (``one``, ``other``) that preserve the similarity graph's connected components.

    Each task reduces the matching pairs in its buckets to a spanning forest, so there are fewer
    edges than bucket entries even for dense components.
    """
    entries, entry_count = _build_bounded_buckets(fingerprints.distinct(), rules)
    num_tasks = max(
        math.ceil(entry_count / _FINGERPRINTS_PER_TASK),
        shuffle_partitions(entries.sparkSession),
    )
    task_entries = entries.withColumn(
        "task", F.pmod(F.xxhash64(*_BUCKET_KEY), F.lit(num_tasks))
    )
    return task_entries.groupBy("task").applyInArrow(
        lambda rows: _spanning_forest_edges(rows, rules.max_distance),
        "one long, other long",
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, rules: SimHashRules
) -> tuple[DataFrame, int]:
    """Assign fingerprints to bounded-size buckets so that every matching pair shares a bucket.

    A bucket holds fingerprints that agree on the bits of a mask. To split it, the unmasked bits are
    divided into ``max_distance + 1`` blocks. By the pigeonhole principle, a matching pair agrees on
    at least one block, and each block extends the mask to form a set of smaller buckets. The
    initial bucket is the entire input. Splitting terminates because each split consumes bits, and
    n unmasked bits allow at most 2^n distinct fingerprints.
    """
    num_blocks = rules.max_distance + 1
    max_bucket_size = max(rules.bucket_size, 1 << min(num_blocks, 62))
    masked = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("masked")
    entries = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    bounded_dfs = []
    total_entries = 0
    has_oversized = True
    while has_oversized:
        entries, entry_count = materialize_with_count(
            entries.select("fingerprint", "mask", masked)
        )
        oversized = (
            entries.groupBy(_BUCKET_KEY)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        refined_masks = _refine_masks(F.col("mask"), num_blocks).alias("finer")
        oversized, has_oversized = materialize_with_count(
            oversized.select(*_BUCKET_KEY, refined_masks)
        )
        bounded_dfs.append(
            entries.join(oversized, _BUCKET_KEY, "left_anti")
            if has_oversized
            else entries
        )
        total_entries += entry_count
        entries = entries.join(oversized, _BUCKET_KEY)
        entries = entries.select(
            "fingerprint", F.explode("finer").alias("mask")
        ).distinct()
    return reduce(lambda acc, df: acc.unionByName(df), bounded_dfs), total_entries


def _refine_masks(mask: Column, num_blocks: int) -> Column:
    one = F.lit(1).cast("long")
    bit_positions = F.sequence(F.lit(0), F.lit(63))
    bits = F.transform(
        bit_positions, lambda position: F.call_function("shiftleft", one, position)
    )
    unmasked_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block: int) -> Column:
        block_bits = F.filter(
            unmasked_bits, lambda _, index: index % num_blocks == block
        )
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array(*[extend_mask(block) for block in range(num_blocks)])


def _spanning_forest_edges(entries: pa.Table, max_distance: int) -> pa.Table:
    entries = entries.sort_by([(name, "ascending") for name in _BUCKET_KEY])
    fingerprints, mask, masked = (
        entries[name].to_numpy() for name in ["fingerprint", *_BUCKET_KEY]
    )
    bucket_bounds = np.append(
        np.flatnonzero(is_run_start(mask) | is_run_start(masked)), len(mask)
    )
    bucket_ends = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))

    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(
        fingerprints.view(np.uint64), bucket_ends, max_distance
    ):
        _union_sets(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. Requires and preserves full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
