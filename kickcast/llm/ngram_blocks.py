"""Count how often each n-gram of a document occurs in the other documents of a corpus.

Adjacent documents are tokenized once and stored as a block of word ids. Each block pre-aggregates
its n-grams, so even the most frequent one causes no partition skew. Spark sums the partial counts
per n-gram and joins the totals back to the same rows, reusing one shuffle for both steps. Because
shuffle cost grows with the row count, n-grams are shuffled as arrays and exploded afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kickcast.llm.words import (
    ALPHANUMERIC,
    combine_hashes,
    is_run_start,
    release_memory,
    slices,
    split_words,
)

# Target text size per block. A larger document gets its own block.
_BLOCK_BYTES = 4 << 20
# Approximate number of words per bucket, chosen so that a task can join a bucket in memory.
_BUCKET_WORDS = 1_000_000
# Large enough to index the distinct n-grams of sixteen such buckets.
_MAX_POSITIONS = 1 << 24

# Stored as binary values, which Parquet writes far faster than lists.
_ARRAY_DTYPES = {"bounds": np.int64, "ids": np.int32, "vocabulary": np.uint64}
_NGRAM_LISTS_SCHEMA = (
    "block long, bucket int not null, ngram_hash array<long>, tally array<int>"
)


@dataclass(frozen=True)
class WordBlock:
    """Tokenized documents: document ``i`` has word hashes ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    bounds: np.ndarray
    ids: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, row_index: int = 0) -> WordBlock:
        return cls(
            *(
                np.frombuffer(rows[k][row_index].as_buffer(), dtype)
                for k, dtype in _ARRAY_DTYPES.items()
            )
        )

    def per_word(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, np.diff(self.bounds))

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its document."""
        return np.arange(len(self.ids)) - self.per_word(self.bounds[:-1])

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the last word of each n-gram, and the n-gram hashes."""
        hashes = word_hashes = self.vocabulary[self.ids]
        for length in range(1, n):
            hashes = combine_hashes(hashes[:-1], word_hashes[length:])
        ends = np.flatnonzero(self.places >= n - 1)
        return ends, hashes[ends - (n - 1)]

    def counts_in_other_documents(
        self, n: int, other_block_counts: pa.Table, buckets: int
    ) -> np.ndarray:
        """Count how often the n-gram ending at each word occurs in other documents.

        The count is zero where no n-gram ends. ``other_block_counts`` holds this block's rows of
        ``counts_in_other_blocks``.
        """
        ends, is_first, distinct_hashes = self._occurrences(n)
        block_counts = _run_lengths(is_first)
        corpus_counts = block_counts + _unpack_other_block_counts(
            distinct_hashes,
            other_block_counts.filter(pc.equal(other_block_counts["n"], n)),
            buckets,
        )
        doc_indices = self.per_word(np.arange(len(self.bounds) - 1, dtype=np.int32))
        in_doc_counts = _run_lengths(is_first | is_run_start(doc_indices[ends]))
        counts = np.zeros(len(self.ids), np.int64)
        counts[ends] = np.repeat(corpus_counts, block_counts) - np.repeat(
            in_doc_counts, in_doc_counts
        )
        return counts

    def _occurrences(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group n-gram occurrences by hash.

        Returns the end indices sorted by hash and then position, a mask marking the first
        occurrence of each hash, and the distinct hashes.
        """
        ends, hashes = self.ngrams(n)
        order = np.argsort(hashes)
        hashes = hashes[order]
        is_first = is_run_start(hashes)
        ends = np.sort(np.cumsum(is_first) << 32 | ends[order]) & 0xFFFFFFFF
        return ends, is_first, hashes[is_first]


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into rows that ``WordBlock`` can read.

    Each row also has ``n_words``, a ``documents`` array of the non-text input columns, and a
    ``block`` id, which is stable only once the rows are materialized.
    """

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _block(batch[rows]) for rows in slices(batch["text"], _BLOCK_BYTES)
            )
        release_memory()

    schema = StructType().add("documents", ArrayType(docs.drop("text").schema))
    schema.add("n_words", "long")
    for name in _ARRAY_DTYPES:
        schema.add(name, "binary")
    return docs.mapInArrow(iter_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def choose_bucket_count(spark: SparkSession, words: int, waves: int) -> int:
    """Return the number of hash range buckets to use, always a multiple of ``waves``."""
    min_buckets_per_wave = math.ceil(words / waves / _BUCKET_WORDS)
    return waves * max(min_buckets_per_wave, spark.sparkContext.defaultParallelism)


def counts_in_other_blocks(
    blocks: DataFrame, n: int, buckets: int, wave: int = 0, waves: int = 1
) -> DataFrame:
    """Return, per ``block`` and ``bucket``, the ``counts`` of its n-grams in other blocks.

    N-grams found in only one block are omitted. The low bits of each count encode the n-gram's
    position in the bucket's list. Each wave processes a subset of the buckets.
    """
    buckets_per_wave = buckets // waves
    iter_lists = partial(
        _iter_ngram_lists,
        n,
        buckets,
        range(wave * buckets_per_wave, (wave + 1) * buckets_per_wave),
    )
    ngram_lists = blocks.select("block", *_ARRAY_DTYPES).mapInArrow(
        iter_lists, _NGRAM_LISTS_SCHEMA
    )
    entries = F.posexplode(F.arrays_zip("ngram_hash", "tally")).alias("place", "entry")
    ngrams = ngram_lists.repartitionById(buckets_per_wave, "bucket").select(
        "block", "bucket", entries
    )
    ngrams = ngrams.select("block", "bucket", "place", "entry.*")

    # Both sides of the join must use every column of ngram_lists for Spark to reuse the shuffle.
    join_keys = ["ngram_hash", "bucket"]
    totals = ngrams.groupBy(join_keys).agg(
        F.sum("tally").alias("total"), F.count("block").alias("held")
    )
    shared_ngrams = ngrams.join(
        totals.filter("held > 1").drop("held").hint("shuffle_hash"), join_keys
    )
    packed_count = (F.col("total") - F.col("tally")) * _MAX_POSITIONS + F.col("place")
    counts = shared_ngrams.groupBy("block", "bucket").agg(
        F.collect_list(packed_count).alias("counts")
    )
    return counts.withColumn("n", F.lit(n))


def _block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"], ALPHANUMERIC, fold_case=True)
    vocabulary = replace(words, ids=np.arange(len(words.vocabulary))).hashes()
    documents = docs.drop_columns("text").to_struct_array()
    columns = {
        "documents": pa.ListArray.from_arrays([0, len(docs)], documents),
        "n_words": [len(words.ids)],
    }
    for (name, dtype), values in zip(
        _ARRAY_DTYPES.items(), [words.bounds, words.ids, vocabulary]
    ):
        columns[name] = pa.array([values.astype(dtype).tobytes()], pa.binary())
    return pa.record_batch(columns)


def _iter_ngram_lists(
    n: int, buckets: int, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lower_bounds = _bucket_lower_bounds(buckets)
    for batch in batches:
        for row_index in range(len(batch)):
            hashes = np.sort(WordBlock.of(batch, row_index).ngrams(n)[1])
            is_first = is_run_start(hashes)
            hashes = hashes[is_first]
            counts = _run_lengths(is_first).astype(np.int32)
            offsets = np.append(
                np.searchsorted(hashes, lower_bounds), len(hashes)
            ).astype(np.int32)
            columns = {
                "block": pa.repeat(batch["block"][row_index], buckets),
                "bucket": np.arange(buckets, dtype=np.int32),
                "ngram_hash": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
                "tally": pa.ListArray.from_arrays(offsets, counts),
            }
            nonempty_buckets = wanted.start + np.flatnonzero(
                np.diff(offsets)[wanted.start : wanted.stop]
            )
            yield pa.record_batch(columns).take(nonempty_buckets)
    release_memory()


def _unpack_other_block_counts(
    distinct_hashes: np.ndarray, other_block_counts: pa.Table, buckets: int
) -> np.ndarray:
    """Return the count in other blocks for each of a block's sorted distinct hashes."""
    packed_counts = other_block_counts["counts"].combine_chunks()
    bucket_offsets = np.searchsorted(distinct_hashes, _bucket_lower_bounds(buckets))[
        other_block_counts["bucket"].to_numpy()
    ]
    unpacked_counts, positions = np.divmod(
        packed_counts.flatten().to_numpy(), _MAX_POSITIONS
    )
    counts = np.zeros(len(distinct_hashes), np.int64)
    counts[
        np.repeat(bucket_offsets, packed_counts.value_lengths().to_numpy()) + positions
    ] = unpacked_counts
    return counts


def _bucket_lower_bounds(buckets: int) -> np.ndarray:
    return np.arange(buckets, dtype=np.uint64) * np.uint64((2**64 - 1) // buckets)


def _run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))
