"""Explode texts into rows of word n-grams, identified by 64-bit hashes.

Words are runs of letters and digits, with ASCII letters lowercased. N-grams never span two texts,
so a null text or one with fewer than n words produces none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickcast.llm.words import (
    ALPHANUMERIC,
    Words,
    is_run_start,
    release_memory,
    slices,
    split_words,
)

# Maps each part of an n-gram to the number of words trimmed from the start and from the end.
NGRAM_PARTS = {"middle": (1, 1), "suffix": (1, 0), "prefix": (0, 1), "ngram": (0, 0)}

# Small enough for a slice's hash tables to fit in the CPU cache.
_SLICE_BYTES = 256 << 10
_ExplodeFn = Callable[[pa.RecordBatch, Words], dict[str, np.ndarray | pa.Array]]


def empty_hash() -> Column:
    """Return the hash of an empty n-gram. Append a word with ``xxhash64(hash, word_hash)``."""
    return F.lit(0).cast("long")


def ngrams_by_document(
    docs: DataFrame, n: int, parts: tuple[str, ...] = ("ngram",)
) -> DataFrame:
    """Explode each document into one row per distinct ``ngram_hash``, dropping ``text``.

    For each of ``parts``, ``own_<part>`` counts how often that part of the n-gram occurs in the
    document.
    """
    count_columns = [f"own_{part}" for part in parts]
    ngrams = _explode_documents(
        docs, partial(_count_by_document, n, parts), [*count_columns, *_word_columns(n)]
    )
    ngram_hash = reduce(F.xxhash64, _word_columns(n), empty_hash())
    return ngrams.withColumn("ngram_hash", ngram_hash).drop(*_word_columns(n))


def partial_ngram_counts(
    docs: DataFrame, n: int, share: int = 0, shares: int = 1
) -> DataFrame:
    """Return partial n-gram counts as rows of ``prefix_hash``, ``last_word`` and ``tally``.

    Sum ``tally`` per n-gram to get its total count. N-grams are hash-partitioned into ``shares``
    shards, and only the shard with index ``share`` is returned.
    """
    *prefix_columns, last_column = word_columns = _word_columns(n)
    ngrams = _explode_documents(
        docs.select("text"),
        partial(_count_batch_ngrams, n, share, shares),
        ["tally", *word_columns],
    )
    prefix_hash = reduce(F.xxhash64, prefix_columns, empty_hash()).alias("prefix_hash")
    return ngrams.select(prefix_hash, F.col(last_column).alias("last_word"), "tally")


def _word_columns(n: int) -> list[str]:
    return [f"word_{position}" for position in range(n)]


def _explode_documents(
    docs: DataFrame, explode_fn: _ExplodeFn, added_columns: list[str]
) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"], _SLICE_BYTES):
                words = split_words(batch["text"][rows], ALPHANUMERIC, fold_case=True)
                yield pa.record_batch(
                    explode_fn(batch[rows].drop_columns("text"), words)
                )
        release_memory()

    schema = StructType(list(docs.drop("text").schema))
    for name in added_columns:
        schema.add(name, "long", nullable=False)
    return docs.mapInArrow(explode_batches, schema)


def _count_by_document(
    n: int, parts: tuple[str, ...], docs: pa.RecordBatch, words: Words
) -> dict[str, np.ndarray | pa.Array]:
    doc_indices = words.owners()
    ids_by_length, starts = _assign_ngram_ids(words, [doc_indices], n)
    columns = {name: docs[name].take(doc_indices[starts]) for name in docs.schema.names}
    for part in parts:
        trim_start, trim_end = NGRAM_PARTS[part]
        part_ids = ids_by_length[n - trim_start - trim_end]
        columns[f"own_{part}"] = np.bincount(part_ids)[part_ids[starts + trim_start]]
    return columns | _word_hash_columns(words, starts, n)


def _count_batch_ngrams(
    n: int, share: int, shares: int, _: pa.RecordBatch, words: Words
) -> dict[str, np.ndarray]:
    ids_by_length, starts = _assign_ngram_ids(
        words, [np.zeros_like(words.ids), words.ids], n
    )
    word_hashes = _word_hash_columns(words, starts, n)
    columns = {
        "tally": np.bincount(ids_by_length[n])[ids_by_length[n][starts]],
        **word_hashes,
    }
    shard_rows = np.flatnonzero(sum(word_hashes.values()) % shares == share)
    return {name: values[shard_rows] for name, values in columns.items()}


def _word_hash_columns(
    words: Words, starts: np.ndarray, n: int
) -> dict[str, np.ndarray]:
    hashes = words.hashes().view(np.int64)
    return {
        name: hashes[starts + position]
        for position, name in enumerate(_word_columns(n))
    }


def _assign_ngram_ids(
    words: Words, initial_ids: list[np.ndarray], n: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Assign ids to the n-grams of length 0 to ``n`` that start at each word.

    ``initial_ids`` supplies the ids for the shortest lengths. Two longer n-grams share an id if they
    have the same prefix id and last word. Ids increase in order of first appearance. Returns the
    ids by length, and the start index of each distinct n-gram's first occurrence.
    """
    remaining_words = np.repeat(words.bounds[1:], words.counts()) - np.arange(
        len(words.ids)
    )
    ids_by_length = list(initial_ids)
    padding_id = len(words.vocabulary)
    for length in range(len(initial_ids), n + 1):
        last_word_ids = np.where(
            remaining_words >= length, np.roll(words.ids, 1 - length), padding_id
        )
        keys = pa.array(
            ids_by_length[-1].astype(np.int64) * (padding_id + 1) + last_word_ids
        )
        ids_by_length.append(keys.dictionary_encode().indices.to_numpy())
    return ids_by_length, np.flatnonzero(
        is_run_start(np.maximum.accumulate(ids_by_length[n])) & (remaining_words >= n)
    )
