"""Build shards of whole documents with their suffix arrays, and persist them for reuse."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kickcast.llm.documents import DOC_KEY, select_key_and_text
from kickcast.llm.suffix_arrays import SuffixArray, build_suffix_array
from kickcast.llm.words import ALPHANUMERIC, Words, release_memory, slices, split_words
from kickcast.scratch import new_scratch_path

SHARD_BYTES = 2 << 20

_INTEGER_COLUMNS = ["word_ids", "text_bounds", "suffix_order"]
# Each shard is a multi-megabyte row, and readers load an entire row group into memory.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class Shard:
    words: Words
    suffixes: SuffixArray

    @classmethod
    def of(cls, texts: pa.Array) -> Shard:
        words = split_lowercase_words(texts)
        return cls(words, build_suffix_array(_with_sentinels(words)))


def split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(texts, ALPHANUMERIC, fold_case=True)


def materialize_shards(docs: DataFrame) -> DataFrame:
    """Write one row per shard (document keys, words, suffix order) to shared scratch storage."""
    texts_df = select_key_and_text(docs)
    path = new_scratch_path(docs.sparkSession)
    fields = [
        f"{name} array<{texts_df.schema[name].dataType.simpleString()}>"
        for name in DOC_KEY
    ]
    fields += [
        "vocabulary array<binary>",
        *(f"{name} binary" for name in _INTEGER_COLUMNS),
    ]
    shards = texts_df.mapInArrow(_build_shard_rows, ", ".join(fields))
    shards.write.options(**_SMALL_ROW_GROUPS).parquet(path)
    return docs.sparkSession.read.schema(shards.schema).parquet(path)


def map_shards(
    shards: DataFrame,
    make_shard_fn: Callable[[], Callable[[Shard], pa.Array]],
    struct_type: str,
) -> DataFrame:
    """Apply a function to each shard and return each document's key and result struct fields.

    ``make_shard_fn`` is called once per task to create the function.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_fn = make_shard_fn()
        for batch in batches:
            for row in batch.to_struct_array():
                keys = {name: row[name].values for name in DOC_KEY}
                yield pa.record_batch({**keys, "result": shard_fn(_read_shard(row))})
        shard_fn = batch = row = None
        release_memory()

    key_fields = [
        f"{name} {shards.schema[name].dataType.elementType.simpleString()}"
        for name in DOC_KEY
    ]
    results = shards.mapInArrow(
        process_partition, ", ".join([*key_fields, f"result {struct_type}"])
    )
    return results.select(*DOC_KEY, "result.*")


def _build_shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices(batch["text"], SHARD_BYTES):
            shard = Shard.of(batch["text"][chunk])
            list_columns = {name: batch[name][chunk] for name in DOC_KEY}
            list_columns["vocabulary"] = shard.words.vocabulary.cast(pa.binary())
            row = {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in list_columns.items()
            }
            int_arrays = shard.words.ids, shard.words.bounds, shard.suffixes.order
            for name, values in zip(_INTEGER_COLUMNS, int_arrays):
                row[name] = pa.array([values.astype("<i4").tobytes()], pa.binary())
            yield pa.record_batch(row)
    release_memory()


def _read_shard(row: pa.StructScalar) -> Shard:
    ids, bounds, order = (
        np.frombuffer(row[name].as_py(), "<i4") for name in _INTEGER_COLUMNS
    )
    words = Words(
        ids, bounds.astype(np.int64), row["vocabulary"].values.cast(pa.large_binary())
    )
    return Shard(words, SuffixArray(_with_sentinels(words), order.astype(np.int64)))


def _with_sentinels(words: Words) -> np.ndarray:
    """Return the concatenated word ids with a unique sentinel id after each text."""
    ends = words.bounds[1:]
    return np.insert(words.ids, ends, len(words.vocabulary) + np.arange(len(ends)))
