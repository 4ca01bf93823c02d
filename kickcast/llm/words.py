"""Dictionary-encode the words in a batch of texts as integer arrays, for word-level operators."""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target number of text bytes a task processes at a time; a longer text is never split.
SLICE_BYTES = 4 << 20
SMALL_SLICE_BYTES = 1 << 20


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first pattern it matches, or 0 if none match."""

    def classify_byte(byte: int) -> int:
        matches = (
            n
            for n, pattern in enumerate(patterns, 1)
            if re.match(pattern, bytes([byte]))
        )
        return next(matches, 0)

    return bytes(map(classify_byte, range(256)))


# A word is a maximal run of bytes of the same class. All non-ASCII characters count as letters.
NON_SPACE = build_byte_class_table(rb"\S")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
ALPHANUMERIC_OR_MARKS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\S")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - np.repeat(self.bounds[:-1], self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])


def split_words(texts: pa.Array, class_table: bytes, fold_case: bool = False) -> Words:
    """Split texts into runs of the same byte class; ``fold_case`` lowercases ASCII letters."""
    data, offsets = text_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    data = data.lower() if fold_case else data
    return split_at_boundaries(
        data, offsets, byte_classes[1:] != byte_classes[:-1], is_wanted=byte_classes
    )


def split_at_boundaries(
    data: bytes,
    offsets: np.ndarray,
    split_after: np.ndarray,
    is_wanted: np.ndarray | None = None,
) -> Words:
    """Split ``data`` at text boundaries and after each byte flagged in ``split_after``.

    If ``is_wanted`` is given, keep only the segments whose first byte is flagged in it.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    if is_wanted is not None:
        mask = is_wanted[starts].astype(bool)
        segments = segments.filter(mask)
        starts = starts[mask]
    encoded = segments.dictionary_encode()
    return Words(
        encoded.indices.to_numpy(), np.searchsorted(starts, offsets), encoded.dictionary
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def slices(rows: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split texts, structs with a ``text`` field or integer lists into slices of about ``slice_bytes``."""
    if isinstance(rows, pa.StructArray):
        rows = rows.field("text")
    if isinstance(rows, (pa.ListArray, pa.LargeListArray)):
        row_sizes = 4 * rows.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    else:
        row_sizes = pc.binary_length(rows).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(rows)])]


def by_slice(function: Callable[[pa.Array], pa.Array], rows: pa.Array) -> pa.Array:
    return pa.concat_arrays([function(rows[row_slice]) for row_slice in slices(rows)])


def batch_udf(
    make_function: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that initializes its function with ``make_function`` once per task.

    It is marked as nondeterministic only so that the optimizer never duplicates it in a filter.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or make_function()
            yield function(batch)

    return F.arrow_udf(apply, result_type).asNondeterministic()


def slice_udf(
    make_function: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = SMALL_SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Like ``batch_udf``, but process batches in slices and yield each result immediately.

    Python workers are reused across tasks, so memory is released to the OS when a task ends.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or make_function()
            yield from (
                function(batch[row_slice]) for row_slice in slices(batch, slice_bytes)
            )
        function = batch = None
        release_memory()

    return F.arrow_udf(apply, result_type).asNondeterministic()


def release_memory() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class WordCache:
    """Memoizes an expensive function per word, clearing the cache once it exceeds ``max_bytes``."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the results for ``words``, which must be distinct, computing only cache misses."""
        if sum(chunk.nbytes for chunk in self._words + self._results) > self._max_bytes:
            self._words, self._results = [], []
        input_indices = pc.index_in(
            pa.chunked_array(self._words, words.type), value_set=words
        )
        input_indices = input_indices.fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))
        self._words.append(words.take(misses))
        self._results.append(self._function(self._words[-1]))
        return pa.concat_arrays(self._results).take(cache_indices)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def combine_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Hash word sequences by combining each prefix hash with the hash of the last word."""
    # Odd 64-bit multipliers: the golden ratio constant and the first SplitMix64 multiplier.
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag the first value in each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )
