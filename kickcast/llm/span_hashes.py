"""Select, hash and remove spans in a batch of sentence-split texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from kickcast.llm.words import (
    NON_SPACE,
    combine_hashes,
    split_at_boundaries,
    is_run_start,
    lengths_to_offsets,
    expand_ranges,
    struct_array,
    text_bytes,
)

SPANS_SCHEMA = "array<struct<start: int, words: int, span_hash: long, anchor: long>>"
REMAINDER_SCHEMA = "struct<text: string, dropped_sentences: array<int>>"

# Half-open code point ranges of scripts written without spaces.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1AB0),  # Tai scripts, Buginese
        (0x1B00, 0x1B80),  # Balinese
        (0x3040, 0x3130),  # Kana, Bopomofo
        (0x31F0, 0x3200),  # Small katakana
        (0x3400, 0xA4D0),  # Han, Yi
        (0xA980, 0xA9E0),  # Javanese
        (0xF900, 0xFB00),  # Han compatibility forms
        (0xFF66, 0xFFA0),  # Half-width katakana
        (0x20000, 0x40000),  # Rare Han
    ]
)
UNSPACED_CHARACTER = "[{}]".format(
    "".join(
        rf"\x{{{start:x}}}-\x{{{end - 1:x}}}"
        for start, end in _UNSPACED_SCRIPT_RANGES.reshape(-1, 2)
    )
)

# Start and end offsets of word runs. Word indices are relative to the whole batch.
Runs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as a byte buffer with offset arrays.

    Word ``i`` is ``data[word_bytes[i]:word_bytes[i + 1]]``, including trailing whitespace.
    Likewise, ``sentence_words`` holds each sentence's word offset and ``text_sentences`` holds each
    text's sentence offset.
    """

    data: bytes
    word_hashes: np.ndarray
    word_bytes: np.ndarray
    sentence_words: np.ndarray
    text_sentences: np.ndarray

    def text_words(self) -> np.ndarray:
        return self.sentence_words[self.text_sentences]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        """Return a 64-bit hash for each run of words."""
        word_hashes = memoryview(self.word_hashes)
        runs = (
            word_hashes[start:end]
            for start, end in zip(memoryview(starts), memoryview(ends))
        )
        hashes = map(xxhash.xxh64_intdigest, runs, repeat(seed))
        return np.fromiter(hashes, np.uint64).view(np.int64)


def tokenize_texts(sentences: pa.Array) -> TokenizedTexts:
    """Tokenize lists of sentences into words. Each unspaced-script character starts a new word."""
    data, offsets = text_bytes(sentences.flatten())
    is_non_space = np.frombuffer(data.translate(NON_SPACE), bool)
    is_boundary = _is_unspaced(data)
    is_boundary[1:] |= is_non_space[1:] != is_non_space[:-1]
    is_boundary[offsets[:-1]] = True
    words = split_at_boundaries(data, offsets, is_boundary[1:], is_non_space)
    word_bytes = np.append(np.flatnonzero(is_boundary & is_non_space), len(data))
    # The first word of a text also includes its leading whitespace.
    word_bytes[words.bounds] = offsets
    sentence_counts = sentences.value_lengths().fill_null(0).to_numpy()
    return TokenizedTexts(
        data,
        words.hashes(),
        word_bytes,
        words.bounds,
        lengths_to_offsets(sentence_counts),
    )


def sentence_runs(
    texts: TokenizedTexts, min_sentences: int, min_words: int, long_words: int
) -> Runs:
    """Return the shortest runs meeting both minimums that start or end at each sentence.

    Together these cover every longer run. Runs with fewer than ``min_sentences`` sentences are
    also included if they have at least ``long_words`` words.
    """
    word_offsets = texts.sentence_words
    sentence_counts = np.diff(texts.text_sentences)
    text_start = np.repeat(texts.text_sentences[:-1], sentence_counts)
    text_end = np.repeat(texts.text_sentences[1:], sentence_counts)
    sentence_idx = np.arange(len(word_offsets) - 1)

    forward_ends = np.maximum(
        sentence_idx + min_sentences,
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words),
    )
    valid_idx = sentence_idx[forward_ends <= text_end]
    runs = [(valid_idx, forward_ends[valid_idx])]

    backward_starts = (
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1
    )
    backward_starts = np.minimum(sentence_idx + 1 - min_sentences, backward_starts)
    valid_idx = sentence_idx[backward_starts >= text_start]
    valid_idx = valid_idx[forward_ends[backward_starts[valid_idx]] != valid_idx + 1]
    runs.append((backward_starts[valid_idx], valid_idx + 1))

    for length in range(1, min_sentences):
        valid_idx = sentence_idx[sentence_idx + length <= text_end]
        valid_idx = valid_idx[
            word_offsets[valid_idx + length] - word_offsets[valid_idx] >= long_words
        ]
        runs.append((valid_idx, valid_idx + length))
    starts, ends = map(np.concatenate, zip(*runs))
    return word_offsets[starts], word_offsets[ends]


def stretches(texts: TokenizedTexts, window_size: int) -> tuple[Runs, np.ndarray]:
    """Merge overlapping windows that share an anchor, and return the stretches and their anchors.

    A window's anchor is its minimum n-gram hash (winnowing; Schleimer et al., 2003), so identical
    windows have the same anchor regardless of position. Each window belongs to one stretch. Windows
    within a stretch are distinct because the anchor first occurs at a different offset in each.
    """
    bounds = texts.text_words()
    _, window_starts = expand_ranges(
        bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - window_size + 1)
    )
    ngram_hashes, ngram_size = texts.word_hashes, 1
    while 4 * ngram_size <= window_size:
        ngram_hashes = combine_hashes(
            ngram_hashes[:-ngram_size], ngram_hashes[ngram_size:]
        )
        ngram_size = 2 * ngram_size
    min_hashes = ngram_hashes
    covered_words = ngram_size
    while covered_words < window_size:
        step = min(covered_words - ngram_size + 1, window_size - covered_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step

    anchors = min_hashes[window_starts]
    is_first = is_run_start(anchors)
    is_first[1:] |= (np.diff(window_starts) > 1) | (
        ngram_hashes[window_starts] == anchors
    )[:-1]
    runs = window_starts[is_first], window_starts[np.roll(is_first, -1)] + window_size
    return runs, anchors[is_first].view(np.int64)


def sliding_windows(runs: Runs, window_size: int) -> Runs:
    """Return every window of ``window_size`` words contained in one of the given runs."""
    _, starts = expand_ranges(runs[0], runs[1] - window_size + 1)
    return starts, starts + window_size


def hash_runs_by_text(
    texts: TokenizedTexts, runs: Runs, anchors: np.ndarray | None = None
) -> pa.Array:
    """Return each text's runs as ``SPANS_SCHEMA``. Runs with anchors use a separate hash seed."""
    order = np.argsort(runs[0], kind="stable")
    starts, ends = runs[0][order], runs[1][order]
    bounds = np.searchsorted(starts, texts.text_words())
    spans = struct_array(
        start=(starts - np.repeat(texts.text_words()[:-1], np.diff(bounds))).astype(
            np.int32
        ),
        words=(ends - starts).astype(np.int32),
        span_hash=texts.hashes(starts, ends, seed=int(anchors is None)),
        anchor=pa.nulls(len(order), pa.int64()) if anchors is None else anchors[order],
    )
    return pa.ListArray.from_arrays(bounds.astype(np.int32), spans)


def runs_from_positions(texts: TokenizedTexts, positions: pa.Array) -> Runs:
    """Convert per-text (``start``, ``words``) positions to batch-relative runs."""
    run_counts = positions.value_lengths().fill_null(0).to_numpy()
    local_starts, lengths = (
        positions.flatten().field(name).to_numpy() for name in ("start", "words")
    )
    starts = np.repeat(texts.text_words()[:-1], run_counts) + local_starts
    return starts, starts + lengths


def remove_runs(texts: TokenizedTexts, runs: Runs) -> pa.Array:
    """Remove runs; return the remaining text and fully removed sentences as ``REMAINDER_SCHEMA``."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=len(texts.word_bytes)) for endpoints in runs
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    word_sizes = np.diff(texts.word_bytes)
    data = np.frombuffer(texts.data, np.uint8)[np.repeat(keep_mask, word_sizes)]
    offsets = lengths_to_offsets(word_sizes * keep_mask)[texts.text_words()]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]

    dropped_idx = np.flatnonzero(
        np.diff(lengths_to_offsets(keep_mask)[texts.sentence_words]) == 0
    )
    bounds = np.searchsorted(dropped_idx, texts.text_sentences).astype(np.int32)
    dropped_idx -= np.repeat(texts.text_sentences[:-1], np.diff(bounds))
    return struct_array(
        text=pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers),
        dropped_sentences=pa.ListArray.from_arrays(
            bounds, dropped_idx.astype(np.int32)
        ),
    )


def _is_unspaced(data: bytes) -> np.ndarray:
    """Return a mask marking the UTF-8 lead byte of each unspaced-script character."""
    octets = np.frombuffer(data + b"\0", np.uint8)
    lead_idx = np.flatnonzero(octets >= 0xE0)
    lead, second, third, fourth = (
        octets[lead_idx + offset].astype(np.int32) for offset in range(4)
    )
    code_points = (lead & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    code_points = np.where(lead >= 0xF0, code_points << 6 | fourth & 0x3F, code_points)
    mask = np.zeros(len(data), bool)
    mask[lead_idx] = (
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, code_points, "right") % 2 == 1
    )
    return mask
