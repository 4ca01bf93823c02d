"""Align the output of two tokenizers on the same texts by byte range.

Neither tokenizer produces a token that spans a word and the following space. Texts are therefore
split at those boundaries, each distinct word in a batch is aligned once, and a text's alignment is
the concatenation of its word alignments.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from kickcast.functions.text import WHITE_SPACE
from kickcast.llm.piece_lattice import PieceModel
from kickcast.llm.words import (
    WordCache,
    Words,
    split_at_boundaries,
    lengths_to_offsets,
    struct_array,
    text_bytes,
)

# A pair key packs the B id into this many low bits and the A id into the high bits.
B_BITS = 32

# Maximum number of words concatenated into one string per call to tokenizer A.
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class Alignment:
    """A batch of texts split into ``words``, with the tokens and links of each distinct word.

    A link pairs an A token with an overlapping B token. The links of word ``i`` start at
    ``link_bounds[i]``. ``ends_a`` and ``ends_b`` flag the last link of each A and B token.
    """

    words: Words
    a_ids: pa.ListArray
    b_ids: pa.ListArray
    ends_a: np.ndarray
    ends_b: np.ndarray
    link_bounds: np.ndarray

    def pair_keys(self) -> np.ndarray:
        """Return the packed token id pair for each link of the distinct words."""
        a_ids, b_ids = (
            ids.flatten().to_numpy()[lengths_to_offsets(ends)[:-1]].astype(np.int64)
            for ids, ends in ((self.a_ids, self.ends_a), (self.b_ids, self.ends_b))
        )
        return a_ids << B_BITS | b_ids

    def occurrences(self) -> np.ndarray:
        """Count how often each link of the distinct words occurs in the texts."""
        word_counts = np.bincount(self.words.ids, minlength=len(self.words.vocabulary))
        return np.repeat(word_counts, np.diff(self.link_bounds))

    def totals(self, link_values: np.ndarray) -> np.ndarray:
        """Sum per-link values for each text."""
        word_totals = np.diff(lengths_to_offsets(link_values)[self.link_bounds])
        return self.words.totals(word_totals[self.words.ids])

    def groups(self) -> pa.Array:
        """Format each text's aligned token groups as ``a1,a2|b1;a3|b2,b3``."""
        is_group_end = self.ends_a & self.ends_b
        group_offsets = np.append(0, np.flatnonzero(is_group_end) + 1)
        id_strings = [
            _join_strings(
                ids.flatten().cast(pa.string()),
                lengths_to_offsets(ends)[group_offsets],
                ",",
            )
            for ids, ends in ((self.a_ids, self.ends_a), (self.b_ids, self.ends_b))
        ]
        groups = pc.binary_join_element_wise(*id_strings, "|")
        word_groups = _join_strings(
            groups, lengths_to_offsets(is_group_end)[self.link_bounds], ";"
        )
        return _join_strings(word_groups.take(self.words.ids), self.words.bounds, ";")


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B), loaded from bytes."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        self._encode_a = WordCache(_ByteBpeEncoder(byte_bpe))
        self._encode_b = WordCache(_SentencePieceEncoder(piece_model))

    def align(self, texts: pa.Array) -> Alignment:
        """Align each text with a space prepended. Texts that B cannot round-trip get no words."""
        data, offsets = text_bytes(texts)
        starts = offsets[:-1][np.diff(offsets) > 0]
        byte_values = np.insert(np.frombuffer(data, np.uint8), starts, ord(" "))
        space_positions = np.flatnonzero(byte_values[1:] == ord(" ")) + 1
        split_after = np.zeros(max(len(byte_values) - 1, 0), bool)
        split_after[
            space_positions[~_may_follow_white_space(byte_values, space_positions)] - 1
        ] = True
        words = split_at_boundaries(
            byte_values.tobytes(),
            offsets + np.searchsorted(starts, offsets),
            split_after,
        )

        encoded_a = self._encode_a(words.vocabulary)
        encoded_b = self._encode_b(words.vocabulary)
        is_lossless = encoded_b.field("is_faithful").to_numpy(zero_copy_only=False)
        tokens_a = encoded_a.filter(is_lossless)
        tokens_b = encoded_b.filter(is_lossless)
        return _align_words(
            _drop_texts_with_words(words, ~is_lossless), tokens_a, tokens_b
        )


def check_byte_bpe(serialized: bytes) -> None:
    """Raise ``ValueError`` if the tokenizer might drop bytes or produce tokens that span words."""
    config = json.loads(serialized)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_all_bytes = model["vocab"].keys() >= set(
        tokenizers.pre_tokenizers.ByteLevel.alphabet()
    )
    if (
        config["normalizer"]
        or model.get("dropout")
        or not (is_standard_byte_level and has_all_bytes)
    ):
        raise ValueError(
            "Tokenizer A must be a byte-level BPE that keeps text as it is."
        )


class _ByteBpeEncoder:
    """Encodes words to token ``ids`` and token ``sizes`` in bytes."""

    def __init__(self, serialized: bytes):
        self._library = tokenizer = tokenizers.Tokenizer.from_buffer(serialized)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        # Each character of a byte-level token represents one byte.
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int16)
        self._sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = text_bytes(words)
        # Trailing whitespace in a text's last word must not merge with the next word.
        is_chunk_end = _may_follow_white_space(
            np.frombuffer(data, np.uint8), offsets[1:]
        )
        is_chunk_end[::_WORDS_PER_CALL] = is_chunk_end[-1:] = True
        chunk_offsets = [0, *offsets[1:][is_chunk_end]]
        chunks = (
            data[start:end].decode()
            for start, end in zip(chunk_offsets, chunk_offsets[1:])
        )
        encoded = (
            self._library.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        bounds = np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)
        ids, sizes = (
            pa.ListArray.from_arrays(bounds, values)
            for values in (ids, self._sizes[ids])
        )
        return struct_array(ids=ids, sizes=sizes)


class _SentencePieceEncoder:
    """Like ``_ByteBpeEncoder``, plus an ``is_faithful`` flag for words that round-trip exactly."""

    def __init__(self, serialized: bytes):
        self._model = PieceModel(serialized)
        self._spellings = pa.array(self._model.spellings, pa.binary())

    def __call__(self, words: pa.Array) -> pa.Array:
        ids = self._model.encode_words(words)
        piece_bytes = self._spellings.take(ids.flatten())
        sizes = pa.ListArray.from_arrays(
            ids.offsets, pc.binary_length(piece_bytes).cast(pa.int16())
        )
        is_lossless = pc.equal(_join_strings(piece_bytes, ids.offsets, b""), words)
        return struct_array(ids=ids, sizes=sizes, is_faithful=is_lossless)


def _align_words(
    words: Words, tokens_a: pa.StructArray, tokens_b: pa.StructArray
) -> Alignment:
    """Create one link per byte range between consecutive token boundaries of either tokenizer."""
    word_offsets = lengths_to_offsets(pc.binary_length(words.vocabulary).to_numpy())
    ends_a, ends_b = np.zeros((2, word_offsets[-1] + 1), bool)
    for ends, tokens in ((ends_a, tokens_a), (ends_b, tokens_b)):
        ends[lengths_to_offsets(tokens.field("sizes").flatten().to_numpy())[1:]] = True
    link_ends = np.flatnonzero(ends_a | ends_b)
    link_bounds = np.searchsorted(link_ends, word_offsets, "right")
    return Alignment(
        words,
        tokens_a.field("ids"),
        tokens_b.field("ids"),
        ends_a[link_ends],
        ends_b[link_ends],
        link_bounds,
    )


def _drop_texts_with_words(words: Words, is_excluded: np.ndarray) -> Words:
    """Drop the excluded words from the vocabulary and empty every text that contains one."""
    if not is_excluded.any():
        return words
    is_valid_text = words.totals(is_excluded[words.ids]) == 0
    ids = lengths_to_offsets(~is_excluded)[words.ids[is_valid_text[words.owners()]]]
    return Words(
        ids,
        lengths_to_offsets(words.counts() * is_valid_text),
        words.vocabulary.filter(~is_excluded),
    )


def _may_follow_white_space(
    byte_values: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag positions whose two preceding bytes match the end of a UTF-8 whitespace character."""
    is_whitespace_suffix = np.zeros((256, 256), bool)
    # Older versions of Unicode classify the Mongolian vowel separator as whitespace.
    for *prefix, last_byte in map(str.encode, WHITE_SPACE + "\u180e"):
        is_whitespace_suffix[prefix[-1] if prefix else slice(None), last_byte] = True
    return is_whitespace_suffix[byte_values[positions - 2], byte_values[positions - 1]]


def _join_strings(
    parts: pa.Array, offsets: np.ndarray | pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)
