"""SentencePiece segmentation as a best-path search that can be split into chunks.

A path is a sequence of pieces that concatenate to the text. A transition to a piece adds that
piece's score if the model, encoding just that piece and its predecessor, returns the same two
pieces; otherwise the transition is invalid. A sequence is the BPE encoding if and only if all its
adjacent pairs pass this test (Berglund and van der Merwe, 2023), so the best path matches the
model's own encoding.

The state at a chunk boundary is the last piece that begins before it. A chunk's transfer matrix
holds the best score from each state at its start to each state at its end, and the max-plus product
of such matrices is associative.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from kickcast.llm.words import (
    Words,
    split_at_boundaries,
    lengths_to_offsets,
    struct_array,
    text_bytes,
)

SPACE_MARK = "▁"

_FIRST_WORD_START = re.compile(r"(?<=[^ ]) ")
_LAST_WORD_START = re.compile(r".*(?<=[^ ])(?= )", re.DOTALL)
_STEP_CACHE_SIZE = 1 << 18

Span = tuple[int, int]


class PieceModel:
    """A SentencePiece model with identity normalization, byte fallback and no cross-word pieces.

    It encodes *fragments*: substrings of a text after the leading space has been added and all
    ``SPACE_MARK`` characters have been replaced with spaces.
    """

    def __init__(self, model_proto: bytes):
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        self.pieces: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        # Decoded bytes for each id; empty for control pieces.
        self.spellings = [b""] * len(processor)
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if piece[0] in "<[" and processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                self.spellings[piece_id] = bytes([int(piece[1:-1], 16)])
            elif piece[0] in "<[" and (
                processor.is_control(piece_id) or processor.is_unknown(piece_id)
            ):
                self.spellings[piece_id] = processor.decode([piece_id]).encode()
            else:
                self.pieces[piece.replace(SPACE_MARK, " ")] = piece_id
                self.spellings[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        self.longest = max(map(len, self.pieces))
        # Maximum piece length for each three-character suffix.
        self._reach = {
            p[-3:]: len(p) for p in sorted(self.pieces, key=len) if len(p) > 2
        }
        self._check()
        # Use a character that appears in no piece as a sentinel, separating a fragment from the
        # leading space that SentencePiece adds.
        used_chars = set("".join(self.pieces))
        self._wall = next(char for char in map(chr, count(1)) if char not in used_chars)
        self._wall_ids = len(processor.encode(self._wall))
        self._steps: dict[tuple[str, str], float] = {}

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the SentencePiece ids for fragments that start and end on piece boundaries."""
        sentinel = self._wall.encode()
        prefixed_words = [
            sentinel + word for word in words.to_numpy(zero_copy_only=False)
        ]
        encoded = pa.array(
            self.library.encode(prefixed_words, num_threads=1), pa.list_(pa.int32())
        )
        return pc.list_slice(encoded, self._wall_ids)

    def trace_words(self, words: pa.Array) -> pa.StructArray:
        """Return the ``ids`` and ``score`` of the best path through each word's lattice."""
        order = pc.sort_indices(words).to_numpy()
        paths = list(
            self._best_paths(words.take(order).cast(pa.large_string()).to_pylist())
        )
        ids = pa.array([path for path, _ in paths], pa.list_(pa.int32()))
        sorted_results = struct_array(
            ids=ids, score=np.array([score for _, score in paths])
        )
        return sorted_results.take(np.argsort(order))

    def ids_of(self, piece: str) -> list[int]:
        if piece in self.pieces:
            return [self.pieces[piece]]
        return [self.byte_ids[byte] for byte in piece.encode()]

    def pieces_from(self, text: str, start: int) -> list[Span]:
        """Return the spans of candidate pieces at ``start``; any single character qualifies."""
        ends = range(start + 1, min(start + self.longest, len(text)) + 1)
        return [
            (start, end)
            for end in ends
            if end == start + 1 or text[start:end] in self.pieces
        ]

    def step_score(self, prev_piece: str, piece: str) -> float:
        if (score := self._steps.get((prev_piece, piece))) is not None:
            return score
        if len(self._steps) > _STEP_CACHE_SIZE:
            self._steps.clear()
        pair_ids = self.library.encode(self._wall + prev_piece + piece)[
            self._wall_ids :
        ]
        is_valid = pair_ids == self.ids_of(prev_piece) + self.ids_of(piece)
        score = (
            sum(map(self.library.get_score, self.ids_of(piece)))
            if is_valid
            else -np.inf
        )
        self._steps[prev_piece, piece] = score
        return score

    def _best_paths(self, words: list[str]) -> Iterator[tuple[list[int], float]]:
        """Run Viterbi on sorted words, reusing results for the prefix shared with the previous word.

        A prefix has only one encoding, so exactly one valid transition reaches each position.
        """
        pieces = self.pieces
        step_score = self.step_score
        neg_inf = -np.inf
        # The last piece and the score of the best path to each position.
        last_pieces, scores = [""], [0.0]
        for prev_word, word in pairwise(["", *words]):
            prefix_length = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_length += 1
            del last_pieces[prefix_length + 1 :], scores[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                for start in range(
                    max(end - self._reach.get(word[end - 3 : end], 2), 0), end
                ):
                    piece = word[start:end]
                    if piece in pieces or start == end - 1:
                        if (
                            transition_score := step_score(last_pieces[start], piece)
                        ) > neg_inf:
                            break
                last_pieces.append(piece)
                scores.append(scores[start] + transition_score)
            ids, end = [], len(word)
            while end:
                ids += reversed(self.ids_of(last_pieces[end]))
                end -= len(last_pieces[end])
            yield ids[::-1], scores[-1]

    def _check(self) -> None:
        probe = " A  ﬁ\t\n"
        preserves_text = (
            self.library.normalize(probe).replace(SPACE_MARK, " ") == f" {probe}"
        )
        spans_words = any(" " in piece.lstrip(" ") for piece in self.pieces)
        if not preserves_text or spans_words or len(self.byte_ids) < 256:
            raise ValueError(
                "The model must keep text as it is, split words, and have all bytes."
            )


def split_fragments(fragments: pa.Array) -> Words:
    """Split fragments before each run of spaces, which is a piece boundary on every path."""
    data, offsets = text_bytes(fragments)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    return split_at_boundaries(data, offsets, is_space[1:] & ~is_space[:-1])


def concat_word_piece_ids(words: Words, vocabulary_ids: pa.ListArray) -> pa.ListArray:
    """Look up each word's piece ids in ``vocabulary_ids`` and concatenate them per fragment."""
    ids = vocabulary_ids.take(words.ids)
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())[words.bounds]
    return pa.ListArray.from_arrays(offsets, ids.flatten())


@dataclass(frozen=True)
class Chunk:
    """The lattice of pieces that begin in ``text[start:end]``.

    ``text`` includes up to one maximum piece length of context on each side.

    Every path passes through every word start, so the best path through the chunk's complete
    ``words`` is independent of the boundary states and is computed once per distinct word. The
    partial words at either end are searched from every state, and are joined in ``text`` at offset
    ``seam``.
    """

    model: PieceModel
    text: str
    start: int
    end: int
    seam: int
    words: str

    @classmethod
    def of(cls, model: PieceModel, text: str, start: int, end: int) -> Chunk:
        first_match = _FIRST_WORD_START.search(text, start, end)
        if not first_match:
            return cls(model, text, start, end, end, "")
        words_start = first_match.start()
        words_end = _LAST_WORD_START.match(text, start, end).end()
        words = text[words_start:words_end]
        return cls(
            model,
            text[:words_start] + text[words_end:],
            start,
            end - len(words),
            words_start,
            words,
        )

    def transfer_matrix(self, words_score: float) -> list[list[float]]:
        end_states = self._states(self.end)
        unreachable = (-np.inf,)
        paths = map(self._best_paths, self._states(self.start))
        return [
            [best.get(state, unreachable)[0] + words_score for state in end_states]
            for best in paths
        ]

    def backtrace(
        self, start_state: int, end_state: int
    ) -> tuple[list[int], list[int]]:
        """Return the ids before and after ``words`` on the best path between two states."""
        origin = self._states(self.start)[start_state]
        piece = self._states(self.end)[end_state]
        best = self._best_paths(origin)
        prefix_ids = []
        suffix_ids = []
        while piece != origin:
            ids = self.model.ids_of(self.text[slice(*piece)])
            (prefix_ids if piece[0] < self.seam else suffix_ids).extend(reversed(ids))
            piece = best[piece][1]
        return prefix_ids[::-1], suffix_ids[::-1]

    def _states(self, boundary: int) -> list[Span]:
        """Return the pieces that end at or cross a boundary, or an empty span at the text's start."""
        starts = range(max(boundary - self.model.longest, 0), boundary)
        pieces = (
            piece
            for start in starts
            for piece in self.model.pieces_from(self.text, start)
        )
        return [piece for piece in pieces if piece[1] >= boundary] or [(0, 0)]

    def _best_paths(self, origin: Span) -> dict[Span, tuple[float, Span]]:
        """Run Viterbi from ``origin`` and return each reachable piece's best score and predecessor."""
        best = {origin: (0.0, origin)}
        pieces_by_end = {origin[1]: [origin]}
        for position in range(origin[1], self.end):
            if position not in pieces_by_end:
                continue
            for piece in self.model.pieces_from(self.text, position):
                transition = max(
                    (self._score_via(best, prev_piece, piece), prev_piece)
                    for prev_piece in pieces_by_end[position]
                )
                if transition[0] > -np.inf:
                    best[piece] = transition
                    pieces_by_end.setdefault(piece[1], []).append(piece)
        return best

    def _score_via(self, best: dict, prev_piece: Span, piece: Span) -> float:
        transition_score = self.model.step_score(
            self.text[slice(*prev_piece)], self.text[slice(*piece)]
        )
        return best[prev_piece][0] + transition_score


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Find the best path's state at each boundary of consecutive chunks, using a max-plus scan.

    The up-sweep multiplies adjacent pairs until one matrix remains. The down-sweep uses the start
    and end states of each product to select the best state between its two factors.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = boundary_states(
        [*(max_plus(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), start_state, end_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [start_state, int((left[start_state] + right[:, end_state]).argmax())]
    return states + outer_states[len(pairs) :]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)
