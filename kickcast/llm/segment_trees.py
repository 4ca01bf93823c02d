"""Segment tree over a text's pre-tokens, for updating token counts incrementally after edits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest

import regex

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that depend only on the two adjacent characters. Tokens never span
# pre-tokens, so the text between two such boundaries can be encoded independently.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})")


@dataclass(frozen=True)
class Edit:
    """Replacement of the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    replacement: str


@dataclass(frozen=True)
class LeafCounter:
    """Splits text at pre-token boundaries into leaves of about ``leaf_chars`` and counts tokens."""

    count_tokens: Callable[[str], int]
    leaf_chars: int

    def leaves(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the character count and token count of each leaf."""
        # Merge a short remainder into the last leaf so that small insertions do not add leaves.
        start = 0
        max_split = max(len(text) - self.leaf_chars // 2, 0)
        while start < len(text):
            match = _SAFE_BOUNDARY.search(
                text, min(start + self.leaf_chars, max_split), max_split
            )
            end = match.start() if match else len(text)
            yield end - start, self.count_tokens(text[start:end])
            start = end


@dataclass
class SegmentTree:
    """Character and token sums in heap layout: the root at index 1, leaves in the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: Iterable[tuple[int, int]]) -> SegmentTree:
        leaves = list(leaves) or [(0, 0)]
        capacity = 1 << (len(leaves) - 1).bit_length()
        padding = [0] * (capacity - len(leaves))
        tree = cls(
            *([0] * capacity + list(counts) + padding for counts in zip(*leaves))
        )
        tree._sum_above(capacity, 2 * capacity - 1)
        return tree

    def edit(
        self, text: str, edits: list[Edit], counter: LeafCounter
    ) -> tuple[str, int]:
        """Apply sorted, disjoint edits; return the new text and the re-encoded character count."""
        n_encoded_chars, overflow = 0, {}
        for first, last, start, end, region_edits in self._regions(edits, len(text)):
            region = _apply_edits(text, region_edits, start, end)
            n_encoded_chars += len(region)
            leaves = list(counter.leaves(region))
            slots = range(first, last + 1)
            for slot, leaf in zip_longest(
                slots, leaves[: len(slots)], fillvalue=(0, 0)
            ):
                self.chars[slot], self.tokens[slot] = leaf
            self._sum_above(first, last)
            if len(leaves) > len(slots):
                overflow[last] = leaves[len(slots) :]
        if overflow:
            self._insert(overflow)
        return _apply_edits(text, edits, 0, len(text)), n_encoded_chars

    def _regions(
        self, edits: list[Edit], n_chars: int
    ) -> list[tuple[int, int, int, int, list]]:
        """Return the disjoint regions to re-encode as (first leaf, last leaf, start, end, edits).

        A region includes the character on each side of an edit, so its boundaries remain valid.
        """
        regions = []
        for edit in edits:
            first, start = self._leaf_at(max(edit.start - 1, 0))
            last, last_start = self._leaf_at(max(min(edit.end, n_chars - 1), 0))
            region_edits = []
            if regions and first <= regions[-1][1]:
                first, _, start, _, region_edits = regions.pop()
            region_edits.append(edit)
            regions.append(
                (first, last, start, last_start + self.chars[last], region_edits)
            )
        return regions

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``offset``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _insert(self, overflow: dict[int, list[tuple[int, int]]]) -> None:
        """Rebuild the tree with extra leaves after the given slots, without re-encoding text."""
        leaves = []
        for slot in range(len(self.chars) // 2, len(self.chars)):
            leaves += [(self.chars[slot], self.tokens[slot]), *overflow.get(slot, ())]
        rebuilt = self.of(leaf for leaf in leaves if leaf[0])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens


def _apply_edits(text: str, edits: list[Edit], start: int, end: int) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])
