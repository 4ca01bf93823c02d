"""Build and search a word-level suffix array for one shard of documents."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kickcast.llm.words import is_run_start, expand_ranges

# Query sentinel for words outside the shard's vocabulary; also terminates each query text.
ABSENT = -1


class SearchResult(NamedTuple):
    """Search output, with size linear in the shard size plus the query size.

    For each shard position, ``lengths`` holds the length of the longest match starting there (or
    zero), and ``labels`` holds the minimum label of the matching query positions. Each column of
    ``windows`` holds a query position and the suffix array range of its minimum-length match.
    Matches contained in a longer match may be omitted from both.
    """

    lengths: np.ndarray
    labels: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array where ``order`` lists the suffixes of ``tokens`` in lexicographic order.

    Tokens are non-negative. Each text ends with a unique sentinel, so matches cannot span texts.
    """

    tokens: np.ndarray
    order: np.ndarray

    def search(
        self, query: np.ndarray, min_lengths: np.ndarray, labels: np.ndarray
    ) -> SearchResult:
        """Find matches of at least ``min_lengths[i]`` tokens at each query position ``i``.

        All query suffixes are searched at once. Each tracks the range of ``order`` that shares its
        prefix, and binary search narrows that range one token at a time. A suffix's match ends
        when it drops out of the range.
        """
        first_tokens = self.tokens[self.order]
        prev_tokens = self.tokens[self.order - 1]
        run_ids = np.cumsum(is_run_start(prev_tokens))
        starts = np.flatnonzero(query != ABSENT)
        low, high = (
            np.searchsorted(first_tokens, query[starts], side)
            for side in ("left", "right")
        )
        match_lengths, match_labels = np.zeros((2, len(self.tokens)), np.int64)
        length, windows = 1, [np.zeros((3, 0), np.int64)]
        while len(starts):
            # Prune a query suffix if its range is empty or only continues earlier matches.
            is_continuation = run_ids[np.minimum(low, high - 1)] == run_ids[high - 1]
            is_continuation &= prev_tokens[high - 1] == query[starts - 1]
            is_active = (low < high) & ~is_continuation
            starts, low, high = starts[is_active], low[is_active], high[is_active]
            windows.append(
                np.stack([starts, low, high])[:, min_lengths[starts] == length]
            )

            next_tokens = query[starts + length]
            new_low = self._first_not_below(next_tokens, low, high, length)
            new_high = self._first_not_below(next_tokens + 1, new_low, high, length)
            ended = np.flatnonzero(
                (new_high - new_low < high - low) & (length >= min_lengths[starts])
            )
            # Ranges for a given match length are equal or disjoint. Longer matches overwrite these.
            ended = ended[np.lexsort((labels[starts[ended]], low[ended]))]
            ended = ended[is_run_start(low[ended])]
            range_idx, ranks = expand_ranges(low[ended], high[ended])
            match_lengths[self.order[ranks]] = length
            match_labels[self.order[ranks]] = labels[starts[ended]][range_idx]
            low, high, length = new_low, new_high, length + 1
        return SearchResult(
            match_lengths, match_labels, np.concatenate(windows, axis=1)
        )

    def _first_not_below(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose token at ``depth`` is >= its target."""
        low, high = low.copy(), high.copy()
        active_idx = np.flatnonzero(low < high)
        while len(active_idx):
            middle = (low[active_idx] + high[active_idx]) // 2
            is_below = self.tokens[self.order[middle] + depth] < targets[active_idx]
            low[active_idx[is_below]] = middle[is_below] + 1
            high[active_idx[~is_below]] = middle[~is_below]
            active_idx = active_idx[low[active_idx] < high[active_idx]]
        return low


def build_suffix_array(tokens: np.ndarray) -> SuffixArray:
    """Build a suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    A suffix's rank is the start index of its tied group (Larsson and Sadakane, 2007).
    """
    num_tokens = len(tokens)
    order = np.arange(num_tokens)
    tied_idx = np.arange(num_tokens)
    token_counts = np.bincount(tokens)
    ranks = (np.cumsum(token_counts) - token_counts)[tokens]
    prefix_length = 1
    while len(tied_idx):
        suffixes = order[tied_idx]
        keys = (
            ranks[suffixes] * num_tokens
            + ranks[np.minimum(suffixes + prefix_length, num_tokens - 1)]
        )
        key_order = np.argsort(keys)
        order[tied_idx] = suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied_idx, 0))
        tied_idx = tied_idx[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return SuffixArray(tokens, order)
