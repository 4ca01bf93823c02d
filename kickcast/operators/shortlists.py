"""Candidate generation for fuzzy name matching when no blocking key is available.

In a large table, the number of pairs above a low cutoff grows quadratically with the number of names.
Instead of enumerating pairs, tiles of names and options are filtered in memory, and each task emits
only options that could still be the best match. The upper bounds always hold, so it is never pruned.
"""

import math
from collections import Counter
from collections.abc import Callable
from difflib import SequenceMatcher
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.similarity import SLACK
from kickcast.parallelism import shuffle_partitions
from kickcast.scratch import materialize_measured

# Approximate number of names and options per tile. A tile uses roughly 100 MB.
TILE_SHAPE = (10_000, 50_000)
# Code points are compared modulo this value; collisions can only raise an upper bound.
_ALPHABET_SIZE = 128
# Reserves one bit of a machine word for the carry.
_WORD_BITS = 63


def shortlist_candidates(
    names: DataFrame,
    options: DataFrame,
    cutoff: float,
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Return a few candidate ``option`` values per ``name``, including all of its best matches.

    Similarity is the ``gestalt_ratio``, with ``cutoff`` as the minimum. Empty strings never match.
    """
    options, option_metrics = materialize_measured(
        options.select("option").where("option != ''").distinct(), rows=F.count("*")
    )
    names = names.select("name").where("name != ''").distinct()
    exact_lookup, unmatched_metrics = materialize_measured(
        names.join(options, F.col("name") == F.col("option"), "left"),
        rows=F.count_if(F.isnull("option")),
    )
    if not unmatched_metrics["rows"] or not option_metrics["rows"]:
        return exact_lookup.dropna()
    band_counts = {
        "name": math.ceil(unmatched_metrics["rows"] / tile_shape[0]),
        "option": math.ceil(option_metrics["rows"] / tile_shape[1]),
    }
    tile_keys = ["name_band", "option_band"]
    num_partitions = shuffle_partitions(names.sparkSession)

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        replicated = df.select(
            side,
            F.pmod(F.hash(side), F.lit(band_counts[side])).alias(f"{side}_band"),
            F.explode(F.sequence(F.lit(0), F.lit(band_counts[other_side] - 1))).alias(
                f"{other_side}_band"
            ),
        )
        return replicated.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

    candidates = (
        group_by_tile(exact_lookup.where("option IS NULL"), "name", "option")
        .cogroup(group_by_tile(options, "option", "name"))
        .applyInPandas(
            _make_tile_filter(cutoff),
            "name string, option string, at_most double, found double",
        )
    )
    with_threshold = candidates.withColumn(
        "found", F.max("found").over(Window.partitionBy("name"))
    )
    shortlisted = with_threshold.where(F.col("at_most") >= F.col("found") - SLACK)
    return shortlisted.select("name", "option").union(exact_lookup.dropna())


def _make_tile_filter(cutoff: float) -> Callable:
    """Build the per-tile filter as a closure, so that executors need not import this package.

    The number of matching characters is bounded by the shared character counts and by the longest
    common subsequence (LCS). The option with the highest bound is scored to set the pruning threshold.
    """
    word_mask = np.uint64(2**_WORD_BITS - 1)

    def encode_chars(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le"), "<u4") % _ALPHABET_SIZE

    def build_index(
        texts: np.ndarray, lengths: np.ndarray, dtype: np.dtype
    ) -> tuple[np.ndarray, list]:
        """Return character counts and per-word position bitmasks for texts sorted longest first."""
        chars = encode_chars("".join(texts))
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        word_idx, bit_idx = np.divmod(
            np.arange(len(text_idx)) - (np.cumsum(lengths) - lengths)[text_idx],
            _WORD_BITS,
        )
        char_counts = np.zeros((_ALPHABET_SIZE, len(texts)), dtype)
        np.add.at(char_counts, (chars, text_idx), 1)
        offsets = np.cumsum([0, *np.bincount(word_idx[bit_idx == 0])])
        bitmasks = np.zeros((_ALPHABET_SIZE, offsets[-1]), np.uint64)
        np.add.at(
            bitmasks,
            (chars, offsets[word_idx] + text_idx),
            np.uint64(1) << bit_idx.astype(np.uint64),
        )
        return char_counts, np.split(bitmasks, offsets[1:-1], axis=1)

    def compute_lcs_lengths(
        chars: list[int], bitmasks: list, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Compute LCS lengths using the bit-vector algorithm of Crochemore et al. (2001)."""
        carries = np.zeros((len(chars), len(candidate_idx)), np.uint8)
        for word in bitmasks:
            active_idx = candidate_idx[candidate_idx < word.shape[1]]
            if not len(active_idx):
                break
            state = np.full(len(active_idx), word_mask)
            for char, carry in zip(chars, carries[:, : len(active_idx)]):
                match_bits = state & word[char].take(active_idx)
                summed = state + match_bits + carry
                carry[:] = summed > word_mask
                state = (summed | (state - match_bits)) & word_mask
        return carries.sum(axis=0, dtype=np.int64)

    def filter_tile(names: pd.DataFrame, options: pd.DataFrame) -> pd.DataFrame:
        if names.empty or options.empty:
            return pd.DataFrame()
        texts = np.array(sorted(options["option"], key=len, reverse=True), object)
        sorted_names = sorted(names["name"], key=len)
        lengths = np.array([len(text) for text in texts])
        dtype = np.min_scalar_type(max(lengths[0], len(sorted_names[-1])))
        (char_counts, bitmasks), rows = build_index(texts, lengths, dtype), []
        for name_length, name_group in groupby(sorted_names, key=len):
            min_overlap = np.ceil(cutoff * (lengths + name_length) / 2 - SLACK).astype(
                dtype
            )
            for name in name_group:
                chars = encode_chars(name).tolist()
                overlap = np.zeros_like(min_overlap)
                for char, count in Counter(chars).items():
                    overlap += np.minimum(
                        char_counts[char], np.full_like(min_overlap, count)
                    )
                candidate_idx = np.flatnonzero(overlap >= min_overlap)
                bounds = (
                    2
                    * compute_lcs_lengths(chars, bitmasks, candidate_idx)
                    / (lengths[candidate_idx] + name_length)
                )
                if bounds.max(initial=-1) < cutoff - SLACK:
                    continue
                top_candidate = texts[candidate_idx[bounds.argmax()]]
                threshold = max(
                    cutoff,
                    SequenceMatcher(None, top_candidate, name, autojunk=False).ratio(),
                )
                shortlisted = np.flatnonzero(bounds >= threshold - SLACK)
                rows += [
                    (name, texts[candidate_idx[i]], bounds[i], threshold)
                    for i in shortlisted
                ]
        return pd.DataFrame(rows)

    return filter_tile
