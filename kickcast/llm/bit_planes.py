"""Bit-sliced Hamming distance, computed for 64 fingerprints at a time using bit planes.

Plane ``b`` holds bit ``b`` of every fingerprint, and each of its 64-bit words covers a *block* of
64 fingerprints, one per *lane*. Distance counters use the same layout: the k-th counter word holds
bit ``k`` of the distance in each lane.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kickcast.llm.words import expand_ranges

LANES = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_QUERY_BATCH_SIZE = 512


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    for batch_start in range(0, len(fingerprints), _QUERY_BATCH_SIZE):
        queries = np.arange(
            batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(fingerprints))
        )
        query_idx, blocks = expand_ranges(
            (queries + 1) // LANES, (ends[queries] + LANES - 1) // LANES
        )
        queries = queries[query_idx]
        block_starts = blocks * LANES
        lane_masks = _lane_mask_from(queries + 1 - block_starts) & ~_lane_mask_from(
            ends[queries] - block_starts
        )
        matched_idx, lane_masks = find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield queries[matched_idx[row]], block_starts[matched_idx[row]] + lane


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by ``lane_masks``.

    Returns the indices of comparisons with a lane within the radius, and their matching lane masks.
    Counters are initialized to overflow exactly when a distance exceeds the radius. Overflow masks
    out the lane, and a block is pruned once it has no active lanes.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES * np.uint64(bias >> k & 1))
        for k in range(counter_bits)
    ]
    active_idx = np.arange(len(lane_masks))
    for first_plane in range(0, len(planes), _PLANES_PER_CHECK):
        for bit in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[b][blocks] ^ -(queries >> b & 1) for b in (bit, bit + 1)
            )
            # Add two planes at once with a carry-save adder, then propagate the carry.
            half_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (counters[0] & half_sum)
            counters[0] ^= half_sum
            for k in range(1, counter_bits):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            lane_masks = lane_masks & ~carry
        remaining_idx = np.flatnonzero(lane_masks)
        active_idx, queries, blocks, lane_masks, *counters = (
            array[remaining_idx]
            for array in (active_idx, queries, blocks, lane_masks, *counters)
        )
        if not len(active_idx):
            break
    return active_idx, lane_masks


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose 64-bit fingerprints into 64 planes with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    as_bytes = words.astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, LANES)


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(lane, 0, LANES - 1).astype(np.uint64)
    return np.where(lane < LANES, shifted, np.uint64(0))
