"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

The n keys of a shard are hashed into n buckets. Each bucket has a *pilot*: a seed that hashes its
keys to slots without collisions. A single-key bucket instead stores the index of a free slot,
encoded as a negative pilot. The n keys therefore fill exactly the slots 0 to n - 1. Shards are
built independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from kickcast.llm.words import combine_hashes, lengths_to_offsets

UNKNOWN = -1


@dataclass(frozen=True)
class PerfectHash:
    """Concatenated shards. Key ``k`` belongs to shard ``k % len(sizes)``, which may be empty."""

    sizes: np.ndarray
    pilots: np.ndarray
    keys: np.ndarray

    def slots(self, lookup_keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or ``UNKNOWN`` if the key is not in the table.

        A missing key can also hash to a slot, so each key is compared with the one stored there.
        """
        shards = lookup_keys % len(self.sizes)
        probe_indices = np.flatnonzero(self.sizes[shards])
        keys = lookup_keys[probe_indices]
        shards = shards[probe_indices]
        offsets = lengths_to_offsets(self.sizes)[shards]
        sizes = self.sizes[shards]
        pilots = self.pilots[offsets + _hash_to_range(keys, 0, sizes)]
        candidate_slots = offsets + np.where(
            pilots < 0, ~pilots, _hash_to_range(keys, pilots, sizes)
        )
        slots = np.full(len(lookup_keys), UNKNOWN)
        slots[probe_indices] = np.where(
            self.keys[candidate_slots] == keys, candidate_slots, UNKNOWN
        )
        return slots


def build_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pilots for a set of non-negative keys, and the keys in slot order."""
    keys = np.unique(keys)
    size = len(keys)
    buckets = _hash_to_range(keys, 0, size)
    bucket_sizes = np.bincount(buckets, minlength=size)
    keys = keys[np.argsort(buckets, kind="stable")]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(size, np.int32)
    slot_keys = np.full(size, UNKNOWN, np.int64)
    tentative_keys = np.empty(size, np.int64)
    # Place the largest buckets first, while most slots are free. Each seed is tried on all pending
    # buckets of the same size at once.
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending_buckets = np.flatnonzero(bucket_sizes == bucket_size)
        for seed in count(1):
            bucket_keys = keys[offsets[pending_buckets, None] + np.arange(bucket_size)]
            slots = _hash_to_range(bucket_keys, seed, size)
            can_place = (slot_keys[slots] == UNKNOWN).all(axis=1)
            tentative_keys[slots[can_place]] = bucket_keys[can_place]
            can_place &= (tentative_keys[slots] == bucket_keys).all(axis=1)
            slot_keys[slots[can_place]], pilots[pending_buckets[can_place]] = (
                bucket_keys[can_place],
                seed,
            )
            pending_buckets = pending_buckets[~can_place]
            if not len(pending_buckets):
                break
    singleton_buckets = np.flatnonzero(bucket_sizes == 1)
    free_slots = np.flatnonzero(slot_keys == UNKNOWN)
    slot_keys[free_slots], pilots[singleton_buckets] = (
        keys[offsets[singleton_buckets]],
        ~free_slots,
    )
    return pilots, slot_keys


def _hash_to_range(
    keys: np.ndarray, seeds: np.ndarray | int, sizes: np.ndarray | int
) -> np.ndarray:
    seeds = np.atleast_1d(seeds).astype(np.uint64)
    hashes = combine_hashes(combine_hashes(seeds, keys.astype(np.uint64)), seeds)
    return (hashes >> np.uint64(32)).astype(np.int64) * sizes >> 32
