"""Shingle bags and their BagMinHash signatures (Ertl, "BagMinHash", 2018), computed per batch of texts.

A shingle that occurs ``w`` times in a text covers the weight levels 0 to ``w - 1``. Each level of each shingle is a
Poisson process whose points are assigned to random signature slots, and a slot keeps its earliest point. The points
depend only on shingle and level, so the probability that two texts agree in a slot is exactly their weighted Jaccard
similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabstand.llm.words import (
    GOLDEN_GAMMA,
    TEXT_BATCH_ROWS,
    mix64,
    sizes_to_offsets,
    indices_within_runs,
    shingle_hashes,
    word_hashes,
)

_TEXT_INDEX_BITS = np.uint64((TEXT_BATCH_ROWS - 1).bit_length())
_SHINGLE_BITS = np.uint64(64) - _TEXT_INDEX_BITS
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_POINTS_PER_STEP = 1 << 15


class ShingleBags(NamedTuple):
    """Sorted ``keys`` (text index in the high bits, shingle hash in the low), their ``weights`` and per-text totals."""

    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return (self.keys >> _SHINGLE_BITS).astype(np.int64)

    @property
    def shingles(self) -> np.ndarray:
        return mix64(self.keys << _TEXT_INDEX_BITS)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Build the shingle bags for one batch. Texts under ``shingle_size`` words are padded to a single shingle."""
    words, word_counts = word_hashes(texts)
    padded_counts = np.maximum(word_counts, shingle_size)
    words = np.insert(
        words,
        np.repeat(sizes_to_offsets(word_counts)[1:], padded_counts - word_counts),
        0,
    )
    shingles, totals = shingle_hashes(words, padded_counts, shingle_size)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), totals)
    return ShingleBags(
        *np.unique(
            text_indices << _SHINGLE_BITS | shingles >> _TEXT_INDEX_BITS,
            return_counts=True,
        ),
        totals,
    )


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
    positions = np.minimum(np.searchsorted(right.keys, left.keys), len(right.keys) - 1)
    intersection = np.bincount(
        left.owners,
        np.minimum(left.weights, right.weights[positions])
        * (right.keys[positions] == left.keys),
    )
    return intersection / (left.totals + right.totals - intersection)


def expand_weighted_tokens(bags: ShingleBags) -> np.ndarray:
    """Return one hash per shingle and weight level, grouped by text. These sets have the same overlap as the bags."""
    return np.repeat(bags.shingles, bags.weights) + indices_within_runs(
        bags.weights
    ).astype(np.uint64)


class _PoissonProcesses(NamedTuple):
    """Poisson processes, each covering ``width`` levels of a shingle from ``low``, with its next point at ``time``."""

    owner: np.ndarray
    time: np.ndarray
    seed: np.ndarray
    low: np.ndarray
    width: np.ndarray
    weight: np.ndarray


def _exponential_waiting_time(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> _HALF).view(np.int64) + 0.5) / 2.0**32)


def _init_root_processes(bags: ShingleBags) -> _PoissonProcesses:
    """Create the processes for the level ranges [0, 1), [1, 2), [2, 4) and so on, up to each shingle's weight."""
    range_counts = np.frexp(bags.weights - 1)[1] + 1
    low = (1 << indices_within_runs(range_counts)) >> 1
    width = np.maximum(low, 1)
    seed = mix64(
        np.repeat(bags.shingles, range_counts) + low.astype(np.uint64) * GOLDEN_GAMMA
    )
    time = _exponential_waiting_time(seed) / width
    return _PoissonProcesses(
        np.repeat(bags.owners, range_counts),
        time,
        seed,
        low,
        width,
        np.repeat(bags.weights, range_counts),
    )


def _split_processes(parents: _PoissonProcesses) -> _PoissonProcesses:
    """Split each process in two. A random child inherits the pending point, and the other samples a later one."""
    text_index, time, seed, low, width, weight = (
        np.repeat(column, 2) for column in parents
    )
    side = np.arange(len(text_index)) & 1
    width = width >> 1
    inherits_point = (seed.view(np.int64) & 1) == side
    seed = mix64(seed + (side + 1).astype(np.uint64) * GOLDEN_GAMMA)
    time = np.where(
        inherits_point, time, time + _exponential_waiting_time(seed) / width
    )
    return _PoissonProcesses(text_index, time, seed, low + side * width, width, weight)


def _to_sort_keys(times: np.ndarray) -> np.ndarray:
    """Encode times in the high 32 bits of 64-bit integers, preserving their sort order."""
    return times.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF


def compute_signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` slots per text, each holding the 32-bit ID of its earliest point.

    Level ranges are split, and single levels generate points, only while their next point is early enough to update
    a slot. The cost therefore grows with the sum of the signature size and the shingle count, not their product.
    """
    slots = np.full((len(bags.totals), n_slots), np.iinfo(np.uint64).max, np.uint64)
    processes = _init_root_processes(bags)
    leaves = tuple(column[:0] for column in processes[:3])
    while len(processes.owner) or len(leaves[0]):
        is_covered = processes.low < processes.weight
        is_leaf = is_covered & (processes.width == 1)
        text_index, time, seed = (
            np.concatenate([old, new[is_leaf]]) for old, new in zip(leaves, processes)
        )

        points_per_leaf = min(
            max(_POINTS_PER_STEP // max(len(text_index), 1), 1), n_slots
        )
        seeds = (
            seed
            + np.arange(1, points_per_leaf + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        draws = mix64(seeds)
        times = np.cumsum(np.vstack([time, _exponential_waiting_time(draws)]), axis=0)
        point_ids = draws & _LOW_HALF
        slot_indices = text_index * n_slots + (point_ids.view(np.int64) * n_slots >> 32)
        np.minimum.at(
            slots.reshape(-1),
            slot_indices.reshape(-1),
            (_to_sort_keys(times[:-1]) | point_ids).reshape(-1),
        )

        max_keys = slots.max(axis=1)
        active_indices = np.flatnonzero(
            _to_sort_keys(times[-1]) <= max_keys[text_index]
        )
        leaves = (
            text_index[active_indices],
            times[-1][active_indices],
            seeds[-1][active_indices],
        )
        should_split = (
            is_covered
            & ~is_leaf
            & (_to_sort_keys(processes.time) <= max_keys[processes.owner])
        )
        processes = _split_processes(
            _PoissonProcesses(*(column[should_split] for column in processes))
        )
    return slots & _LOW_HALF


def compute_band_keys(bags: ShingleBags, n_bands: int, band_size: int) -> np.ndarray:
    """Compute ``n_bands`` LSH keys per text, each a hash of ``band_size`` slots and the band index."""
    slots = compute_signatures(bags, n_bands * band_size).reshape(
        -1, band_size, n_bands
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(band_size):
        keys = mix64(keys * GOLDEN_GAMMA + slots[:, row])
    return keys
