"""MinHash signatures: two texts match in each component with probability equal to their similarity."""

from __future__ import annotations

import numpy as np

from tickerstar.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    get_parent_indices,
    concat_ranges,
)
from tickerstar.llm.words import ShingleBags

_EMPTY = np.uint64(2**64 - 1)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
# Each text needs about a thousand points, so this batch size keeps the arrays in the CPU cache.
_TEXTS_PER_BATCH = 128


def minhash(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a `size`-component signature per non-empty set, for Jaccard similarity."""
    values = (shingles >> _HALF_BITS).astype(np.uint32) | np.uint32(1)
    multipliers = (
        mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    ).astype(np.uint32)
    columns = [
        np.minimum.reduceat(values * multiplier, offsets[:-1])
        for multiplier in multipliers
    ]
    return np.stack(columns, axis=1).astype(np.uint64)


def bag_minhash(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute a `size`-component signature per non-empty bag, for weighted Jaccard similarity.

    The method is from Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018).
    Weights are split into unit levels. Every level of an element has a Poisson process, whose points
    map to random components, and each component keeps the earliest point of any level in the bag.

    The levels are not simulated individually. They form a tree whose branches cover 1, 1, 2, 4, ...
    levels. A branch runs as one process at the summed rate, and each point is then assigned to one
    of its levels. Branches above an element's weight are skipped, and a process stops as soon as it
    passes the latest point still in the signature.
    """
    signatures = [np.zeros((0, size), np.uint64)]
    for start in range(0, len(bags.bounds) - 1, _TEXTS_PER_BATCH):
        offsets = bags.bounds[start : start + _TEXTS_PER_BATCH + 1]
        batch = slice(offsets[0], offsets[-1])
        signatures.append(
            _earliest_points(
                ShingleBags(bags.values[batch], bags.weights[batch], offsets), size
            )
        )
    return np.concatenate(signatures)


def _earliest_points(bags: ShingleBags, size: int) -> np.ndarray:
    n_branches = np.frexp(bags.weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(n_branches)), n_branches)
    branch_idx = concat_ranges(0, n_branches)
    levels_below = (1 << branch_idx) >> 1
    rate = np.maximum(levels_below, 1).astype(np.float32)
    accept_prob = (bags.weights[element_idx] - levels_below).astype(np.float32) / rate
    seed = mix64(bags.values[element_idx] + branch_idx.astype(np.uint64))
    bag_idx = get_parent_indices(bags.bounds)[element_idx]
    last_time = np.zeros(len(seed), np.float32)

    # A point packs its arrival time (the sort key) in the high 32 bits and its hash in the low 32.
    earliest = np.full((len(bags.bounds) - 1, size), _EMPTY)
    n_drawn = 0
    while len(seed):
        counters = np.arange(
            n_drawn + 1, n_drawn + max(n_drawn // 2, 1) + 1, dtype=np.uint64
        )
        random_bits = mix64(seed + counters[:, None] * GOLDEN_RATIO_64)
        hashes = mix64(random_bits)
        times = np.log(_to_unit_interval(random_bits >> _HALF_BITS)) / -rate
        times[0] += last_time
        for i in range(1, len(counters)):
            times[i] += times[i - 1]
        points = (times.view(np.uint32).astype(np.uint64) << _HALF_BITS) | (
            hashes & _LOW_HALF_MASK
        )
        component = (
            ((random_bits & _LOW_HALF_MASK) * np.uint64(size)) >> _HALF_BITS
        ).view(np.int64)
        accepted = np.where(
            _to_unit_interval(hashes >> _HALF_BITS) <= accept_prob, points, _EMPTY
        )
        np.minimum.at(
            earliest.ravel(), (bag_idx * size + component).ravel(), accepted.ravel()
        )

        n_drawn += len(counters)
        active = np.flatnonzero(
            points[-1] <= (earliest.max(axis=1) | _LOW_HALF_MASK)[bag_idx]
        )
        seed, bag_idx, rate, accept_prob, last_time = (
            a[active] for a in (seed, bag_idx, rate, accept_prob, times[-1])
        )
    return earliest & _LOW_HALF_MASK


def _to_unit_interval(values: np.ndarray) -> np.ndarray:
    """Map 32-bit integers to floats in (0, 1]."""
    return (values.view(np.int64).astype(np.float32) + np.float32(1)) * np.float32(
        2**-32
    )
