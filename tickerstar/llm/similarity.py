"""Near-duplicate similarity criteria, LSH banding and exact verification."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa

from tickerstar.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    to_list_array,
    mix64,
    get_parent_indices,
)
from tickerstar.llm.signatures import bag_minhash, minhash
from tickerstar.llm.words import ShingleBags, Words


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingles have a Jaccard similarity of at least `threshold`.

    With `weighted`, shingles are weighted by frequency. Texts with fewer than `min_words` words
    never match. A pair exactly at the threshold shares an LSH band with probability at least
    `recall`, and more similar pairs with a far higher probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighted: bool = True
    min_words: int = 1
    recall: float = 0.9999
    max_hashes: int = 128

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, hashes per band) that reaches the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows
            if miss_prob ** (self.max_hashes // rows) <= 1 - self.recall:
                return (ceil(log(1 - self.recall, miss_prob)) if miss_prob else 1), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def band_keys(self, texts: pa.Array) -> pa.Array:
        """Return one LSH key per band for each text, or an empty list if the text is too short."""
        bands, rows = self.banding()
        words = Words(texts)
        has_min_words = words.counts >= max(self.min_words, 1)
        if self.weighted:
            values, weights, offsets = words.bags(self.shingle_words)
        else:
            values, offsets = words.shingles(self.shingle_words)
        sizes = np.diff(offsets)
        mask = np.repeat(has_min_words, sizes)
        offsets = counts_to_offsets(sizes[has_min_words])
        if self.weighted:
            signatures = bag_minhash(
                ShingleBags(values[mask], weights[mask], offsets), bands * rows
            )
        else:
            signatures = minhash(values[mask], offsets, bands * rows)
        salted_hashes = mix64(
            signatures + np.arange(bands * rows, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        keys = salted_hashes.reshape(-1, rows).sum(axis=1, dtype=np.uint64)
        return to_list_array(
            keys.view(np.int64), counts_to_offsets(has_min_words * bands)
        )

    def bags(self, texts: pa.Array) -> ShingleBags:
        bags = Words(texts).bags(self.shingle_words)
        return (
            bags if self.weighted else bags._replace(weights=np.ones_like(bags.weights))
        )

    def merge_classes(self, bags: ShingleBags, cluster_ids: np.ndarray) -> None:
        """Assign transitively similar bags the smallest of their `cluster_ids`, in place.

        The most representative bag is the pivot and is compared with all others first. Bags in its
        cluster are then skipped, so a group of near duplicates costs one pass, not one per member.
        """
        n_bags = len(cluster_ids)
        bag_idx = get_parent_indices(bags.bounds)
        span = slice(bags.bounds[0], bags.bounds[-1])
        weights = bags.weights[span]
        _, shingle_idx, doc_freq = np.unique(
            bags.values[span], return_inverse=True, return_counts=True
        )
        sizes = np.bincount(bag_idx, weights, n_bags)

        # Prune bags with too much weight in unshared shingles to reach the threshold with any other.
        is_shared = doc_freq[shingle_idx] > 1
        is_candidate = (
            np.bincount(bag_idx, weights * is_shared, n_bags) / sizes >= self.threshold
        )
        if is_candidate.sum() < 2:
            return
        shared_idx = np.flatnonzero(is_shared & is_candidate[bag_idx])
        bag_idx = bag_idx[shared_idx]
        shingle_idx = shingle_idx[shared_idx]
        weights = weights[shared_idx]
        candidates = np.flatnonzero(is_candidate)
        offsets = np.searchsorted(bag_idx, [*candidates, n_bags])
        sizes = sizes[candidates]
        order = np.argsort(
            -np.add.reduceat(doc_freq[shingle_idx], offsets[:-1]) / sizes, kind="stable"
        )

        probe = np.zeros(len(doc_freq), weights.dtype)
        pivot = order[0]
        for i in order:
            if (
                i != pivot
                and cluster_ids[candidates[i]] == cluster_ids[candidates[pivot]]
            ):
                continue
            bag_span = slice(offsets[i], offsets[i + 1])
            probe[shingle_idx[bag_span]] = weights[bag_span]
            overlap = np.add.reduceat(
                np.minimum(probe[shingle_idx], weights), offsets[:-1]
            )
            probe[shingle_idx[bag_span]] = 0
            is_similar = overlap / (sizes + sizes[i] - overlap) >= self.threshold
            is_similar[i] = True
            matched_ids = cluster_ids[candidates[is_similar]]
            cluster_ids[np.isin(cluster_ids, matched_ids)] = matched_ids.min()
