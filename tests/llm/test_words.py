"""Test vectorized word operations against plain Python, and MinHash against exact similarity."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import shingles, split_words
from tickerstar.llm.arrays import counts_to_offsets, mix64, slice_by_size
from tickerstar.llm.signatures import bag_minhash, minhash
from tickerstar.llm.similarity import Similarity
from tickerstar.llm.words import ShingleBags, Words

FRAGMENTS = [
    "a",
    "A",
    "b",
    "0",
    " ",
    "\n",
    "_",
    "\x00",
    "é",
    "É",
    "字",
    "abcdefgh",
    "abcdefghi",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len({*zip(expected, actual.hashes)})
        == len({*expected})
        == len({*actual.hashes})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_bags_count_shingles_per_text(texts):
    _, weights, offsets = Words(pa.array(texts)).bags(2)
    actual = [
        sorted(bag_weights.tolist()) for bag_weights in np.split(weights, offsets[1:-1])
    ]
    assert actual == [sorted(shingles(text, 2).values()) for text in texts]


def test_slices_cover_all_items_without_splitting_them():
    assert list(slice_by_size(np.array([3, 3, 50, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(np.zeros(0, int))) == [slice(0, 0)]


def make_bags(*weight_maps):
    values = mix64(
        np.array([key for weights in weight_maps for key in weights], np.uint64)
    )
    weights = np.array(
        [weight for weights in weight_maps for weight in weights.values()]
    )
    return ShingleBags(
        values,
        weights,
        counts_to_offsets(np.array([len(weights) for weights in weight_maps])),
    )


@pytest.mark.parametrize(
    ("a", "b", "similarity"),
    [
        ({1: 1}, {1: 3}, 1 / 3),
        ({1: 700}, {1: 1000}, 0.7),
        ({1: 5, 2: 1, 3: 2}, {1: 6, 3: 2, 4: 1}, 0.7),
        (dict.fromkeys(range(1, 901), 1), dict.fromkeys(range(101, 1001), 1), 0.8),
        ({1: 4}, {2: 4}, 0),
    ],
)
def test_bag_minhash_estimates_weighted_jaccard_similarity(a, b, similarity):
    signature_a, signature_b = bag_minhash(make_bags(a, b), 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.025)


def test_bag_minhash_is_independent_of_other_bags_and_order():
    expected = bag_minhash(make_bags({1: 2, 2: 9}), 64)[0]
    other_bags = [dict.fromkeys(range(size), 1) for size in range(1, 200)]
    assert (bag_minhash(make_bags(*other_bags, {2: 9, 1: 2}), 64)[-1] == expected).all()


def test_minhash_estimates_jaccard_similarity():
    values, _, offsets = make_bags(
        dict.fromkeys(range(1, 46), 1), dict.fromkeys(range(6, 51), 1)
    )
    signature_a, signature_b = minhash(values, offsets, 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(0.8, abs=0.025)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_within_hash_budget(threshold):
    bands, rows = Similarity(threshold).banding()
    assert 1 - (1 - threshold**rows) ** bands >= 0.9999 and bands * rows <= 128


def test_banding_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        Similarity(0.1, max_hashes=8).banding()
