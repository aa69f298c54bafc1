import os
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tickerstar.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tickerstar.llm.tokenizing import Encoder, tokenize_documents

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *"aZ7.'s é字😀\n\t\x00\x1f\x85\u00a0\u2003",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_best_two_fit(lengths, capacity):
    """Pack one bin at a time using the textbook best-two-fit algorithm."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            (a + b, b, a)
            for a, b in combinations(remaining, 2)
            if a + b <= free_capacity
        ]
        if pairs and max(pairs)[0] > current_bin[-1]:
            for length in max(pairs)[1:]:
                remaining.remove(length)
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            current_bin += max(pairs)[1:]
        bins.append(Counter(current_bin))
    return bins


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_deduplicated_chunk_encoding_matches_tokenizer(name):
    rng, tokenizer = random.Random(1), load(name)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    token_ids, offsets = Encoder(load(name)).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_swaps_smallest_piece_for_pair_when_greedy_packing_wastes_a_bin():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        (Counter([5, 3, 2]), 1),
        (Counter([4, 4, 2]), 1),
    ]


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None, database=None, max_examples=400)
def test_histogram_packing_matches_reference(lengths):
    bins = [
        pattern for pattern, n in best_two_fit(Counter(lengths), 20) for _ in range(n)
    ]
    assert bins == reference_best_two_fit(lengths, 20)


def test_pattern_count_does_not_grow_with_corpus_size():
    rng = random.Random(2)
    histogram = {length: rng.randrange(10**9) for length in range(1, 257)}
    assert len(list(best_two_fit(histogram, 256))) < 3 * 256


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, generate_text(1, 30_000)),
        (2, None),
        (3, ""),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [
        (5, " a" * 63),
        (6, " a" * 64),
        *((n, generate_text(n, n % 23)) for n in range(10, 200)),
    ]
    tokenizer, expected = load(), []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(token_ids), 0, -64)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, token_ids[start:end].tobytes())
            )

    docs = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_pieces(
        tokenize_documents(docs, get_tokenizer_path(), capacity=64, end_id=2), 64
    )
    packed_rows = sorted(to_sorted_tuples(packed_df), key=lambda row: row[-2:])
    assert_same_rows([row[:5] for row in packed_rows], expected)

    sequences = defaultdict(bytes)
    for *_, token_ids, sequence_id, offset in packed_rows:
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += token_ids
    assert max(map(len, sequences.values())) == 4 * 64
    partial_lengths = [row[3] for row in expected if row[3] < 64]
    assert len(sequences) == len(expected) - len(partial_lengths) + len(
        reference_best_two_fit(partial_lengths, 64)
    )
    assert (
        dict(
            to_sorted_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
        )
        == sequences
    )


def test_preserves_extra_columns_and_overwrites_existing_offsets(spark):
    pieces_df = make_df(
        spark, f"{PIECES_SCHEMA}, turn int, row int, offset int", [(1, 0, 3, 7, 8, 9)]
    )
    assert to_sorted_tuples(pack_pieces(pieces_df, 4)) == [(1, 0, 3, 7, 8, 0, 0)]


def test_handles_empty_input(spark):
    pieces_df = tokenize_documents(
        make_documents_df(spark, []), get_tokenizer_path(), capacity=8, end_id=2
    )
    assert pack_pieces(pieces_df, 8).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
            ),
            8,
        )


def test_encode_slices_peak_memory_stays_below_half_input_size():
    text = "made-up words, over and over. " * 100
    texts = pa.array([text] * 4_000)
    encoder = Encoder(load())
    expected = load().encode(text, add_special_tokens=False).ids
    n_texts = 0
    tracemalloc.start()
    for token_ids, offsets in encoder.encode_slices(texts):
        assert (token_ids.reshape(len(offsets) - 1, -1) == expected).all()
        n_texts += len(offsets) - 1
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_texts == len(texts) and peak_bytes < texts.nbytes / 2
