"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickerstar.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    to_list_array,
    get_parent_indices,
    concat_ranges,
    release_memory,
    slice_by_size,
    to_utf8_buffer,
)
from tickerstar.llm.frames import select_with_identity
from tickerstar.operators.sizing import repartition_if_small

# Each distinct word is encoded once per batch. Larger batches are faster but use more memory.
_DEDUP_BATCH_BYTES = 16 << 20
_ENCODE_BATCH_BYTES = 8 << 10
# The character that represents a space in byte-level vocabularies.
_SPACE = "Ġ"


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (packed as little-endian uint32).

    `end_id` is appended to each document's token ids. Only documents longer than `capacity` are
    split: the first piece takes the remainder, and all others are full. `start` is the piece's token
    offset. `tokenizer_file` is a local `tokenizers` JSON file whose contents are sent to the tasks.

    Null or empty text encodes to just `end_id`. Special token strings in a text are encoded as
    ordinary text. Every row is encoded, even if its id is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(Tokenizer.from_str(tokenizer_json))
            for batch_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _DEDUP_BATCH_BYTES
            ):
                doc_ids = batch["doc_id"][batch_slice]
                for ids, offsets in encoder.encode_slices(batch["text"][batch_slice]):
                    sizes = np.diff(offsets) + 1
                    yield _split_into_pieces(
                        doc_ids, np.insert(ids, offsets[1:], end_id), sizes, capacity
                    )
                    doc_ids = doc_ids[len(sizes) :]
        del encoder
        release_memory()

    valid_utf8_docs = repartition_if_small(
        select_with_identity(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")
    )
    return valid_utf8_docs.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Produces the same ids as `tokenizer.encode`, several times faster, by deduplicating words."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._splits_at_words = _splits_at_words(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids, offsets = zip(*self.encode_slices(texts))
        return np.concatenate(ids), counts_to_offsets(
            np.concatenate([*map(np.diff, offsets)])
        )

    def encode_slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and offsets one slice at a time, using far less memory than `encode`.

        Only the distinct words of all slices and a dictionary index per word are held in memory.
        """
        chunked_slices = [
            self._split(texts[batch_slice])
            for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy())
        ]
        unified = pa.concat_arrays(
            [chunks.dictionary for chunks, _ in chunked_slices]
        ).dictionary_encode()
        release_memory()
        encoded = self._encode_distinct(unified.dictionary.cast(pa.large_string()))
        indices = unified.indices
        for chunks, chunk_offsets in chunked_slices:
            slice_indices = indices[: len(chunks.dictionary)]
            indices = indices[len(chunks.dictionary) :]
            ids = encoded.take(slice_indices.take(chunks.indices))
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[chunk_offsets].astype(
                np.int64
            )

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts only at pre-tokenizer boundaries, returning chunks and per-text offsets."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            _mark_word_ends(data, is_boundary[1:-1])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pc.dictionary_encode(to_binary_array(data, boundaries)), np.searchsorted(
            boundaries, text_offsets
        )

    def _encode_distinct(self, distinct_chunks: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(distinct_chunks, r"^ [\pL\pN]+$").to_numpy(
            zero_copy_only=False
        )
        is_word &= self._splits_at_words
        encoded = pa.concat_arrays(
            [
                *_encode_in_batches(
                    self._encode_apart, distinct_chunks.filter(~is_word)
                ),
                *_encode_in_batches(
                    self._encode_words, distinct_chunks.filter(is_word)
                ),
            ]
        )
        return encoded.take(np.argsort(np.argsort(is_word, kind="stable")))

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words as one string for speed, then split the ids at each word's leading space."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        return to_list_array(
            ids, np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        )

    def _encode_apart(self, chunks: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return to_list_array(
            np.array(encoding.ids, "<u4"), counts_to_offsets(token_counts)
        )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether byte-level regex splitting is the tokenizer's only step before merging."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and tokenizer.token_to_id(_SPACE) is not None
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _mark_word_ends(data: np.ndarray, is_boundary: np.ndarray) -> None:
    """Mark, in place, the byte boundaries that no byte-level regex match or lookahead crosses.

    These fall between a letter and a following non-letter, and before a space next to a visible
    character. Only ASCII bytes are considered, since other characters may be letters or whitespace.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_visible = data - ord("!") < 94
    is_space = data[1:] == ord(" ")
    is_boundary |= is_space & is_visible[:-1]
    is_boundary[:-1] |= is_space[:-1] & is_visible[2:]


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array], chunks: pa.Array
) -> Iterator[pa.Array]:
    for batch_slice in slice_by_size(
        pc.binary_length(chunks).to_numpy(), _ENCODE_BATCH_BYTES
    ):
        yield encode(chunks[batch_slice].to_numpy(zero_copy_only=False).tolist())


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // capacity)
    doc_indices = get_parent_indices(counts_to_offsets(piece_counts))
    piece_indices = concat_ranges(0, piece_counts)
    end = (
        sizes[doc_indices] - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, counts_to_offsets(end - start)).cast(
                pa.binary()
            ),
        }
    )
