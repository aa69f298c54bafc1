"""Vectorized tokenization of text batches into arrays of word and shingle hashes.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerstar.functions.sql import quoted
from tickerstar.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    concat_ranges,
    to_utf8_buffer,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases only A-Z in `text`."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def extract_words(text: str) -> str:
    """Return a SQL expression that tokenizes `text` into an array of words."""
    return f"regexp_extract_all({ascii_lower(text)}, {quoted(WORD_PATTERN)}, 0)"


class ShingleBags(NamedTuple):
    """The distinct shingle hashes of each text and their frequencies."""

    values: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class Words:
    """A tokenized batch of non-null texts. Text `i` has word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_utf8_buffer(pc.ascii_lower(texts), margin="\n")
        is_word = (data >= 128) | (data - ord("a") < 26) | (data - ord("0") < 10)
        boundaries = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
        self.data = data
        self.text_starts = text_offsets[:-1] + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self.hashes = _hash_bytes(data, self.starts, self.ends - self.starts)

    def hash_runs(
        self, starts: np.ndarray, length: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Hash the n-grams of `length` words at word indices `starts`, each in constant time."""
        hashes = mix64(self.hashes + np.uint64(seed)) if seed else self.hashes
        prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(len(hashes), _INVERSE))
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `size`-word n-gram within a text, and per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts_to_offsets(counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. A text of 1 to `size` words is one shingle."""
        lengths = np.minimum(self.counts, size)
        counts = self.counts - lengths + (lengths > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return self.hash_runs(starts, np.repeat(lengths, counts)), counts_to_offsets(
            counts
        )

    def bags(self, size: int) -> ShingleBags:
        hashes, offsets = self.shingles(size)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        starts = np.flatnonzero(is_new)
        return ShingleBags(
            hashes[starts[:-1]], np.diff(starts), np.searchsorted(starts, offsets)
        )

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the lowercased text spans from word indices `first` to `last`, inclusive."""
        spans = zip(self.starts[first].tolist(), self.ends[last].tolist())
        return pa.array(
            [self.data[start:end].tobytes() for start, end in spans], pa.binary()
        )


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans of non-zero bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, counts)
    pos = 8 * concat_ranges(1, counts)
    tail = mix64(
        windows[starts[span] + pos]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - pos, 8)]
    )
    tail = mix64(tail + pos.astype(np.uint64))
    hashes[long_spans] += np.add.reduceat(tail, counts_to_offsets(counts)[:-1])
    return hashes
