"""Character- and word-level text statistics that are largely language-independent."""

from __future__ import annotations

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from tickerstar.llm.arrays import to_utf8_buffer
from tickerstar.llm.words import Words

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "upper_share": ascii_uppercase,
    "digit_share": digits,
    "space_share": " \t",
    "line_break_share": "\r\n",
    "punctuation_share": _PROSE_PUNCTUATION,
    "symbol_share": "".join(sorted(set(punctuation) - set(_PROSE_PUNCTUATION))),
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    np.float64,
)

STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "echoed_word_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` over each full text. All values are 0 for an empty text."""
    data, offsets = to_utf8_buffer(texts)
    histograms = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    char_class_ratios = (
        np.array(histograms)
        @ _CHARACTER_CLASS_MASKS
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = Words(texts)
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    unigrams, trigrams = words.bags(1), words.bags(3)
    repeats_previous = np.append(words.hashes == np.roll(words.hashes, 1), False)
    repeats_previous[words.bounds] = False
    return np.column_stack(
        [
            char_class_ratios,
            np.log1p(words.counts),
            np.log1p(_reduce_by_text(np.add, word_lengths, words.bounds) / n_words),
            _reduce_by_text(np.add, word_lengths <= 3, words.bounds) / n_words,
            _reduce_by_text(np.maximum, unigrams.weights - 1, unigrams.bounds)
            / n_words,
            _reduce_by_text(np.add, unigrams.weights - 1, unigrams.bounds) / n_words,
            _reduce_by_text(np.add, trigrams.weights - 1, trigrams.bounds) / n_words,
            _reduce_by_text(np.add, repeats_previous[:-1], words.bounds) / n_words,
        ]
    )


def _reduce_by_text(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return ufunc.reduceat(np.append(values, 0), offsets[:-1]) * (np.diff(offsets) > 0)
