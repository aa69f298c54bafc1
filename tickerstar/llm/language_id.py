"""Language identification using averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016):
embeddings and a linear softmax classifier, trained jointly by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from tickerstar.functions.sql import comma_join, quoted
from tickerstar.llm.arrays import get_parent_indices, make_text_udf, to_utf8_buffer
from tickerstar.llm.frames import deterministic_uniform
from tickerstar.operators.sizing import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 17
_NGRAM_SIZES = (2, 3, 4)
_SPACE = ord(" ")
# Non-letter ASCII bytes are treated as word separators.
_LETTER_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_EXCERPT_CHARS = (8, 256)
_BATCH_SIZE = 32


class _Batch(NamedTuple):
    """A mini-batch as a sparse matrix of relative subword frequencies over the buckets it uses."""

    buckets: np.ndarray
    cells: np.ndarray
    shares: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose size depends only on the number of buckets, dimensions and languages.

    `embeddings` has one row per dimension and `is_known` marks the buckets seen in training.
    Logits are scaled by `sharpness * n ** growth` for `n` subwords, because a mean embedding does
    not reflect how many subwords support the prediction.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    is_known: np.ndarray
    log_priors: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0
    min_known_share: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and fraction of known subwords."""
        buckets, bounds = _hash_subwords(texts)
        starts = bounds[:-1]
        counts = np.maximum(np.diff(bounds) - 1, 1)
        sums = np.column_stack(
            [np.add.reduceat(row[buckets], starts) for row in self.embeddings]
        )
        known_counts = np.add.reduceat(self.is_known[buckets], starts, dtype=np.int64)
        return sums / counts[:, None] @ self.weights, counts, known_counts / counts

    def predict(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        logits, counts, known_share = self.evidence(texts)
        scale = self.sharpness * counts[:, None] ** self.growth
        probs = _softmax(logits * scale + self.log_priors)
        language = np.where(
            has_letter, np.array(self.languages)[probs.argmax(1)], UNDETERMINED
        )
        score = np.where(language == UNDETERMINED, 0.0, probs.max(axis=1))
        rejected = (
            ~has_letter
            | (score < self.min_score)
            | (known_share < self.min_known_share)
        )
        return pa.StructArray.from_arrays(
            [pa.array(language), score, rejected], ["lang_pred", "score", "rejected"]
        )


def fit_language_model(
    labelled: DataFrame,
    *,
    max_examples: int = 16_000,
    dimensions: int = 16,
    epochs: int = 4,
    min_score: float = 0.6,
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, skipping rows that lack either.

    Collects at most `max_examples` excerpts of up to 256 characters, sampled from random positions
    and balanced across languages. Short excerpts are the hardest to classify and cover the lengths
    at which confidence varies. Excerpts from 20% of the texts are held out to calibrate the scores
    and the minimum fraction of known subwords.

    With no training data, the model predicts `und` and rejects only texts without letters.
    """
    df = labelled.selectExpr(
        "make_valid_utf8(text) AS text", "CAST(lang AS string) AS lang"
    )
    df = df.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    sizes = dict(sorted(df.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not sizes:
        zeros = np.zeros((1, 2**_BUCKET_BITS), np.float32)
        return LanguageModel(
            (UNDETERMINED,), zeros, np.eye(1), zeros[0] > 0, np.zeros(1)
        )

    examples = _sample_excerpts(df, sizes, max_examples)
    texts = examples["text"].combine_chunks()
    labels = pc.index_in(examples["lang"], pa.array(list(sizes))).to_numpy()
    is_holdout = examples["is_spare"].to_numpy()
    # Skip the holdout for languages that would be left with no training examples.
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])

    embeddings, weights, is_known = _train_sgd(
        texts.filter(~is_holdout), labels[~is_holdout], len(sizes), dimensions, epochs
    )
    if len(sizes) < dimensions:
        # Averaging commutes with the linear layer, so fold in the weights to shrink the lookups.
        embeddings = embeddings @ weights
        weights = np.eye(len(sizes))
    log_priors = np.log(np.array(list(sizes.values())) / sum(sizes.values()))
    model = LanguageModel(
        tuple(sizes),
        embeddings.T.copy(),
        weights,
        is_known,
        log_priors,
        min_score=min_score,
    )
    return (
        _calibrate_model(model, texts.filter(is_holdout), labels[is_holdout])
        if is_holdout.any()
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred`, its calibrated `score` and `rejected`.

    A text is rejected if its score is below the model's minimum, or if too few of its subwords were
    seen in training, which indicates an unsupported language. Null texts and texts without letters
    are labelled `und`, scored 0 and rejected. Ties are broken by language name. Each row is
    classified independently, using only its text.
    """
    df = repartition_if_small(docs.select("doc_id", "text"))
    return df.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows rejected by `identify_languages`, preserving all columns."""
    return repartition_if_small(docs).filter(~_predict_language(model)["rejected"])


def _predict_language(model: LanguageModel) -> Column:
    result_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    return make_text_udf(model.predict, result_type)(make_valid_utf8("text"))


def _sample_excerpts(
    df: DataFrame, sizes: dict[str, int], max_examples: int
) -> pa.Table:
    """Sample excerpts in random order, trimming partial words from both ends."""
    rates = comma_join(
        f"{quoted(lang)}, {max_examples / len(sizes) / n}D" for lang, n in sizes.items()
    )
    min_chars, max_chars = _EXCERPT_CHARS
    n_excerpts = f"CAST(map({rates})[lang] + {deterministic_uniform('text')} AS int)"
    width = f"CAST({min_chars} * pow({max_chars / min_chars}, {deterministic_uniform('seed', '1')}) AS int)"
    start = f"1 + CAST(greatest(char_length(text) + 3 - width, 0) * {deterministic_uniform('seed', '2')} AS int)"
    excerpt = f"substring(concat(' ', text, ' '), {start}, width)"
    return (
        df.selectExpr(
            "*", "xxhash64(text) AS tag", f"posexplode(array_repeat(0, {n_excerpts}))"
        )
        .selectExpr("*", "xxhash64(tag, pos) AS seed")
        .selectExpr("*", f"{width} AS width")
        .selectExpr(
            "seed",
            "lang",
            "pmod(tag, 5) = 0 AS is_spare",
            rf"regexp_replace({excerpt}, '^\\S*\\s|\\s\\S*$', '') AS text",
        )
        .distinct()
        .orderBy("seed", "lang")
        .limit(max_examples)
        .toArrow()
    )


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of lowercased words, including word boundaries, into buckets.

    Returns the buckets and per-text offsets. Each text's list starts with sentinel bucket 0, so no
    list is empty.
    """
    data, text_bounds = to_utf8_buffer(
        pc.utf8_lower(texts), margin=" " * max(_NGRAM_SIZES)
    )
    data = _LETTER_TABLE[data]
    n_positions = len(data) - max(_NGRAM_SIZES) + 1
    is_letter = data != _SPACE
    buckets = np.empty((n_positions, len(_NGRAM_SIZES)), np.uint32)
    is_subword = np.empty(buckets.shape, bool)

    ngrams = data[:n_positions].astype(np.uint32)
    in_word = is_letter[:n_positions] | is_letter[1:][:n_positions]
    for column, ngram_size in enumerate(_NGRAM_SIZES):
        ngrams = (ngrams << 8) | data[ngram_size - 1 :][:n_positions]
        buckets[:, column] = np.maximum(
            ngrams * np.uint32(2654435761) >> (32 - _BUCKET_BITS), 1
        )
        is_subword[:, column] = in_word
        in_word = in_word & is_letter[ngram_size - 1 :][:n_positions]
    buckets[text_bounds[:-1], 0], is_subword[text_bounds[:-1], 0] = 0, True
    buckets = buckets[is_subword].astype(np.intp)
    return buckets, np.append(np.flatnonzero(buckets == 0), len(buckets))


def _build_batch(texts: pa.Array, labels: np.ndarray) -> _Batch:
    buckets, bounds = _hash_subwords(texts)
    text_idx = get_parent_indices(bounds)[buckets > 0]
    used_buckets, column_idx = np.unique(buckets[buckets > 0], return_inverse=True)
    flat_idx, counts = np.unique(
        text_idx * len(used_buckets) + column_idx, return_counts=True
    )
    frequencies = counts / (np.diff(bounds) - 1)[flat_idx // max(len(used_buckets), 1)]
    return _Batch(
        used_buckets, flat_idx.astype(np.int32), frequencies.astype(np.float32), labels
    )


def _train_sgd(
    texts: pa.Array, labels: np.ndarray, n_languages: int, dimensions: int, epochs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, n_languages)).astype(
        np.float32
    )
    is_known = np.zeros(len(embeddings), bool)
    chunks = [
        slice(start, start + _BATCH_SIZE) for start in range(0, len(texts), _BATCH_SIZE)
    ]
    batches = [_build_batch(texts[chunk], labels[chunk]) for chunk in chunks]

    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for batch_idx, lr in zip(
        batch_order, np.linspace(1, 0, len(batch_order), endpoint=False).tolist()
    ):
        batch = batches[batch_idx]
        features = np.zeros((len(batch.labels), len(batch.buckets)), np.float32)
        features.ravel()[batch.cells] = batch.shares
        hidden = features @ embeddings[batch.buckets]
        error = _softmax(hidden @ weights)
        error[np.arange(len(error)), batch.labels] -= 1
        # Averaging scales down each bucket's gradient, so embeddings use a higher learning rate.
        embeddings[batch.buckets] -= 4 * lr * (features.T @ (error @ weights.T))
        weights -= lr / _BATCH_SIZE * (hidden.T @ error)
        is_known[batch.buckets] = True
    return embeddings, weights, is_known


def _calibrate_model(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Tune logit scaling to maximise holdout likelihood, and set the known-subword threshold."""
    logits, counts, known_share = model.evidence(texts)

    def log_loss(scaling: tuple[float, float]) -> float:
        probs = _softmax(logits * scaling[0] * counts[:, None] ** scaling[1])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-4).mean()

    sharpness, growth = min(
        product(np.geomspace(0.01, 4, 27), (0.25, 0.5, 0.75, 1.0)), key=log_loss
    )
    min_known_share = float(np.quantile(known_share, 0.05)) / 2
    return replace(
        model,
        sharpness=float(sharpness),
        growth=growth,
        min_known_share=min_known_share,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
