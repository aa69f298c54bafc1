"""Text quality scoring with positive-unlabelled (PU) learning, which needs no negative examples.

The classifier minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator" (2017). The class prior that this requires is estimated as in
Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerstar.llm.arrays import matrix_to_list_array, make_text_udf
from tickerstar.llm.frames import NON_NULL_TEXT, deterministic_uniform
from tickerstar.llm.text_statistics import STATISTICS, text_statistics
from tickerstar.operators.sizing import repartition_if_small
from tickerstar.session import run_in_parallel

_KNOT_QUANTILES = (0.005, 0.05, 0.25, 0.75, 0.95, 0.995)
_STEPS = 300
_FOLDS = 2
_NOISE_PENALTY = 100


@dataclass(frozen=True)
class QualityModel:
    """A logistic model that is piecewise linear in each statistic, between its `knots`."""

    knots: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        probabilities = _sigmoid(
            _build_ramp_features(text_statistics(texts), self.knots) @ self.weights
        )
        return pc.if_else(pc.match_substring_regex(texts, r"\S"), probabilities, 0.0)


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    *,
    prior: float | None = None,
    max_rows: int = 8_000,
) -> QualityModel:
    """Fit a quality model on the `text` of trusted `positives` and `unlabelled` documents.

    Collects the statistics of a random sample of at most `max_rows` distinct, untruncated texts
    from each input. `prior` is the fraction of positives in `unlabelled`, estimated by default.
    Null and empty texts are skipped. If either input has none left, the model always predicts 0.5.
    """
    positive_stats, unlabelled_stats = run_in_parallel(
        positives.sparkSession,
        lambda: _sample_statistics(positives, max_rows),
        lambda: _sample_statistics(unlabelled, max_rows),
    )
    return fit_on_statistics(positive_stats, unlabelled_stats, prior)


def fit_on_statistics(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None
) -> QualityModel:
    """Fit a quality model on rows of `STATISTICS` for positive and unlabelled texts."""
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros((1, len(STATISTICS))), np.zeros(1), 0.5)
    training_prior = prior
    if prior is None:
        prior = estimate_prior(positives, unlabelled)
        # Overestimating the prior forces false positives; underestimating only damps positive scores.
        training_prior = prior * max(
            1 - _sampling_error(positives, unlabelled) / 2, 0.75
        )
    knots = _compute_knots(positives, unlabelled)
    weights = _minimise_pu_risk(
        _build_ramp_features(positives, knots),
        _build_ramp_features(unlabelled, knots),
        training_prior,
    )
    return QualityModel(knots, weights, prior)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    A preliminary classifier scores each row out of fold. Above a high enough threshold nearly all
    unlabelled rows are positive, so the prior is the ratio of the unlabelled and positive fractions
    above it. The threshold is chosen to minimise the upper confidence bound of that ratio.
    """
    if min(len(positives), len(unlabelled)) < _FOLDS:
        return 0.5
    positive_scores = np.zeros(len(positives))
    unlabelled_scores = np.zeros(len(unlabelled))
    for fold in range(_FOLDS):
        held_out = slice(fold, None, _FOLDS)
        train_sets = np.delete(positives, held_out, 0), np.delete(
            unlabelled, held_out, 0
        )
        knots = _compute_knots(*train_sets)
        weights = _fit_balanced_logistic(
            *(_build_ramp_features(rows, knots) for rows in train_sets)
        )
        positive_scores[held_out] = (
            _build_ramp_features(positives[held_out], knots) @ weights
        )
        unlabelled_scores[held_out] = (
            _build_ramp_features(unlabelled[held_out], knots) @ weights
        )

    thresholds = np.sort(positive_scores)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(positives)
    unlabelled_tail = 1 - np.searchsorted(np.sort(unlabelled_scores), thresholds) / len(
        unlabelled
    )
    best = np.argmin(
        (unlabelled_tail + _sampling_error(positives, unlabelled)) / positive_tail
    )
    return float(np.clip(unlabelled_tail[best] / positive_tail[best], 0.01, 0.99))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, a quality `score` from 0 to 1, and `predicted` (1 if `score` >= 0.5).

    A null, empty or blank text scores 0. Each row is scored independently on its full text.
    """
    score_udf = make_text_udf(model.score, "double")
    scored = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", score_udf("text").alias("score")
    )
    return scored.selectExpr("*", "CAST(score >= 0.5 AS int) AS predicted")


def _sample_statistics(docs: DataFrame, max_rows: int) -> np.ndarray:
    """Collect the statistics of at most `max_rows` sampled distinct texts, in random order."""
    rows = docs.selectExpr(
        f"{NON_NULL_TEXT} AS text", f"{deterministic_uniform(NON_NULL_TEXT)} AS draw"
    )
    sampled_texts = rows.filter(f"text <> '' AND draw * {docs.count()} < {max_rows}")
    stats_udf = make_text_udf(
        lambda texts: matrix_to_list_array(text_statistics(texts)), "array<double>"
    )
    stats = sampled_texts.distinct().select(
        "draw", stats_udf("text").alias("statistics")
    )
    sample = stats.orderBy("draw").limit(max_rows).toArrow()
    return pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, len(STATISTICS))


def _compute_knots(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Place knots at quantiles of the positives, plus outer knots halfway to the overall extremes."""
    inner = np.quantile(positives, _KNOT_QUANTILES, axis=0)
    lowest, highest = np.quantile(
        unlabelled, (_KNOT_QUANTILES[0], _KNOT_QUANTILES[-1]), axis=0
    )
    lower = inner[0] - np.maximum(inner[0] - lowest, inner[1] - inner[0]) / 2
    upper = inner[-1] + np.maximum(highest - inner[-1], inner[-1] - inner[-2]) / 2
    return np.vstack([lower, inner, upper])


def _build_ramp_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build an intercept and one ramp per statistic and knot interval, measured from the centre."""
    low = knots[:-1]
    width = np.maximum(np.diff(knots, axis=0), 0.01)
    ramps = np.clip((statistics[:, None] - low) / width, 0, 1)
    ramps[:, : len(low) // 2] -= 1
    return np.column_stack([np.ones(len(ramps)), ramps.reshape(len(ramps), -1)]).astype(
        np.float32
    )


def _sampling_error(*samples: np.ndarray) -> float:
    """Sum the 95% confidence bounds on the error of proportions estimated from each sample."""
    return sum(float(np.sqrt(np.log(2 / 0.05) / (2 * len(rows)))) for rows in samples)


def _minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        # Negative-class risk: the loss on all unlabelled rows minus the positives' contribution.
        risk = (
            _softplus(unlabelled_logits).mean()
            - prior * _softplus(positive_logits).mean()
        )
        grad = _weighted_mean(
            unlabelled, _sigmoid(unlabelled_logits)
        ) - prior * _weighted_mean(positives, _sigmoid(positive_logits))
        # Only overfitting can push this risk below zero, so reverse the gradient in that case.
        return (
            -grad
            if risk < 0
            else grad - prior * _weighted_mean(positives, _sigmoid(-positive_logits))
        )

    return _minimise_with_adam(gradient, positives)


def _fit_balanced_logistic(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive against unlabelled rows."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _weighted_mean(positives, _sigmoid(-(positives @ weights)))
        return (
            _weighted_mean(unlabelled, _sigmoid(unlabelled @ weights)) - positive_term
        )

    return _minimise_with_adam(gradient, positives)


def _minimise_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], positives: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay and an L2 penalty that shrinks with sample size.

    The penalty mostly targets features that vary among positives, which can only fit sampling noise.
    """
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]), np.float32)
    penalty = (0.02 + _NOISE_PENALTY * positives.var(axis=0)) / len(positives)
    for step in range(1, _STEPS + 1):
        grad = gradient(weights) + penalty * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        weights = weights - 0.1 * (1 - step / _STEPS) * direction
    return weights


def _weighted_mean(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights @ rows / len(rows)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, values)
