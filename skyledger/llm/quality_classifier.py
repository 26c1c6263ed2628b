"""Learn what good text looks like from trusted examples and unlabelled text alone.

1. In each half of the rows, a logistic model learns to tell trusted from unlabelled texts, and scores the other half.
2. Where scores are highest, unlabelled texts are all good, so their share there over the trusted texts' share
   estimates the class prior (best-bin estimation, Garg et al., 2021). The shares are counted over all rows.
3. With that prior, the final model minimises the non-negative unbiased risk under the sigmoid loss
   (Kiryo et al., 2017). A sample gives the start, and the descent goes on with the risk over all unlabelled rows.

A score depends on the text alone, which is used whole at any length; null is scored as empty. Every input row gives one
score, whether ids are null or rows repeat, and equal texts score alike. Without a trusted or without an unlabelled text
there is nothing to learn, and every score is 0.5. Other columns are ignored, whatever their names.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.adam import Adam
from skyledger.llm.columns import deterministic_uniform
from skyledger.llm.text_features import FEATURE_COUNT, extract_text_features
from skyledger.llm.tokens import to_list_array, to_matrix, iter_text_chunks
from skyledger.storage.scratch import materialize

_SCORE_BINS = 1000
# The chance that sampling noise alone makes a bin look the best. A small one keeps the estimate from thin bins.
_EPSILON = 1e-6

_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.01

_REFINEMENT_PASSES = 12
_REFINEMENT_LEARNING_RATE = 0.005
_RISK_TOLERANCE = 1e-7


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of `text_features`. `prior` is the estimated share of good texts among the unlabelled."""

    weights: tuple[float, ...] = (0.0,) * FEATURE_COUNT
    bias: float = 0.0
    prior: float = 0.5

    def score(self, features: Column) -> Column:
        margin = sum(
            (features[place] * weight for place, weight in enumerate(self.weights)),
            F.lit(self.bias),
        )
        return (1 + F.tanh(margin / 2)) / 2


def extract_document_features(documents: DataFrame) -> DataFrame:
    """`doc_id` and `features` of every row, stored so that fitting and scoring read each text only once."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "features": to_list_array(extract_text_features(chunk["text"])),
                }
            )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, features array<float>"
    return materialize(documents.select("doc_id", "text").mapInArrow(describe, schema))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _logistic_loss_gradient(
    trusted: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Of the logistic loss, with both sets weighing the same."""
    return sum(
        (_sigmoid(side @ weights) - label) @ side / len(side)
        for side, label in ((trusted, 1), (unlabelled, 0))
    )


def _mean_score(inputs: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The loss of calling all these texts bad, and its gradient."""
    scores = _sigmoid(inputs @ weights)
    return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)


def non_negative_risk_gradient(
    trusted: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray, prior: float
) -> np.ndarray:
    """The risk on bad texts is that of calling all unlabelled texts bad, less the good ones' part of it.

    Only overfitting can make that difference negative, so it counts as 0 then and cannot pay for other errors.
    """
    return _risk_gradient(
        *_mean_score(trusted, weights), *_mean_score(unlabelled, weights), prior
    )


def _risk_gradient(
    trusted_score: float,
    trusted_slope: np.ndarray,
    unlabelled_score: float,
    unlabelled_slope: np.ndarray,
    prior: float,
) -> np.ndarray:
    bad_slope = (
        unlabelled_slope - prior * trusted_slope
        if unlabelled_score >= prior * trusted_score
        else 0
    )
    return bad_slope - prior * trusted_slope


@dataclass(frozen=True)
class _Scale:
    """Descents work on standardised features and a constant 1, whose weight is the bias."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> "_Scale":
        moments = [
            f"{name}(features[{place}])"
            for name in ("avg", "stddev_pop")
            for place in range(FEATURE_COUNT)
        ]
        centre, spread = np.reshape(rows.selectExpr(*moments).first(), (2, -1))
        return cls(centre, np.maximum(spread, 0.05))

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self.centre) / self.spread, np.ones(len(features))]
        )

    def model(
        self, weights: np.ndarray, prior: float = QualityModel.prior
    ) -> QualityModel:
        """The same model for the features as they are."""
        slopes = weights[:-1] / self.spread
        return QualityModel(
            tuple(slopes.tolist()), float(weights[-1] - slopes @ self.centre), prior
        )


def _run_gradient_descent(
    gradient: Callable, start: np.ndarray, rate: float
) -> np.ndarray:
    optimiser = Adam(weights := start.copy(), rate)
    for step in range(_STEPS):
        optimiser.rate = rate * (1 - step / _STEPS)
        optimiser.step(gradient(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0))
    return weights


def _minimise(
    trusted: np.ndarray, unlabelled: np.ndarray, gradient: Callable
) -> np.ndarray:
    start = np.zeros(FEATURE_COUNT + 1)
    return (
        _run_gradient_descent(
            partial(gradient, trusted, unlabelled), start, _LEARNING_RATE
        )
        if len(trusted) and len(unlabelled)
        else start
    )


def _corpus_mean_score(
    rows: DataFrame, scale: _Scale, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """`_mean_score` over every row."""
    scored = rows.select(
        "features", scale.model(weights).score(F.col("features")).alias("score")
    )
    slopes = [
        f"avg(score * (1 - score) * features[{place}])"
        for place in range(FEATURE_COUNT)
    ]
    score, at_bias, *at_features = scored.selectExpr(
        "avg(score)", "avg(score * (1 - score))", *slopes
    ).first()
    return score, np.append(
        (np.array(at_features) - at_bias * scale.centre) / scale.spread, at_bias
    )


def _minimise_over_corpus(
    trusted: np.ndarray,
    sample: np.ndarray,
    corpus_mean_score: Callable,
    weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Each pass measures what the sample misses of the corpus, and descends on the sample with that added.

    New weights are kept only if they lower the risk over all rows. Otherwise the next pass takes smaller steps.
    """

    def risk(at: np.ndarray, unlabelled_score: float) -> float:
        good = prior * _mean_score(trusted, at)[0]
        return (
            prior
            - good
            + max(unlabelled_score - good, 0)
            + _WEIGHT_DECAY / 2 * at[:-1] @ at[:-1]
        )

    def gradient(missed: list, at: np.ndarray) -> np.ndarray:
        return _risk_gradient(
            *_mean_score(trusted, at),
            *map(np.add, _mean_score(sample, at), missed),
            prior,
        )

    exact = corpus_mean_score(weights)
    rate = _REFINEMENT_LEARNING_RATE
    for _ in range(_REFINEMENT_PASSES):
        missed = list(map(np.subtract, exact, _mean_score(sample, weights)))
        tried = _run_gradient_descent(partial(gradient, missed), weights, rate)
        measured = corpus_mean_score(tried)
        if (gain := risk(weights, exact[0]) - risk(tried, measured[0])) > 0:
            weights, exact = tried, measured
        else:
            rate /= 4
        if abs(gain) < _RISK_TOLERANCE:
            break
    return weights


def _in_first_half() -> Column:
    return F.hash("doc_id", "features") < 0


def _sample_halves(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The `size` rows with the smallest draws. Only about twice as many compete, so no task sees the others."""
    draw = deterministic_uniform(F.col("doc_id"), F.col("features"))
    competing = rows.filter(draw * rows.count() < 2 * size + 100)
    drawn = (
        competing.orderBy(draw)
        .limit(size)
        .select("features", _in_first_half())
        .toArrow()
    )
    features = to_matrix(drawn[0], FEATURE_COUNT).astype(float)
    in_first = drawn[1].to_numpy()
    return features[in_first], features[~in_first]


def _reverse_cumulative_counts(rows: DataFrame, score: Column) -> np.ndarray:
    """How many rows lie in the highest bin of scores, in the two highest, and so on."""
    counts = np.zeros(_SCORE_BINS + 1)
    for place, count in (
        rows.groupBy(F.floor(score * _SCORE_BINS).alias("bin")).count().collect()
    ):
        counts[place] = count
    return np.cumsum(counts[::-1])


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The best-bin estimate from both sides' `_counts_from_top`, less one standard error.

    Too low a prior only makes scores cautious, while too high a one forces the model to accept bad texts.
    """
    reached = trusted > 0
    trusted_share = trusted[reached] / trusted[-1]
    unlabelled_share = unlabelled[reached] / unlabelled[-1]
    slack = sum(
        math.sqrt(math.log(4 / _EPSILON) / (2 * side[-1]))
        for side in (trusted, unlabelled)
    )
    best = np.argmin((unlabelled_share + slack) / trusted_share)
    share = min(unlabelled_share[best] / trusted_share[best], 1.0)
    error = math.sqrt(share * (1 - share) * (1 / trusted[-1] + 1 / unlabelled[-1]))
    return float(np.clip(share - error, 0.01, 0.99))


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, max_fit_rows: int = 20_000
) -> QualityModel:
    """Fit to two sets of `document_features`. `unlabelled` is the corpus as it comes, trusted texts not taken out.

    The fit starts on at most `max_fit_rows` rows of either set, drawn by hash. Every unlabelled row then counts in the
    final weights, as in the features' means and spreads. The prior counts every row of both sets.
    """
    halves = [_sample_halves(rows, max_fit_rows) for rows in (trusted, unlabelled)]
    if not all(map(len, samples := [np.vstack(pair) for pair in halves])):
        return QualityModel()
    scale = _Scale.of(unlabelled)
    first, second = (
        scale.model(_minimise(*map(scale.inputs, half), _logistic_loss_gradient))
        for half in zip(*halves)
    )
    separation = F.when(_in_first_half(), second.score(F.col("features"))).otherwise(
        first.score(F.col("features"))
    )
    prior = estimate_prior(
        _reverse_cumulative_counts(trusted, separation),
        _reverse_cumulative_counts(unlabelled, separation),
    )
    sides = [scale.inputs(sample) for sample in samples]
    start = _minimise(*sides, partial(non_negative_risk_gradient, prior=prior))
    weights = _minimise_over_corpus(
        *sides, partial(_corpus_mean_score, unlabelled, scale), start, prior
    )
    return scale.model(weights, prior)


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score`, from 0 for a bad text to 1 for a good one."""
    return features.select("doc_id", model.score(F.col("features")).alias("score"))
