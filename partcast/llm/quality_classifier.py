"""A quality classifier trained on trusted examples by positive-unlabelled (PU) learning.

The corpus is a mixture of positive (high-quality) and negative documents, so the loss on negatives
can be estimated without negative labels: it is the corpus loss minus the positives' contribution.
Training minimises this unbiased risk with the estimate clamped to be non-negative (Kiryo et al.,
2017). The class prior comes from best-bin estimation (Garg et al., 2021).

Every training pass scans all documents. Each task reduces its rows to fixed-size partial sums.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, count_if, exp, floor, lit

from partcast.llm.common_words import COMMON_WORDS
from partcast.llm.expressions import or_empty
from partcast.session import materialize

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]^~\\",
    " \t",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(b) in chars for b in range(256)] for chars in _CHARACTER_CLASSES], float
)
_COMMON_WORDS = frozenset(word.encode() for word in COMMON_WORDS)
_NOT_LETTERS = (string.punctuation + string.digits).encode()
N_FEATURES = len(_CHARACTER_CLASSES) + 10

_EXAMPLES_PER_TASK = 1_000_000
_AGGREGATION_TASKS = 8
_SCORE_BINS = 400
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model on ``text_features``, with the class prior used to fit it."""

    weights: tuple[float, ...]
    class_prior: float

    def margin(self, features: Column) -> Column:
        """Return the log odds that a document is high quality."""
        return sum(features[i] * weight for i, weight in enumerate(self.weights))

    def score(self, features: Column) -> Column:
        """Return the probability that a document is high quality."""
        return 1 / (1 + exp(-self.margin(features)))


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    class_prior: float | None = None,
    ridge: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``class_prior`` for each row of ``docs``.

    ``trusted_ids`` holds the ``doc_id`` of known high-quality documents; null, duplicate and
    unmatched ids are ignored. Labels are joined on id only, so every row with a trusted id is a
    positive example. A score depends only on the text, and a null text is scored as empty.
    If there are no trusted documents, training is skipped and every score is 0.5.
    """
    labels = materialize(
        trusted_ids.select("doc_id", lit(True).alias("is_trusted")).distinct()
    )
    examples = materialize(
        docs.select("doc_id", text_features("text").alias("features"))
        .join(labels, "doc_id", "left")
        .fillna({"is_trusted": False})
    )
    model = fit_quality_model(examples, class_prior, ridge)
    score = model.score(col("features")).alias("score")
    return examples.select("doc_id", score, lit(model.class_prior).alias("class_prior"))


def fit_quality_model(
    examples: DataFrame, class_prior: float | None = None, ridge: float = 1e-4
) -> QualityModel:
    """Fit on ``features`` and ``is_trusted``; all rows, trusted or not, are the unlabelled sample.

    If ``class_prior`` is omitted, it is estimated from the scores of an initial fit with prior 0.5.
    """
    if class_prior is not None and not 0 < class_prior < 1:
        raise ValueError("the class prior must lie between 0 and 1")
    weights = np.zeros(N_FEATURES)
    n_trusted, n_examples = examples.agg(count_if("is_trusted"), count("*")).first()
    if not n_trusted:
        return QualityModel(tuple(weights.tolist()), class_prior or 0.5)
    # Feature vectors are much smaller than texts, so training needs fewer partitions than the scan.
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    examples = examples.coalesce(max(parallelism, n_examples // _EXAMPLES_PER_TASK))
    if class_prior is None:
        weights = _minimise_risk(examples, 0.5, ridge, weights)
        class_prior = _estimate_class_prior(
            examples, QualityModel(tuple(weights.tolist()), 0.5)
        )
    weights = _minimise_risk(examples, class_prior, ridge, weights)
    return QualityModel(tuple(weights.round(6).tolist()), class_prior)


def text_features(text: Column | str) -> Column:
    """Compute character, repetition and line ratio features for the full text, plus a bias term."""

    @arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_features(text.as_py()) for text in texts], pa.list_(pa.float32())
        )

    return features(or_empty(text).cast("binary"))


def _extract_features(text: bytes) -> np.ndarray:
    """Compute the feature vector for one text.

    The square root stabilises the variance of the ratios, and smoothing the denominators avoids
    extreme values on short texts.
    """
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    counts = Counter(words)
    n_common = sum(counts[word] for word in _COMMON_WORDS.intersection(counts))
    word_stats = (
        len(words) - len(counts),
        max(counts.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        len(words[2:]) - len(set(zip(words, words[1:], words[2:]))),
        len(words) - len(text.translate(None, _NOT_LETTERS).split()),
        max(0, len(words) - 10 * n_common - 10),
        20,
    )
    line_stats = (
        len(lines) - len(set(lines)),
        sum(line[-1] not in b'.!?"' for line in lines),
    )
    byte_stats = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = (
        byte_stats / (len(text) + 100),
        np.divide(word_stats, len(words) + 20),
        np.divide(line_stats, len(lines) + 3),
        [1],
    )
    return np.sqrt(np.concatenate(ratios), dtype=np.float32)


@dataclass(frozen=True)
class _Risk:
    """Positive and negative risk at given weights, their gradients, and each sample's Hessian."""

    on_good: float
    on_bad: float
    good_gradient: np.ndarray
    bad_gradient: np.ndarray
    trusted_hessian: np.ndarray
    corpus_hessian: np.ndarray

    @property
    def total(self) -> float:
        return self.on_good + max(0.0, self.on_bad)


def _minimise_risk(
    examples: DataFrame, prior: float, ridge: float, weights: np.ndarray
) -> np.ndarray:
    """Take Newton steps on the non-negative risk until the predicted gain is within tolerance.

    With the logistic loss this risk is convex, but non-differentiable where the negative-class
    term reaches zero. ``neg_weight`` is that term's weight in a step, chosen so that the step
    reaches this point and clipped to [0, 1].
    """
    risk = _compute_risk(examples, prior, ridge, weights)
    neg_weight = 1.0
    while True:
        hessian = (
            1 - neg_weight
        ) * risk.trusted_hessian + neg_weight * risk.corpus_hessian
        gradients = np.stack([risk.good_gradient, risk.bad_gradient], axis=1)
        pos_step, neg_step = -np.linalg.solve(hessian, gradients).T
        neg_decrease = max(-risk.bad_gradient @ neg_step, 1e-12)
        neg_weight = np.clip(
            (risk.on_bad + risk.bad_gradient @ pos_step) / neg_decrease, 0, 1
        )
        step = pos_step + neg_weight * neg_step
        predicted_neg_risk = max(0.0, risk.on_bad + risk.bad_gradient @ step)
        gain = risk.total - (
            risk.on_good + risk.good_gradient @ step + predicted_neg_risk
        )
        while gain > _TOLERANCE:
            trial_risk = _compute_risk(examples, prior, ridge, weights + step)
            if trial_risk.total < risk.total - gain / 100:
                break
            step, gain = step / 2, gain / 2
        else:
            return weights
        weights, risk = weights + step, trial_risk


def _compute_risk(
    examples: DataFrame, prior: float, ridge: float, weights: np.ndarray
) -> _Risk:
    """Compute the risk in one pass, adding the ridge penalty to the positive-class term."""

    def compute_sums(x: np.ndarray) -> np.ndarray:
        margin = x @ weights
        neg_loss = np.logaddexp(0, margin)
        pos_loss = np.logaddexp(0, -margin)
        score = np.exp(-pos_loss)
        hessian = (x.T * (score * (1 - score))) @ x
        totals = [len(x), pos_loss.sum(), neg_loss.sum()]
        return np.concatenate([totals, (score - 1) @ x, score @ x, hessian.ravel()])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.tile(compute_sums(np.zeros((0, N_FEATURES))), 2)
        for batch in batches:
            x = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, N_FEATURES)
                .astype(float)
            )
            is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
            sums += np.concatenate([compute_sums(x[is_trusted]), compute_sums(x)])
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    def compute_means(sums: np.ndarray, weight: float) -> tuple:
        scaled = sums * weight / sums[0]
        vectors = scaled[3:].reshape(-1, N_FEATURES)
        return scaled[1], scaled[2], vectors[0], vectors[1], vectors[2:]

    partial_sums = examples.select("features", "is_trusted").mapInArrow(
        sum_partition, "place long, value double"
    )
    totals = sorted(
        partial_sums.groupBy("place")
        .sum("value")
        .coalesce(_AGGREGATION_TASKS)
        .collect()
    )
    trusted_sums, corpus_sums = np.array([total for _, total in totals]).reshape(2, -1)
    pos_loss, neg_loss, pos_gradient, neg_gradient, trusted_hessian = compute_means(
        trusted_sums, prior
    )
    _, corpus_neg_loss, _, corpus_gradient, corpus_hessian = compute_means(
        corpus_sums, 1.0
    )
    penalty = ridge * np.eye(N_FEATURES)
    return _Risk(
        on_good=pos_loss + weights @ penalty @ weights / 2,
        on_bad=corpus_neg_loss - neg_loss,
        good_gradient=pos_gradient + penalty @ weights,
        bad_gradient=corpus_gradient - neg_gradient,
        trusted_hessian=trusted_hessian + penalty,
        corpus_hessian=corpus_hessian + penalty,
    )


def _estimate_class_prior(examples: DataFrame, model: QualityModel) -> float:
    """Estimate the class prior by best-bin estimation.

    Above a score that only positives reach, the prior equals corpus fraction / trusted fraction.
    Every threshold overestimates it, so the one with the lowest upper confidence bound is used.
    """
    score_bin = floor(model.score(col("features")) * _SCORE_BINS)
    histogram = examples.groupBy(score_bin).agg(count_if("is_trusted"), count("*"))
    _, trusted, corpus = (
        np.array(sorted(histogram.collect(), reverse=True), float).cumsum(axis=0).T
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * n)) for n in (trusted[-1], corpus[-1])
    )
    trusted, corpus = (counts[trusted > 0] / counts[-1] for counts in (trusted, corpus))
    best_bin = np.argmin((corpus + error_bound) / trusted)
    return float(np.clip(corpus[best_bin] / trusted[best_bin], 0.01, 0.99))
