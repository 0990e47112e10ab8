"""Document quality scoring, learned from pairwise preferences with the Bradley-Terry model.

Each text has a *rating*, a weighted sum of its features, and one text is preferred to another with
probability ``sigmoid(rating - other rating)``. The features are surface statistics that need no
vocabulary, so they work for any language that separates words with spaces. The lowest-rated
fraction of the corpus is rejected.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.llm.cluster import stored
from stockloop.llm.documents import clean_labels
from stockloop.llm.words import (
    ALPHANUMERIC,
    distinct,
    hash_ngrams,
    raw_bytes,
    run_starts,
    split_words,
    chunked_text_udf,
)
from stockloop.operators.joins import join_aggregate

MAX_PAIRS = 50_000
PASS_SCORE = 0.7

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHARACTER_CLASS_TABLE = np.array(
    [[chr(n) in char_class for char_class in _CHARACTER_CLASSES] for n in range(256)],
    float,
)
_NUM_METRICS = len(_CHARACTER_CLASSES) + 4
# Smoothing terms added to the denominators, since ratios are unreliable for very short texts.
_SPARE_BYTES, _SPARE_WORDS = 30, 5
# Each metric's effect on the rating is piecewise linear between these knots.
_KNOTS = np.array([0, 0.03, 0.06, 0.12, 0.25, 0.5, 0.75, 1])
_BINS_PER_UNIT = 256


class QualityFilter(NamedTuple):
    """Learned ``weights``, the minimum passing rating (``cut``), and the corpus ``ratings``."""

    weights: np.ndarray
    cut: float
    ratings: DataFrame

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``rating`` and a ``score`` between 0 and 1 for each corpus row.

        The score increases with the rating and equals ``PASS_SCORE`` at the threshold.
        """
        odds_against = (1 - PASS_SCORE) / PASS_SCORE * F.exp(self.cut - F.col("rating"))
        return self.ratings.withColumn("score", 1 / (1 + odds_against))

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return passing rows with all columns. Ratings are recomputed to avoid shuffling texts."""
        return documents.filter(rating("text", self.weights) >= self.cut)


def fit_quality_filter(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityFilter:
    """Train on ``labels`` (``doc_id``, ``label``: 1 good, 0 poor) and rate all ``documents``.

    The threshold is the ``reject_share`` quantile of all ratings; by default, the quantile that
    agrees best with the labels. Training uses at most ``max_pairs`` positive-negative pairs.

    Ratings depend only on ``text``, and null text is treated as empty. Tied ratings pass or fail
    together. If there are no negative labels, all documents pass.
    """
    labels = stored(clean_labels(labels))
    weights = fit_weights(
        documents, sample_preference_pairs(labels, max_pairs), max_pairs
    )
    ratings = stored(
        documents.select("doc_id", rating("text", weights).alias("rating"))
    )
    if reject_share is None:
        reject_share = best_reject_share(ratings, labels)
    return QualityFilter(weights, rating_quantile(ratings, reject_share), ratings)


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of ``better`` (label 1) and ``worse`` (label 0) ids."""
    positive_ids, negative_ids = (
        labels.filter(F.col("label") == label)
        .select(F.col("doc_id").cast("long"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_pairs)
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    total_pairs = len(positive_ids) * len(negative_ids)
    sample_idx = np.random.default_rng(0).choice(
        total_pairs, min(total_pairs, max_pairs), replace=False
    )
    better_idx, worse_idx = np.divmod(sample_idx, max(1, len(negative_ids)))
    pairs = pa.table(
        {"better": positive_ids[better_idx], "worse": negative_ids[worse_idx]}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_weights(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 0.01,
) -> np.ndarray:
    """Fit feature weights on a sample of at most ``max_pairs`` (``better``, ``worse``) id pairs.

    Pairs with a null or unknown id are ignored. If an id has several texts, only one is used.
    """
    pairs = preferences.select("better", "worse").dropna()
    pairs = stored(pairs.orderBy(F.xxhash64("better", "worse")).limit(max_pairs))
    training_ids = pairs.select(F.explode(F.array("better", "worse")).alias("doc_id"))
    metrics_udf = chunked_text_udf(
        lambda texts: pa.array(list(_compute_text_metrics(texts))), "array<double>"
    )
    metrics_table = (
        documents.join(F.broadcast(training_ids), "doc_id", "left_semi")
        .select("doc_id", metrics_udf("text").alias("measures"))
        .groupBy("doc_id")
        .agg(F.min("measures").alias("measures"))
        .toArrow()
        .sort_by("doc_id")
    )
    known_ids = metrics_table["doc_id"].to_numpy()
    metrics = (
        metrics_table["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_METRICS)
    )
    pair_ids = np.array([column.to_numpy() for column in pairs.toArrow().columns])
    better_idx, worse_idx = np.searchsorted(
        known_ids, pair_ids[:, np.isin(pair_ids, known_ids).all(axis=0)]
    )
    return _minimise_loss(
        _build_features(metrics[better_idx]) - _build_features(metrics[worse_idx]),
        l2_penalty,
    )


def rating(text: Column | str, weights: np.ndarray) -> Column:
    """Compute the rating of a whole text as the weighted sum of its features."""
    rating_udf = chunked_text_udf(
        lambda texts: pa.array(
            (_build_features(_compute_text_metrics(texts)) * weights).sum(axis=1)
        ),
        "double",
    )
    return rating_udf(text)


def rating_quantile(ratings: DataFrame, share: float) -> float:
    """Return a threshold that rejects as close to ``share`` of ratings as ties allow, never more.

    Ratings are bounded by the weights, so their histogram is small for any corpus.
    """
    bins, counts = _collect_histogram(ratings, F.count("*"))
    num_rejected_bins = np.searchsorted(
        np.cumsum(counts), round(share * counts.sum()), side="right"
    )
    return float(_candidate_thresholds(bins)[num_rejected_bins])


def best_reject_share(ratings: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of lowest ratings to reject that minimises errors against ``labels``."""
    bins, counts, positive_counts, negative_counts = _collect_histogram(
        join_aggregate(ratings, labels, ["doc_id"], "left"),
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("label") == 0),
    )
    if not negative_counts.any():
        return 0.0
    extra_errors = np.cumsum([0, *(positive_counts - negative_counts)])
    best_idx = np.flatnonzero(extra_errors == extra_errors.min())
    # Break ties with the middle threshold, which leaves the widest margin for unlabelled documents.
    thresholds = _candidate_thresholds(bins)[best_idx]
    num_rejected_bins = best_idx[
        np.abs(thresholds - (thresholds[0] + thresholds[-1]) / 2).argmin()
    ]
    return float(counts[:num_rejected_bins].sum() / counts.sum())


def _collect_histogram(ratings: DataFrame, *aggregations: Column) -> list[np.ndarray]:
    rating_bin = F.floor(F.col("rating") * _BINS_PER_UNIT).alias("step")
    histogram = ratings.groupBy(rating_bin).agg(*aggregations).toArrow().sort_by("step")
    return [column.to_numpy() for column in histogram.columns]


def _candidate_thresholds(bins: np.ndarray) -> np.ndarray:
    """Return rating thresholds below, midway between, and above the non-empty histogram bins."""
    if not len(bins):
        return np.zeros(1)
    padded = np.array([bins[0] - 2, *bins, bins[-1] + 2])
    return (padded[:-1] + 1 + padded[1:]) / 2 / _BINS_PER_UNIT


def _compute_text_metrics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: a ratio for each character class, then four word-level ratios.

    The word-level ratios cover words too long to be function words, very long words, repeats of
    the most frequent word, and duplicate trigrams.
    """
    data, bounds = raw_bytes(texts)
    words = split_words(texts, ALPHANUMERIC)
    lengths = words.extents[:, 1] - words.extents[:, 0]
    trigram_hashes = hash_ngrams(words.hashes(), words.remaining(), range(3))
    metrics = np.zeros((len(texts), _NUM_METRICS))
    for row, span in enumerate(words.spans()):
        sorted_codes = np.sort(words.codes[span])
        metrics[row] = (
            *np.bincount(data[bounds[row] : bounds[row + 1]], minlength=256)
            @ _CHARACTER_CLASS_TABLE,
            np.count_nonzero(lengths[span] > 4),
            np.count_nonzero(lengths[span] > 24),
            np.diff(run_starts(sorted_codes), append=len(sorted_codes)).max(initial=1)
            - 1,
            len(sorted_codes) - len(distinct(trigram_hashes[span])),
        )
    metrics[:, : len(_CHARACTER_CLASSES)] /= np.diff(bounds)[:, None] + _SPARE_BYTES
    metrics[:, len(_CHARACTER_CLASSES) :] /= (
        np.diff(words.bounds)[:, None] + _SPARE_WORDS
    )
    return metrics


def _build_features(metrics: np.ndarray) -> np.ndarray:
    """Encode each metric as piecewise linear features in [0, 1], one per interval between knots."""
    ramps = np.clip((metrics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    return ramps.reshape(len(metrics), math.prod(ramps.shape[1:]))


def _minimise_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit weights minimising L2-regularised mean logistic loss on better-minus-worse features.

    Steps use an upper bound on the Hessian (Böhning and Lindsay, 1988), so each lowers the loss.
    """
    num_pairs = max(1, len(differences))
    num_features = differences.shape[1]
    inverse_hessian_bound = np.linalg.inv(
        differences.T @ differences / (4 * num_pairs)
        + l2_penalty * np.eye(num_features)
    )
    weights = np.zeros(num_features)
    while True:
        residuals = 1 / (1 + np.exp(differences @ weights))
        step = inverse_hessian_bound @ (
            residuals @ differences / num_pairs - l2_penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
