"""Toxicity scoring with logistic regression, trained by FTRL-Proximal (McMahan et al., 2013).

Features are binary indicators of hashed unigrams, bigrams and skip-grams, so an insult has the
same weight in a long text as in a short one. Each feature has its own learning rate, and L1
regularization keeps most weights at exactly zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.llm.cluster import cache_per_worker
from stockloop.llm.documents import clean_labels
from stockloop.llm.words import (
    ALPHANUMERIC,
    distinct,
    hash_ngrams,
    split_words,
    chunked_text_udf,
)
from stockloop.operators.ordered import first_per_key

# Word offsets for each feature type: unigrams, bigrams, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
FEATURE_BITS = 24
_NUM_FEATURES = 1 << FEATURE_BITS


class TrainingConfig(NamedTuple):
    """Training sample limits and FTRL-Proximal hyperparameters.

    Sampling stops at ``max_examples`` whole documents, or once they total ``max_features``.
    A feature is selected if the log-likelihood ratio of its label counts reaches ``min_evidence``.
    The ``l1`` penalty scales with the epoch and, like noise, the square root of the sample size.
    """

    max_examples: int = 20_000
    max_features: int = 30_000_000
    min_evidence: float = 5.0
    epochs: int = 8
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.003
    l2: float = 0.0


class ToxicityModel(NamedTuple):
    """A sparse model with non-zero ``weights`` for at most ``2 ** FEATURE_BITS`` ``features``."""

    bias: float
    features: list[int]
    weights: list[float]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded random sample of ``labels`` (``doc_id``, ``label``: 1 toxic, 0 not).

    Feature extraction is distributed; the updates are sequential and run in a single task.
    Examples are deduplicated by text. Without usable labels, every score is 0.5.
    """
    sample = (
        clean_labels(labels).orderBy(F.xxhash64("doc_id")).limit(config.max_examples)
    )
    labeled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features_udf = chunked_text_udf(_build_feature_lists, "array<int>")
    examples = first_per_key(
        labeled.withColumn("draw", F.xxhash64("text")), ["draw"], ["doc_id"]
    )
    model_df = (
        examples.select("draw", "label", features_udf("text").alias("features"))
        .repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(
            lambda batches: _train(batches, config),
            "bias double, features array<long>, weights array<double>",
        )
    )
    return ToxicityModel(*(model_df.first() or (0.0, [], [])))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each document's full ``text`` is toxic.

    An existing ``score`` column is replaced. A null or empty text has no features and is scored
    from the bias alone. No shuffle is needed.
    """
    get_weights = cache_per_worker(
        documents.sparkSession, _build_weight_table, model.features, model.weights
    )
    bias = model.bias

    def score_texts(texts: pa.Array) -> pa.Array:
        text_idx, features = _extract_features(texts, get_weights())
        return pa.array(
            _sigmoid(bias + np.bincount(text_idx, get_weights()[features], len(texts)))
        )

    return documents.withColumn(
        "score", chunked_text_udf(score_texts, "double")("text")
    )


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(np.minimum(-margin, 700.0)))


def _build_weight_table(features: list[int], weights: list[float]) -> np.ndarray:
    table = np.zeros(_NUM_FEATURES, np.float32)
    table[features] = weights
    return table


def _extract_features(
    texts: pa.Array, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature) pairs. Given ``weights``, omit zero-weight features."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = words.hashes()
    remaining = words.remaining()
    text_idx = words.owners()
    pairs = []
    for offsets in NGRAM_OFFSETS:
        features = hash_ngrams(hashes, remaining, offsets) & (_NUM_FEATURES - 1)
        mask = remaining > offsets[-1]
        if weights is not None:
            mask &= weights[features] != 0
        pairs.append(text_idx[mask] * _NUM_FEATURES + features[mask])
    return np.divmod(distinct(np.concatenate(pairs)), _NUM_FEATURES)


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    text_idx, features = _extract_features(texts)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, features.astype(np.int32))


def _train(
    batches: Iterator[pa.RecordBatch], config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    examples, feature_budget = [], config.max_features
    for batch in batches:
        for label, features in zip(batch["label"].to_pylist(), batch["features"]):
            if feature_budget > 0:
                # Append the bias as an extra feature present in every example.
                examples.append(
                    (label, np.append(features.values, np.int32(_NUM_FEATURES)))
                )
                feature_budget -= len(features)
    if examples:
        is_significant = _select_significant_features(examples, config.min_evidence)
        examples = [
            (label, indices[is_significant[indices]]) for label, indices in examples
        ]
        bias, features, weights = fit_ftrl(examples, config)
        yield pa.record_batch(
            {"bias": [bias], "features": [features], "weights": [weights]}
        )


def _select_significant_features(
    examples: list[tuple[int, np.ndarray]], min_llr: float
) -> np.ndarray:
    """Return a mask of features that pass Dunning's log-likelihood ratio (LLR) test (1993).

    A text has thousands of features, and uninformative ones would dilute a rare insult's gradient.
    The threshold is capped at half the highest LLR, since a small sample may not reach ``min_llr``.
    """
    counts = np.zeros((2, _NUM_FEATURES + 1), np.min_scalar_type(len(examples)))
    for label, indices in examples:
        counts[label, indices] += 1
    candidates = np.flatnonzero(counts[0] + counts[1] > 1)
    observed = counts[:, candidates].astype(np.float32)
    expected = np.outer(counts.sum(axis=1) / counts.sum(), observed.sum(axis=0))
    ratio = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    llr = (observed * np.log(ratio)).sum(axis=0)
    is_significant = np.zeros(_NUM_FEATURES + 1, bool)
    is_significant[candidates] = llr >= min(min_llr, llr.max(initial=0) / 2)
    is_significant[_NUM_FEATURES] = True
    return is_significant


def fit_ftrl(
    examples: list[tuple[int, np.ndarray]], config: TrainingConfig
) -> tuple[float, np.ndarray, np.ndarray]:
    """Train online on (label, feature indices) pairs and return the bias and sparse weights."""
    z, grad_sq_sum = np.zeros((2, _NUM_FEATURES + 1), np.float32)

    def compute_weights(indices: np.ndarray, l1: float) -> np.ndarray:
        active_z = z[indices]
        numerator = np.clip(active_z, -l1, l1) - active_z
        numerator[-1] = -active_z[-1]
        denominator = (
            config.beta + np.sqrt(grad_sq_sum[indices])
        ) / config.alpha + config.l2
        return numerator / denominator

    for epoch in range(1, config.epochs + 1):
        l1 = config.l1 * epoch * math.sqrt(len(examples))
        for label, indices in examples:
            weights = compute_weights(indices, l1)
            gradient = float(_sigmoid(float(weights.sum()))) - label
            old_sq_sum = grad_sq_sum[indices]
            new_sq_sum = old_sq_sum + gradient**2
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / config.alpha
            z[indices] += gradient - sigma * weights
            grad_sq_sum[indices] = new_sq_sum
    features = np.flatnonzero((z[:-1] > l1) | (z[:-1] < -l1))
    weights = compute_weights(np.append(features, _NUM_FEATURES), l1).astype(float)
    return weights[-1], features, weights[:-1]
