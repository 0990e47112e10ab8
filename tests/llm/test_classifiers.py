"""Tests for the quality and toxicity classifiers. Low-quality and toxic examples are synthetic."""

import random
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloop.llm import quality, queries, toxicity
from stockloop.llm.documents import clean_labels
from tests.building import read_rows, table
from tests.comparing import assert_same_rows, rows, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    generate_text,
)

EDGE_CASE_LABELS = [
    (None, 1),
    (9001, None),
    (9002, 7),
    (9004, 0),
    (9004, 1),
    (12345, 0),
]
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:12] * 40,
]


@pytest.mark.parametrize(
    "query, column, folds, fold, accuracy",
    [
        (queries.quality_scores, "quality", 4, 2, 0.98),
        (queries.toxicity_scores, "toxic", 3, 1, 0.93),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, column, folds, fold, accuracy
):
    scored = {row["doc_id"]: row for row in rows(query(spark, sample_dir))}
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    labels = read_rows(sample_dir, "labels")
    held_out = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    assert (
        mean(scored[row["doc_id"]]["predicted"] == row[column] for row in held_out)
        >= accuracy
    )

    for row in held_out:
        row[column] = 1 - row[column]
    texts = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    assert_same_rows(query(spark, str(tmp_path)), scored.values())


def test_drops_invalid_conflicting_and_duplicate_labels(spark):
    labels = table(spark, LABELS_SCHEMA, [*EDGE_CASE_LABELS, (1, 1), (1, 1)])
    assert collect_sorted_tuples(clean_labels(labels)) == [(1, 1), (12345, 0)]


@pytest.fixture(scope="module")
def graded():
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(199)] + [
        generate_text(rng, 50_000)
    ]
    return [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]


def test_rejects_low_quality_text_and_scores_edge_cases(spark, graded, as_on_a_cluster):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(100)] + EDGE_CASE_LABELS,
    )
    quality_filter = quality.fit_quality_filter(
        create_df_with_conflicting_columns(spark, graded + EDGE_CASE_ROWS), labels
    )
    clean_records = [record for record in graded if record[0] % 4]
    assert collect_sorted_tuples(
        quality_filter.keep(create_df_with_conflicting_columns(spark, graded))
    ) == collect_sorted_tuples(create_df_with_conflicting_columns(spark, clean_records))
    scores = collect_sorted_tuples(quality_filter.scores(), "doc_id", "score")
    assert len(scores) == len(graded + EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    assert all(
        (dict(scores)[n] >= quality.PASS_SCORE) == (n % 4 > 0) for n, _ in graded
    )
    assert dict(scores)[9001] == dict(scores)[9002]


def test_learns_ranking_from_pairwise_preferences(spark):
    rng = random.Random(8)
    records = [
        (n, generate_text(rng, 100).replace(" ", "%%% ", 10 * n)) for n in range(8)
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, records)
    preferences = [(n, n + 1) for n in range(7)] + [(None, 1), (1, 99)]
    weights = quality.fit_weights(
        documents, table(spark, "better long, worse long", preferences)
    )
    ranked = documents.orderBy(quality.rating("text", weights).desc())
    assert [row.doc_id for row in ranked.collect()] == list(range(8))


@pytest.mark.parametrize(
    "share, rejected", [(0, 0), (0.2, 2), (0.4, 2), (0.6, 6), (1, 10)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, rejected):
    ratings = [-2.0, -1.0, 0.0, 0.0, 0.0, 0.0, 0.5, 1.0, 2.0, 3.0]
    threshold = quality.rating_quantile(
        table(spark, "rating double", [*zip(ratings)]), share
    )
    assert sum(rating < threshold for rating in ratings) == rejected


def test_without_labels_nothing_is_rejected_or_flagged(spark):
    documents = create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    labels = table(spark, LABELS_SCHEMA, [])
    assert quality.fit_quality_filter(documents, labels).keep(documents).count() == len(
        EDGE_CASE_ROWS
    )
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, labels)
    )
    assert set(collect_sorted_tuples(scored, "score")) == {(0.5,)}


def test_detects_learned_skip_gram_at_end_of_long_text(spark, as_on_a_cluster):
    rng = random.Random(9)

    def make_text(n, length=30):
        suffix = f"YOU filler{n} grump" if n % 2 else f"grump filler{n} you"
        return f"{generate_text(rng, length)} {suffix}"

    records = [(n, make_text(n)) for n in range(200)] + [
        (n, make_text(n, 50_000)) for n in (200, 201)
    ]
    documents = create_df_with_conflicting_columns(spark, records + EDGE_CASE_ROWS)
    labels = table(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)] + EDGE_CASE_LABELS
    )
    model = toxicity.fit_toxicity(
        documents, labels, toxicity.TrainingConfig(max_examples=80)
    )
    scores = collect_sorted_tuples(
        toxicity.score_toxicity(documents, model), "doc_id", "score"
    )
    assert len(model.features) < 20 and len(scores) == len(records + EDGE_CASE_ROWS)
    assert [dict(scores)[n] >= 0.7 for n, _ in records] == [
        n % 2 == 1 for n, _ in records
    ]
    assert (
        dict(scores)[9001]
        == dict(scores)[9002]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )


def test_l1_regularization_zeroes_weak_features():
    bias_index = 2**toxicity.FEATURE_BITS
    examples = [(n % 2, np.array([n % 2, 100 + n, bias_index])) for n in range(100)]
    _, features, weights = toxicity.fit_ftrl(examples, toxicity.TrainingConfig(l1=0.1))
    assert set(features) <= {0, 1} and np.abs(weights).sum() > 4
