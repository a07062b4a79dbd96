"""Tests for the pairwise ranker: held-out accuracy, learned ranking and the quantile threshold."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from promptframe.llm import queries
from promptframe.llm.optimize import minimize
from promptframe.llm.quality_features import extract_quality_features
from promptframe.llm.quality_ranker import (
    L2_PENALTY,
    QualityRanker,
    classify_documents,
    filter_by_classifier,
    preferences_from_labels,
    strength_quantile,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    prose,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, quality int"


def make_noisy_text(seed: int, num_noise_words: int) -> str:
    """Return a 100-word text that ends in ``num_noise_words`` noise tokens."""
    return prose(seed, 100 - num_noise_words) + " $$$" * num_noise_words


def test_query_is_accurate_on_held_out_labels(spark, any_data):
    quality_by_id = {
        label["doc_id"]: label["quality"]
        for label in read_sorted_rows(any_data, "labels")
    }
    rows = collect_sorted(queries.quality_classifier(spark, any_data))
    assert len(rows) == len(read_sorted_rows(any_data, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_learns_full_ranking_from_adjacent_preferences(spark, frame):
    noise_levels = [0, 5, 20, 50, 90]
    documents = make_corpus(
        spark, [make_noisy_text(n, noise_levels[n % 5]) for n in range(400)]
    )
    pairs = [(n, n + 1) for n in range(400) if n % 5 < 4] + [
        (1, 9999),
        (None, 2),
        (3, 3),
    ]
    preferences = frame("winner_id long, loser_id long", *pairs)
    ranker = QualityRanker.fit(documents, preferences, max_documents=380)
    unseen_df = make_corpus(
        spark, [make_noisy_text(1000, level) for level in noise_levels]
    )
    ranked_df = unseen_df.select("doc_id", ranker.strength("text").alias("strength"))
    assert [row.doc_id for row in collect_sorted(ranked_df, "strength")] == [
        4,
        3,
        2,
        1,
        0,
    ]


def test_preference_pairs_are_bounded_and_cover_sample(frame):
    labels = frame(
        LABELS_SCHEMA, *((n, int(n >= 8)) for n in range(100)), (100, None), (101, 7)
    )
    pairs = preferences_from_labels(labels, max_per_label=20, rivals=3).collect()
    assert len(set(pairs)) == 60 and {pair.loser_id for pair in pairs} == set(range(8))
    assert all(8 <= pair.winner_id < 100 for pair in pairs)


def test_threshold_does_not_split_ties(frame):
    ranked_df = frame(
        "strength double", *((value,) for value in [-4.0, 0.0, 0.0, 0.0, 6.0])
    )
    thresholds = [
        strength_quantile(ranked_df, quantile) for quantile in (0, 0.2, 0.4, 0.7, 1)
    ]
    assert thresholds == [-5, -2, -2, 3, 7]


def test_handles_edge_case_rows_and_custom_reject_share(spark, frame):
    texts = (
        [make_noisy_text(n, 60 * (n % 2)) for n in range(40)]
        + EDGE_CASE_TEXTS
        + [prose(1, 300_000)]
    )
    labels = frame(
        LABELS_SCHEMA,
        *((n, 1 - n % 2) for n in range(30)),
        (0, 1),
        (40, None),
        (999, 0),
    )
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "key", "quality", "score", "strength"
    )
    filtered_df = filter_by_classifier(documents.union(documents), labels)
    assert filtered_df.columns == documents.columns
    assert to_multiset(
        filtered_df.filter("doc_id < 40").select("doc_id")
    ) == to_multiset(zip([*range(0, 40, 2)] * 2))
    rows = collect_sorted(classify_documents(documents, labels, reject_share=0.75))
    assert rows[40].score == rows[41].score and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.predicted for row in rows]) == pytest.approx(0.25, abs=0.04)


def test_keeps_all_documents_when_a_label_class_is_missing(spark, frame):
    documents = make_corpus(spark, ["a", None]).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(1))
    )
    assert to_multiset(
        filter_by_classifier(documents, frame(LABELS_SCHEMA, (0, 0)))
    ) == to_multiset(documents)
    assert (
        filter_by_classifier(make_corpus(spark, []), frame(LABELS_SCHEMA)).collect()
        == []
    )


def test_minimize_matches_closed_form_ridge_solution():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 8))
    target = rng.normal(size=30)

    def loss_and_gradient(weights):
        return ((matrix @ weights - target) ** 2).sum() / 2, matrix.T @ (
            matrix @ weights - target
        )

    expected = np.linalg.solve(matrix.T @ matrix + np.eye(8), matrix.T @ target)
    assert minimize(loss_and_gradient, 8, penalty=1.0) == pytest.approx(
        expected, abs=1e-4
    )


def test_weights_minimise_reference_pairwise_loss(spark, frame):
    texts = [make_noisy_text(seed, 3 * seed) for seed in range(12)]
    pairs = [
        (0, 5),
        (1, 4),
        (4, 1),
        (2, 9),
        (3, 11),
        (7, 6),
        (6, 8),
        (8, 7),
        (10, 0),
        (1, 4),
    ]
    ranker = QualityRanker.fit(
        make_corpus(spark, texts), frame("winner_id long, loser_id long", *pairs)
    )
    features = [extract_quality_features(pa.array([text]))[0] for text in texts]
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(15):
        misrank_probs = 1 / (1 + np.exp(feature_diffs @ weights))
        gradient = L2_PENALTY * weights - misrank_probs @ feature_diffs / len(
            feature_diffs
        )
        hessian = (
            (feature_diffs.T * misrank_probs * (1 - misrank_probs))
            @ feature_diffs
            / len(feature_diffs)
        )
        weights -= np.linalg.solve(
            hessian + L2_PENALTY * np.eye(len(weights)), gradient
        )
    assert feature_diffs @ ranker.weights == pytest.approx(
        feature_diffs @ weights, abs=0.1
    )
