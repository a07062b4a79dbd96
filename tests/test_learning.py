"""Tests for clustering, approximate search and trained models against brute force and held-out labels."""

import asyncio
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from promptframe.models.lexical import WordCountEmbedder
from promptframe.operators import clustering
from promptframe.operators.clustering import CellSettings
from promptframe.operators.neighbours import Vectors, ranked_hits
from promptframe.plans.cell_index import CellIndex
from promptframe.plans.embedder_training import load_embedder, train_embedder
from promptframe.plans.retrieval import find_nearest_descriptions, retrieve_by_text
from promptframe.plans.table_ranker import DISTANCE_ONLY_WEIGHTS, TableRanker
from promptframe.queries import retrieval as queries
from promptframe.sources.datasets import SCHEMAS, read_dataset
from tests.support import (
    CallLog,
    pairwise_distances,
    to_multiset,
    get_physical_plan,
    read_valid_vectors,
)

POINTS_SCHEMA = "id bigint, embeddings array<float>"


def selection_accuracy(predictions_pdf, data_dir):
    questions_pdf = pd.read_parquet(f"{data_dir}/questions.parquet").dropna(
        subset="picked_id"
    )
    labelled_pdf = predictions_pdf.merge(questions_pdf, on="question_id")
    return (labelled_pdf.id == labelled_pdf.picked_id).mean()


def test_clustering_converges_with_cost_close_to_spark_kmeans(spark, frame, large_data):
    descriptions_pdf, vectors = read_valid_vectors(
        large_data, "embedded_descriptions", "embeddings"
    )
    result_pdf = (
        queries.cluster_descriptions(spark, large_data).toPandas().sort_values("id")
    )
    k = math.ceil(math.sqrt(len(descriptions_pdf)))
    assert result_pdf.id.tolist() == descriptions_pdf.id.tolist()
    assert result_pdf.cell.between(0, k - 1).all()

    _, assignments = np.unique(result_pdf.cell, return_inverse=True)
    centroids = np.stack(
        [vectors[assignments == cell].mean(0) for cell in range(assignments.max() + 1)]
    )
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(vectors - centroids[assignments], axis=1),
        atol=1e-9,
    )
    assert (
        pairwise_distances(vectors, centroids).argmin(1) == assignments
    ).mean() >= 0.95
    vector_keys = [vector.tobytes() for vector in vectors]
    assert len(set(zip(vector_keys, assignments))) == len(set(vector_keys))

    features_df = frame("v array<double>", *zip(vectors.tolist())).select(
        array_to_vector("v")
    )
    kmeans_model = KMeans(k=k, seed=1, maxIter=50).fit(features_df.toDF("features"))
    assert (result_pdf.distance**2).sum() <= 1.15 * kmeans_model.summary.trainingCost


def test_sharded_centroids_give_same_cells_as_broadcast(frame, monkeypatch):
    monkeypatch.setattr(clustering, "CELLS_PER_SHARD", 3)
    values = np.random.default_rng(1).integers(0, 50, (120, 2)).tolist() + [[10**6, 0]]
    points = Vectors(frame(POINTS_SCHEMA, *enumerate(values)), "id", "embeddings")
    broadcast_result_df, cells_df = clustering.fit_cells(
        points, CellSettings(2, cells=6)
    )
    no_broadcast_settings = CellSettings(2, cells=6, broadcast_bytes=0)
    assert to_multiset(
        clustering.fit_cells(points, no_broadcast_settings)[0]
    ) == to_multiset(broadcast_result_df)
    assert to_multiset(cells_df.where("size = 1").select("centre")) == to_multiset(
        [([10**6, 0],)]
    )


@pytest.mark.parametrize(
    "values", [[], [None], [[1, 2]], [[0, 0]] * 9, [[0, 1], [5, 5], [5, 5]]]
)
def test_search_is_exact_on_tiny_indexes(spark, frame, namespace, values):
    index_name = f"{namespace}.cells"
    CellIndex.build(
        frame(POINTS_SCHEMA, *enumerate(values)),
        index_name,
        CellSettings(2, metric="cosine"),
    )
    query_vectors = Vectors(
        frame("q int, v array<float>", (1, [0, 1]), (2, None)), "q", "v"
    )
    nearest = sorted((math.dist([0, 1], v), key) for key, v in enumerate(values) if v)[
        :2
    ]
    expected = [
        (1, rank, key, distance) for rank, (distance, key) in enumerate(nearest, 1)
    ]
    assert to_multiset(
        CellIndex(spark, index_name).search(query_vectors, k=2)
    ) == to_multiset(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approx_knn_join_has_high_recall(spark, data_root, scale):
    data_dir = str(data_root / scale)
    questions_pdf, query_vectors = read_valid_vectors(
        data_dir, "questions", "query_vector"
    )
    descriptions_pdf, description_vectors = read_valid_vectors(
        data_dir, "embedded_descriptions", "embeddings"
    )
    hits_pdf = (
        queries.approx_knn_join(spark, data_dir)
        .toPandas()
        .sort_values(["question_id", "rank"])
    )
    assert hits_pdf.question_id.tolist() == questions_pdf.question_id.repeat(2).tolist()
    assert not hits_pdf.duplicated(["question_id", "id"]).any()

    distance_matrix = pairwise_distances(query_vectors, description_vectors)
    hit_indices = np.searchsorted(descriptions_pdf.id, hits_pdf.id).reshape(-1, 2)
    true_distances = np.take_along_axis(distance_matrix, hit_indices, axis=1)
    assert np.allclose(hits_pdf.distance, true_distances.ravel(), atol=1e-6)
    assert (true_distances <= np.sort(distance_matrix, axis=1)[:, [1]]).mean() >= 0.93


def test_index_build_and_search_use_bounded_batches(
    spark, namespace, monkeypatch, tmp_path
):
    batch_size_log = CallLog(tmp_path / "batches")
    original_closest = clustering.closest

    def closest_spy(vectors, *args):
        batch_size_log.add(vectors.nbytes)
        return original_closest(vectors, *args)

    monkeypatch.setattr(clustering, "closest", closest_spy)
    vector_col = F.array_repeat((F.col("id") % 4).cast("float"), 768)
    df = spark.range(3000, numPartitions=1).withColumn("embeddings", vector_col)
    index = CellIndex.build(df, f"{namespace}.index", CellSettings(768, cells=4))
    hits_df = index.search(Vectors(df.toDF("asker", "vector"), "asker", "vector"), k=1)
    assert to_multiset(hits_df.select("asker", "id")) == to_multiset(
        (n, n % 4) for n in range(3000)
    )
    assert max(batch_size_log.entries()) < 5 << 20


def test_trained_embedder_matches_or_beats_word_count_baseline(spark, large_data):
    questions_df = read_dataset(spark, large_data, "questions").drop("query_vector")
    descriptions_df = read_dataset(spark, large_data, "embedded_descriptions")
    baseline_hits = ranked_hits(
        retrieve_by_text(questions_df, descriptions_df, WordCountEmbedder(), k=1)
    )
    baseline_hits = baseline_hits.select("question_id", "id").toPandas()
    trained_hits = queries.learn_text_embedder(spark, large_data).toPandas()
    assert sorted(trained_hits.question_id) == sorted(baseline_hits.question_id)
    assert selection_accuracy(trained_hits, large_data) >= selection_accuracy(
        baseline_hits, large_data
    )


def test_saved_embedder_loads_and_handles_out_of_vocabulary_words(
    spark, frame, namespace
):
    texts_df = frame(
        "text string", ("the kite",), ("the drum",), ("the sled",), (None,)
    )
    embedder = train_embedder(texts_df, f"{namespace}.words", dimension=8)
    assert load_embedder(spark, f"{namespace}.words").name == embedder.name
    common_vector, rare_vector, unknown_vector, no_words_vector = asyncio.run(
        embedder.embed(["THE", "drum", "zzz", "?"])
    )
    assert 0 < common_vector.sum() < rare_vector.sum()
    assert unknown_vector.sum() > 0
    assert no_words_vector is None


def test_equally_rare_words_get_equal_weights_in_large_vocabulary(spark, namespace):
    texts_df = spark.range(25_000).selectExpr("'the word' || id")
    embedder = train_embedder(texts_df, f"{namespace}.words")
    weights = {embedder.place(f"word{i}".encode())[1] for i in range(25_000)}
    assert len(weights) == 1 and weights.pop() > 3 * embedder.place(b"the")[1]


def test_fit_cells_raises_when_not_converged(frame):
    values = np.random.default_rng(1).random((2000, 2)).tolist()
    points = Vectors(frame(POINTS_SCHEMA, *enumerate(values)), "id", "embeddings")
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.fit_cells(points, CellSettings(2, settled_share=1, max_passes=2))


def test_fit_cells_assigns_points_once_per_iteration(frame, monkeypatch):
    recorded_centroids = []
    original_assign = clustering.Centroids.assign

    def assign_spy(centroids, *args):
        recorded_centroids.append(centroids)
        return original_assign(centroids, *args)

    monkeypatch.setattr(clustering.Centroids, "assign", assign_spy)
    points = Vectors(
        frame(POINTS_SCHEMA, *((n, [n, n % 3]) for n in range(30))), "id", "embeddings"
    )
    clustering.fit_cells(points, CellSettings(2))
    *iteration_centroids, final_centroids = recorded_centroids
    assert (
        len(set(iteration_centroids)) == len(iteration_centroids) > 1
        and final_centroids is iteration_centroids[-2]
    )


def test_ranker_beats_nearest_neighbour_baseline_on_holdout(spark, large_data):
    holdout_df = read_dataset(spark, large_data, "questions")
    holdout_df = holdout_df.where(F.col("asked_at") >= queries.RANKER_CUTOFF)
    descriptions_df = read_dataset(spark, large_data, "embedded_descriptions")
    nearest_pdf = find_nearest_descriptions(
        holdout_df, descriptions_df, 768, k=1
    ).toPandas()
    ranked_pdf = queries.learn_table_ranker(spark, large_data).toPandas()
    assert sorted(ranked_pdf.question_id) == sorted(nearest_pdf.question_id)
    assert np.isfinite(ranked_pdf.score).all()
    assert (
        selection_accuracy(ranked_pdf, large_data)
        >= selection_accuracy(nearest_pdf, large_data) + 0.04
    )


def test_ranker_scores_tables_by_weighted_features(frame, namespace):
    question_rows = [
        (1, "n", "red kite", [1, 0], None, None),
        (2, "n", "no vector", None, None, None),
    ]
    questions_df = frame(SCHEMAS["questions"], *question_rows)
    description_rows = [
        (1, "n", None, [1, 0]),
        (2, "n", "Kite", [0, 2]),
        (3, "n", "red kite", [1]),
    ]
    descriptions_df = frame(SCHEMAS["embedded_descriptions"], *description_rows)
    ranker = TableRanker(
        (-0.5, 2.0, 1.0), frame("id bigint, picks bigint", (2, 3)), dimension=2
    )
    top_score = round(-0.5 * 5 + 2.0 / math.sqrt(2) + math.log(4), 6)
    assert to_multiset(ranker.rank(questions_df, descriptions_df, k=3)) == to_multiset(
        [(1, 1, 2, top_score), (1, 2, 1, 0.0)]
    )


def test_ranker_learns_from_single_positive_far_beyond_nearest_negatives(
    frame, namespace
):
    description_rows = [
        (key, "n", "kite" if key == 29 else "drum", [key / 30, 0]) for key in range(30)
    ]
    descriptions_df = frame(SCHEMAS["embedded_descriptions"], *description_rows)
    questions_df = frame(SCHEMAS["questions"], (1, "n", "kite", [0, 0], 29, None))
    ranker = TableRanker.train(
        questions_df, descriptions_df, f"{namespace}.ranker", 2, rivals=3
    )
    ranked_df = ranker.rank(questions_df, descriptions_df)
    assert ranker.weights != DISTANCE_ONLY_WEIGHTS and [
        row.id for row in ranked_df.collect()
    ] == [29]
    assert "ArrowEvalPython" not in get_physical_plan(ranked_df)


@pytest.mark.parametrize("spread", [0.0, 1.0, 1e6], ids=["equal", "separable", "huge"])
def test_ranker_trains_on_constant_or_perfectly_separable_features(
    frame, namespace, spread
):
    vectors = (np.random.default_rng(1).standard_normal((60, 4)) * spread).tolist()
    description_rows = [
        (key, f"n{key % 6}", None, vector) for key, vector in enumerate(vectors)
    ]
    descriptions_df = frame(SCHEMAS["embedded_descriptions"], *description_rows)
    questions_df = frame(
        SCHEMAS["questions"], *[(*row, row[0], None) for row in description_rows]
    )
    ranker = TableRanker.train(
        questions_df, descriptions_df, f"{namespace}.ranker", dimension=4
    )
    nearest_df = find_nearest_descriptions(
        questions_df, descriptions_df, dimension=4, k=1
    )
    assert to_multiset(
        ranker.rank(questions_df, descriptions_df).drop("score")
    ) == to_multiset(nearest_df.drop("distance"))
