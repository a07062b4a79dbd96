"""Test exact nearest-neighbour search against brute force for every blocking strategy."""

import math
import tracemalloc
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from promptframe.models.lexical import WordCountEmbedder
from promptframe.operators import block_search
from promptframe.operators.inference import embed_text
from promptframe.operators.matrices import closest
from promptframe.operators.neighbours import Vectors, nearest_to_vector, with_nearest
from promptframe.session import session_settings
from promptframe.sources.tables import create_table
from tests.support import to_multiset, get_physical_plan

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, None, 1.0],
    [math.nan, 0, 0],
    [math.inf, 0, 0],
]
TRACKED_PLAN_NODES = (
    "FlatMapCoGroupsInArrow",
    "MapInArrow",
    "WindowGroupLimit",
    "NestedLoop",
    "Cartesian",
)


def generate_rows(count, seed):
    """Generate rows with a skewed group, a null group, zero and invalid vectors, and many ties."""
    rng = np.random.default_rng(seed)
    vectors = [
        *rng.integers(-1, 3, (count, 3)).astype(float).tolist(),
        [0.0] * 3,
        *INVALID_VECTORS,
    ]
    groups = ["hot", "hot", "hot", "cold", f"only {seed}", None]
    keys = (2**40 + rng.permutation(len(vectors))).tolist()
    return [
        (key, groups[rng.integers(6)], vector) for key, vector in zip(keys, vectors)
    ]


def distance(left, right, metric):
    if metric == "euclidean":
        return math.dist(left, right)
    dot_product = np.dot(left, right)
    norm_product = math.hypot(*left) * math.hypot(*right)
    return -round(
        float(
            dot_product / norm_product
            if metric == "cosine" and dot_product
            else dot_product
        ),
        6,
    )


def brute_force_knn(queries, candidates, k, metric):
    def find_top_k(group, vector):
        return sorted(
            (distance(vector, candidate_vector, metric), key)
            for key, candidate_group, candidate_vector in candidates
            if group is not None and group == candidate_group
            if not any(
                invalid is vector or invalid is candidate_vector
                for invalid in INVALID_VECTORS
            )
        )[:k]

    return [(key, group, find_top_k(group, vector)) for key, group, vector in queries]


def search(frame, queries, candidates, **options):
    return with_nearest(
        Vectors(frame("q bigint, ns string, v array<float>", *queries), "q", "v"),
        Vectors(frame("id bigint, ns string, v array<float>", *candidates), "id", "v"),
        dimension=3,
        within=["ns"],
        **options,
    )


@pytest.mark.parametrize("metric", ["euclidean", "cosine", "dot"])
@pytest.mark.parametrize(
    ("block_rows", "operators"),
    [
        pytest.param(4096, {"FlatMapCoGroupsInArrow"}, id="by group"),
        pytest.param(16, {"FlatMapCoGroupsInArrow", "WindowGroupLimit"}, id="by block"),
        pytest.param(50, {"MapInArrow", "WindowGroupLimit"}, id="by broadcast"),
    ],
)
def test_knn_join_matches_brute_force(frame, metric, block_rows, operators):
    queries = generate_rows(40, seed=1)
    candidates = generate_rows(200, seed=2)
    result = search(
        frame, queries, candidates, k=3, metric=metric, block_rows=block_rows
    )
    assert to_multiset(result) == to_multiset(
        brute_force_knn(queries, candidates, 3, metric)
    )
    assert {
        operator
        for operator in TRACKED_PLAN_NODES
        if operator in get_physical_plan(result)
    } == operators


def test_large_k_ranks_all_candidates(frame):
    queries = generate_rows(10, seed=1)
    candidates = generate_rows(200, seed=2)
    result = search(frame, queries, candidates, k=500)
    assert to_multiset(result) == to_multiset(
        brute_force_knn(queries, candidates, 500, "euclidean")
    )


def test_falls_back_to_join_when_large_groups_exceed_broadcast_limit(
    frame, monkeypatch
):
    monkeypatch.setattr(block_search, "BROADCAST_GROUPS", 1)
    queries = generate_rows(40, seed=1)
    candidates = generate_rows(60, seed=2)
    result = search(frame, queries, candidates, k=100, block_rows=4)
    assert to_multiset(result) == to_multiset(
        brute_force_knn(queries, candidates, 100, "euclidean")
    )


def test_small_query_set_pushes_down_group_filter_and_avoids_candidate_shuffle(
    frame, namespace
):
    candidates_df = frame(
        "id bigint, ns string, v array<float>", *generate_rows(200, seed=2)
    )
    result = with_nearest(
        Vectors(
            frame("q int, ns string, w array<float>", (1, "cold", [0, 0, 0])), "q", "w"
        ),
        Vectors(create_table(candidates_df, f"{namespace}.t"), "id", "v"),
        dimension=3,
        k=1,
        within=["ns"],
        block_rows=10,
    )
    assert "EqualTo(ns,cold)" in get_physical_plan(result)
    assert "Exchange" not in get_physical_plan(result).split("MapInArrow")[1]


def test_large_query_set_shuffles_only_queried_groups(frame, namespace):
    candidates_df = frame(
        "id bigint, ns string, v array<float>", *generate_rows(200, seed=2)
    )
    queries_df = frame(
        "q int, ns string, w array<float>", *((n, "cold", [n, 0, 0]) for n in range(30))
    )
    result = with_nearest(
        Vectors(queries_df, "q", "w"),
        Vectors(create_table(candidates_df, f"{namespace}.t"), "id", "v"),
        dimension=3,
        k=1,
        within=["ns"],
        block_rows=10,
    )
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(
        result
    ) and "EqualTo(ns,cold)" in get_physical_plan(result)


def test_handles_empty_queries_or_candidates(frame):
    rows = generate_rows(20, seed=1)
    assert all(row.hits == [] for row in search(frame, rows, [], k=1).collect())
    assert search(frame, [], rows, k=1).isEmpty()
    assert search(frame, [], rows, k=1, block_rows=2).isEmpty()


@pytest.mark.parametrize("block_rows", [4096, 2, 5])
def test_as_of_search_matches_only_versions_valid_at_query_time(
    spark, frame, block_rows
):
    def timestamp_at(days):
        return datetime(2025, 11, 1, tzinfo=UTC) + timedelta(days)

    boundaries = [None, *map(timestamp_at, range(1, 20)), None]
    versions = [(7, [float(i)], i, boundaries[i], boundaries[i + 1]) for i in range(20)]
    schema = (
        "id int, v array<float>, state int, valid_from timestamp, valid_to timestamp"
    )
    queries = [
        (q, [0.0], timestamp_at(days)) for q, days in enumerate([-9, 1, 2.5, 3, 99])
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result = with_nearest(
            Vectors(frame("q int, v array<float>, at timestamp", *queries), "q", "v"),
            Vectors(frame(schema, *versions), "id", "v"),
            dimension=1,
            k=2,
            as_of="at",
            block_rows=block_rows,
        )
        assert to_multiset(result.select("q", "hits.state")) == to_multiset(
            enumerate([[0], [1], [2], [3], [19]])
        )
    assert "NestedLoop" not in get_physical_plan(result)


def test_mismatched_group_column_types_are_rejected(frame):
    left, right = (
        frame(f"id int, ns {dtype}, v array<float>") for dtype in ("int", "bigint")
    )
    with pytest.raises(ValueError, match="same types"):
        with_nearest(
            Vectors(left, "id", "v"),
            Vectors(right, "id", "v"),
            dimension=1,
            k=1,
            within=["ns"],
        )


def test_single_vector_search(frame):
    rows = [(key, "all", vector) for key, _, vector in generate_rows(100, seed=3)]
    candidates = Vectors(
        frame("id bigint, ns string, v array<float>", *rows), "id", "v"
    )
    ((_, _, hits),) = brute_force_knn([(0, "all", [1, 0, 1])], rows, 9, "euclidean")
    result = nearest_to_vector(candidates, [1, 0, 1], dimension=3, k=9)
    assert to_multiset(result) == to_multiset(
        (rank, key, "all", d) for rank, (d, key) in enumerate(hits, 1)
    )
    for vector in ([1, 0], [1, 0, math.nan]):
        with pytest.raises(ValueError, match="3 finite numbers"):
            nearest_to_vector(candidates, vector, dimension=3, k=1)


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_scoring_large_block_has_bounded_peak_memory(metric):
    unique_vectors = (
        np.random.default_rng(4).normal(size=(3000, 768)).astype(np.float32)
    )
    candidates = np.tile(unique_vectors, (4, 1))
    exclusion_mask = np.eye(300, 12_000, dtype=bool)
    tracemalloc.start()
    indices, _ = closest(
        unique_vectors[:300],
        candidates,
        2,
        metric,
        lambda *slices: exclusion_mask[slices],
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert indices.tolist() == [[row + 3000, row + 6000] for row in range(300)]
    assert peak_bytes < candidates.nbytes / 2


def test_embeddings_stay_aligned_with_texts_across_batches(frame):
    embedder = WordCountEmbedder(16)
    texts = [None, "", *(f"toy {n % 700}" for n in range(1500))]
    df = frame("text string", *zip(texts)).coalesce(1)
    expected = [
        (text, embedder.vector(text).tolist() if text else None) for text in texts
    ]
    assert to_multiset(embed_text(df, "text", embedder).drop("error")) == to_multiset(
        expected
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    steps=arrays(np.int8, (25, 4), elements=st.integers(-3, 3)),
    offset=st.sampled_from([0, 2**20]),
    scale=st.sampled_from([2.0**-80, 1.0, 2.0**80]),
)
def test_float32_shortlist_retains_all_true_neighbours(steps, offset, scale):
    points = ((steps.astype(float) + offset) * scale).astype(np.float32)
    exact_distances = np.linalg.norm(
        points[:5, None].astype(float) - points[5:], axis=2
    )
    indices, distances = closest(points[:5], points[5:], 3)
    assert (indices == exact_distances.argsort(axis=1, kind="stable")[:, :3]).all()
    assert (distances == np.sort(exact_distances, axis=1)[:, :3]).all()
