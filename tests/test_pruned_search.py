"""Tests that pruned search matches brute-force search and skips the expected share of pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from promptframe.operators import cell_bounds, matrices, pruned_search
from promptframe.operators.block_search import NO_EXTENSION, BlockSearch
from promptframe.operators.cell_bounds import CellMap, CellScorer
from promptframe.operators.matrices import closest, from_matrix
from promptframe.operators.neighbours import Vectors, with_nearest
from promptframe.operators.pruned_search import search_exactly, with_nearest_pruned
from promptframe.queries import retrieval as queries

ROWS_SCHEMA = "id bigint, shelf string, vector array<float>"


def make_rows(vectors, shelf="a", first_id=0) -> list[tuple]:
    float32_vectors = np.asarray(vectors, np.float32).tolist()
    return [
        (key, shelf, vector) for key, vector in enumerate(float32_vectors, first_id)
    ]


def reference_distances(candidates: list, query: list, metric: str) -> np.ndarray:
    if metric == "euclidean":
        return np.linalg.norm(np.subtract(candidates, query), axis=1)
    similarities = np.dot(candidates, query)
    if metric == "cosine":
        norms = np.linalg.norm(candidates, axis=1) * np.linalg.norm(query)
        similarities = similarities / np.where(norms > 0, norms, 1)
    return -np.floor(similarities * 1e6 + 0.5) / 1e6


def assert_search_matches_brute_force(
    frame, query_rows, candidate_rows, k, **options
) -> dict[int, float]:
    """Assert that each query's hits match brute force, and return the skipped share by query ID."""
    dimension = len(query_rows[0][2])
    metric = options.get("metric", "euclidean")
    inputs = (
        Vectors(frame(ROWS_SCHEMA, *rows), "id", "vector")
        for rows in (query_rows, candidate_rows)
    )
    results = with_nearest_pruned(
        *inputs, dimension=dimension, k=k, within=["shelf"], **options
    )
    results = sorted(results.collect())

    def is_valid_row(row):
        return (
            row[1] and row[2] and len(row[2]) == dimension and np.isfinite(row[2]).all()
        )

    valid_rows = list(filter(is_valid_row, candidate_rows))
    for query, result in zip(
        sorted(query_rows, key=lambda row: row[0]), results, strict=True
    ):
        candidates = (
            [row for row in valid_rows if row[1] == query[1]]
            if is_valid_row(query)
            else []
        )
        expected = []
        if candidates:
            distances = reference_distances(
                [row[2] for row in candidates], query[2], metric
            )
            expected = sorted(zip(distances, (row[0] for row in candidates)))[:k]
        assert [hit.id for hit in result.hits] == [key for _, key in expected]
        assert [hit.distance for hit in result.hits] == pytest.approx(
            [d for d, _ in expected]
        )
    return {row.id: row.skipped_share for row in results}


@pytest.fixture
def shuffled_queries(monkeypatch) -> list[int]:
    """Record the number of query rows, including replicas, shuffled to blocks in each search pass."""
    counts, original_run = [], BlockSearch.run

    def counting_run(search, sizes):
        counts.append(search.queries.rows.count())
        return original_run(search, sizes)

    monkeypatch.setattr(BlockSearch, "run", counting_run)
    return counts


def test_prunes_most_pairs_for_clustered_vectors_and_none_for_small_groups(frame):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 8)) * 10

    def sample_clustered_vectors(count):
        return centroids[rng.integers(30, size=count)] + rng.normal(size=(count, 8))

    def generate_rows(counts):
        shelves = enumerate(zip(("a", "b", "small", None), counts))
        rows = [
            r
            for n, (s, size) in shelves
            for r in make_rows(sample_clustered_vectors(size), s, n * 10**4)
        ]
        return [*rows, (-1, "a", None), (-2, "a", [1.0]), (-3, "a", [float("nan")] * 8)]

    query_rows = generate_rows((400, 300, 20, 5))
    candidate_rows = generate_rows((1500, 900, 30, 5))
    skipped = assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 3, prune_from=100, block_rows=200
    )
    assert np.mean([share for key, share in skipped.items() if 0 <= key < 20_000]) > 0.9
    assert {share for key, share in skipped.items() if not 0 <= key < 20_000} == {0}


def test_handles_ties_across_cells_and_many_duplicate_vectors(frame):
    rng = np.random.default_rng(1)
    grid = np.vstack([rng.integers(9, size=(600, 2)) * 2, np.full((300, 2), 4)]) + 10**5
    query_rows = make_rows(
        np.vstack([rng.integers(17, size=(200, 2)), np.full((150, 2), 4)]) + 10**5
    )
    candidate_rows = make_rows(rng.permutation(grid))
    skipped = assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 5, prune_from=1, block_rows=50
    )
    assert max(skipped.values()) > 0


@pytest.mark.parametrize(("metric", "least_skipped"), [("cosine", 0.85), ("dot", 0.7)])
def test_prunes_similarity_search_on_unnormalized_vectors(frame, metric, least_skipped):
    rng = np.random.default_rng(4)
    directions = rng.normal(size=(30, 8)) * 10

    def generate_rows(count):
        vectors = directions[rng.integers(30, size=count)] + rng.normal(size=(count, 8))
        scaled = np.vstack(
            [vectors * rng.uniform(0.01, 3, (count, 1)), np.zeros((4, 8))]
        )
        return [
            *make_rows(scaled),
            *make_rows(scaled[:9], "small", 10**4),
            (-1, "a", None),
        ]

    options = {"metric": metric, "prune_from": 100, "block_rows": 200}
    skipped = assert_search_matches_brute_force(
        frame, generate_rows(400), generate_rows(1500), 3, **options
    )
    assert np.mean([skipped[key] for key in range(400)]) > least_skipped


@pytest.mark.parametrize(("metric", "scale"), [("cosine", 1), ("dot", 1e-3)])
def test_handles_rounding_ties_and_ranks_zero_vectors_above_opposite_vectors(
    frame, metric, scale
):
    rng = np.random.default_rng(5)

    def sample_near_parallel_vectors(count):
        angles = rng.uniform(0, 0.004, count)
        return np.column_stack([np.cos(angles), np.sin(angles)]) * scale

    query_rows = make_rows(
        np.vstack(
            [
                sample_near_parallel_vectors(200),
                -sample_near_parallel_vectors(50),
                np.zeros((2, 2)),
            ]
        )
    )
    candidate_rows = make_rows(
        np.vstack([sample_near_parallel_vectors(500), np.zeros((2, 2))])
    )
    assert_search_matches_brute_force(
        frame,
        query_rows,
        candidate_rows,
        3,
        metric=metric,
        prune_from=1,
        block_rows=100,
    )


def test_unprunable_queries_are_not_replicated_to_every_block(frame, shuffled_queries):
    rng = np.random.default_rng(6)

    def generate_rows(count):
        vectors_a, vectors_b = rng.normal(size=(2, count, 40))
        return [
            *make_rows(vectors_a),
            *make_rows(vectors_b, "b", 10**4),
            (-1, "a", [0.0] * 40),
        ]

    query_rows = generate_rows(200)
    options = {"metric": "cosine", "prune_from": 1, "block_rows": 50}
    assert_search_matches_brute_force(
        frame, query_rows, generate_rows(600), 2, **options
    )
    assert max(shuffled_queries) < 4 * len(query_rows)


def test_skipped_shares_are_independent_of_query_routing(frame, shuffled_queries):
    rng = np.random.default_rng(7)
    query_rows, candidate_rows = (
        make_rows(rng.normal(size=(count, 6))) for count in (200, 600)
    )
    few_blocks = assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 2, prune_from=1
    )
    many_blocks = assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 2, prune_from=1, block_rows=20
    )
    assert many_blocks == few_blocks and min(few_blocks.values()) > 0
    assert max(shuffled_queries) <= 8 * len(query_rows)


def test_queries_in_skewed_cell_are_not_replicated_to_all_its_blocks(
    frame, shuffled_queries
):
    scattered = np.random.default_rng(8).normal(size=(50, 2))
    query_rows, candidate_rows = (
        make_rows(np.vstack([np.full((n, 2), 9), scattered])) for n in (150, 500)
    )
    assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 2, prune_from=1, block_rows=30
    )
    assert max(shuffled_queries) < 4 * len(query_rows)


def test_query_replication_is_bounded_with_few_blocks(frame, shuffled_queries):
    rng = np.random.default_rng(9)
    query_rows, candidate_rows = (
        make_rows(rng.normal(size=(count, 10))) for count in (200, 600)
    )
    one_block = assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 2, prune_from=1
    )
    eight_blocks = assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 2, prune_from=1, block_rows=75
    )
    assert eight_blocks == one_block
    assert max(shuffled_queries) <= 2 * len(query_rows)


def test_query_replication_is_bounded_when_shared_home_cell_spans_few_blocks(
    frame, shuffled_queries
):
    scattered = np.random.default_rng(10).normal(size=(50, 2))
    query_rows, candidate_rows = (
        make_rows(np.vstack([np.full((n, 2), 9), scattered])) for n in (150, 500)
    )
    assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 2, prune_from=1, block_rows=90
    )
    assert max(shuffled_queries) <= 2 * len(query_rows)


def test_cell_scorer_ranks_only_queries_with_a_candidate_within_radius(
    spark, monkeypatch
):
    candidate_vectors, distant_vectors = (
        np.random.default_rng(11).normal(size=(2, 200, 40)).astype(np.float32)
    )
    query_vectors = np.vstack([candidate_vectors[:5], distant_vectors])
    ranked_counts = []

    def counting_closest(queries, *args, **kwargs):
        ranked_counts.append(len(queries))
        return closest(queries, *args, **kwargs)

    # The radii are too large to prune any cell. The last cell is every query's home, in another block.
    centroids = spark.sparkContext.broadcast(np.zeros((11, 40), np.float32))
    groups = np.zeros(11, int)
    radii = np.full(11, 20.0)
    sizes = np.full(11, 20)
    cells = CellMap.pack(centroids, groups, radii, sizes, 200, "euclidean")
    scorer = CellScorer(
        "vector", "vector", 40, 1, "euclidean", None, NO_EXTENSION, cells
    )
    monkeypatch.setattr(cell_bounds, "closest", counting_closest)
    positions, distances = scorer.nearest(
        pa.table(
            {
                "vector": from_matrix(query_vectors),
                "_homes": [[10]] * 205,
                "_reach": [1.0] * 205,
            }
        ),
        pa.table(
            {"vector": from_matrix(candidate_vectors), "_cell": np.arange(200) % 10}
        ),
    )
    assert positions[:5, 0].tolist() == [0, 1, 2, 3, 4] and not distances[:5].any()
    assert np.isinf(distances[5:]).all() and sum(ranked_counts) == 5


@pytest.mark.parametrize("metric", ["euclidean", "cosine", "dot"])
@pytest.mark.parametrize("precision", [np.float32, np.float64])
@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (1, 1e5), (1e-3, 0), (1e-24, 0), (1e30, 0)]
)
def test_prefilter_keeps_candidate_exactly_at_radius(metric, precision, scale, shift):
    vectors = np.random.default_rng(12).normal(size=(1400, 16)) * scale + shift
    vectors[[0, -1]] = 0
    query_vectors, candidate_vectors = np.split(vectors.astype(precision), [300])
    radii = closest(query_vectors, candidate_vectors, 1, metric)[1][:, 0]
    prefilter = matrices.make_radius_prefilter(query_vectors, candidate_vectors, metric)
    assert prefilter(
        np.arange(len(query_vectors)), np.arange(len(candidate_vectors)), radii
    ).all()


def test_handles_few_centroids_and_groups_with_few_or_no_candidates(frame, monkeypatch):
    monkeypatch.setattr(pruned_search, "CENTRE_BYTES", 6 * 4 * 40)
    monkeypatch.setattr(pruned_search, "MIN_CELLS", 2)
    rng = np.random.default_rng(2)
    shelf_sizes = {"wide": 90, "two": 2, "none": 0, "left out": 9}
    query_rows, candidate_rows = [], []
    for i, (shelf, size) in enumerate(shelf_sizes.items()):
        query_rows += make_rows(rng.normal(size=(90, 40)), shelf, 1000 * i)
        candidate_rows += make_rows(rng.normal(size=(size, 40)), shelf, 1000 * i)
    candidate_rows += [
        (-key, shelf, None) for key, shelf in enumerate(["two", "none"] * 50, 1)
    ]
    assert_search_matches_brute_force(
        frame, query_rows, candidate_rows, 4, prune_from=1
    )


def test_pruned_search_preserves_columns_and_evaluates_each_query_once(
    spark, frame, caplog
):
    rng = np.random.default_rng(3)
    evaluation_count = spark.sparkContext.accumulator(0)
    # IDs repeat across shelves, and integer coordinates produce ties.
    shelves = ("a", "b", "bare", None)
    query_rows = [
        row
        for shelf in shelves
        for row in make_rows(rng.integers(9, size=(150, 2)), shelf)
    ]
    candidate_rows = make_rows(rng.integers(9, size=(200, 2))) + make_rows(
        [[1, 1]], "b"
    )
    query_rows.append((-1, "a", None))

    def count_evaluations(vectors: pa.Array) -> pa.Array:
        evaluation_count.add(len(vectors))
        return vectors

    def make_input(rows, extra_col, vector_col="vector"):
        columns = {
            extra_col: F.concat_ws("-", "shelf", "id"),
            "vector": F.coalesce(vector_col),
        }
        return Vectors(frame(ROWS_SCHEMA, *rows).withColumns(columns), "id", "vector")

    options = {"dimension": 2, "k": 3, "within": ["shelf"]}
    query_input = make_input(
        query_rows, "question", F.arrow_udf(count_evaluations, "array<float>")("vector")
    )
    with caplog.at_level("INFO", pruned_search.logger.name):
        pruned_df = search_exactly(
            query_input, make_input(candidate_rows, "text"), prune_from=100, **options
        )
    brute_force_df = with_nearest(
        make_input(query_rows, "question"),
        make_input(candidate_rows, "text"),
        **options,
    )
    assert (
        "200 candidates lie in" in caplog.text
        and pruned_df.dtypes == brute_force_df.dtypes
    )
    assert sorted(pruned_df.collect(), key=repr) == sorted(
        brute_force_df.collect(), key=repr
    )
    assert evaluation_count.value == len(query_rows)


def test_catalog_search_prunes_significant_share_of_pairs(spark, large_data):
    report = queries.search_pruning_report(spark, large_data).toPandas()
    assert np.average(report.skipped_share, weights=report.questions) > 0.3
