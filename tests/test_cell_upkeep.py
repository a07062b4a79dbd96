"""Tests that the ANN index maintains recall under updates and that searches are independent."""

import numpy as np
import pytest

from promptframe.operators.clustering import CellSettings
from promptframe.operators.neighbours import Vectors
from promptframe.plans import cell_index
from promptframe.plans.cell_index import CellIndex
from promptframe.queries import retrieval as queries
from promptframe.queries import sql_fragments as sql
from promptframe.sources.batch_tables import KeyedTable
from tests.support import (
    pairwise_distances,
    to_multiset,
    run_duckdb,
    read_valid_vectors,
)

POINTS_SCHEMA = "id bigint, embeddings array<float>"
CHANGE_FEED_SCHEMA = f"{POINTS_SCHEMA}, change_type string, commit_version bigint"


def make_query_vectors(frame, vectors) -> Vectors:
    return Vectors(
        frame("q bigint, v array<float>", *enumerate(vectors.tolist())), "q", "v"
    )


def compute_recall(results_df, query_vectors: np.ndarray, corpus: np.ndarray) -> float:
    hits = results_df.toPandas()
    distances = (
        hits.sort_values([hits.columns[0], "rank"]).distance.to_numpy().reshape(-1, 2)
    )
    return (
        distances
        <= np.sort(pairwise_distances(query_vectors, corpus), axis=1)[:, [1]] + 1e-4
    ).mean()


def test_oversized_cell_split_resumes_after_failure(
    spark, frame, namespace, monkeypatch
):
    rng = np.random.default_rng(0)
    table_name = f"{namespace}.cells"
    old, new, query_vectors = (
        rng.normal(mean, size=(n, 6)) for mean, n in ((0, 100), (20, 800), (20, 300))
    )
    index = CellIndex.build(
        frame(POINTS_SCHEMA, *enumerate(old.tolist())), table_name, CellSettings(6)
    )
    changes_df = frame(
        CHANGE_FEED_SCHEMA,
        *((*row, "insert", 1) for row in enumerate(new.tolist(), 100)),
    )
    monkeypatch.delattr(cell_index, "fit_cells")
    original_upsert = KeyedTable.upsert

    def fail_before_reassignment(table, rows, label=None):
        return original_upsert(table, rows, label) if label else pytest.fail("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        pytest.fail.Exception, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", fail_before_reassignment)
        index.apply(changes_df, "first")
    assert (
        compute_recall(
            index.search(make_query_vectors(frame, query_vectors), 2, probes=4),
            query_vectors,
            new,
        )
        > 0.9
    )

    assert not index.apply(changes_df)
    cell_sizes = [
        row["count"] for row in index.members.rows.groupBy("cell").count().collect()
    ]
    assert sum(cell_sizes) == 900 and max(cell_sizes) <= 3 * 30
    batches = index.table.batches()
    assert not index.apply(changes_df) and index.table.batches() == batches
    assert (
        compute_recall(
            CellIndex(spark, table_name).search(
                make_query_vectors(frame, query_vectors), 2
            ),
            query_vectors,
            new,
        )
        > 0.93
    )


def test_empty_index_handles_inserts_deletes_and_late_changes(frame, namespace):
    index = CellIndex.build(
        frame(POINTS_SCHEMA), f"{namespace}.cells", CellSettings(1, metric="cosine")
    )
    initial = [(key, [key], "insert", 2) for key in range(1, 6)] + [
        (6, None, "delete", 5)
    ]
    late = [
        (6, [0], "insert", 4),
        (2, [0], "update_postimage", 1),
        (5, [0], "update_preimage", 9),
    ]
    newer = [
        (1, [1], "delete", 3),
        (3, [1, 2], "update_postimage", 3),
        (4, [1.5], "insert", 3),
    ]
    assert index.apply(frame(CHANGE_FEED_SCHEMA, *initial)) and index.apply(
        frame(CHANGE_FEED_SCHEMA, *late, *newer * 2)
    )
    results_df = index.search(make_query_vectors(frame, np.zeros((1, 1))), k=4)
    assert to_multiset(results_df) == to_multiset(
        [(0, 1, 4, 1.5), (0, 2, 2, 2.0), (0, 3, 5, 5.0)]
    )


def test_tuning_requires_full_sample_and_is_invalidated_by_changes(
    spark, frame, namespace, monkeypatch
):
    rng = np.random.default_rng(1)
    table_name = f"{namespace}.cells"
    corpus = rng.normal(size=(900, 12))
    query_vectors = rng.normal(size=(400, 12))
    settings = CellSettings(12, settled_share=0.8)
    index = CellIndex.build(
        frame(POINTS_SCHEMA, *enumerate(corpus.tolist())), table_name, settings
    )
    single_query = make_query_vectors(frame, corpus[:1])
    query_batch = make_query_vectors(frame, query_vectors)
    assert index.search(single_query, k=2).count() == 2
    with pytest.raises(ValueError, match="not 1"):
        index.tune(single_query, k=2)
    untuned_df = CellIndex(spark, table_name).search(query_batch, k=2)
    assert compute_recall(untuned_df, query_vectors, corpus) > 0.93

    assert 2 < index.tune(query_batch, k=2) < 30
    monkeypatch.delattr(CellIndex, "_calibrate")
    assert to_multiset(
        CellIndex(spark, table_name).search(query_batch, k=2)
    ) == to_multiset(untuned_df)
    index.apply(frame(CHANGE_FEED_SCHEMA, (0, None, "delete", 1)))
    with pytest.raises(AttributeError, match="_calibrate"):
        index.search(query_batch, k=2)


def test_recall_after_applying_all_catalog_changes(spark, large_data):
    final_state_sql = f"SELECT id, embeddings FROM {sql.SYNCED_DESCRIPTIONS} WHERE {sql.usable('embeddings')}"
    keys, vectors = zip(*sorted(run_duckdb(large_data, final_state_sql).fetchall()))
    questions, query_vectors = read_valid_vectors(
        large_data, "questions", "query_vector"
    )
    corpus = np.array(vectors)
    hits = queries.approx_index_upkeep(spark, large_data).toPandas()
    hits = hits.sort_values(["question_id", "rank"])
    assert hits.question_id.tolist() == questions.question_id.repeat(2).tolist()
    assert (
        set(hits.id) <= set(keys) and not hits.duplicated(["question_id", "id"]).any()
    )

    exact_distances = pairwise_distances(query_vectors, corpus)
    distances = np.take_along_axis(
        exact_distances, np.searchsorted(keys, hits.id).reshape(-1, 2), axis=1
    )
    assert np.allclose(hits.distance, distances.ravel(), atol=1e-6)
    assert (distances <= np.sort(exact_distances, axis=1)[:, [1]]).mean() >= 0.93
