"""Tests for change feeds, the vector index and incremental embedding against a pure-Python reference."""

import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from promptframe.models.calls import CallPolicy
from promptframe.models.lexical import WordCountEmbedder
from promptframe.operators import relational
from promptframe.operators.changes import (
    EFFECTIVE_CHANGE_TYPES,
    apply_changes,
    build_row_history,
)
from promptframe.plans import indexing
from promptframe.plans.retrieval import backfill_vectors
from promptframe.sources import batch_tables, tracking
from promptframe.sources.batch_tables import BatchTable
from promptframe.sources.catalog import qualify
from promptframe.sources.datasets import SCHEMAS
from promptframe.sources.tables import create_table, overwrite_table, replace_table
from promptframe.sources.vector_index import IndexSettings, VectorIndex
from tests.support import (
    FailingEmbedder,
    CallLog,
    RecordingEmbedder,
    to_multiset,
    get_physical_plan,
)

TABLE = SCHEMAS["embedded_descriptions"]
FEED = SCHEMAS["description_changes"]
RECORD_FAILURES_POLICY = CallPolicy(backoff=0, on_failure="record")
START = datetime(2025, 11, 1, tzinfo=UTC)


def make_change(key, change_type, version, text="t", vector=(1.0, 1.0), hour=0):
    return key, "n", text, vector, change_type, version, START + timedelta(hours=hour)


def replay_changes(rows, changes):
    rows_by_key = {row[0]: row for row in rows}
    effective_changes = [
        change for change in changes if change[4] in EFFECTIVE_CHANGE_TYPES
    ]
    for change in sorted(
        effective_changes,
        key=lambda change: (change[5], EFFECTIVE_CHANGE_TYPES.index(change[4])),
    ):
        rows_by_key[change[0]] = None if change[4] == "delete" else change[:4]
    return [row for row in rows_by_key.values() if row]


@pytest.fixture
def history():
    """Return rows and a shuffled feed with duplicates, ties, edge cases and out-of-order timestamps."""
    rng = random.Random(5)
    texts = [None, "", "a", "b"]
    vectors = [None, (math.nan, None), (0.0, 1.0), (1.0, 1.0)]
    rows = [(key, "n", rng.choice(texts), rng.choice(vectors)) for key in range(20)]
    changes = [
        make_change(
            key, change_type, version, *map(rng.choice, (texts, vectors, range(9)))
        )
        for key in range(5, 30)
        for version in range(8)
        for change_type in (*EFFECTIVE_CHANGE_TYPES, "update_preimage")
        if rng.random() < 0.2
    ]
    return rows, rng.sample(changes * 2, 2 * len(changes))


def test_apply_changes_matches_sequential_replay(frame, history):
    rows, changes = history
    assert to_multiset(
        apply_changes(frame(TABLE, *rows), frame(FEED, *changes))
    ) == to_multiset(replay_changes(*history))


def test_row_history_supports_point_in_time_queries(frame, history, monkeypatch):
    monkeypatch.setattr(relational, "PAGE_BITS", 1)
    rows, changes = history
    history_df = build_row_history(frame(TABLE, *rows), frame(FEED, *changes))
    for as_of in (START + timedelta(hours=hour) for hour in (-1, 0, 4, 8)):
        is_inactive = (F.col("valid_from") > as_of) | (F.col("valid_to") <= as_of)
        snapshot_df = history_df.filter(~is_inactive.eqNullSafe(True)).select(
            history_df.columns[:4]
        )
        assert to_multiset(snapshot_df) == to_multiset(
            replay_changes(rows, [change for change in changes if change[6] <= as_of])
        )


def test_recorded_changes_reproduce_each_version(spark, frame, history, namespace):
    old_df = frame(TABLE, *history[0])
    new_df = frame(TABLE, *replay_changes(*history))
    log_name = f"{namespace}.log"
    assert to_multiset(
        apply_changes(old_df, indexing.record_changes(old_df, new_df, log_name))
    ) == to_multiset(new_df)
    assert indexing.record_changes(new_df, new_df, log_name).isEmpty()
    revert_changes_df = indexing.record_changes(new_df, old_df, log_name)
    assert to_multiset(
        revert_changes_df.select("commit_version").distinct()
    ) == to_multiset([(3,)])
    assert to_multiset(
        apply_changes(old_df, BatchTable(spark, log_name).read())
    ) == to_multiset(old_df)


def test_compacted_log_is_equivalent_to_full_log(frame, history, namespace):
    rows, changes = history
    indexing.compact_log(frame(FEED, *changes[:100]), f"{namespace}.log")
    compacted_df = indexing.compact_log(frame(FEED, *changes[100:]), f"{namespace}.log")
    assert compacted_df.count() == compacted_df.select("id").distinct().count()
    assert to_multiset(apply_changes(frame(TABLE, *rows), compacted_df)) == to_multiset(
        replay_changes(*history)
    )


@pytest.fixture
def index(frame, namespace):
    rows = [
        (1, "n", "a", (3.0, 4.0)),
        (2, "n", None, (0.0, 0.0)),
        (3, "n", "c", (1.0,)),
    ]
    return VectorIndex.build(
        frame(TABLE, *rows), qualify(namespace, "i"), IndexSettings(2)
    )


def test_reopened_index_preserves_settings_and_rejected_rows(spark, index):
    reopened_index = VectorIndex(spark, index.table.name)
    assert reopened_index.settings == IndexSettings(2)
    assert to_multiset(reopened_index.report()) == to_multiset(
        [(1, "indexed", 2, 5.0), (2, "indexed", 2, 0.0), (3, "wrong_length", 1, None)]
    )
    hits_df = reopened_index.search([3, 3], k=5, columns=["table_description"])
    assert to_multiset(hits_df) == to_multiset(
        [(1, 1, "a", 1.0), (2, 2, None, math.sqrt(18))]
    )


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_build_rejects_duplicate_or_null_primary_keys(spark, frame, index, keys):
    source_df = frame(TABLE, *[(key, "n", "a", None) for key in keys])
    with pytest.raises(ValueError, match="unique and not null"):
        VectorIndex.build(source_df, index.table.name, index.settings)
    assert VectorIndex(spark, index.table.name).rows().count() == 2


def test_invalid_latest_vector_removes_key_from_index(frame, index):
    index.apply(
        frame(
            FEED,
            make_change(1, "update_postimage", 2, vector=None),
            make_change(4, "insert", 1),
        )
    )
    index.apply(frame(FEED, make_change(1, "update_postimage", 1)))
    assert to_multiset(index.rows().select("id", "commit_version")) == to_multiset(
        [(2, None), (4, 1)]
    )
    rejected_df = index.rejected().select("id", "commit_version", "reason")
    assert to_multiset(rejected_df) == to_multiset(
        [(3, None, "wrong_length"), (1, 2, "no_vector")]
    )


def test_index_is_compacted_when_updates_exceed_broadcast_limit(
    frame, index, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BROADCAST_KEYS", 1)
    for key, expected_batch_count in ((4, 2), (5, 1)):
        index.apply(frame(FEED, make_change(key, "insert", 1)))
        assert len(index.table.batches()) == expected_batch_count
    assert index.rows().count() == 4 and "Exchange" not in get_physical_plan(
        index.rows()
    )


def test_text_search_rejects_mismatched_embedder(frame, namespace):
    descriptions_df = frame(
        TABLE, (1, "n", "red kites", None), (2, "n", "toy trains", None)
    )
    index = indexing.index_descriptions(
        descriptions_df, WordCountEmbedder(), f"{namespace}.index"
    )
    questions_df = frame("question_id int, question string", (1, "Any TRAINS?"))
    assert index.search_text(questions_df, WordCountEmbedder(), k=1).first().hits == [
        (-0.5, 2)
    ]
    with pytest.raises(ValueError, match="was embedded with"):
        index.search_text(questions_df, WordCountEmbedder(32), k=1)


def test_refresh_embeds_only_new_texts_and_is_idempotent(frame, namespace, tmp_path):
    descriptions_df = frame(
        TABLE, *[(key, "n", f"old {key}", None) for key in range(1, 5)]
    )
    target = indexing.create_embedded_table(
        descriptions_df, WordCountEmbedder(8), f"{namespace}.t"
    )
    changes_df = frame(
        FEED,
        make_change(1, "update_postimage", 1, "old 1"),
        make_change(2, "update_postimage", 1, "passing"),
        make_change(2, "update_postimage", 2, "new 2"),
        make_change(3, "delete", 1, "old 3"),
        make_change(5, "insert", 1, "new 5"),
    )
    embedder = RecordingEmbedder(dimension=8, log=CallLog(tmp_path / "calls"))
    merged_df = indexing.refresh_embeddings(target, changes_df, embedder)
    summary_df = merged_df.select("id", "refreshed", F.isnotnull("embeddings"))
    assert to_multiset(summary_df) == to_multiset(
        (key, key in (2, 5), True) for key in (1, 2, 4, 5)
    )

    committed_batches = target.batches()
    assert to_multiset(
        indexing.refresh_embeddings(target, changes_df, embedder)
    ) == to_multiset(merged_df)
    assert target.batches() == committed_batches
    assert sorted(embedder.log.entries()) == ["new 2", "new 5"]
    with pytest.raises(ValueError, match="was embedded with"):
        indexing.refresh_embeddings(target, changes_df, WordCountEmbedder(16))


def test_backfill_writes_only_newly_repaired_rows(spark, frame, namespace):
    table_name = f"{namespace}.questions"
    questions_df = frame(
        "question_id int, query_vector array<float>", (1, [1]), (2, []), (3, None)
    )

    def run_backfill(*responses):
        calls = [
            (key, "embedding", attempt, body)
            for attempt, (key, body) in enumerate(responses, 1)
        ]
        call_log_df = frame(
            "question_id int, kind string, attempt int, response string", *calls
        )
        return to_multiset(
            backfill_vectors(questions_df, call_log_df, table_name, dimension=1)
        )

    # Synthetic response bodies; the last one is intentionally truncated.
    responses = [
        (1, '{"embeddings": [9]}'),
        (2, '{"embeddings": [2]}'),
        (2, '{"embeddings": [7]'),
    ]
    resolved_rows = [(1, [1.0], None, "stored"), (2, [2.0], 2, "response")]
    assert (
        run_backfill(*responses)
        == run_backfill(*responses)
        == to_multiset([*resolved_rows, (3, None, None, "missing")])
    )
    assert len(BatchTable(spark, table_name).batches()) == 1
    late_response = (3, '{"embeddings": [3]}')
    assert run_backfill(*responses, late_response) == to_multiset(
        [*resolved_rows, (3, [3.0], 4, "response")]
    )


def test_refresh_retries_failed_embedding_on_rerun(spark, frame, namespace):
    table_name = f"{namespace}.t"
    changes_df = frame(FEED, make_change(2, "insert", 1, "new"))
    target = indexing.create_embedded_table(
        frame(TABLE), WordCountEmbedder(1), table_name
    )
    (failed_row,) = indexing.refresh_embeddings(
        target, changes_df, FailingEmbedder(1), RECORD_FAILURES_POLICY
    ).collect()
    assert failed_row.embeddings is None and "outage" in failed_row.error
    repaired_df = indexing.refresh_embeddings(target, changes_df, WordCountEmbedder(1))
    assert to_multiset(repaired_df.select("id", "embeddings", "error")) == to_multiset(
        [(2, [1.0], None)]
    )
    assert to_multiset(spark.table(table_name)) == to_multiset(repaired_df)


def test_only_new_changed_and_failed_texts_are_embedded(
    spark, frame, namespace, tmp_path
):
    table_name = f"{namespace}.t"
    schema = "id bigint, table_description string"
    rows = [(1, "same"), (2, None), (3, "old"), (4, "unlucky")]
    indexing.embed_missing(frame(schema, *rows[:3]), WordCountEmbedder(1), table_name)
    indexing.embed_missing(
        frame(schema, *rows), FailingEmbedder(1), table_name, RECORD_FAILURES_POLICY
    )
    embedder = RecordingEmbedder(dimension=1, log=CallLog(tmp_path / "calls"))
    indexing.embed_missing(
        frame(schema, *rows[:2], (3, "new"), rows[3]), embedder, table_name
    )
    assert sorted(embedder.log.entries()) == ["new", "unlucky"]
    expected_statuses = enumerate(["embedded", "skipped", "embedded", "repaired"], 1)
    assert to_multiset(spark.table(table_name).select("id", "status")) == to_multiset(
        expected_statuses
    )


def test_index_syncs_with_source_table_and_recovers_from_failure(
    spark, frame, namespace, monkeypatch
):
    source_name = f"{namespace}.source"
    index_name = f"{namespace}.index"
    row1, row2, row3 = ((key, "n", "t", (float(key),)) for key in (1, 2, 3))

    def get_commit_versions():
        return dict(spark.table(index_name).select("id", "commit_version").collect())

    create_table(
        frame(TABLE, row1, row2), source_name, properties=tracking.CHANGE_TRACKING
    )
    index = tracking.create_synced_index(
        spark, source_name, index_name, IndexSettings(1)
    )
    overwrite_table(frame(TABLE, row2, row1), source_name)
    with pytest.raises(ValueError, match="unique and not null"):
        overwrite_table(frame(TABLE, row1, row1), source_name)
    assert get_commit_versions() == {1: 0, 2: 0} and len(index.table.batches()) == 1

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VectorIndex, "apply")
        overwrite_table(frame(TABLE, row2, row3), source_name)
    assert get_commit_versions() == {1: 0, 2: 0}
    replace_table(frame(TABLE, (2, "n", "t", None), row3), source_name)
    assert get_commit_versions() == {3: 2}
    assert to_multiset(index.rejected().select("id", "reason")) == to_multiset(
        [(2, "no_vector")]
    )
