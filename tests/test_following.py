"""Tests for syncing an index with its source table: change log, embedder switch and background sync."""

import math
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from promptframe.models.lexical import WordCountEmbedder
from promptframe.operators.changes import diff_versions
from promptframe.plans.indexing import embed_descriptions, switch_embedder
from promptframe.sources import staging
from promptframe.sources.batch_tables import BatchTable
from promptframe.sources.catalog import annotate_table, table_details, table_properties
from promptframe.sources.change_log import ChangeLog
from promptframe.sources.datasets import SCHEMAS
from promptframe.sources.embedding_cache import EmbeddingCache
from promptframe.sources.row_digests import StoredDigests, row_digest
from promptframe.sources.tables import create_table, overwrite_table, replace_table
from promptframe.sources.tracking import (
    CHANGE_TRACKING,
    open_change_log,
    create_synced_index,
    propagate_changes,
    enable_change_log,
)
from promptframe.sources.vector_index import IndexSettings, VectorIndex
from promptframe.streaming.change_source import stream_changes
from promptframe.streaming.following import IndexSynchronizer
from promptframe.streaming.runner import StreamOptions, start_stream
from tests.support import (
    CallLog,
    RecordingEmbedder,
    to_multiset,
    with_injected_failure,
    stopped_at,
)

TABLE_SCHEMA = SCHEMAS["embedded_descriptions"]


class MirroredEmbedder(RecordingEmbedder):
    """Word-count embedder with reversed positions: same dimension, incompatible embedding space."""

    name = "mirrored"

    def place(self, word: bytes) -> tuple[int, float]:
        return self.dimension - 1 - super().place(word)[0], 1.0


def make_rows(*keys: int, text: str = "t") -> list[tuple]:
    return [(key, "n", text, [float(key)]) for key in keys]


def read_index_rows(spark, index_name: str):
    return to_multiset(spark.table(index_name).drop("commit_version"))


@pytest.fixture
def names(namespace) -> tuple[str, str]:
    return f"{namespace}.source", f"{namespace}.index"


def test_row_digest_distinguishes_null_and_empty_values(frame):
    arrays = [None, [], [None], [1.0], [1.0, None], [None, 1.0]]
    nested_arrays = [None, [], [None], [[]], [[None]], [[1], []], [[], [1]]]
    text_pairs = [(None, "a"), ("a", None), ("", "a"), (None, None)]
    rows = [
        (*pair, array, nested)
        for pair in text_pairs
        for array in arrays
        for nested in nested_arrays
    ]
    df = frame("a string, b string, c array<float>, d array<array<int>>", *rows)
    assert df.select(row_digest(df.schema)).distinct().count() == len(rows)


def test_only_changed_buckets_are_compared(spark, tmp_path):
    old_df = spark.range(50_000).withColumn("text", F.lit("same"))
    new_df = old_df.filter("id <> 7").withColumn(
        "text", F.expr("if(id = 9, NULL, text)")
    )
    old_digests, new_digests = (
        StoredDigests.write(df, "id", str(tmp_path / name))
        for name, df in (
            ("old", old_df),
            ("new", new_df.union(old_df.filter("id = 11")).repartition(3)),
        )
    )
    assert old_digests.changed_buckets(new_digests).count() == 3
    assert to_multiset(old_digests.changed_keys(new_digests)) == to_multiset(
        [(7, 1, 0), (9, 1, 1), (11, 1, 2)]
    )


def test_change_feed_matches_full_diff_without_rereading_log(
    spark, frame, names, monkeypatch
):
    (source_name, index_name), rng = names, random.Random(3)
    vectors = [None, [], [None], [math.nan], [0.0], [-0.0], [1.0]]

    def make_random_snapshot():
        keys = rng.sample(range(80), 60)
        rows = [(key, "n", rng.choice([None, ""]), rng.choice(vectors)) for key in keys]
        return frame(TABLE_SCHEMA, *rows)

    old_df = create_table(
        make_random_snapshot(), source_name, properties=CHANGE_TRACKING
    )
    create_synced_index(spark, source_name, index_name, IndexSettings(1))
    monkeypatch.delattr(BatchTable, "read")
    monkeypatch.delattr(ChangeLog, "first_rows")
    for version in range(2):
        new_df = overwrite_table(make_random_snapshot(), source_name)
        changes_df = (
            open_change_log(spark, source_name)
            .since(version)
            .drop("commit_version", "commit_timestamp")
        )
        assert to_multiset(changes_df) == to_multiset(diff_versions(old_df, new_df))
        old_df = new_df
    assert read_index_rows(spark, index_name) == to_multiset(
        old_df.filter("get(embeddings, 0) IN (0, 1)")
    )


@pytest.mark.parametrize("step", ["commit", "_note"])
def test_interrupted_change_log_write_loses_no_changes(spark, frame, names, step):
    source_name, index_name = names
    create_table(
        frame(TABLE_SCHEMA, *make_rows(1, 2)), source_name, properties=CHANGE_TRACKING
    )
    create_synced_index(spark, source_name, index_name, IndexSettings(1))
    with stopped_at(ChangeLog, step):
        replace_table(frame(TABLE_SCHEMA, *make_rows(2, 3)), source_name)
    assert read_index_rows(spark, index_name) == to_multiset(make_rows(1, 2))
    frame(TABLE_SCHEMA, *make_rows(4)).write.insertInto(source_name)
    assert propagate_changes(spark, source_name) == propagate_changes(
        spark, source_name
    )
    assert read_index_rows(spark, index_name) == to_multiset(make_rows(2, 3, 4))
    changes_df = (
        open_change_log(spark, source_name)
        .since(0)
        .select("id", "embeddings", "change_type")
    )
    assert to_multiset(changes_df) == to_multiset(
        [(1, [1], "delete"), (3, [3], "insert"), (4, [4], "insert")]
    )


def test_index_never_mixes_vectors_from_different_embedders(
    spark, frame, namespace, names, tmp_path
):
    (source_name, index_name), cache = names, EmbeddingCache(
        spark, f"{namespace}.cache"
    )
    old_embedder = WordCountEmbedder(16)
    new_embedder = MirroredEmbedder(16, log=CallLog(tmp_path / "calls"))
    descriptions_df = frame(
        TABLE_SCHEMA, *make_rows(1, text="cats"), *make_rows(2, text="trains")
    )
    embed_descriptions(descriptions_df, old_embedder, source_name)
    annotate_table(spark, source_name, "kept", {"team": "search"})
    with pytest.raises(ValueError, match="was embedded with"):
        create_synced_index(
            spark, source_name, index_name, IndexSettings.for_embedder(new_embedder)
        )
    index = create_synced_index(spark, source_name, index_name, IndexSettings(16))
    questions_df = frame("question_id int, question string", (1, "cats"))

    def switch_to_new_embedder():
        switch_embedder(
            spark,
            source_name,
            new_embedder,
            {"size": F.length("table_description")},
            cache=cache,
        )

    for target, step, table_embedder in (
        (staging, "_alter_table", old_embedder),
        (VectorIndex, "build", new_embedder),
    ):
        with stopped_at(target, step):
            switch_to_new_embedder()
        assert table_properties(spark, source_name)["embedder"] == table_embedder.name
        assert index.search_text(questions_df, old_embedder, k=1).first().hits == [
            (0, 1)
        ]
        with pytest.raises(ValueError, match="was embedded with"):
            index.search_text(questions_df, new_embedder, k=1)
    switch_to_new_embedder()
    assert sorted(new_embedder.log.entries()) == ["cats", "trains"]
    assert index.search_text(questions_df, new_embedder, 1, ["size"]).first().hits == [
        (0, 1, 4)
    ]
    with pytest.raises(ValueError, match="was embedded with"):
        index.search_text(questions_df, old_embedder, k=1)
    assert spark.catalog.getTable(source_name).description == "kept"
    assert table_properties(spark, source_name)["team"] == "search"
    with pytest.raises(ValueError, match="need the columns"):
        replace_table(descriptions_df.drop("embeddings"), source_name)


def test_synchronizer_catches_up_in_background_and_after_restart(spark, frame, names):
    source_name, index_name = names
    frame(TABLE_SCHEMA, *make_rows(1, 2)).write.saveAsTable(source_name)
    with IndexSynchronizer(spark, source_name, index_name, IndexSettings(1)).start(
        "0.2 seconds"
    ) as synchronizer:
        spark.sql(
            f"INSERT INTO {source_name} VALUES (3, 'n', 't', array(3)), (4, 'n', 't', NULL)"
        )
        synchronizer.await_caught_up(timeout=300)
        assert read_index_rows(spark, index_name) == to_multiset(make_rows(1, 2, 3))
    frame(TABLE_SCHEMA, *make_rows(9)).write.saveAsTable(source_name, mode="overwrite")
    overwrite_table(
        frame(TABLE_SCHEMA, *make_rows(2), *make_rows(3, 5, text="new")), source_name
    )
    assert read_index_rows(spark, index_name) == to_multiset(make_rows(1, 2, 3))
    with pytest.raises(RuntimeError, match="Nothing follows"):
        synchronizer.await_caught_up()

    with stopped_at(VectorIndex, "apply"):
        synchronizer.poll()
    with IndexSynchronizer(spark, source_name, index_name, IndexSettings(1)).start(
        "0.2 seconds"
    ) as synchronizer:
        synchronizer.await_caught_up(timeout=300)
    assert to_multiset(
        spark.table(index_name).select("id", "commit_version")
    ) == to_multiset([(2, 0), (3, 2), (5, 2)])
    rejected_df = VectorIndex(spark, index_name).rejected()
    assert to_multiset(rejected_df.select("id", "reason")) == to_multiset(
        [(4, "no_vector")]
    )


def test_incomplete_write_is_not_treated_as_delete(spark, frame, names, monkeypatch):
    source_name, index_name = names
    frame(TABLE_SCHEMA, *make_rows(1, 2)).write.saveAsTable(source_name)
    synchronizer = IndexSynchronizer(spark, source_name, index_name, IndexSettings(1))
    frame(TABLE_SCHEMA, *make_rows(3)).write.insertInto(source_name)
    read_rows = synchronizer._current_rows

    def read_after_failed_overwrite():
        with pytest.raises(Exception, match="stop"):
            with_injected_failure(frame(TABLE_SCHEMA, *make_rows(4))).write.insertInto(
                source_name, overwrite=True
            )
        return read_rows()

    with monkeypatch.context() as patch:
        patch.setattr(synchronizer, "_current_rows", read_after_failed_overwrite)
        assert not synchronizer.poll()
    assert read_rows().isEmpty()
    assert not synchronizer.poll() and read_index_rows(
        spark, index_name
    ) == to_multiset(make_rows(1, 2))

    extra_column_df = frame(TABLE_SCHEMA, *make_rows(5)).withColumn("note", F.lit("x"))
    extra_column_df.write.saveAsTable(source_name, mode="overwrite")
    # Simulate an in-progress append, which keeps this directory until all its files are committed.
    temporary_dir = Path(
        urlparse(table_details(spark, source_name)["Location"]).path, "_temporary"
    )
    temporary_dir.mkdir()
    assert not synchronizer.poll()
    temporary_dir.rmdir()
    assert synchronizer.poll() and read_index_rows(spark, index_name) == to_multiset(
        extra_column_df
    )


def test_stream_reads_each_committed_version_exactly_once(
    spark, frame, names, tmp_path
):
    (source_name, sink_name), options = names, StreamOptions(str(tmp_path))
    create_table(
        frame(TABLE_SCHEMA, *make_rows(1, 2)), source_name, properties=CHANGE_TRACKING
    )
    assert enable_change_log(spark, source_name) == 0
    stream_df = stream_changes(spark, source_name)
    sink = BatchTable.open_or_create(spark, sink_name, stream_df.schema)

    def run_stream(changes_df):
        start_stream(changes_df, sink, sink.append, options).awaitTermination()

    with stopped_at(BatchTable, "_commit"):
        overwrite_table(frame(TABLE_SCHEMA, *make_rows(9)), source_name)
    run_stream(stream_df)
    assert to_multiset(sink.read().select("id", "change_type")) == to_multiset(
        [(1, "insert"), (2, "insert")]
    )
    with stopped_at(ChangeLog, "_note"):
        overwrite_table(frame(TABLE_SCHEMA, *make_rows(2, 3)), source_name)
    overwrite_table(frame(TABLE_SCHEMA, *make_rows(3, text="new")), source_name)
    run_stream(stream_changes(spark, source_name))
    assert to_multiset(sink.read()) == to_multiset(
        open_change_log(spark, source_name).table.read()
    )

    replace_table(spark.table(source_name), source_name, {"embedder": "another"})
    for changes_df, expected_error in (
        (stream_df, "another embedder"),
        (stream_changes(spark, source_name), "afresh"),
    ):
        with pytest.raises(StreamingQueryException, match=expected_error):
            run_stream(changes_df)
