"""Tests that each stream's output matches its batch job after a restart and a replayed batch."""

import os
import shutil
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from promptframe.functions.vectors import is_valid_vector
from promptframe.models.offline import digest_client, sql_client
from promptframe.operators.changes import apply_changes
from promptframe.operators.inference import ClientModel, embed_text
from promptframe.plans.catalog_docs import describe_tables
from promptframe.plans.letter_reports import count_daily_item_requests
from promptframe.plans.letters import LetterPromptConfig, add_letters
from promptframe.plans.sql_generation import SqlPromptConfig, retrieve_and_generate_sql
from promptframe.plans.vocabulary import store_names
from promptframe.sources.batch_tables import BatchTable, KeyedTable
from promptframe.sources.datasets import (
    DIMENSION,
    SCHEMAS,
    read_dataset,
    stream_dataset,
)
from promptframe.sources.vector_index import IndexSettings, VectorIndex
from promptframe.streaming import indexing, letters, questions
from promptframe.streaming.runner import StreamOptions
from tests.support import CallLog, RecordingEmbedder, to_multiset


@pytest.fixture
def table(namespace):
    return f"{namespace}.target"


@pytest.fixture
def run_roughly(spark, small_data, table, tmp_path, monkeypatch):
    """Return a function that streams a dataset as three shuffled files and returns the full dataset.

    The stream fails after its second batch is committed to the table but before the checkpoint
    records the commit. It is then restarted, which replays that batch.
    """

    def run(dataset, start_stream):
        arrow_table = pq.read_table(f"{small_data}/{dataset}.parquet")
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for indices in np.array_split(
            np.random.default_rng(0).permutation(arrow_table.num_rows), 3
        ):
            pq.write_table(
                arrow_table.take(indices), landing_dir / f"from-{indices[0]}.parquet"
            )
        stream_df = stream_dataset(spark, str(landing_dir), dataset, files_per_batch=1)
        options = StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)
        original_append = BatchTable.append
        commit_results = []

        def append_then_fail(self, batch, label=None):
            committed = original_append(self, batch, label)
            if self.name == table:
                commit_results.append(committed)
                if len(commit_results) == 2:
                    raise OSError("killed")
            return committed

        monkeypatch.setattr(BatchTable, "append", append_then_fail)
        with pytest.raises(StreamingQueryException, match="killed"):
            start_stream(stream_df, options).awaitTermination()
        start_stream(stream_df, options).awaitTermination()
        assert commit_results == [True, True, False, True]
        is_keyed = "key_columns" in BatchTable(spark, table).properties
        target_table = (KeyedTable if is_keyed else BatchTable)(spark, table)
        assert to_multiset(spark.table(table)) == to_multiset(target_table.read())
        return read_dataset(spark, small_data, dataset)

    return run


def test_letter_stream_writes_one_letter_and_calls_model_once_per_request(
    spark, run_roughly, table, tmp_path
):
    log = CallLog(tmp_path / "calls")
    model = ClientModel(log.client)
    requests_df = run_roughly(
        "letter_requests",
        lambda df, options: letters.start_letter_generation_stream(
            df, model, table, options
        ),
    )
    expected_df = add_letters(
        requests_df, ClientModel(digest_client), LetterPromptConfig()
    )
    assert to_multiset(BatchTable(spark, table).read()) == to_multiset(expected_df)
    assert len(log.entries()) == requests_df.dropna().count()


def test_stream_reads_old_files_and_fails_if_target_was_dropped(
    spark, small_data, table, tmp_path
):
    landing_dir = tmp_path / "landing"
    source_path = f"{small_data}/letter_requests.parquet"
    landing_dir.mkdir()

    def ingest_file(file_name, age_in_days):
        mtime = time.time() - age_in_days * 86_400
        os.utime(shutil.copyfile(source_path, landing_dir / file_name), (mtime, mtime))
        letters.start_letter_generation_stream(
            stream_dataset(spark, str(landing_dir), "letter_requests"),
            ClientModel(digest_client),
            table,
            StreamOptions(str(tmp_path / "checkpoint")),
        ).awaitTermination()

    ingest_file("fresh.parquet", 0)
    ingest_file("late.parquet", 30)
    assert (
        BatchTable(spark, table).read().count()
        == 2 * pq.read_metadata(source_path).num_rows
    )
    spark.sql(f"DROP VIEW {table}")
    with pytest.raises(StreamingQueryException, match="lacks the earlier batches"):
        ingest_file("next.parquet", 0)


def test_name_count_stream_matches_batch(spark, run_roughly, table, namespace):
    replies_df = run_roughly(
        "list_replies",
        lambda df, options: letters.start_name_count_stream(df, table, options),
    )
    names_df = store_names(replies_df, f"{namespace}.names")
    expected_df = names_df.groupBy("names").agg(
        F.count("*"), F.count_distinct("reply_id")
    )
    assert to_multiset(KeyedTable(spark, table).read()) == to_multiset(expected_df)


def test_item_request_stream_matches_batch(spark, run_roughly, table):
    original_conf = spark.conf.getAll
    letters_df = run_roughly(
        "wish_letters",
        lambda df, options: letters.start_item_request_stream(df, table, options),
    )
    assert to_multiset(KeyedTable(spark, table).read()) == to_multiset(
        count_daily_item_requests(letters_df)
    )
    assert spark.conf.getAll == original_conf


def test_table_description_stream_matches_batch(spark, small_data, run_roughly, table):
    listing_df = read_dataset(spark, small_data, "catalog_listing")
    lines_df = run_roughly(
        "describe_lines",
        lambda df, options: indexing.start_table_description_stream(
            df, listing_df, table, options
        ),
    )
    actual_df = KeyedTable(spark, table).read()
    assert to_multiset(actual_df) == to_multiset(
        describe_tables(listing_df, lines_df).select(actual_df.columns)
    )


def test_running_stream_retracts_invalidated_description(spark, frame, table, tmp_path):
    landing_dir = str(tmp_path)
    listing_df = frame(SCHEMAS["catalog_listing"], (1, "n", "bare", False))
    options = StreamOptions(
        str(tmp_path / "_checkpoint"), "1 second", state_partitions=1
    )
    stream_df = stream_dataset(spark, landing_dir, "describe_lines")
    query = indexing.start_table_description_stream(
        stream_df, listing_df, table, options
    )
    try:
        for line, expected_count in [
            ((1, 2, "Owner", "team", ""), 1),
            ((1, 0, "", "", ""), 0),
        ]:
            frame(SCHEMAS["describe_lines"], line).write.parquet(
                landing_dir, mode="append"
            )
            query.processAllAvailable()
            assert KeyedTable(spark, table).read().count() == expected_count
    finally:
        query.stop()


def test_state_store_excludes_lines_of_unlisted_tables(spark, frame, table, tmp_path):
    listing_df = frame(
        SCHEMAS["catalog_listing"], (1, "n", "kept", False), (2, "n", "view", True)
    )
    lines = [(key % 3, key, f"c{key}", "int", None) for key in range(300)]
    frame(SCHEMAS["describe_lines"], *lines).write.parquet(
        landing_dir := f"{tmp_path}/landing"
    )
    options = StreamOptions(f"{tmp_path}/checkpoint", state_partitions=1)
    stream_df = stream_dataset(spark, landing_dir, "describe_lines")
    query = indexing.start_table_description_stream(
        stream_df, listing_df, table, options
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_text_embedding_stream_matches_batch(spark, run_roughly, table, tmp_path):
    embedder = RecordingEmbedder(dimension=16, log=CallLog(tmp_path / "calls"))
    changes_df = run_roughly(
        "description_changes",
        lambda df, options: indexing.start_text_embedding_stream(
            df, embedder, table, options
        ),
    )
    new_rows = changes_df.filter(
        "change_type IN ('insert', 'update_postimage')"
    ).collect()
    assert set(embedder.log.entries()) <= {row.table_description for row in new_rows}
    texts_df = apply_changes(
        changes_df.select("id", "table_description").limit(0), changes_df
    )
    expected_df = embed_text(texts_df, "table_description", embedder)
    assert to_multiset(
        KeyedTable(spark, table).read().select(expected_df.columns)
    ) == to_multiset(expected_df)


def test_synced_index_matches_full_rebuild(spark, small_data, run_roughly, table):
    source_df = read_dataset(spark, small_data, "embedded_descriptions")
    index = VectorIndex.build(source_df, table, IndexSettings(DIMENSION))
    changes_df = run_roughly(
        "description_changes",
        lambda df, options: indexing.sync_index(df, index, options),
    )
    expected_df = apply_changes(source_df, changes_df).filter(
        is_valid_vector("embeddings", DIMENSION)
    )
    assert to_multiset(
        VectorIndex(spark, table).rows().drop("commit_version")
    ) == to_multiset(expected_df)


def test_question_stream_matches_batch_sql_generation(
    spark, small_data, run_roughly, table
):
    descriptions_df = read_dataset(spark, small_data, "embedded_descriptions")
    model = ClientModel(sql_client)

    def start_stream(df, options):
        return questions.start_question_stream(
            df, descriptions_df, model, table, DIMENSION, options
        )

    questions_df = run_roughly("questions", start_stream)
    expected_df = retrieve_and_generate_sql(
        questions_df, descriptions_df, model, DIMENSION, SqlPromptConfig()
    )
    actual_df = BatchTable(spark, table).read()
    assert to_multiset(actual_df) == to_multiset(expected_df.select(actual_df.columns))
