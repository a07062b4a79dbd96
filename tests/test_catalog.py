"""Tests for reading table metadata from exported DESCRIBE output and live namespaces."""

import pytest

from promptframe.models.lexical import WordCountEmbedder
from promptframe.operators import relational, table_metadata
from promptframe.plans import catalog_docs
from promptframe.plans.indexing import index_catalog, index_descriptions, update_index
from promptframe.session import session_settings
from promptframe.sources import live_catalog
from promptframe.sources.catalog import table_properties
from promptframe.sources.datasets import SCHEMAS
from promptframe.sources.live_catalog import describe_namespace, snapshot_namespace
from promptframe.sources.tables import create_table
from promptframe.sources.tracking import CHANGE_TRACKING
from promptframe.sources.vector_index import IndexSettings, VectorIndex
from promptframe.workspace import create_temp_namespace
from tests.support import (
    LARGE_DATA_CONF,
    CallLog,
    RecordingEmbedder,
    to_multiset,
    get_physical_plan,
)

DESCRIBE_ROWS = [
    ("Comment", "string", "x"),
    ("Owner", "int", None),
    ("day", "date", "z;"),
    ("# Partition Information", "", ""),
    ("# col_name", "data_type", "comment"),
    ("day", "date", "z;"),
    ("", "", ""),
    ("# Detailed Table Information", "", ""),
    ("Owner", "team", ""),
    ("Comment", "The real one", ""),
    ("Comment", "A later one", ""),
]


@pytest.fixture
def exported(frame):
    """Return a catalog listing and DESCRIBE output that cover the edge cases.

    Includes a table whose column names collide with metadata keys, a table without columns,
    a table without DESCRIBE output, a temporary view and a dropped table.
    """
    listing = [
        (1, "n", "tricky", False),
        (2, "n", "bare", False),
        (3, "m", "silent", False),
    ]
    lines_by_table = {
        1: DESCRIBE_ROWS,
        2: DESCRIBE_ROWS[6:9],
        4: DESCRIBE_ROWS[:1],
        5: DESCRIBE_ROWS[:1],
    }
    lines = [
        (table_id, line_no * 3, *line)
        for table_id, table_lines in lines_by_table.items()
        for line_no, line in enumerate(table_lines)
    ]
    return (
        frame(SCHEMAS["catalog_listing"], *listing, (4, "n", "view", True)),
        frame(SCHEMAS["describe_lines"], *reversed(lines), *lines),
    )


@pytest.mark.parametrize("page_bits", [2, relational.PAGE_BITS])
def test_parses_column_positions_and_partition_flags(exported, monkeypatch, page_bits):
    monkeypatch.setattr(relational, "PAGE_BITS", page_bits)
    assert to_multiset(table_metadata.parse_table_columns(exported[1])) == to_multiset(
        [
            (1, 0, "Comment", "string", "x", False),
            (1, 1, "Owner", "int", None, False),
            (1, 2, "day", "date", "z;", True),
            (4, 0, "Comment", "string", "x", False),
            (5, 0, "Comment", "string", "x", False),
        ]
    )


def test_description_keeps_comments_aligned(spark, exported, namespace):
    (row,) = catalog_docs.store_descriptions(*exported, f"{namespace}.t").collect()
    assert row.table_description == (
        "Table name: tricky\nTable comment:\n The real one\nColumn names:\n Comment;Owner;day\n"
        "Column descriptions:\n x;;z;\nColumn data types:\n string;int;date\n"
    )
    assert table_properties(spark, f"{namespace}.t") == CHANGE_TRACKING


def test_store_sentences_creates_table_and_fails_if_it_exists(
    spark, exported, namespace
):
    (row,) = catalog_docs.store_sentences(*exported, f"{namespace}.t").collect()
    assert row.table_description.endswith("'int'\n- Column 'day' with data type 'date'")
    assert table_properties(spark, f"{namespace}.t") == CHANGE_TRACKING
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        catalog_docs.store_sentences(*exported, f"{namespace}.t")


def test_includes_tables_without_comments_or_describe_output(exported):
    tables_df = catalog_docs.list_tables(
        *exported, include=["tricky", "silent", "view", "absent"]
    )
    assert to_multiset(tables_df) == to_multiset(
        [(1, "n", "tricky", "The real one"), (3, "m", "silent", None)]
    )
    coverage_df = catalog_docs.compute_comment_coverage(*exported)
    assert to_multiset(coverage_df) == to_multiset(
        [("n", 2, 1, 3, 2), ("m", 1, 0, 0, 0)]
    )


def test_coverage_uses_skew_join_for_hot_key(spark):
    lines_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS table_id",
        "id AS line_no",
        "'c' || id AS col_name",
        "'int' AS data_type",
        "'x' AS comment",
    )
    listing_df = spark.range(60_000).selectExpr(
        "id AS table_id",
        "string(id % 2) namespace",
        "'t' table_name",
        "false AS is_temporary",
    )
    with session_settings(spark, LARGE_DATA_CONF):
        coverage_df = catalog_docs.compute_comment_coverage(listing_df, lines_df)
        assert sum(row.column_count for row in coverage_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(coverage_df)


def test_hot_key_of_dropped_table_is_filtered_before_aggregation(spark):
    lines_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS table_id",
        "id AS line_no",
        "'c' || id AS col_name",
        "'int' AS data_type",
        "'x' AS comment",
    )
    listing_df = spark.range(1, 3000).selectExpr(
        "id AS table_id",
        "'n' AS namespace",
        "'t' AS table_name",
        "false AS is_temporary",
    )
    descriptions_df = catalog_docs.describe_tables(listing_df, lines_df)
    assert len(descriptions_df.collect()) == 2000
    downstream_plan, upstream_plan = get_physical_plan(descriptions_df).split(
        "partial_collect_set"
    )
    assert "Join" in upstream_plan and "Join" not in downstream_plan


@pytest.fixture
def live(spark, frame, namespace):
    parcels_df = frame("id bigint, day string", (1, "a")).withMetadata(
        "id", {"comment": "Number"}
    )
    create_table(
        parcels_df, f"{namespace}.parcels", "Parcels sent", partition_by=["day"]
    )
    create_table(frame("Comment array<int>"), f"{namespace}.notes")
    parcels_df.createTempView("passing_view")
    yield namespace
    spark.catalog.dropTempView("passing_view")


def test_describe_namespace_excludes_temp_views(spark, live):
    notes_row = ("notes", "Comment", "array<int>", None, None)
    assert to_multiset(
        describe_namespace(spark, live, include=["notes", "absent"])
    ) == to_multiset([notes_row])
    assert to_multiset(describe_namespace(spark, live)) == to_multiset(
        [
            notes_row,
            ("parcels", "id", "bigint", "Number", "Parcels sent"),
            ("parcels", "day", "string", None, "Parcels sent"),
        ]
    )


def test_large_namespace_is_described_in_chunks(spark, live, monkeypatch):
    unchunked_rows = to_multiset(describe_namespace(spark, live))
    monkeypatch.setattr(live_catalog, "TABLES_PER_CHUNK", 1)
    assert len(snapshot_namespace(spark, live).lines.inputFiles()) == 2
    assert to_multiset(describe_namespace(spark, live)) == unchunked_rows


def test_reindexing_overwrites_every_stage(spark, live):
    snapshot = snapshot_namespace(spark, live)
    embedder = WordCountEmbedder(32)
    assert index_catalog(*snapshot, WordCountEmbedder(16), live).rows().count() == 2
    index_catalog(*snapshot, embedder, live, include=["parcels"])
    reopened_index = VectorIndex(spark, f"{live}.description_index")
    assert reopened_index.settings == IndexSettings(32, "cosine", embedder.name)
    assert (
        reopened_index.rows().count()
        == spark.table(f"{live}.embedded_descriptions").count()
        == 1
    )


def test_incremental_index_update_matches_full_rebuild(spark, frame, live, tmp_path):
    index_namespace = create_temp_namespace(spark, "search")
    create_table(frame("id int"), f"{live}.unchanged")
    index = index_catalog(
        *snapshot_namespace(spark, live), WordCountEmbedder(16), index_namespace
    )
    spark.sql(f"COMMENT ON TABLE {live}.parcels IS 'Parcels lost'")
    spark.sql(f"ALTER TABLE {live}.notes RENAME TO {live}.memos")

    current_df = catalog_docs.describe_tables(*snapshot_namespace(spark, live))
    embedder = RecordingEmbedder(dimension=16, log=CallLog(tmp_path / "calls"))
    changes_df = update_index(
        index, current_df, embedder, f"{index_namespace}.log"
    ).select("change_type")
    assert to_multiset(changes_df) == to_multiset(
        zip(["insert", "delete", "update_preimage", "update_postimage"])
    )
    assert update_index(index, current_df, embedder, f"{index_namespace}.log").isEmpty()
    assert len(embedder.log.entries()) == 2
    rebuilt_index = index_descriptions(
        current_df, embedder, f"{index_namespace}.rebuilt"
    )
    assert to_multiset(index.rows().drop("commit_version")) == to_multiset(
        rebuilt_index.rows().drop("commit_version")
    )
