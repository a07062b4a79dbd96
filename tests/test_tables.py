"""Tests for full-table and batch writes to catalog tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from promptframe import workspace
from promptframe.session import session_settings
from promptframe.sources import batch_tables, catalog, staging, tables
from promptframe.sources.batch_tables import BatchTable, KeyedTable
from promptframe.sources.live_catalog import list_table_names
from tests.support import to_multiset, with_injected_failure, stopped_at


def test_create_table_fails_if_table_exists(spark, frame, namespace):
    tables.create_table(frame("a int", (1,)), f"{namespace}.t")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        tables.create_table(frame("a int", (2,)), f"{namespace}.t")
    assert to_multiset(tables.read_table(spark, f"{namespace}.t")) == to_multiset(
        [(1,)]
    )
    assert to_multiset(tables.read_table(spark, "t", namespace)) == to_multiset([(1,)])


def test_overwrite_and_replace_preserve_comment_and_properties(spark, frame, namespace):
    table_name = f"{namespace}.t"
    comment = "it's ${odd} \\ text"
    properties = {f"key.{i}": f"'{i}'" for i in range(6)}
    tables.create_table(
        frame("a int, b string", (1, "x")), table_name, comment, properties, ["b"]
    )

    assert to_multiset(
        tables.overwrite_table(frame("b string, a int", ("y", 2)), table_name)
    ) == to_multiset([(2, "y")])
    assert catalog.table_properties(spark, table_name) == properties
    assert spark.catalog.getTable(table_name).description == comment

    assert to_multiset(
        tables.replace_table(frame("c double", (0.5,)), table_name, {"k": "v"})
    ) == to_multiset([(0.5,)])
    assert catalog.table_properties(spark, table_name) == {**properties, "k": "v"}
    assert spark.catalog.getTable(table_name).description == comment


def test_schema_mismatch_or_failed_write_leaves_table_unchanged(
    spark, frame, namespace
):
    table_name = f"{namespace}.t"
    tables.overwrite_table(frame("a int", (1,)), table_name)
    for schema in ("a bigint", "b int"):
        with pytest.raises(catalog.SchemaMismatchError):
            tables.overwrite_table(frame(schema, (2,)), table_name)
    for write_fn in (tables.overwrite_table, tables.replace_table):
        with pytest.raises(Exception, match="stop"):
            write_fn(with_injected_failure(frame("a int", (2,))), table_name)
    assert to_multiset(spark.table(table_name)) == to_multiset([(1,)])


def test_failed_initial_write_can_be_retried(spark, frame, namespace):
    df = frame("a int", (1,))
    with pytest.raises(Exception, match="stop"):
        tables.overwrite_table(with_injected_failure(df), f"{namespace}.t")
    # Simulate the _temporary directory left by a task that keeps running after its job fails.
    location = urlparse(spark.catalog.getDatabase(namespace).locationUri).path
    Path(location, "t", "_temporary").mkdir(parents=True, exist_ok=True)
    assert to_multiset(tables.overwrite_table(df, f"{namespace}.t")) == to_multiset(
        [(1,)]
    )


def test_overwrite_can_read_from_target_table(frame, namespace):
    stored_df = tables.create_table(frame("a int", (1,)), f"{namespace}.t")
    doubled_df = tables.overwrite_table(
        stored_df.selectExpr("a * 2 AS a"), f"{namespace}.t"
    )
    assert to_multiset(doubled_df) == to_multiset([(2,)])


@pytest.mark.parametrize("replaces", [False, True], ids=["overwrite", "replace"])
@pytest.mark.parametrize(
    ("partition_by", "stops"),
    [
        ((), [("_alter_table", 1, False), ("_alter_table", 2, True)]),
        (("b",), [("_rename", 1, False), ("_rename", 3, True)]),
        (("b",), [("annotate_table", 1, False), ("_rename", 2, False)]),
    ],
    ids=["plain", "between renames", "before renames"],
)
def test_write_is_atomic_when_interrupted_at_any_step(
    spark, frame, namespace, replaces, partition_by, stops
):
    table_name = catalog.qualify(namespace, "t")
    old_df = frame("a int, b string", (1, "x"))
    new_df = (
        frame("c double, a string", (0.5, "y"))
        if replaces
        else old_df.selectExpr("2 a", "'y' b")
    )
    new_properties = {"model": "new"} if replaces else {}

    def write_table():
        (
            tables.replace_table(new_df, table_name, new_properties)
            if replaces
            else tables.overwrite_table(new_df, table_name)
        )

    def assert_table_state(expected_df, extra_properties):
        actual_df = tables.read_table(spark, table_name)
        current_table = staging.resolve_current_table(spark, table_name)
        assert (actual_df.dtypes, to_multiset(actual_df)) == (
            expected_df.dtypes,
            to_multiset(expected_df),
        )
        assert catalog.table_properties(spark, current_table) == {
            "team": "mail",
            **extra_properties,
        }
        assert catalog.table_details(spark, current_table)["Comment"] == "kept"

    tables.create_table(old_df, table_name, "kept", {"team": "mail"}, partition_by)
    for step, call_number, is_published in stops:
        with stopped_at(staging, step, call_number):
            write_table()
        assert_table_state(
            *((new_df, new_properties) if is_published else (old_df, {}))
        )
    write_table()
    assert_table_state(new_df, new_properties)
    assert list_table_names(spark, namespace) == ["t"]


def test_overwrite_writes_data_once_and_preserves_reader_snapshots(
    spark, frame, namespace
):
    table_name = f"spark_catalog.{namespace}.t"
    frame("a int", (1,)).withMetadata("a", {"comment": "first"}).write.saveAsTable(
        table_name
    )
    snapshot_df = spark.table(table_name)
    stored_df = tables.overwrite_table(frame("a int", (2,)).coalesce(1), table_name)
    location = urlparse(spark.catalog.getDatabase(namespace).locationUri).path
    assert (
        len(list(Path(location).rglob("part-*"))) == len(snapshot_df.inputFiles()) + 1
    )
    assert (to_multiset(snapshot_df), to_multiset(stored_df)) == (
        to_multiset([(1,)]),
        to_multiset([(2,)]),
    )
    assert stored_df.schema["a"].metadata == {"comment": "first"}

    spark.sql(f"INSERT INTO {table_name} VALUES (3)")
    assert to_multiset(spark.table(table_name)) == to_multiset([(2,), (3,)])
    assert len(spark.catalog.listTables(namespace, "t*")) == 1


@pytest.mark.parametrize("partition_by", [(), ("b",)], ids=["plain", "partitioned"])
def test_publish_preserves_concurrent_changes(spark, frame, namespace, partition_by):
    table_name = f"{namespace}.t"
    schema = "a int, b string"
    tables.create_table(
        frame(schema, (1, "x")), table_name, "old", partition_by=partition_by
    )

    def overwrite_during(concurrent_job):
        doubled_df = spark.table(table_name).selectExpr("a * 2 AS a", "b")
        staged_table = staging.StagedTable.write(
            doubled_df, table_name, keep_layout=True
        )
        concurrent_job()
        staged_table.publish({})

    with pytest.raises(staging.ConcurrentWriteError, match="new rows lie in"):
        overwrite_during(lambda: frame(schema, (5, "y")).write.insertInto(table_name))
    assert to_multiset(spark.table(table_name)) == to_multiset([(1, "x"), (5, "y")])
    with pytest.raises(staging.ConcurrentWriteError):
        overwrite_during(
            lambda: tables.overwrite_table(frame(schema, (7, "z")), table_name)
        )
    overwrite_during(lambda: catalog.annotate_table(spark, table_name, "new"))
    assert to_multiset(spark.table(table_name)) == to_multiset([(14, "z")])
    assert spark.catalog.getTable(table_name).description == "new"


def test_overwrite_preserves_format_options_and_rejects_views(spark, frame, namespace):
    table_name = f"{namespace}.t"
    df = frame("a int, b string", (1, "x,y"))
    df.limit(0).write.saveAsTable(table_name, format="csv", sep=";", header=True)
    assert to_multiset(tables.overwrite_table(df, table_name)) == to_multiset(df)
    assert (
        "a;b"
        in Path(urlparse(spark.table(table_name).inputFiles()[0]).path).read_text()
    )
    spark.sql(f"CREATE VIEW {namespace}.v AS TABLE {table_name}")
    with pytest.raises(ValueError, match="not a table of plain files"):
        tables.overwrite_table(df, f"{namespace}.v")


def test_batches_are_atomic_and_idempotent(spark, frame, namespace):
    df = frame("a int", (1,), (2,))
    table_name = catalog.qualify(namespace, "t")
    table = BatchTable.open_or_create(spark, table_name, df.schema)
    assert table.read().isEmpty()
    assert table.append(df, "first")
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stop"):
        table.append(with_injected_failure(df), "second")
    assert not table.append(df, "first")
    assert to_multiset(table.read()) == to_multiset(df)

    assert table.append(df, "second")
    assert (
        BatchTable(spark, table_name).read().count()
        == spark.table(table_name).count()
        == 4
    )
    assert snapshot_df.count() == 2


def test_batch_replace_rejects_non_batch_table(frame, namespace):
    df = tables.create_table(frame("a int", (1,)), f"{namespace}.t")
    with pytest.raises(ValueError, match="not written in batches"):
        BatchTable.replace(df, f"{namespace}.t")


def test_upsert_keeps_latest_version_and_compaction_retains_tombstones(
    frame, namespace, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MERGE_FAN_IN", 2)
    schema = "id int, version int, is_deleted boolean"
    initial_df = frame(schema, (1, 1, False), (2, 1, False))
    table = KeyedTable.replace(
        initial_df, f"{namespace}.t", key_columns="id", version_columns="version"
    )
    changes = [(1, 5, True), (2, 3, False), (3, 1, False), (2, 2, False), (1, 4, False)]
    for i, row in enumerate(changes):
        table.upsert(frame(schema, row), f"batch {i}")
    assert [batch.number for batch in table.batches()] == [4, 6]
    assert to_multiset(table.read()) == to_multiset([(2, 3), (3, 1)])

    table.compact()
    assert len(table.batches()) == 1
    assert not table.upsert(frame(schema, (9, 9, False)), "batch 4")
    table.upsert(frame(schema, (1, 2, False)))
    assert to_multiset(table.read()) == to_multiset([(2, 3), (3, 1)])


def test_sql_on_keyed_table_returns_only_current_rows(spark, frame, namespace):
    table_name = f"{namespace}.t"
    schema = "id int, n int, is_deleted boolean"
    initial_df = frame(schema, (1, 1, False), (2, 1, False), (None, 1, False))
    table = KeyedTable.replace(initial_df, table_name, key_columns="id")
    assert spark.sql(f"SELECT sum(n) FROM {table_name}").first() == (3,)
    table.upsert(frame(schema, (1, 5, False), (2, None, True), (None, 7, False)))
    assert (
        to_multiset(spark.table(table_name))
        == to_multiset(table.read())
        == to_multiset([(1, 5), (None, 7)])
    )
    assert list_table_names(spark, namespace) == ["t"]


def test_interrupted_batch_replace_preserves_existing_rows(
    spark, frame, namespace, monkeypatch
):
    table_name = f"{namespace}.t"
    BatchTable.replace(frame("a int", (1,)), table_name, note="old")
    for failing_step in ("_commit", "_current_rows_sql"):
        with monkeypatch.context() as patch, pytest.raises(AttributeError):
            patch.delattr(BatchTable, failing_step)
            BatchTable.replace(frame("b string", ("x",)), table_name, note="new")
        assert to_multiset(spark.table(table_name)) == to_multiset([(1,)])
        assert BatchTable(spark, table_name).properties["note"] == "old"
    BatchTable.replace(frame("b string", ("x",)), table_name)
    assert (
        to_multiset(spark.table(table_name))
        == to_multiset(BatchTable(spark, table_name).read())
        == to_multiset([("x",)])
    )


def test_workspace_tables_use_configured_shared_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings):
        with session_settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            table_name = workspace.new_table_name(spark, "t")
    stored_df = tables.create_table(spark.range(1), table_name)
    assert all(str(tmp_path) in path for path in stored_df.inputFiles())


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all nodes share"):
        workspace.get_shared_dir(spark)
