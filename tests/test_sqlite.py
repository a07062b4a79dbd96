"""Tests that SQLite imports are lossless and that querying the file directly gives the same rows."""

import math
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as filters

from promptframe.sources.sqlite import SqliteSource, import_database, read_sqlite
from tests.support import to_multiset

GIFTS = [
    (-(2**63), "a'\"\n🎁", math.inf, b"\x00", True, "2025-12-24"),
    (0, "", 0.1, None, False, None),
    (7, None, None, b"", None, None),
    (2**63 - 1, "007", 3.0, b"x", True, ""),
]
PAIRS = [(letter, number) for letter in "abc" for number in range(4)]


@pytest.fixture
def database(tmp_path):
    path = tmp_path / "odd name?.sqlite"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.executescript("""
            CREATE TABLE gifts (id INTEGER PRIMARY KEY AUTOINCREMENT, "the.name" VARCHAR(9),
                                price NUMERIC, photo BLOB, wrapped BOOLEAN, due DATE);
            CREATE TABLE pairs (tag TEXT, number INT, PRIMARY KEY (tag, number)) WITHOUT ROWID;
            CREATE TABLE repeats (rowid INT);
            CREATE TABLE unused (a REAL);
            CREATE VIEW cheap AS SELECT * FROM gifts;
            INSERT INTO repeats VALUES (1), (1), (1), (NULL);
            """)
        connection.executemany("INSERT INTO gifts VALUES (?, ?, ?, ?, ?, ?)", GIFTS)
        connection.executemany("INSERT INTO pairs VALUES (?, ?)", PAIRS)
    return str(path)


def test_imports_every_table_with_declared_types(spark, database, namespace):
    imported = import_database(spark, database, namespace)
    assert list(imported) == ["gifts", "pairs", "repeats", "unused"]
    assert to_multiset(spark.table(f"{namespace}.gifts")) == to_multiset(GIFTS)
    column_types = [dtype for _, dtype in imported["gifts"].dtypes]
    assert column_types == ["bigint", "string", "double", "binary", "boolean", "string"]
    assert imported["unused"].dtypes == [("a", "double")]


@pytest.mark.parametrize(
    ("table", "rows"),
    [("gifts", GIFTS), ("pairs", PAIRS), ("repeats", [(1,)] * 3 + [(None,)])],
)
def test_key_range_partitions_are_bounded_and_read_each_row_once(
    spark, database, table, rows
):
    df = read_sqlite(spark, database, table, rows_per_task=2)
    assert to_multiset(df) == to_multiset(rows)
    assert set(df.rdd.glom().map(len).collect()) <= {1, 2}


def test_sparse_row_ids_are_partitioned_evenly(spark, database):
    ids = [*range(400), *range(10**15, 10**15 + 400), 2**62]
    with closing(sqlite3.connect(database)) as connection, connection:
        connection.executemany(
            "INSERT INTO unused (rowid, a) VALUES (?, ?)", zip(ids, range(801))
        )
    df = read_sqlite(spark, database, "unused", rows_per_task=100)
    assert to_multiset(df) == to_multiset(zip(map(float, range(801))))
    assert sorted(df.rdd.glom().map(len).collect()) == [1, *[100] * 8]


def test_imports_nothing_if_a_target_table_exists(spark, database, namespace):
    import_database(spark, database, namespace, include=["pairs"])
    with pytest.raises(ValueError, match="already has the tables"):
        import_database(spark, database, namespace)
    assert not spark.catalog.tableExists(f"{namespace}.gifts")


def test_type_mismatch_raises_instead_of_coercing(spark, database):
    with closing(sqlite3.connect(database)) as connection, connection:
        connection.execute("INSERT INTO repeats VALUES (1.5)")
    with pytest.raises(PythonException):
        read_sqlite(spark, database, "repeats").collect()


def test_filters_are_pushed_down_to_sqlite(spark, database):
    with closing(sqlite3.connect(database)) as connection, connection:
        # Fetching this row would fail the read.
        connection.execute("INSERT INTO pairs VALUES ('z', 1.5)")
    original_bytes = Path(database).read_bytes()
    pairs_df, gifts_df = (
        read_sqlite(spark, database, table, 5) for table in ("pairs", "gifts")
    )
    joined_df = pairs_df.join(gifts_df, pairs_df.number == gifts_df.id, "left").filter(
        "tag IN ('a', 'B')"
    )
    assert to_multiset(joined_df.select("number", "price")) == to_multiset(
        [(0, 0.1), (1, None), (2, None), (3, None)]
    )
    assert Path(database).read_bytes() == original_bytes


def test_dataframe_can_be_reused_with_different_filters(spark, database):
    pairs_df = read_sqlite(spark, database, "pairs")
    union_df = pairs_df.filter("tag = 'a'").union(pairs_df.filter("number = 3"))
    assert to_multiset(union_df) == to_multiset(PAIRS[:4] + PAIRS[3::4])
    assert to_multiset(pairs_df) == to_multiset(PAIRS)


NAMES = ["a", "A", "a ", "ab", "b%", "", "é", "～", "🎁", "10", "9", None]
NAME = ("name",)
PRICE = ("price",)
FLAG = ("flag",)
CODE = ("code",)


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
@pytest.mark.parametrize(
    ("wanted", "kept"),
    [
        (filters.EqualTo(NAME, "a"), ["a"]),
        (filters.EqualNullSafe(NAME, None), [None]),
        (filters.Not(filters.EqualNullSafe(NAME, "a")), NAMES[1:]),
        (filters.In(NAME, ("A", "9", None)), ["A", "9"]),
        (filters.Not(filters.In(NAME, ("A", None))), []),
        (filters.IsNull(NAME), [None]),
        (filters.StringStartsWith(NAME, "a"), ["a", "a ", "ab"]),
        (filters.StringContains(NAME, "%"), ["b%"]),
        (filters.GreaterThan(NAME, "～"), ["🎁"]),
        (filters.LessThanOrEqual(PRICE, 0.5), NAMES[:2]),
        (filters.EqualTo(FLAG, True), NAMES[1:]),
        (filters.EqualTo(CODE, "02"), []),
        (filters.LessThan(PRICE, math.nan), NAMES),
        (filters.Not(filters.StringEndsWith(NAME, "b")), NAMES),
    ],
)
def test_filter_pushdown_matches_spark_semantics_or_is_skipped(
    tmp_path, encoding, wanted, kept
):
    path = str(tmp_path / "shop.sqlite")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"PRAGMA encoding = '{encoding}'")
        connection.execute(
            "CREATE TABLE t (name TEXT COLLATE NOCASE, price REAL, flag BOOL, code)"
        )
        rows = [(name, i / 2, i, i) for i, name in enumerate(NAMES)]
        connection.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", rows)
    source = SqliteSource(
        {"path": path, "table": "t", "scans": str(tmp_path / "scans")}
    )
    reader = source.reader(source.schema())
    assert list(reader.pushFilters([wanted])) == [wanted]
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    is_pushdown_skipped = encoding != "UTF-8" and isinstance(
        wanted, filters.GreaterThan
    )
    fetched = [name for batch in batches for name in batch["name"].to_pylist()]
    assert fetched == (NAMES if is_pushdown_skipped else kept)
