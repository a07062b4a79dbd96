"""Tests that shards are balanced, contiguously numbered and split on metadata columns."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptframe.llm import queries
from promptframe.llm.datasets import SCHEMAS
from promptframe.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def bytes_per_shard(rows: list) -> Counter:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_query_produces_balanced_shards(spark, any_data):
    rows = collect_sorted(queries.kd_tree_shards(spark, any_data))
    texts = [
        (document["text"] or "").encode()
        for document in read_sorted_rows(any_data, "documents")
    ]
    expected = [(len(text) + 8, zlib.crc32(text)) for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == expected
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    sizes = bytes_per_shard(rows)
    max_row_size = max(row.size for row in rows)
    assert sizes.keys() == set(range(24))
    assert all(
        abs(size - sizes.total() / 24) <= max_row_size for size in sizes.values()
    )


def test_splits_skewed_duplicate_group_and_colocates_small_groups(spark):
    texts = ["flood " * 5] * 2000 + [f"text number {n // 2}" * 2 for n in range(4000)]
    documents = make_corpus(spark, texts)
    sharded_df = assign_shards(documents, shards=7)
    rows = collect_sorted(sharded_df)
    sizes = bytes_per_shard(rows)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 7] * 7, rel=0.04)
    assert [row.shard for row in rows[2000::2]] == [row.shard for row in rows[2001::2]]
    assert to_multiset(
        assign_shards(documents.repartition(3), shards=7)
    ) == to_multiset(rows)


def test_splits_on_widest_dimension_until_target_size(frame):
    rows = [(n, f"{n:04}", "ab"[n % 2], "cd"[n // 2 % 2], 4) for n in range(400)]
    sharded_rows = assign_shards(
        frame(SCHEMAS["documents"], *rows), target_bytes=1200
    ).collect()
    assert len({(row.shard, row.lang, row.source) for row in sharded_rows}) == 4
    assert bytes_per_shard(sharded_rows) == dict.fromkeys(range(4), 1200)


def test_handles_edge_case_rows(spark, frame):
    documents = make_corpus(spark, [*EDGE_CASE_TEXTS, "long " * 500_000], lang=None)
    documents = documents.union(documents).union(
        frame(SCHEMAS["documents"], (None,) * 5)
    )
    documents = with_conflicting_columns(
        documents, "shard", "size", "row", "draw", "key0"
    )
    rows = assign_shards(documents, shards=5, dimensions=["lang", "n_chars"]).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 3 and bytes_per_shard(
        rows
    ).keys() <= set(range(5))
    assert {(row["row"], row.draw, row.key0) for row in rows} == {
        ("row", "draw", "key0")
    }
    assert assign_shards(make_corpus(spark, []), shards=2).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents)


def test_written_shards_contain_every_document(spark, tmp_path):
    documents = make_corpus(spark, [None, *(f"text {n}" for n in range(30))])
    write_shards(documents, f"{tmp_path}/shards", shards=2)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_multiset(written_df.select(documents.columns)) == to_multiset(documents)
    assert {row.shard for row in written_df.collect()} == {0, 1}


def test_duplicate_rows_are_written_to_distinct_slots(spark, tmp_path):
    base_df = with_conflicting_columns(
        make_corpus(spark, [f"text {n}" for n in range(10)]), "size", "row", "key"
    )
    duplicates_df = base_df.filter("doc_id = 0").withColumn(
        "copy", F.expr("explode(sequence(1, 30))")
    )
    documents = base_df.union(duplicates_df.drop("copy"))
    write_shards(documents, f"{tmp_path}/shards", shards=4)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_multiset(written_df.select(documents.columns)) == to_multiset(documents)
    assert to_multiset(written_df.select("shard", "slot")) == to_multiset(
        itertools.product(range(4), range(10))
    )


def test_shards_match_reference_kd_tree_leaves(frame):
    rng = np.random.default_rng(4)
    points = rng.random((96, 2)) ** 2
    points[:, 1] = 0.5 * points[:, 0] + 0.5 * points[:, 1]
    points = (points - points.min(0)) / np.ptp(points, axis=0)

    def build_leaves(
        ids: list[int], n_leaves: int, axis: int | None = None
    ) -> list[set[int]]:
        if n_leaves == 1:
            return [set(ids)]
        axis = np.ptp(points[ids], axis=0).argmax() if axis is None else axis
        ids = sorted(ids, key=lambda n: points[n, axis])
        split = 16 * (n_leaves // 2)
        return build_leaves(ids[:split], n_leaves // 2) + build_leaves(
            ids[split:], n_leaves - n_leaves // 2
        )

    rows = [(n, f"{n:04}", *np.sinh(point).tolist()) for n, point in enumerate(points)]
    documents = frame("doc_id bigint, text string, x double, y double", *rows)
    sharded_rows = assign_shards(documents, shards=6, dimensions=["x", "y"]).collect()
    shards = [
        {row.doc_id for row in sharded_rows if row.shard == shard} for shard in range(6)
    ]
    # All dimensions have the same range at the root, so either axis is a valid first split.
    assert shards in [build_leaves(list(range(96)), 6, axis) for axis in (0, 1)]
