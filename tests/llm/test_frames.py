"""Test that the broadcast, Bloom filter and shuffle anti-join strategies give the same result."""

import pytest
from pyspark.sql import functions as F

from promptframe.llm import frames
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10).select(F.col("id").cast("int"))
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        spark.range(200_000), F.col("id"), keys_df, 20_000
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert (
        20_000
        <= candidates_df.count()
        == 200_000 - unmatched_df.count()
        < 20_000 + 0.03 * 180_000
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"BROADCAST_KEYS": 0},
        {"BROADCAST_KEYS": 0, "MAX_FILTER_WORDS": 1},
        {"BROADCAST_KEYS": 0, "FILTERED_KEYS": 0},
    ],
    ids=["broadcast", "filtered", "overfull filter", "shuffled"],
)
def test_anti_join_drops_only_matching_rows(frame, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(frames, name, value)
    rows = [(doc_id, text) for doc_id in (None, *range(12)) for text in EDGE_CASE_TEXTS]
    schema = "doc_id bigint, text string"
    conflicting_cols = ("unwanted", "filter_place", "filter_bits")
    documents = with_conflicting_columns(frame(schema, *rows, *rows), *conflicting_cols)
    keys_df = frame(schema, *rows[::5], rows[0]).select(frames.row_key())
    expected = [(*row, *conflicting_cols) for row in rows * 2 if row not in rows[::5]]
    assert to_multiset(
        frames.anti_join_keys(documents, frames.row_key(), keys_df)
    ) == to_multiset(expected)
    assert frames.anti_join_keys(
        documents.limit(0), frames.row_key(), keys_df
    ).isEmpty()
