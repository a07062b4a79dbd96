"""Tests that the skew-safe operators return the same rows as their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from promptframe.operators import relational, sampling
from promptframe.queries.letters import sample_name_topic_pairs
from promptframe.session import session_settings
from tests.support import (
    LARGE_DATA_CONF,
    assert_proportional_sample,
    to_multiset,
    run_duckdb,
    get_physical_plan,
)


def test_union_all_resolves_columns_by_position_and_keeps_duplicates(frame):
    inputs = [frame("a int", (1,)), frame("b int", (1,)), frame("c int", (None,))]
    assert to_multiset(relational.union_all(inputs)) == to_multiset(
        [(1,), (1,), (None,)]
    )
    with pytest.raises(ValueError, match="no inputs"):
        relational.union_all([])


@pytest.mark.parametrize(
    ("copies", "are_kept"),
    [
        pytest.param([None, 1, 1], True, id="few"),
        pytest.param([None] * 150, False, id="many of one key"),
        pytest.param(range(500), False, id="many in all"),
    ],
)
def test_deduplicates_and_shuffles_only_when_there_are_many_duplicates(
    frame, copies, are_kept
):
    keys = [None, *range(2000)]
    df = frame("key int", *zip([*keys, *copies]))
    result_df = relational.deduplicate_if_needed(df, ["key"])
    assert to_multiset(result_df) == to_multiset(df if are_kept else zip(keys))
    assert ("Exchange" not in get_physical_plan(result_df)) == are_kept


def test_paged_running_aggregates_match_plain_window(frame):
    rng = random.Random(1)
    keys = ["hot", "hot", "cold", None]
    values = [None, *range(50)]
    df = frame(
        "key string, place int, value int",
        *[
            (rng.choice(keys), position, rng.choice(values))
            for position in range(-100, 100)
        ],
    )
    aggregates = {"total": F.sum, "low": F.min, "high": F.max}
    measures = {
        name: (aggregate, F.col("value")) for name, aggregate in aggregates.items()
    }
    page = F.floor(F.col("place") / 7)
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = {
        name: aggregate("value").over(window) for name, aggregate in aggregates.items()
    }
    paged_df = relational.add_running_aggregates(
        df, ["key"], ["place"], page, **measures
    )
    assert to_multiset(paged_df) == to_multiset(df.withColumns(expected_cols))


def test_small_upsert_does_not_shuffle_unchanged_rows(frame, monkeypatch):
    schema = "key string, version int"
    target_df = frame(schema, *[(key, 5) for key in ("a", "b", "c", "d", None)])
    updates_df = frame(schema, ("a", 6), ("b", 4), ("e", 1), (None, 7))
    expected = to_multiset(
        [("a", 6), ("b", 5), ("c", 5), ("d", 5), ("e", 1), (None, 7)]
    )
    assert (
        to_multiset(
            relational.upsert_latest(target_df, updates_df, ["key"], ["version"])
        )
        == expected
    )
    monkeypatch.setattr(relational, "BROADCAST_KEYS", 4)
    merged_df = relational.upsert_latest(target_df, updates_df, ["key"], ["version"])
    assert to_multiset(merged_df) == expected
    assert "LeftAnti, BuildRight" in get_physical_plan(merged_df)
    assert "NestedLoop" not in get_physical_plan(merged_df)


@pytest.mark.parametrize("limit", [0, 9])
def test_filters_by_keys_with_and_without_broadcast(frame, monkeypatch, limit):
    monkeypatch.setattr(relational, "BROADCAST_KEYS", limit)
    filtered_df = relational.filter_by_keys(
        frame("id int", (1,), (2,)), frame("id int", (2,), (2,), (3,))
    )
    assert to_multiset(filtered_df) == to_multiset([(2,)])


def test_tied_counts_share_a_rank(frame):
    df = frame("item string, n bigint", ("a", 5), ("b", 5), ("c", 2), ("d", 9))
    ranked_df = relational.rank_by_count(df, "n")
    assert to_multiset(ranked_df) == to_multiset(
        [("d", 9, 1), ("a", 5, 2), ("b", 5, 2), ("c", 2, 4)]
    )


def test_count_entries_counts_occurrences_and_containing_arrays(frame):
    df = frame("x array<string>", (["a", "a", ""],), (["a"],), ([],), (None,))
    assert to_multiset(relational.count_entries(df, F.col("x"))) == to_multiset(
        [("a", 3, 2), ("", 1, 1)]
    )


def test_top_k_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") > 2)
    plan = get_physical_plan(relational.get_top_k_per_key(df, ["key"], ["id"], 2))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select(key.alias("key"), "id")
    lookup_df = spark.range(1000).groupBy((F.col("id") * 2).alias("key")).count()
    with session_settings(spark, LARGE_DATA_CONF):
        joined_df = relational.join_lookup(df, lookup_df, "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture
def vocabularies(frame):
    names = ["hot"] * 30 + [None, None, ""] + [f"n{i}" for i in range(57)]
    return {
        "name": frame("v string", *zip(names)),
        "size": frame("v int", (1,), (2,), (2,)),
    }


def test_samples_have_exact_count_and_are_uniform_and_independent(vocabularies):
    samples = sampling.sample_combinations(vocabularies, 30_000, seed=1).collect()
    assert sorted(row.row_id for row in samples) == list(range(30_000))
    names, sizes = ([row.v for row in df.collect()] for df in vocabularies.values())
    pairs = [(name, size) for name in names for size in sizes]
    assert_proportional_sample([(row.name, row.size) for row in samples], pairs)


def test_samples_depend_on_seed_but_not_on_partitioning_or_join_strategy(
    vocabularies, monkeypatch
):
    samples = to_multiset(sampling.sample_combinations(vocabularies, 500, seed=1))
    assert (
        to_multiset(sampling.sample_combinations(vocabularies, 500, seed=2)) != samples
    )
    monkeypatch.setattr(sampling, "SLOTS_PER_RUN", 4)
    repartitioned = {
        name: df.orderBy(F.desc("v")).repartition(5)
        for name, df in vocabularies.items()
    }
    assert (
        to_multiset(
            sampling.sample_combinations(repartitioned, 500, seed=1, broadcast_bytes=0)
        )
        == samples
    )


def test_sampling_rejects_empty_vocabulary_but_allows_zero_samples(vocabularies, frame):
    assert sampling.sample_combinations(vocabularies, 0, seed=1).isEmpty()
    with pytest.raises(ValueError, match="'theme' is empty"):
        sampling.sample_combinations(
            {**vocabularies, "theme": frame("v string")}, 5, seed=1
        )


def test_sampled_pairs_match_stored_vocabulary_distributions(spark, any_data):
    row_ids, names, themes = zip(*sample_name_topic_pairs(spark, any_data).collect())
    assert sorted(row_ids) == list(range(1000))
    for samples, dataset in ((names, "kid_names"), (themes, "gift_topics")):
        assert_proportional_sample(
            samples, [v for (v,) in run_duckdb(any_data, f"FROM {dataset}").fetchall()]
        )
