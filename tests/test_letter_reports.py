"""Test reports with no exact SQL equivalent against error bounds or held-out accuracy."""

import bisect

import pytest
from pyspark.sql import functions as F

from promptframe.plans import letter_reports, wish_lists
from promptframe.queries import letter_reports as queries
from promptframe.sources.datasets import read_dataset, repartition_if_small
from tests.support import to_multiset, run_duckdb, get_physical_plan


def test_approx_kids_per_item_is_within_tolerance(spark, large_data):
    sql = f"SELECT item, count(DISTINCT name) FROM {queries.WISHES} GROUP BY item"
    exact = dict(run_duckdb(large_data, sql).fetchall())
    estimates = dict(queries.approx_kids_per_item(spark, large_data).collect())
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[item] - count) <= max(0.05 * count, 1)
        for item, count in exact.items()
    )


def test_kids_per_item_counts_empty_names_but_not_nulls(frame):
    letters = frame(
        "name string, final_list string", ("", "kite"), (None, "kite, drum")
    )
    assert to_multiset(letter_reports.estimate_kids_per_item(letters)) == to_multiset(
        [("kite", 1), ("drum", 0)]
    )


def test_approx_length_quantiles_are_within_rank_tolerance(spark, large_data):
    sql = """SELECT gift_list, list_sort(list(length(letters)))
             FROM wish_letters WHERE letters IS NOT NULL GROUP BY gift_list"""
    exact = dict(run_duckdb(large_data, sql).fetchall())
    estimates = queries.approx_letter_lengths(spark, large_data).collect()
    assert {row.gift_list for row in estimates} == exact.keys()
    for theme, count, max_length, *quantiles in estimates:
        lengths = exact[theme]
        tolerance = 0.005 * count + 1
        assert (count, max_length) == (len(lengths), lengths[-1])
        for probability, length in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = lengths.index(length) + 1
            max_rank = bisect.bisect_right(lengths, length)
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


@pytest.mark.parametrize(
    ("kind", "wishes"),
    [
        ("string", " Kite,,kite ,red kite"),
        ("array<string>", [" Kite", None, "kite ", "red kite"]),
    ],
)
def test_count_item_requests_supports_string_and_array_columns(frame, kind, wishes):
    letters = frame(
        f"letter_id int, final_list {kind}", (1, wishes), (1, wishes), (2, None)
    )
    assert letter_reports.count_item_requests(letters, "KITE").first() == (2, 1)
    assert letter_reports.count_item_requests(letters, "drum").first() == (0, 0)


def test_theme_share_is_null_for_empty_input(frame):
    letters = frame("letter_id int, gift_list string")
    themes = frame("gift_list string", ("a",))
    assert to_multiset(
        letter_reports.compare_theme_shares(letters, themes)
    ) == to_multiset([("a", 0, 0, None, 1.0)])


def test_count_letters_by_kid_pushes_down_filter_and_prunes_columns(spark, small_data):
    letters = read_dataset(spark, small_data, "wish_letters")
    counts = letter_reports.count_letters_by_kid(letters, ["Elijah", "Nobody"])
    assert [row.name for row in counts.collect()] == ["Elijah"]
    assert "PushedFilters: [In(name" in get_physical_plan(counts)
    assert "ReadSchema: struct<name:string>" in get_physical_plan(counts)


def test_extraction_meets_precision_and_recall_on_held_out_lists(spark, large_data):
    letters = read_dataset(spark, large_data, "wish_letters")
    is_held_out = F.pmod(F.xxhash64("letter_id"), F.lit(5)) == 0
    held_out = letters.filter(
        is_held_out & (F.col("final_list") != "") & (F.col("letters") != "")
    )
    item_words = wish_lists.learn_item_words(letters.filter(~is_held_out))

    def collect_items(lists_df):
        item_col = F.explode(letter_reports.parse_wished_items(lists_df))
        return set(lists_df.select("letter_id", item_col).collect())

    extracted = collect_items(
        wish_lists.extract_lists(held_out, item_words).toDF("letter_id", "final_list")
    )
    expected = collect_items(held_out)
    assert len(extracted & expected) / len(extracted) > 0.98
    assert len(extracted & expected) / len(expected) > 0.9


def test_pruning_words_that_never_end_an_item_does_not_change_results(
    spark, small_data, monkeypatch
):
    letters = read_dataset(spark, small_data, "wish_letters")
    repartitioned = repartition_if_small(letters, "letter_id")
    assert "Exchange" in get_physical_plan(repartitioned)
    extracted = to_multiset(
        wish_lists.extract_lists(letters, wish_lists.learn_item_words(repartitioned))
    )
    monkeypatch.setattr(wish_lists, "WORD_BUCKETS", 1)
    assert extracted == to_multiset(
        wish_lists.extract_lists(letters, wish_lists.learn_item_words(letters))
    )


def test_backfill_preserves_existing_lists_and_fills_missing_ones(frame, namespace):
    # Synthetic test letters.
    letters = frame(
        "letter_id int, name string, gift_list string, letters string, final_list string",
        (
            1,
            "A",
            "g",
            "I fed the goat. Bring a red kite and the drums!",
            " Red Kite,drums",
        ),
        *[(2, "B", "g", "I hugged the goat.\nSome drums or a Zumco kite, please", None)]
        * 2,
        (3, "C", "g", None, ""),
    )
    backfilled = wish_lists.backfill_lists(letters, f"{namespace}.t")
    assert backfilled.columns == [*letters.columns, "origin"]
    assert to_multiset(
        backfilled.select("letter_id", "final_list", "origin")
    ) == to_multiset(
        [
            (1, " Red Kite,drums", "given"),
            (2, "drums, Zumco kite", "extracted"),
            (3, None, "missing"),
        ]
    )


def test_extraction_generalizes_to_unseen_phrasing(spark, frame, large_data):
    item_words = wish_lists.learn_item_words(
        read_dataset(spark, large_data, "wish_letters")
    )
    # Synthetic test letters.
    letters = frame(
        "letter_id int, letters string",
        (1, "I would like a basketball for my brother."),
        (2, "Please bring me roller skates and two dolls."),
    )
    extracted = wish_lists.extract_lists(letters, item_words)
    assert to_multiset(extracted) == to_multiset(
        [(1, "basketball"), (2, "roller skates, dolls")]
    )


def test_extraction_keeps_multiword_items_and_excludes_negated_ones(frame, namespace):
    # Synthetic test letters.
    car = "big red wooden remote control racing car"
    box = "box of crayons"
    letters = frame(
        "letter_id int, letters string, final_list string",
        (1, f"I want a {car}, a {box}, a box and a doll.", f"{car}, {box}, box, doll"),
        (2, f"Please bring a {car} and a huge Box of crayons!", None),
        (3, "I do not want a doll.", None),
        (4, f"I don't need a doll but a {box}. A tin of crayons too", None),
    )
    backfilled = wish_lists.backfill_lists(letters, f"{namespace}.t").filter(
        "letter_id > 1"
    )
    assert dict(backfilled.select("letter_id", "final_list").collect()) == {
        2: f"{car}, huge Box of crayons",
        3: None,
        4: f"{box}, crayons",
    }
