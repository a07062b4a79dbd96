"""Reports on stored letters: authors, requested items and model behaviour.

Rows with the same ``letter_id`` are duplicates. Reports that count each letter once select only
the columns they need before deduplicating, so the letter text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from promptframe.functions.common import strip_ascii_space, utc_date
from promptframe.functions.lists import clean_entries
from promptframe.operators.relational import (
    count_entries,
    deduplicate_by_key,
    rank_by_count,
    get_top_k_per_key,
)
from promptframe.sources.tables import overwrite_table
from promptframe.workspace import materialize

# 2**13 registers give a relative standard error of about 1.2%.
SKETCH_LOG_REGISTERS = 13
QUANTILE_ACCURACY = 2000


def count_letters(letters: DataFrame) -> DataFrame:
    """Count the rows and the distinct letters."""
    return letters.agg(
        F.count("*").alias("letter_rows"),
        F.count_distinct("letter_id").alias("distinct_letters"),
    )


def count_letters_for_kids(
    letters: DataFrame, kid_names: Sequence[str], output_column: str
) -> DataFrame:
    """Return the total row count for the given kids in ``output_column``."""
    return letters.filter(F.col("name").isin(list(kid_names))).agg(
        F.count("*").alias(output_column)
    )


def count_letters_by_kid(
    letters: DataFrame, kid_names: Sequence[str] | None = None
) -> DataFrame:
    """Count rows per kid, optionally filtered to ``kid_names``. Kids with no rows are omitted."""
    filtered = (
        letters
        if kid_names is None
        else letters.filter(F.col("name").isin(list(kid_names)))
    )
    return filtered.groupBy("name").agg(F.count("*").alias("kid_letters"))


def parse_wished_items(letters: DataFrame) -> Column:
    """Return the cleaned entries of ``final_list``, which is an array or comma-separated text."""
    is_array = isinstance(letters.schema["final_list"].dataType, ArrayType)
    return clean_entries(
        F.col("final_list") if is_array else F.split("final_list", ",")
    )


def count_item_requests(letters: DataFrame, item: str) -> DataFrame:
    """Count the requests for ``item`` and the distinct letters that request it."""
    normalized_item = F.lower(F.trim(F.lit(item)))
    match_count = F.array_size(
        F.filter(parse_wished_items(letters), lambda entry: entry == normalized_item)
    )
    return (
        letters.select("letter_id", match_count.alias("matches"))
        .filter("matches > 0")
        .distinct()
        .agg(
            F.coalesce(F.sum("matches"), F.lit(0)).alias("requests"),
            F.count("*").alias("letter_count"),
        )
    )


def store_top_items(letters: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with all requested items, ranked by request count; ties share a rank."""
    wish_lists = deduplicate_by_key(
        letters.select("letter_id", "final_list"), "letter_id"
    )
    counts = count_entries(wish_lists, parse_wished_items(wish_lists)).toDF(
        "item", "requests", "letter_count"
    )
    return overwrite_table(rank_by_count(materialize(counts), "requests"), table)


def top_items_per_kid(letters: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most requested items per non-null name, breaking ties by ascending item."""
    request_counts = _count_item_requests_by(
        letters.filter(F.isnotnull("name")), "name"
    )
    top_items = get_top_k_per_key(
        request_counts, ["name"], [F.desc("requests"), "item"], k
    )
    return top_items.select("name", "rank", "item", "requests")


def count_daily_item_requests(letters: DataFrame) -> DataFrame:
    """Count requests per item and UTC date of ``written_at``. Supports streaming DataFrames."""
    return _count_item_requests_by(
        letters.withColumn("letter_date", utc_date("written_at")), "letter_date"
    )


def estimate_kids_per_item(letters: DataFrame) -> DataFrame:
    """Estimate the distinct kids per item using HyperLogLog sketches, which merge map-side."""
    # Hash the name because the sketch ignores empty strings.
    name_hash = F.when(F.isnotnull("name"), F.xxhash64("name"))
    return (
        letters.select(
            name_hash.alias("kid"), F.explode(parse_wished_items(letters)).alias("item")
        )
        .groupBy("item")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("kid", SKETCH_LOG_REGISTERS)).alias(
                "kids"
            )
        )
    )


def estimate_letter_lengths(letters: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 letter length per theme, in code points."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "length", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        letters.filter(F.isnotnull("letters"))
        .select("gift_list", F.length("letters").alias("length"))
        .groupBy("gift_list")
        .agg(
            F.count("*").alias("letter_rows"),
            F.max("length").alias("max_length"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {f"p{p}": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def compare_theme_shares(letters: DataFrame, themes: DataFrame) -> DataFrame:
    """Compare each theme's share of the letters with its share of the ``themes`` vocabulary."""
    deduplicated = deduplicate_by_key(
        letters.select("gift_list", "letter_id"), "letter_id"
    )
    counts = materialize(
        deduplicated.unionByName(themes.select("gift_list"), allowMissingColumns=True)
        .filter(F.isnotnull("gift_list"))
        .groupBy("gift_list")
        .agg(
            F.count("letter_id").alias("letter_count"),
            F.count_if(F.isnull("letter_id")).alias("weight"),
        )
    )
    totals = F.struct(
        F.sum("letter_count").alias("letters"), F.sum("weight").alias("weight")
    )
    return counts.withColumn("totals", counts.agg(totals).scalar()).select(
        "gift_list",
        "letter_count",
        F.col("totals.letters").alias("total_letters"),
        F.try_divide("letter_count", "totals.letters").alias("share"),
        F.try_divide("weight", "totals.weight").alias("expected_share"),
    )


def report_prompt_adherence(letters: DataFrame) -> DataFrame:
    """Report per theme how many letters mention the name and the theme from their prompt."""

    def text_contains(column: str) -> Column:
        value = F.lower(strip_ascii_space(column))
        return (value != "") & F.contains("text", value)

    checks = {
        "without_text": F.isnull("text") | (F.col("text") == ""),
        "with_name": text_contains("name"),
        "with_topic": text_contains("gift_list"),
    }
    return (
        letters.withColumn("text", F.lower("letters"))
        .select(
            "letter_id",
            "gift_list",
            *(check.alias(name) for name, check in checks.items()),
        )
        .distinct()
        .groupBy("gift_list")
        .agg(
            F.count("*").alias("letter_count"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )


def _count_item_requests_by(letters: DataFrame, group_column: str) -> DataFrame:
    deduplicated = deduplicate_by_key(
        letters.select("letter_id", group_column, "final_list"), "letter_id"
    )
    items = deduplicated.select(
        group_column, F.explode(parse_wished_items(letters)).alias("item")
    )
    return items.groupBy(group_column, "item").agg(F.count("*").alias("requests"))
