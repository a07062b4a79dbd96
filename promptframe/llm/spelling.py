"""Map rare spelling variants in a corpus to their common canonical form.

Words are counted map-side, so only distinct words and their counts are shuffled. Later steps work
on the vocabulary, which stays in a DataFrame; :mod:`promptframe.llm.trie_search` finds the pairs
that are one edit apart. :func:`correct_spellings` then applies the mapping to the texts.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once
from promptframe.llm.frames import (
    row_key,
    split_by_bloom_filter,
    unique_column_name,
    store,
    disable_broadcast,
)
from promptframe.llm.trie_search import find_one_edit_pairs
from promptframe.operators.relational import join_lookup

# ASCII letters plus the Latin-1 range that contains the accented letters.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5


def extract_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased. Null and empty texts produce no rows, long texts are not truncated, and
    duplicate rows produce duplicate words. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    # With a plain explode, Spark would evaluate the regex a second time to filter out empty arrays.
    exploded = documents.select("doc_id", F.explode_outer(tokens).alias("run")).dropna(
        subset="run"
    )
    lowercased = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return exploded.select("doc_id", lowercased.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown, so length is checked per word, not per occurrence.
    meets_thresholds = F.when(F.col("n") >= min_count, F.length("word") >= min_length)
    return counts.filter(meets_thresholds)


def group_variants(
    vocabulary: DataFrame, dominance: float = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Map each ``word`` in a vocabulary with counts ``n`` to its likely correct spelling.

    Two words are neighbours if their Levenshtein distance in code points is 1. The result has:

    - ``n`` and ``n_near``: the word's count and its number of neighbours
    - ``form`` and ``form_n``: the most frequent neighbour (ties broken by code point order) and
      its count, if it is at least ``dominance`` times as frequent as the word; otherwise null
    - ``root``: the end of the chain of ``form`` links, or the word itself if ``form`` is null

    Rows with a null or empty word, or a null or non-positive count, are dropped. Counts of
    duplicate words are summed. Other columns are ignored, and empty input gives empty output.

    Raises:
        ValueError: If ``dominance`` is not greater than 1, since that could create cycles.
    """
    if dominance <= 1:
        raise ValueError(f"dominance must be above 1, not {dominance}")
    valid_words = vocabulary.filter((F.col("word") != "") & (F.col("n") > 0))
    words = store(valid_words.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    forms = store(
        _with_preferred_forms(words, find_one_edit_pairs(words), dominance),
        "spelling_forms",
    )
    with_roots = forms.join(
        disable_broadcast(_resolve_roots(forms, dominance)), "word", "left"
    )
    root = F.coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_spelling_variants(documents: DataFrame) -> DataFrame:
    """Count the words in all texts and group their spelling variants; see :func:`group_variants`."""
    return group_variants(count_words(extract_words(documents)))


def correct_spellings(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace whole-word matches in ``text`` of each ``word`` in ``groups`` with its ``root``.

    ``groups`` has one row per word, as returned by :func:`group_variants`. A correct but rare word
    one edit from a common word also counts as a variant, so filter against a dictionary first.

    Replacements preserve uppercase and initial capitals; only A-Z changes case. Everything else is
    unchanged: the rest of the text at any length, null and empty texts, duplicate rows and other
    columns. Empty input gives empty output. Only words that pass a Bloom filter of the variants
    are shuffled, and the texts are shuffled at most once.
    """
    variants = groups.filter(F.col("word") != F.col("root")).select("word", "root")
    variants = store(variants, "spelling_variants")
    key_col = unique_column_name(documents, "key")
    corrections_col = unique_column_name(documents, "fixes")
    segments = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]+|[^{LETTERS}]+"), 0)
    exploded = documents.select(row_key(), F.posexplode_outer(segments)).toDF(
        key_col, "place", "piece"
    )
    lowercased = F.translate("piece", string.ascii_uppercase, string.ascii_lowercase)
    words = exploded.withColumn("word", lowercased)
    candidates, _ = split_by_bloom_filter(
        words, F.col("word"), variants.select("word"), variants.count()
    )
    correction = _segment_struct(
        F.col("place"), _match_case(F.col("root"), F.col("piece")), is_original=False
    )
    corrections = (
        join_lookup(candidates, variants, "word", "inner")
        .groupBy(key_col)
        .agg(F.collect_set(correction))
    )
    joined = join_lookup(
        documents.withColumn(key_col, row_key()),
        corrections.toDF(key_col, corrections_col),
        key_col,
    )
    corrected = F.when(F.isnull(corrections_col), F.col("text")).otherwise(
        _apply_corrections(segments, F.col(corrections_col))
    )
    return joined.withColumn("text", corrected).drop(key_col, corrections_col)


def _segment_struct(position: Column, text: Column, is_original: bool) -> Column:
    """Build a segment struct that sorts a correction directly before the segment it replaces."""
    return F.struct(
        position.alias("place"),
        F.lit(is_original).alias("original"),
        text.alias("piece"),
    )


def _apply_corrections(segments: Column, corrections: Column) -> Column:
    def concat_first_per_position(merged: Column) -> Column:
        def is_first(segment: Column, index: Column) -> Column:
            return ~F.get(merged, index - 1)["place"].eqNullSafe(segment["place"])

        return F.array_join(F.filter(merged, is_first)["piece"], "")

    originals = F.transform(
        segments,
        lambda text, position: _segment_struct(position, text, is_original=True),
    )
    return evaluate_once(
        F.sort_array(F.concat(originals, corrections)), concat_first_per_position
    )


def _match_case(root: Column, token: Column) -> Column:
    uppercased = F.translate(root, string.ascii_lowercase, string.ascii_uppercase)
    capitalised = F.overlay(root, F.left(uppercased, F.lit(1)), 1)
    is_uppercase = token.rlike("[A-Z]") & ~token.rlike("[a-z]")
    return (
        F.when(is_uppercase, uppercased)
        .when(token.rlike("^[A-Z]"), capitalised)
        .otherwise(root)
    )


def _with_preferred_forms(
    words: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    both_directions = F.explode(F.create_map("word", "near", "near", "word")).alias(
        "word", "near"
    )
    neighbours = pairs.select(both_directions).join(
        disable_broadcast(words.toDF("near", "near_n")), "near"
    )
    neighbour_stats = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.max("near_n").alias("form_n"),
        F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("form"),
    )
    is_dominant = F.col("form_n") >= dominance * F.col("n")
    form_cols = {name: F.when(is_dominant, F.col(name)) for name in ("form", "form_n")}
    joined = words.join(disable_broadcast(neighbour_stats), "word", "left")
    return joined.withColumns(form_cols).fillna(0, "n_near")


def _resolve_roots(forms: DataFrame, dominance: float) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically, which bounds chain length."""
    variants = forms.filter(F.isnotnull("form"))
    (max_count_ratio,) = variants.agg(F.max("form_n") / F.min("n")).first()
    max_depth = math.log(max_count_ratio or 1, dominance)
    resolved_depth = 1
    links = variants.select("word", F.col("form").alias("root"))
    while resolved_depth < max_depth:
        next_hop = links.join(
            disable_broadcast(links.toDF("root", "beyond")), "root", "left"
        )
        links = store(
            next_hop.select("word", F.coalesce("beyond", "root").alias("root")), "roots"
        )
        resolved_depth *= 2
    return links
