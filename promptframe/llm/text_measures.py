"""Word, character and line statistics, computed with built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once

REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


def measure_text(text: Column | str) -> Column:
    """Return a struct of counts. Words are split on ASCII whitespace, and null is treated as empty.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters``: character class counts within the words
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by any five-word window that occurs more than once
    """
    non_null_text = F.coalesce(text, F.lit(""))
    parsed_text = F.struct(
        F.length(non_null_text).alias("length"),
        F.split(F.regexp_replace(non_null_text, r"[\t-\r]", " "), " ").alias("pieces"),
        # Strip the most common characters first, so the character class regexes scan less text.
        F.regexp_replace(non_null_text, r"[a-z \t-\r]+", "").alias("rest"),
        F.filter(
            F.split(non_null_text, r"\n"), lambda line: line.rlike(r"[^ \t-\r]")
        ).alias("lines"),
    )

    def compute_counts(parsed: Column) -> Column:
        return evaluate_once(
            F.array_remove(parsed["pieces"], ""),
            lambda words: _counts_struct(parsed, words),
        )

    return evaluate_once(parsed_text, compute_counts)


def _counts_struct(parsed: Column, words: Column) -> Column:
    other_chars = parsed["rest"]
    lines = parsed["lines"]

    def count_chars(char_class: str) -> Column:
        return F.length(other_chars) - F.length(
            F.regexp_replace(other_chars, f"{char_class}+", "")
        )

    counts = {
        "n_words": F.array_size(words),
        "word_chars": parsed["length"] - (F.array_size(parsed["pieces"]) - 1),
        "n_symbols": count_chars(SYMBOLS),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
        "n_lines": F.array_size(lines),
        "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate windows, found by sorting. Skip the sort if all hashes differ."""
    n_windows = F.array_size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_windows)

    def build_entry(start: Column) -> Column:
        window = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    hashes = F.slice(_window_hashes(words), 1, n_windows)
    repeated = evaluate_once(
        F.sort_array(F.transform(starts, build_entry)), _repeated_window_starts
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.array_size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(_count_covered_words(repeated))
    )


def _window_hashes(words: Column) -> Column:
    """Hash each window by hashing every word once and combining hashes over increasing widths."""

    def extend_windows(hashes: Column, shift: int) -> Column:
        def combine(current: Column) -> Column:
            shifted = F.slice(current, shift + 1, F.array_size(current))
            return F.zip_with(
                current, shifted, lambda left, right: F.xxhash64(left, right)
            )

        return evaluate_once(hashes, combine)

    hashes, width = F.transform(words, lambda word: F.hash(word)), 1
    while shift := min(width, REPEAT_WINDOW - width):
        hashes, width = extend_windows(hashes, shift), width + shift
    return hashes


def _repeated_window_starts(entries: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            F.get(entries, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return F.sort_array(F.filter(entries, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def build_state(covered: Column, start: Column) -> Column:
        return F.struct(covered.alias("covered"), start.alias("start"))

    def add_window(acc: Column, start: Column) -> Column:
        newly_covered = F.least(start - acc["start"], F.lit(REPEAT_WINDOW))
        return build_state(acc["covered"] + newly_covered, start)

    return F.aggregate(
        starts, build_state(F.lit(0), F.lit(-REPEAT_WINDOW)), add_window
    )["covered"]
