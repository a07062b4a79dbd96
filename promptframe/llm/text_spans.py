"""Find and replace text spans with built-in column expressions.

Positions are zero-based code point offsets, and a span's ``end`` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan (e.g. running sum or maximum) of an array without nulls.

    Appending to an array copies it, so this uses stride doubling instead, which is O(n log n).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)

        def combine_at_stride(value: Column, index: Column) -> Column:
            return F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            )

        return F.transform(acc, combine_at_stride)

    def scan(initial: Column) -> Column:
        max_exponent = F.log2(F.array_size(initial) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, scan_step)

    return evaluate_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping match.

    ``pattern`` must not match the empty string. Positions are derived from the lengths of the gaps
    between matches, which takes a second regex pass only for texts that have a match.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.array_size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            prefix_scan(lengths, lambda left, right: left + right), matches, to_span
        )
        return F.when(F.array_size(matches) > 0, spans).otherwise(F.array())

    def to_span(end: Column, value: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each run of overlapping ``spans`` with ``replacement``. Spans must be sorted."""

    def splice(inputs: Column) -> Column:
        chars = inputs["letters"]
        gap_starts = F.array_prepend(inputs["covered"], 0)
        gap_ends = F.array_append(spans["start"], F.array_size(chars))

        def extract_gap(start: Column, end: Column) -> Column:
            gap_chars = F.slice(chars, start + 1, end - start)
            return F.when(start <= end, F.array_join(gap_chars, ""))

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), replacement)

    inputs = F.struct(
        F.split(text, "").alias("letters"),
        prefix_scan(spans["end"], F.greatest).alias("covered"),
    )
    return F.when(F.array_size(spans) > 0, evaluate_once(inputs, splice)).otherwise(
        text
    )
