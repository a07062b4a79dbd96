"""Compute what each cleaning filter removes under every filter ordering, in a single pass.

What a filter removes depends only on the set of filters before it. Those sets are the states of a
subset lattice, applying one more filter is an edge, and an ordering is a path from the empty set to
the full set. Documents are aggregated once by failure bitmask, and each edge's removals are derived
from these counts. The number of orderings through an edge is the number of paths into its source
times the number out of its target, so weighting the edges by that product gives a filter's Shapley
value without enumerating permutations.
"""

import json
import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once
from promptframe.llm.frames import store, disable_broadcast
from promptframe.session import create_arrow_dataframe

# These limits cap the lattice at 5,120 edges and the broadcast steps table at 322,560 rows.
MAX_FILTERS = 10
MAX_ORDERED_FILTERS = 8

_LATTICE_TYPE = "array<array<int>>"


class DuplicateFilter(NamedTuple):
    """A filter that fails a document if one with a smaller ``doc_id`` has the same ``content``."""

    content: Column


Filters = Mapping[str, Column | DuplicateFilter]
"""Filters keyed by name. A column predicate is true for documents that fail the filter."""


class LatticeEdge(NamedTuple):
    """An edge applying filter index ``applied`` to bitmask ``state``, on ``orders`` orderings."""

    state: int
    applied: int
    orders: int


class FilterSchedule(NamedTuple):
    """A filter execution ``order`` and its total ``cost`` over the corpus."""

    cost: float
    order: tuple[str, ...]


def default_filters() -> Filters:
    """Return five common filters on ``text``, treating null as empty and splitting on whitespace.

    A rejects fewer than 50 words, B under 65% distinct words, C over 5% uppercase A-Z, D any of the
    symbols ``#$%&*|``, and E a duplicate of an earlier text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")
    uppercase_count = F.length(F.regexp_replace(text, "[^A-Z]+", ""))

    def is_repetitive(tokens: Column) -> Column:
        distinct, total = (
            F.array_size(w).cast("long") for w in (F.array_distinct(tokens), tokens)
        )
        return 100 * distinct < 65 * total

    return {
        "A": ~text.rlike(r"^(?:[ \t-\r]*+[^ \t-\r]++){50}"),
        "B": evaluate_once(words, is_repetitive),
        "C": 100 * uppercase_count.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }


def build_lattice_edges(n_filters: int) -> list[LatticeEdge]:
    """Return every edge of the subset lattice with the number of orderings that pass through it."""
    states = range(1 << n_filters)
    edges = [
        (state, bit)
        for state in states
        for bit in range(n_filters)
        if not state >> bit & 1
    ]
    paths_in = [0] * len(states)
    paths_out = [0] * len(states)
    paths_in[0] = paths_out[-1] = 1
    for state, bit in edges:
        paths_in[state | 1 << bit] += paths_in[state]
    for state, bit in reversed(edges):
        paths_out[state] += paths_out[state | 1 << bit]
    return [
        LatticeEdge(state, bit, paths_in[state] * paths_out[state | 1 << bit])
        for state, bit in edges
    ]


class FilterAudit:
    """Evaluates every filter once per document and reports metrics grouped by the ``part`` column.

    A null part becomes the empty string, and a null predicate passes. Identical rows are each
    counted and are not flagged as duplicates of one another, since neither has the smaller id. Rows
    with a null id are never flagged as duplicates. A document is good or toxic if any row of
    ``labels`` gives it a ``quality`` or ``toxic`` of 1. Texts are not truncated, other columns are
    ignored, and empty input produces no rows.

    Raises:
        ValueError: If there are no filters or more than ten.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        filters: Filters,
        part: str = "source",
    ):
        if not 0 < len(filters) <= MAX_FILTERS:
            raise ValueError(
                f"An audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
            )
        self.names = list(filters)
        self.tally = store(
            _count_by_failure_mask(_evaluate_filters(documents, filters, part), labels),
            "filter_tally",
        )

    def edges(self) -> DataFrame:
        """Return one row per part and edge with ``state``, ``filter``, ``orders`` and these counts.

        - ``kept``, ``removed``: documents that reach the filter and pass or fail it
        - ``good_lost``, ``toxic_lost``: removed documents labeled good or toxic
        - ``redundant``: documents that fail it but were removed by an earlier filter
        - ``unique_fails``: documents that fail only this filter
        """
        lattice = F.from_json(
            F.lit(json.dumps(build_lattice_edges(len(self.names)))), _LATTICE_TYPE
        )
        state, applied, orders = (
            F.col("edge")[i] for i in range(len(LatticeEdge._fields))
        )
        failure_mask = F.col("failed")
        filter_bit = F.call_function("shiftleft", F.lit(1), applied)
        passes_prior = failure_mask.bitwiseAND(state) == 0
        fails = failure_mask.bitwiseAND(filter_bit) != 0
        metrics = {
            "kept": (passes_prior & ~fails, "documents"),
            "removed": (passes_prior & fails, "documents"),
            "redundant": (~passes_prior & fails, "documents"),
            "unique_fails": (failure_mask == filter_bit, "documents"),
            "good_lost": (passes_prior & fails, "good"),
            "toxic_lost": (passes_prior & fails, "toxic"),
        }
        agg_exprs = (
            F.sum(F.when(condition, F.col(measure)).otherwise(0)).alias(name)
            for name, (condition, measure) in metrics.items()
        )
        filter_name = F.lit(self.names)[applied]
        return (
            self.tally.withColumn("edge", F.explode(lattice))
            .groupBy(
                "part",
                state.alias("state"),
                filter_name.alias("filter"),
                orders.alias("orders"),
            )
            .agg(*agg_exprs)
        )

    def shapley_values(self) -> DataFrame:
        """Return ``mean_removed``, averaged over all orderings, for each part and ``filter``.

        The values for a part sum to the total number of documents removed from it.
        """
        mean = _total_removed_across_orders() / math.factorial(len(self.names))
        return self.edges().groupBy("part", "filter").agg(mean.alias("mean_removed"))

    def cheapest_order(self, costs: Mapping[str, float]) -> FilterSchedule:
        """Return the lowest-cost filter ordering, given each filter's per-document ``costs``.

        All orderings keep the same documents, but a filter incurs cost only for those that reach
        it. This finds the shortest path through the lattice, so unlike ranking filters individually
        it accounts for their overlap. Ties are broken lexicographically by filter name, and an
        empty corpus has zero cost.
        """
        input_count = F.sum(F.col("kept") + F.col("removed"))
        totals = self.edges().groupBy("state", "filter").agg(input_count).collect()
        input_counts = {(state, name): n_docs for state, name, n_docs in totals}
        best = {0: FilterSchedule(0, ())}
        for state, bit, _ in build_lattice_edges(len(self.names)):
            name, next_state, (cost, order) = (
                self.names[bit],
                state | 1 << bit,
                best[state],
            )
            candidate = FilterSchedule(
                cost + costs[name] * input_counts.get((state, name), 0), (*order, name)
            )
            best[next_state] = min(candidate, best.get(next_state, candidate))
        return best[max(best)]

    def steps(self, separator: str = "") -> DataFrame:
        """Return the :meth:`edges` counts for every part, ``filter_order`` and 1-based ``step``.

        ``shapley`` is the number of documents the step's filter removes, summed over all orderings.

        Raises:
            ValueError: If there are more than eight filters, as the orderings are too many to list.
        """
        if len(self.names) > MAX_ORDERED_FILTERS:
            raise ValueError(
                f"Orders are listed for up to {MAX_ORDERED_FILTERS} filters"
            )
        schema = "state int, filter string, filter_order string, step int"
        paths_df = create_arrow_dataframe(
            self.tally.sparkSession, _list_order_steps(self.names, separator), schema
        )
        shapley = _total_removed_across_orders().over(
            Window.partitionBy("part", "filter")
        )
        edges_df = self.edges().withColumn("shapley", shapley)
        metric_cols = edges_df.drop("part", "state", "filter", "orders").columns
        steps_df = edges_df.join(F.broadcast(paths_df), ["state", "filter"])
        return steps_df.select("part", "filter_order", "step", *metric_cols, "filter")


def _total_removed_across_orders() -> Column:
    return F.sum(F.col("orders") * F.col("removed"))


def _list_order_steps(
    names: Sequence[str], separator: str
) -> list[tuple[int, str, str, int]]:
    """Return ``(state, filter, filter_order, step)`` for each step of each filter permutation."""
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        order_label = separator.join(names[bit] for bit in order)
        for step, bit in enumerate(order, 1):
            steps.append((state, names[bit], order_label, step))
            state |= 1 << bit
    return steps


def _evaluate_filters(documents: DataFrame, filters: Filters, part: str) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``failed``, a bitmask of the filters that each row fails."""
    failure_bits, digests = [F.lit(0)], {}
    for bit, rule in enumerate(filters.values()):
        if isinstance(rule, DuplicateFilter):
            digests[bit] = F.unhex(F.sha2(rule.content.cast("string"), 256)).alias(
                f"digest_{bit}"
            )
        else:
            failure_bits.append(F.when(rule, 1 << bit).otherwise(0))
    df = documents.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        reduce(operator.add, failure_bits).alias("failed"),
        *digests.values(),
    )
    df = materialized_df = store(df, "filter_verdicts") if digests else df
    for bit in digests:
        digest_col = f"digest_{bit}"
        first_ids_df = disable_broadcast(
            materialized_df.groupBy(digest_col).agg(F.min("doc_id").alias("doc_id"))
        )
        # Include doc_id in the join key so that heavily duplicated texts do not cause skew.
        flagged_df = df.join(
            first_ids_df.withColumn("is_first", F.lit(True)),
            [digest_col, "doc_id"],
            "left",
        )
        is_duplicate = (
            F.isnull("is_first") & F.isnotnull("doc_id") & F.isnotnull(digest_col)
        )
        failure_mask = F.col("failed") + F.when(is_duplicate, 1 << bit).otherwise(0)
        df = flagged_df.withColumn("failed", failure_mask).drop(digest_col, "is_first")
    return df


def _count_by_failure_mask(results_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total, good and toxic documents by part and failure bitmask."""
    flags_df = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    label_counts = (F.count_if(flag).alias(flag) for flag in ("good", "toxic"))
    labeled_df = results_df.join(
        disable_broadcast(flags_df.hint("rebalance")), "doc_id", "left"
    )
    return labeled_df.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), *label_counts
    )
