"""Test the filter audit against a row-by-row reference that runs every filter permutation."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from promptframe.llm import queries
from promptframe.llm.datasets import SCHEMAS
from promptframe.llm.filter_audit import (
    FilterAudit,
    DuplicateFilter,
    default_filters,
    build_lattice_edges,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset


def reference_audit_steps(
    documents: list[tuple[str, set, bool, bool]], filter_names: str
) -> list[tuple]:
    """Return the expected audit rows for (part, failed filters, is good, is toxic) documents."""
    rows, shapley = [], Counter()
    for part, order in itertools.product(
        {d[0] for d in documents}, itertools.permutations(filter_names)
    ):
        remaining = part_documents = [
            document for document in documents if document[0] == part
        ]
        for step, name in enumerate(order, 1):
            removed = [document for document in remaining if name in document[1]]
            remaining = [document for document in remaining if name not in document[1]]
            redundant = sum(name in document[1] for document in part_documents) - len(
                removed
            )
            unique = sum(document[1] == {name} for document in part_documents)
            removed_by_label = [
                sum(document[label_idx] for document in removed) for label_idx in (2, 3)
            ]
            rows.append(
                (
                    part,
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                )
            )
            rows[-1] += tuple(removed_by_label)
            shapley[part, name] += len(removed)
    return [
        (*row, shapley[row[0], row[1][row[2] - 1]], row[1][row[2] - 1]) for row in rows
    ]


def get_failed_filters(spark, frame, texts) -> list[str]:
    documents = make_corpus(spark, texts)
    audit = FilterAudit(
        documents, frame(SCHEMAS["labels"]), default_filters(), part="doc_id"
    )
    masks = [
        row.failed
        for row in sorted(audit.tally.collect(), key=lambda row: int(row.part))
    ]
    return [
        "".join(name for bit, name in enumerate("ABCDE") if mask >> bit & 1)
        for mask in masks
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 7])
def test_lattice_path_counts_match_permutations_per_edge(size):
    edges = build_lattice_edges(size)
    assert len(edges) == size * 2 ** (size - 1)
    for state, _, path_count in edges:
        n_applied = state.bit_count()
        assert path_count == math.factorial(n_applied) * math.factorial(
            size - n_applied - 1
        )


def test_steps_match_reference_for_all_permutations(frame):
    rng = random.Random(1)
    rows = [
        (n, rng.choice("ab"), rng.randrange(30), rng.randrange(200)) for n in range(300)
    ]
    labels = {n: (rng.randrange(2), rng.randrange(2)) for n in range(0, 400, 2)}
    filters = {
        "W": F.col("x") % 2 == 0,
        "X": DuplicateFilter(F.col("y")),
        "Y": F.col("x") < 10,
        "Z": DuplicateFilter(F.col("x") * 7 + F.col("y")),
    }

    def evaluate_filters(doc_id: int, x: int, y: int) -> set:
        prior_rows = rows[:doc_id]
        duplicate_flags = [
            y in {r[3] for r in prior_rows},
            7 * x + y in {7 * r[2] + r[3] for r in prior_rows},
        ]
        return set(itertools.compress("WYXZ", [x % 2 == 0, x < 10, *duplicate_flags]))

    evaluated = [
        (site, evaluate_filters(n, x, y), *labels.get(n, (0, 0)))
        for n, site, x, y in rows
    ]
    audit = FilterAudit(
        frame("doc_id bigint, site string, x int, y int", *rows),
        frame(SCHEMAS["labels"], *((n, *label) for n, label in labels.items())),
        filters,
        part="site",
    )
    expected = reference_audit_steps(evaluated, "WXYZ")
    assert to_multiset(audit.steps()) == to_multiset(expected)
    values = audit.shapley_values().collect()
    assert to_multiset(values) == to_multiset(
        {(row[0], row[-1], row[-2] / 24) for row in expected}
    )
    assert sum(v.mean_removed for v in values) == pytest.approx(
        sum(bool(d[1]) for d in evaluated)
    )


def test_cheapest_order_matches_exhaustive_search(frame):
    predicates = {
        "P": lambda x: x % 2 == 0,
        "Q": lambda x: x % 4 != 1,
        "R": lambda x: x < 90,
    }
    predicates |= {"S": lambda x: x % 7 == 0, "T": lambda x: x % 7 == 0}
    costs = {"P": 2, "Q": 4, "R": 3, "S": 1, "T": 1}

    def compute_cost(order: tuple) -> int:
        remaining, total = range(200), 0
        for name in order:
            total, remaining = total + costs[name] * len(remaining), [
                x for x in remaining if not predicates[name](x)
            ]
        return total

    documents = frame(
        "doc_id bigint, source string", *((n, "abc"[n % 3]) for n in range(200))
    )
    filters = {
        name: predicate(F.col("doc_id"))
        for name, predicate in reversed(predicates.items())
    }
    labels = frame(SCHEMAS["labels"])
    expected = min(
        (compute_cost(order), order) for order in itertools.permutations(costs)
    )
    assert FilterAudit(documents, labels, filters).cheapest_order(costs) == expected
    assert FilterAudit(documents.limit(0), labels, filters).cheapest_order(costs) == (
        0,
        (*costs,),
    )


def test_default_filters_at_threshold_boundaries(spark, frame):
    words = [f"w{i:02}" for i in range(100)]
    cases = {
        " ".join(words[:49]) + "\xa0glued": "A",
        "\t\n\x0b\x0c\r ".join(words[:50]): "",
        " ".join(words[:65] + words[:35]): "",
        " ".join(words[:64] + words[:36]): "B",
        " ".join(words[:64] + ["W00"] + words[:35]): "",
        " ".join(words).replace("w", "W", 20) + "É": "",
        " ".join(words).replace("w", "W", 20): "C",
        " ".join(words) + "|": "D",
        " ".join(f"w{i}" for i in range(200_000)) + " #": "D",
        None: "A",
        "": "AE",
    }
    assert get_failed_filters(spark, frame, cases) == list(cases.values())
    assert all(
        "A" in failed for failed in get_failed_filters(spark, frame, EDGE_CASE_TEXTS)
    )


def test_handles_nulls_duplicates_and_conflicting_columns(frame):
    rows = [
        (1, "x", None),
        (1, "x", None),
        (2, "x", ""),
        (None, "x", "s"),
        (3, None, "s"),
    ]
    documents = frame(
        "doc_id bigint, text string, source string", *rows, (4, None, "s")
    )
    labels = frame(SCHEMAS["labels"], (2, 1, None), (2, 1, 0), (2, 0, 1), (None, 1, 1))
    conflicting_cols = ("part", "failed", "good", "digest_1", "is_first", "filter")
    filters = {"P": F.col("doc_id") > 2, "Q": DuplicateFilter(F.col("text"))}
    audit = FilterAudit(
        with_conflicting_columns(documents, *conflicting_cols),
        with_conflicting_columns(labels, *conflicting_cols),
        filters,
    )
    passing = [("", set(), 0, 0)] * 2 + [("s", set(), 0, 0)]
    failing_p = [("s", {"P"}, 0, 0)] * 2
    assert to_multiset(audit.steps()) == to_multiset(
        reference_audit_steps([*passing, *failing_p, ("", {"Q"}, 1, 1)], "PQ")
    )
    assert FilterAudit(documents.limit(0), labels, filters).steps().collect() == []


def test_too_many_filters_raises_instead_of_truncating(frame):
    documents = frame("doc_id bigint, source string", (1, "s"))
    filters = {f"f{i}": F.lit(True) for i in range(10)}
    audit = FilterAudit(documents, frame(SCHEMAS["labels"]), filters)
    assert [row.mean_removed for row in audit.shapley_values().collect()] == [0.1] * 10
    with pytest.raises(ValueError, match="up to 8"):
        audit.steps()
    with pytest.raises(ValueError, match="1 to 10"):
        FilterAudit(
            documents, frame(SCHEMAS["labels"]), {**filters, "more": F.lit(True)}
        )


def test_query_matches_sql(spark, any_data):
    audit_df = queries.filter_interaction_audit(spark, any_data)
    assert_matches_sql(audit_df, any_data, queries.FILTER_INTERACTION_AUDIT_SQL)
