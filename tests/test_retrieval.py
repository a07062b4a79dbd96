"""Tests for retrieval from a changing index: parity with a Python reference, and shuffle size.

All descriptions, questions and vectors are synthetic.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from functools import partial

import numpy as np
import pytest

from promptframe.operators import neighbours, pruned_search, relational
from promptframe.operators.changes import EFFECTIVE_CHANGE_TYPES
from promptframe.plans import retrieval
from promptframe.session import session_settings
from promptframe.sources.datasets import SCHEMAS
from promptframe.workspace import materialize
from tests.support import to_multiset, shuffled_bytes

TABLE = SCHEMAS["embedded_descriptions"]
FEED = SCHEMAS["description_changes"]
QUESTIONS_SCHEMA = "question_id bigint, namespace string, query_vector array<float>, asked_at timestamp"
START = datetime(2025, 11, 1, tzinfo=UTC)
INVALID_VECTORS = [None, (1.0,), (math.nan, 0.0)]
LARGE_DIMENSION = 768
BLOCK_SIZES = [
    pytest.param(4096, id="by group"),
    pytest.param(16, id="by block"),
    pytest.param(90, id="by broadcast"),
]


def at_hour(hour):
    return START + timedelta(hours=hour)


def apply_changes(rows, changes):
    """Apply the changes and return each remaining row with the commit version that wrote it."""
    current = {row[0]: (*row, None) for row in rows}
    effective = [change for change in changes if change[4] in EFFECTIVE_CHANGE_TYPES]
    for change in sorted(
        effective,
        key=lambda change: (change[5], EFFECTIVE_CHANGE_TYPES.index(change[4])),
    ):
        current[change[0]] = None if change[4] == "delete" else (*change[:4], change[5])
    return [row for row in current.values() if row]


def nearest(question, rows):
    _, namespace, vector, _ = question
    if namespace is None or vector in INVALID_VECTORS:
        return None
    candidates = [
        row for row in rows if row[1] == namespace and row[3] not in INVALID_VECTORS
    ]
    return min(
        candidates, key=lambda row: (math.dist(vector, row[3]), row[0]), default=None
    )


def reference_stale_contexts(questions, rows, changes):
    updated_rows = apply_changes(rows, changes)
    for question in questions:
        old, new = (
            nearest(question, index) or [None] * 3 for index in (rows, updated_rows)
        )
        if (old[0], old[2]) != (new[0], new[2]):
            yield question[0], old[0], new[0]


def run_stale_contexts(frame, questions, rows, changes, dimension=2):
    tables = (
        frame(QUESTIONS_SCHEMA, *questions),
        frame(TABLE, *rows),
        frame(FEED, *changes),
    )
    return retrieval.find_stale_contexts(*tables, dimension)


def reference_retrieve_as_asked(questions, rows, changes):
    for question in questions:
        key, _, vector, asked_at = question
        index = apply_changes(
            rows, [change for change in changes if change[6] <= asked_at]
        )
        if hit := nearest(question, index):
            yield key, hit[0], hit[4], math.dist(vector, hit[3])


def run_retrieve_as_asked(frame, questions, rows, changes, dimension=2):
    tables = (
        frame(QUESTIONS_SCHEMA, *questions),
        frame(TABLE, *rows),
        frame(FEED, *changes),
    )
    return retrieval.retrieve_point_in_time(*tables, dimension)


@pytest.fixture
def odd_tables():
    """Return questions, rows and changes that cover edge cases.

    These include ties, nulls, duplicates, namespace changes and out-of-order timestamps.
    """
    rng = random.Random(7)

    def random_values():
        point = float(rng.randrange(12)), float(rng.randrange(12))
        return (
            rng.choice(["hot"] * 8 + ["cold", None]),
            rng.choice([None, "", "a"]),
            rng.choice([point] * 20 + INVALID_VECTORS),
        )

    questions = [
        (key, *random_values()[::2], at_hour(rng.randrange(9))) for key in range(88)
    ]
    rows = [(key, *random_values()) for key in range(250)]
    changes = [
        (key, *random_values(), change_type, version, at_hour(rng.randrange(9)))
        for key in range(100, 300)
        for version in range(3)
        for change_type in (*EFFECTIVE_CHANGE_TYPES, "update_preimage", None)
        if rng.random() < 0.2
    ]
    questions.append((-1, "unknown", (0.0, 0.0), START))
    return questions, rows + rows[::9], rng.sample(changes * 2, 2 * len(changes))


@pytest.fixture
def wide_tables():
    """Return tables of incompressible vectors (10% of rows updated) and the total vector bytes."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(420, LARGE_DIMENSION)).tolist()
    questions = [
        (key, f"n{key % 5}", vectors.pop(), at_hour(key % 3)) for key in range(200)
    ]
    rows = [(key, f"n{key % 5}", "old", vectors.pop()) for key in range(200)]
    changes = [
        (*row[:2], "new", vectors.pop(), "insert", 1, at_hour(1)) for row in rows[:20]
    ]
    return questions, rows, changes, 420 * LARGE_DIMENSION * 4


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_stale_contexts_match_reference(frame, odd_tables, monkeypatch, block_rows):
    search = partial(neighbours.with_nearest, block_rows=block_rows)
    monkeypatch.setattr(pruned_search, "with_nearest", search)
    assert to_multiset(run_stale_contexts(frame, *odd_tables)) == to_multiset(
        reference_stale_contexts(*odd_tables)
    )


def test_stale_contexts_use_pruned_search_for_large_namespace(
    frame, odd_tables, monkeypatch, caplog
):
    questions, rows, changes = odd_tables
    tables = (
        [(key, *row[1:]) for key, row in enumerate(questions * 3)],
        rows[:250],
        changes,
    )
    search = partial(pruned_search.search_exactly, prune_from=100)
    monkeypatch.setattr(retrieval, "search_exactly", search)
    with caplog.at_level("INFO", pruned_search.logger.name):
        assert to_multiset(run_stale_contexts(frame, *tables)) == to_multiset(
            reference_stale_contexts(*tables)
        )
    assert "candidates lie in" in caplog.text


def test_stale_contexts_handle_null_and_duplicate_ids(frame):
    near, far = (0.0, 0.0), (5.0, 0.0)
    questions = [
        (1, "a", near, START),
        *[(2, "b", near, START)] * 2,
        (None, "b", near, START),
    ]
    rows = [(None, "a", "x", near), (1, "a", "x", far), *[(2, "b", "x", near)] * 2]
    changes = [(key, "a", "x", near, "delete", None, None) for key in (None, 2)]
    assert to_multiset(
        run_stale_contexts(frame, questions, rows, changes)
    ) == to_multiset([(1, None, 1), *[(2, 2, None)] * 4])


def test_stale_contexts_handle_empty_tables(frame):
    questions = [(1, "a", (0.0, 0.0), START)]
    rows = [(7, "a", "x", (1.0, 1.0))]
    changes = [(*rows[0], "insert", 1, START)]
    assert to_multiset(
        run_stale_contexts(frame, questions, [], changes)
    ) == to_multiset([(1, None, 7)])
    assert (
        run_stale_contexts(frame, questions, rows, []).isEmpty()
        and run_stale_contexts(frame, [], rows, changes).isEmpty()
    )


def test_stale_contexts_shuffle_each_stored_vector_once(
    spark, frame, wide_tables, monkeypatch
):
    *tables, vector_bytes = wide_tables
    materialized_dfs = []

    def recording_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(retrieval, "materialize", recording_materialize)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = run_stale_contexts(frame, *tables, LARGE_DIMENSION)
        assert result_df.collect()
    assert (
        vector_bytes
        < sum(map(shuffled_bytes, [*materialized_dfs, result_df]))
        < 1.3 * vector_bytes
    )


@pytest.mark.parametrize(
    "copies_share", [0, 1], ids=["copies dropped first", "copies taken along"]
)
@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_point_in_time_retrieval_matches_reference(
    frame, odd_tables, monkeypatch, block_rows, copies_share
):
    search = partial(neighbours.with_nearest, block_rows=block_rows)
    monkeypatch.setattr(retrieval, "with_nearest", search)
    monkeypatch.setattr(relational, "FEW_COPIES_SHARE", copies_share)
    assert to_multiset(run_retrieve_as_asked(frame, *odd_tables)) == to_multiset(
        reference_retrieve_as_asked(*odd_tables)
    )


def test_point_in_time_retrieval_handles_null_and_duplicate_ids(frame):
    near, far = (0.0, 0.0), (5.0, 0.0)
    questions = [
        (1, "a", near, START),
        *[(2, "a", near, at_hour(2))] * 2,
        (None, "b", near, START),
    ]
    questions.append((3, "b", near, None))
    rows = [(None, "a", None, near), *[(1, "a", "x", far)] * 2, (2, "b", "x", near)]
    changes = [
        (*rows[0], "delete", 1, at_hour(1)),
        (2, "b", None, far, "insert", None, None),
    ]
    # With a null timestamp, a question matches nothing and a change supersedes no earlier version.
    expected = [(1, None, None, 0.0), *[(2, 1, None, 5.0)] * 2, (None, 2, None, 0.0)]
    assert to_multiset(
        run_retrieve_as_asked(frame, questions, rows, changes)
    ) == to_multiset(expected)


def test_point_in_time_retrieval_handles_empty_tables(frame):
    questions = [(1, "a", (0.0, 0.0), START)]
    rows = [(7, "a", "x", (3.0, 4.0))]
    changes = [(*rows[0], "insert", 1, START)]
    assert to_multiset(
        run_retrieve_as_asked(frame, questions, [], changes)
    ) == to_multiset([(1, 7, 1, 5.0)])
    assert to_multiset(
        run_retrieve_as_asked(frame, questions, rows, [])
    ) == to_multiset([(1, 7, None, 5.0)])
    assert run_retrieve_as_asked(frame, [], rows, changes).isEmpty()


def test_point_in_time_retrieval_shuffles_each_vector_once(
    spark, frame, wide_tables, monkeypatch
):
    questions, rows, changes, vector_bytes = wide_tables
    materialized_dfs = []

    def recording_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    # A namespace's row versions fill exactly one block; the two duplicates must not add another.
    search = partial(neighbours.with_nearest, block_rows=44)
    monkeypatch.setattr(retrieval, "with_nearest", search)
    monkeypatch.setattr(retrieval, "materialize", recording_materialize)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = run_retrieve_as_asked(
            frame, questions, rows, changes + changes[:2], LARGE_DIMENSION
        )
        assert len(result_df.collect()) == len(questions)
    assert (
        vector_bytes
        < sum(map(shuffled_bytes, [*materialized_dfs, result_df]))
        < 1.2 * vector_bytes
    )
