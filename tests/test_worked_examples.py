"""Check queries against hand-computed results on small datasets with nulls, duplicates and ties.

All names, letters, questions and response bodies are synthetic test data.
"""

import hashlib
import json
import math
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promptframe.cli import get_available_queries
from promptframe.sources.datasets import DIMENSION, SCHEMAS
from tests.support import to_multiset

MIDNIGHT = datetime(2025, 12, 1, tzinfo=UTC)
BEFORE_MIDNIGHT = MIDNIGHT - timedelta(microseconds=1)


def vector(first_component: float) -> list[float]:
    return [first_component] + [0.0] * (DIMENSION - 1)


def make_completion_response(text: str) -> str:
    return json.dumps({"candidates": [{"text": text}]})


LETTERS = [
    *[(1, "Elijah", "Kites ", "ELIJAH likes kites", " Kite,drum,kite,")] * 2,
    (2, "Elijah", "Kites ", None, "sled,ball"),
    (3, "Gabriel", None, "", None),
    (4, "elijah", None, "Love, Elijah", ""),
    (5, None, "Kites ", "No name here", "kite"),
    (6, "Émile\r", " ", "from émile ", "yo-yo"),
]
CALLS = [
    (1, "chat", 1, 504, 30, None, BEFORE_MIDNIGHT),
    *[(1, "chat", 2, 200, 10, '{"message": ""}', BEFORE_MIDNIGHT)] * 2,
    (1, "completion", 1, 500, None, make_completion_response("late"), MIDNIGHT),
    *[(1, "completion", 2, 200, None, '{"candidates": [', MIDNIGHT)] * 2,
    (9, "chat", 1, 200, 5, '{"message": "a"}', MIDNIGHT),
]
DESCRIPTIONS = [
    (1, "a", "one", vector(1)),
    (2, "a", "twin", vector(1)),
    (3, "a", None, vector(5)),
    (4, "a", "broken", vector(math.nan)),
    (5, "b", "", vector(0)),
]
QUESTIONS = [
    (10, "a", "near the twins", vector(0), 2, BEFORE_MIDNIGHT),
    (11, "a", "near the third", vector(6), 3, BEFORE_MIDNIGHT),
    (12, "a", "no vector", None, 1, BEFORE_MIDNIGHT),
    (13, "b", "no label", vector(9), None, BEFORE_MIDNIGHT),
    (14, "c", "unknown namespace", vector(0), 5, BEFORE_MIDNIGHT),
    (15, "a", "as near to all three", vector(3), 2, BEFORE_MIDNIGHT),
]
LISTING = [(1, "a", "Toys", False), (2, "a", "view", True), (3, "a", "kids", False)]
REPLIES = [
    (
        10,
        "completion",
        1,
        make_completion_response("SELECT * FROM older"),
        BEFORE_MIDNIGHT,
    ),
    *[
        (
            10,
            "completion",
            2,
            make_completion_response("SELECT 'from x' FROM `toys` JOIN a.kids"),
            BEFORE_MIDNIGHT,
        )
    ]
    * 2,
    (
        11,
        "completion",
        1,
        make_completion_response("WITH t AS (FROM view) SELECT * FROM t; FROM y"),
        BEFORE_MIDNIGHT,
    ),
    (12, "completion", 1, make_completion_response("Sorry."), BEFORE_MIDNIGHT),
    (
        13,
        "completion",
        1,
        make_completion_response("SELECT reflect('c', 'm') FROM toys"),
        BEFORE_MIDNIGHT,
    ),
    (15, "completion", 1, "{", BEFORE_MIDNIGHT),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes datasets to Parquet and collects a named query's results."""

    def run_query(query_name: str, **datasets: list[tuple]):
        for dataset_name, rows in datasets.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[dataset_name]))
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            pq.write_table(table, tmp_path / f"{dataset_name}.parquet")
        return to_multiset(get_available_queries()[query_name](spark, str(tmp_path)))

    return run_query


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("count_letters", [(7, 6)]),
        ("count_letters_of_kid", [(3,)]),
        ("count_letters_of_two_kids", [(4,)]),
        (
            "top_items_per_kid",
            [
                ("Elijah", 1, "kite", 2),
                ("Elijah", 2, "ball", 1),
                ("Elijah", 3, "drum", 1),
                ("Émile\r", 1, "yo-yo", 1),
            ],
        ),
        (
            "letter_prompt_adherence",
            [("Kites ", 3, 1, 1, 1), (None, 2, 1, 1, 0), (" ", 1, 0, 1, 0)],
        ),
    ],
)
def test_letter_reports(run, name, expected):
    assert run(name, wish_letters=LETTERS) == to_multiset(expected)


def test_list_reply_audit(run):
    replies = [
        (1, "names", "p", "1. Ann\r\n2. ann\n3. Bo, Cy\n4. Home Decor"),
        (2, "topics", "p", "1. HOME DECOR\n2. home decor \n3. Kites\n4."),
        (3, "topics", "p", None),
    ]
    expected = [(1, 4, 3, 97, 0), (2, 4, 2, 18, 2), (3, 0, 0, 20, 0)]
    assert run("list_reply_audit", list_replies=replies) == to_multiset(expected)


def test_generate_vocabulary(run):
    replies = [
        (1, "names", "p"),
        (2, "names", "p"),
        (3, "topics", "p"),
        (4, "names", None),
    ]
    name_hash, topic_hash = (
        hashlib.md5(payload).hexdigest() for payload in (b"p||1500", b"p|0.7|1500")
    )
    assert run("generate_vocabulary", list_replies=replies) == to_multiset(
        [
            ("names", "p", 0, name_hash[:16]),
            ("names", "p", 1, name_hash[16:24]),
            ("names", "p", 2, name_hash[24:]),
            ("topics", "p", 0, f"{topic_hash[:8]} {topic_hash[8:16]}"),
            ("topics", "p", 1, f"{topic_hash[16:24]}, {topic_hash[24:]}"),
        ]
    )


def test_pending_letter_requests(run):
    requests = [(1, "Ann", "Kites"), (2, "", "Kites"), (3, None, "Kites")]
    expected = [
        (1, "completion", 2, 200),
        (2, "chat", 0, None),
        (2, "completion", 0, None),
    ]
    actual = run(
        "pending_letter_requests", letter_requests=requests, letter_calls=CALLS
    )
    assert actual == to_multiset(expected)


def test_model_call_report(run):
    assert run("model_call_report", letter_calls=CALLS) == to_multiset(
        [
            (date(2025, 11, 30), "chat", 2, 1, 1, 1, 1, 20.0),
            (date(2025, 12, 1), "chat", 1, 1, 1, 0, 0, 5.0),
            (date(2025, 12, 1), "completion", 2, 1, 0, 0, 1, None),
        ]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "assemble_context",
            [
                (10, 2, "one \n twin"),
                (11, 2, "one"),
                (12, 0, None),
                (13, 1, ""),
                (14, 0, None),
                (15, 2, "one \n twin"),
            ],
        ),
        ("retrieval_hit_rate", [("a", 4, 1, 3, 0.25), ("c", 1, 0, 0, 0.0)]),
        ("retrieval_confusions", [("a", 2, 1, 2, 10)]),
    ],
)
def test_retrieval(run, name, expected):
    assert run(
        name, questions=QUESTIONS, embedded_descriptions=DESCRIPTIONS
    ) == to_multiset(expected)


def test_stale_question_contexts(run):
    changes = [
        *[(1, "c", "one", vector(1), "update_postimage", 2)] * 2,
        (1, "a", "one", vector(1), "delete", 1),
        (3, "a", None, vector(5), "delete", 1),
        (3, "a", None, vector(5.5), "insert", 1),
    ]
    datasets = {"embedded_descriptions": DESCRIPTIONS, "description_changes": changes}
    expected = [(10, 1, 2), (14, None, 1), (15, 1, 2)]
    assert run(
        "stale_question_contexts", questions=QUESTIONS, **datasets
    ) == to_multiset(expected)


def test_index_catalog_drift(run):
    listing = [
        *LISTING,
        (4, "a", "t4", False),
        (5, "a", "t5", False),
        (6, "a", "t6", False),
    ]
    changes = [
        (1, "a", "one", vector(1), "delete", 3),
        (1, "a", "late", vector(1), "update_postimage", 2),
        (6, "a", "sound", vector(1), "insert", 1),
    ]
    datasets = {"embedded_descriptions": DESCRIPTIONS, "description_changes": changes}
    drift_types = ["missing", "orphan", "no_text", "bad_vector", "moved"]
    expected = [
        (table_id, "a", drift_type)
        for table_id, drift_type in enumerate(drift_types, 1)
    ]
    assert run(
        "index_catalog_drift", catalog_listing=listing, **datasets
    ) == to_multiset(expected)


def test_sentence_search_context(run):
    describe_lines = [
        (1, 0, "price", "int"),
        (1, 0, "price", "int"),
        (1, 1, "", ""),
        (1, 2, "Owner", "x"),
    ]
    describe_lines += [(2, 0, "age", "int"), (3, 0, "age", "int")]
    questions = [
        (1, "a", "What AGE?"),
        (2, "a", "int"),
        (3, "a", "?"),
        (4, "a", None),
        (5, "b", "age"),
    ]
    toys_description, kids_description = (
        f"Table '{table}' has the following columns:\n- Column '{column}' with data type 'int'"
        for table, column in (("Toys", "price"), ("kids", "age"))
    )
    expected_contexts = [
        f"{kids_description} \n {toys_description}",
        f"{toys_description} \n {kids_description}",
        None,
        None,
        None,
    ]
    datasets = {
        "catalog_listing": LISTING,
        "describe_lines": describe_lines,
        "questions": questions,
    }
    assert run("sentence_search_context", **datasets) == to_multiset(
        enumerate(expected_contexts, 1)
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "sql_table_grounding",
            [
                (10, "toys", True),
                (10, "a.kids", True),
                (11, "view", False),
                (13, "toys", False),
            ],
        ),
        (
            "generated_sql_report",
            [("a", 4, 1, 1, 0, 1, 1), ("b", 1, 0, 0, 1, 0, 0), ("c", 1, 1, 0, 0, 0, 0)],
        ),
    ],
)
def test_generated_sql(run, name, expected):
    datasets = {
        "questions": QUESTIONS,
        "question_calls": REPLIES,
        "catalog_listing": LISTING,
    }
    assert run(name, **datasets) == to_multiset(expected)
