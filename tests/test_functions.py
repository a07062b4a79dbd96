"""Tests for column expressions on hand-written cases. All model responses and bodies are synthetic."""

import json
import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promptframe.functions import lists, prompts, responses, sql_text, vectors
from promptframe.functions.common import utc_date, words
from promptframe.session import create_arrow_dataframe, session_settings


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_arrow_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_numbered_items_match_anywhere_in_text(spark):
    cases = {
        "Sure!\n1. Ann\n2.Bo\n2. Ann": ["Ann", "Bo", "Ann"],
        "Rated 3.5 stars": ["5 stars"],
        "1.\nAnn": ["Ann"],
        "1. Ann\r\n2. Bo": ["Ann\r", "Bo"],
        "１２.\xa0Ann 2. Bo": ["Ann 2. Bo"],
        "1) Ann": [],
        "7.": [""],
        None: None,
    }
    assert_expression_results(spark, lists.extract_numbered_items("x"), cases)


def test_anchored_items_match_only_at_line_start(spark):
    cases = {
        "Rated 3.5 stars": [],
        " 1. Ann": [],
        "x\r1. Ann": [],
        "x\u20281. Ann": [],
        "1.\nAnn\n22. Bo": ["Ann", "Bo"],
    }
    assert_expression_results(
        spark, lists.extract_numbered_items("x", anchored=True), cases
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("1２. \n\r\t\x1c\x85\xa0a,", max_size=30), min_size=20, max_size=40
    )
)
def test_numbered_items_match_python_regex(spark, texts):
    expected = [re.findall(r"\d+\.\s*([^\n]*)", text) for text in texts]
    assert (
        evaluate_expression(spark, lists.extract_numbered_items("x"), texts) == expected
    )


def test_split_names_splits_on_commas_and_removes_only_spaces(spark):
    cases = {
        "1. Ula Vel, Osk\n2. \tBo,\r": ["UlaVel", "Osk", "Bo", "\r"],
        "no list": [],
    }
    assert_expression_results(
        spark, lists.split_names(lists.extract_numbered_items("x")), cases
    )


def test_template_values_are_inserted_literally(spark):
    cases = {"{x} %s $1 \\n": "{a} {x} %s $1 \\n!", "": "{a} !", None: None}
    assert_expression_results(spark, prompts.fill_template("{{a}} {x}!"), cases)


@pytest.mark.parametrize("template", ["{}", "{x:>5}", "{x!r}"])
def test_template_rejects_unnamed_or_formatted_placeholders(spark, template):
    with pytest.raises(ValueError, match="plain names"):
        prompts.fill_template(template)


def test_null_input_returns_null_prompt(spark):
    instruction_col = prompts.instruction_prompt("{S}", F.col("x"))
    assert_expression_results(
        spark,
        instruction_col,
        {"u": "[INST] <<SYS>>\n{S}\n<</SYS>>\nu [/INST]\n", None: None},
    )
    messages_col = prompts.chat_messages("S", F.col("x"))
    assert_expression_results(
        spark, messages_col, {"u": [("system", "S"), ("user", "u")], None: None}
    )


def test_extract_chat_text_requires_valid_json_with_string_message(spark):
    cases = {
        ' {"message": " hi\\n\\ud83c\\udf81"}\n': " hi\n🎁",
        '{"message": ""}': "",
        '{"message": "null"}': "null",
        '{"message": null}': None,
        '{"message": 5}': None,
        '{"message": {"a": "b"}}': None,
        '{"message": "cut': None,
        '{"message": "a"} trailing': None,
        '{"message": "a"}]': None,
        '{"message": "a"}, 1': None,
        '{"message": "a"},"end of response body"': None,
        '{"message": "a"},{"mark": "x"}]': None,
        '{"message": "hi", "meta": {"a": 1, "a": 2}}': "hi",
        '{"message": 5, "meta": {"a": 1, "a": 2}}': None,
        '{"message": "hi", "meta": {"a": 1, "a": 2}} x': None,
        '{"message": "hi", "meta": NaN}': None,
        '[{"message": "a"}]': None,
        "{'message': 'a'}": None,
        "<html>": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, responses.extract_chat_text("x"), cases)


def test_extract_completion_text_uses_only_first_candidate(spark):
    cases = {
        json.dumps({"candidates": [{"text": "a"}, {"text": "b"}]}): "a",
        json.dumps({"candidates": [{"text": "a"}, 7]}): "a",
        json.dumps({"candidates": [{}, {"text": "b"}]}): None,
        json.dumps({"candidates": {"text": "a"}}): None,
        json.dumps({"candidates": []}): None,
        '{"candidates": [{"text": "a", "metadata": {"n": 1, "n": 2}}]}': "a",
    }
    assert_expression_results(spark, responses.extract_completion_text("x"), cases)


def test_extract_embedding_requires_numeric_array(spark):
    cases = {
        '{"embeddings": [1, -0.5, 2e0]}': [1.0, -0.5, 2.0],
        '{"embeddings": ["1"]}': None,
        '{"embeddings": [1]} x': None,
        '{"embeddings": null}': None,
    }
    assert_expression_results(spark, responses.extract_embedding("x"), cases)


def test_extract_sql_truncates_at_first_semicolon(spark):
    cases = {
        "SELECT 1\nFROM t; Hope that helps": "SELECT 1 FROM t",
        "```sql\nSELECT 1;\n```": "sql SELECT 1",
        "SELECT 'a;b'": "SELECT 'a",
        ";": "",
        None: None,
    }
    assert_expression_results(spark, sql_text.extract_sql("x"), cases)


def test_extract_sql_robust_handles_code_fences_quotes_and_comments(spark):
    cases = {
        "Sure; here:\n```SQL\nSELECT 1\nFROM t;\n```\n```SELECT 2```": "SELECT 1\nFROM t",
        "```SELECT 1": "SELECT 1",
        'SELECT \'a;b\', "c\\";", `d;\\`; x': 'SELECT \'a;b\', "c\\";", `d;\\`',
        "SELECT 1 -- it's; fine\n- 2 /* ; */ / 3; x": "SELECT 1 -- it's; fine\n- 2 /* ; */ / 3",
        "SELECT 'open; still\\": "SELECT 'open; still\\",
        "SELECT /*/ ; open": "SELECT /*/ ; open",
        "```sql\n;```": None,
        None: None,
    }
    assert_expression_results(spark, sql_text.extract_sql_robust("x"), cases)


def test_long_responses_are_parsed_in_full(spark):
    statement = "SELECT " + "'a\\';', " * 100_000 + "'" + "\\'x" * 100_000 + "' FROM t"
    assert evaluate_expression(
        spark, sql_text.extract_sql_robust("x"), [statement + "; x"]
    ) == [statement]
    assert evaluate_expression(
        spark, sql_text.classify_sql("x"), [statement + " delete"]
    ) == ["writes"]


def test_classify_sql_returns_expected_categories(spark):
    cases = {
        None: "empty",
        " 'x' -- select": "empty",
        "DROP TABLE t": "not_query",
        "selection": "not_query",
        "WITH a AS (SELECT 1) insert INTO t SELECT reflect(1)": "writes",
        "SELECT Java_Method('a', 'b')": "unsafe",
        "SELECT `REFLECT`('a', 'b')": "unsafe",
        "SELECT TRANSFORM(a) USING 'cat' FROM t": "unsafe",
        "SELECT * FROM parquet.`/no/such": "unsafe",
        "/* delete */ (select 'insert', \"`/`\", `update`, last_update FROM t)": "ok",
        "SELECT transform(a, x -> x / 2) FROM t": "ok",
    }
    assert_expression_results(spark, sql_text.classify_sql("x"), cases)


def test_starts_like_query_requires_leading_select_or_with(spark):
    cases = {
        "  sElEcT 1": True,
        "WITH\nx": True,
        "sql SELECT 1": False,
        "SELECT": False,
    }
    assert_expression_results(
        spark, sql_text.starts_like_query(F.col("x")), {**cases, None: False}
    )


def test_extract_table_names_returns_referenced_tables(spark):
    cases = {
        "WITH b AS (SELECT 1 FROM `A`.`T`) SELECT * FROM b JOIN  u JOIN u": [
            "a.t",
            "u",
        ],
        "SELECT 'from x', valid_from y FROM (SELECT 1)": [],
    }
    assert_expression_results(spark, sql_text.extract_table_names("x"), cases)


def test_vector_validation_reports_error_reasons(spark):
    values = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, -math.inf],
        [0, 0],
    ]
    expected_reasons = ["no_vector", *["wrong_length"] * 2, *["bad_number"] * 4, None]
    assert (
        evaluate_expression(
            spark, vectors.vector_error_reason("x", 2), values, "array<float>"
        )
        == expected_reasons
    )
    valid_flags = evaluate_expression(
        spark, vectors.is_valid_vector("x", 2), values, "array<float>"
    )
    assert valid_flags == [reason is None for reason in expected_reasons]


def test_words_tokenizes_only_ascii_alphanumerics(spark):
    assert_expression_results(
        spark, words("x"), {"Café_No2 \N{KELVIN SIGN}X": ["caf", "no2", "x"], "未": []}
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 11, 1, 23, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = evaluate_expression(spark, utc_date("x"), timestamps, "timestamp")
    assert dates == [date(2025, 11, 1), date(1969, 12, 31)]
