"""Tests for validating and executing generated SQL. All questions and statements are synthetic."""

import json
import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from promptframe.models.calls import CallPolicy, ModelCallError
from promptframe.models.lexical import WordCountEmbedder
from promptframe.models.offline import ScriptedClient, item_client
from promptframe.operators.inference import ClientModel
from promptframe.plans import answering, grading, sql_generation
from promptframe.plans.indexing import index_catalog
from promptframe.plans.letter_questions import LetterModels, answer_from_letters
from promptframe.queries import wishes_namespace
from promptframe.queries import text_to_sql as queries
from promptframe.queries.settings import FeedbackCheckingModel
from promptframe.session import session_settings
from promptframe.sources import statement_runner
from promptframe.sources.datasets import SCHEMAS
from promptframe.sources.live_catalog import snapshot_namespace
from promptframe.sources.query_guard import QueryGuard, QueryRejectedError
from promptframe.sources.statement_runner import StatementRunner
from promptframe.sources.tables import create_table
from promptframe.workspace import create_temp_namespace
from tests.support import CallLog, to_multiset, run_duckdb

EMBEDDER = WordCountEmbedder()
TOYS = [("kite", 2), ("drum", None), ("Sled", 1)]


@pytest.fixture(scope="module")
def shop(spark):
    namespace = create_temp_namespace(spark, "shop")
    toys_df = spark.createDataFrame(TOYS, "toy string, stock int")
    create_table(toys_df, f"{namespace}.toys", "Toys in stock")
    create_table(spark.range(3), f"{namespace}.wages", "What the helpers earn")
    return namespace


@pytest.fixture(scope="module")
def guard(spark, shop):
    return QueryGuard(spark, shop, include=["toys"], known_as="town.store")


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "toys",
        "DROP TABLE {shop}.toys",
        "SELECT 1; DROP TABLE {shop}.toys",
        "SELECT 1) UNION (SELECT 2",
        "WITH a AS (SELECT 'x', 1) INSERT INTO {shop}.toys SELECT * FROM a",
        "FROM toys INSERT INTO {shop}.toys SELECT *",
        "EXECUTE IMMEDIATE 'SELECT 1'",
        "SELECT * FROM wages",
        "SELECT (SELECT max(id) FROM {shop}.wages) FROM toys",
        "SELECT * FROM (WITH wages AS (SELECT 1) SELECT * FROM wages), wages",
        "WITH wages AS (SELECT * FROM wages) SELECT * FROM wages",
        "SELECT * FROM parquet.`/no/such/folder`",
        "SELECT * FROM text.relative_folder",
        "SELECT * FROM IDENTIFIER('wa' || 'ges')",
        "SELECT IDENTIFIER('re' || 'flect')('java.lang.Math', 'abs', -1)",
        "SELECT `Reflect` /* hidden */ ('java.lang.Math', 'abs', -1)",
        "SELECT r'\\', java_method('java.lang.Math', 'abs', -1) --'",
        "VALUES (try_reflect('java.lang.Math', 'abs', -1))",
        "SELECT max(1) OVER w WINDOW w AS (ORDER BY reflect('java.lang.Math', 'random'))",
        "WITH a AS (SELECT max(1) OVER w WINDOW w AS (ORDER BY java_method('a', 'b'))) FROM a",
        "SELECT (SELECT max(1) OVER w WINDOW w AS (ORDER BY (SELECT max(id) FROM {shop}.wages)))",
        "SELECT * FROM town.store.wages",
        "SELECT * FROM elsewhere.store.toys",
        "SELECT * FROM spark_catalog.{shop}.wages",
        "SELECT ${spark.app.name}",
        "SELECT TRANSFORM(toy) USING 'cat' FROM toys",
        "FROM toys MAP toy USING 'cat'",
        "SELECT '${env:HOME}'",
        "SELECT * FROM {shop}.toys WITH (path = '/no/such/folder')",
        "SELECT * FROM STREAM({shop}.toys)",
        "SELECT * FROM python_worker_logs()",
    ],
)
def test_guard_rejects_invalid_or_unsafe_statements(guard, shop, statement):
    with pytest.raises(QueryRejectedError):
        guard.query(statement.replace("{shop}", shop))


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "SELECT toy FROM TOYS ORDER BY toy DESC -- a comment",
            ["kite", "drum", "Sled"],
        ),
        (
            "SELECT 'drop; reflect(' AS `delete` FROM {shop}.toys LIMIT 1",
            ["drop; reflect("],
        ),
        ("WITH a AS (FROM toys), b AS (FROM a) SELECT (SELECT count(*) FROM b)", [3]),
        (
            "WITH toys AS (SELECT * FROM toys WHERE stock > 1) SELECT toy FROM toys",
            ["kite"],
        ),
        ("SELECT * FROM explode(array(7)), range(1)", [7]),
        ("(SELECT sum(stock) OVER w FROM toys WINDOW w AS (ORDER BY toy))", [1, 1, 3]),
        (
            "WITH r AS (SELECT rank() OVER w AS n FROM toys WINDOW w AS (ORDER BY toy))"
            " SELECT max(n) FROM r",
            [3],
        ),
        ("SELECT count(*) FROM town.store.toys", [3]),
        ("SELECT max(store.toys.stock) FROM `Store` . `toys`", [2]),
        ("SELECT max('store.toys') FROM spark_catalog.{shop}.toys", ["store.toys"]),
        ("SELECT count(*) FROM toys WHERE toy LIKE '%${%'", [0]),
        ("SELECT '${name} ${spark.app.name}'", ["${name} ${spark.app.name}"]),
    ],
)
def test_guard_allows_safe_queries(guard, shop, statement, expected):
    assert [
        row[0] for row in guard.query(statement.replace("{shop}", shop)).collect()
    ] == expected


def test_temp_view_cannot_shadow_table(spark, guard):
    spark.range(99).createTempView("toys")
    try:
        assert guard.query("SELECT * FROM toys").count() == 3
    finally:
        spark.catalog.dropTempView("toys")


def test_answer_question_defaults_to_current_namespace(spark, shop, tmp_path):
    log = CallLog(tmp_path / "calls")

    def client(request):
        log.add(request.temperature)
        return "Sure:\n```sql\nSELECT sum(stock)\nFROM toys;\n```"

    spark.catalog.setCurrentDatabase(shop)
    try:
        answer = answering.answer_question(
            spark, "Toys in stock?", EMBEDDER, ClientModel(client)
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert answer.rows.first() == (3,)
    assert answer.sql == "SELECT sum(stock)\nFROM toys"
    assert answer.context.startswith("Table name: toys\n")
    assert log.entries() == [0.0]


def test_retrieval_uses_persisted_index(spark, shop, namespace):
    index = index_catalog(*snapshot_namespace(spark, shop), EMBEDDER, namespace)
    model = ClientModel(
        ScriptedClient("Table name: wages", "SELECT max(id) FROM wages")
    )
    answer = answering.answer_question(
        spark, "Helpers earn?", EMBEDDER, model, shop, index=index
    )
    assert answer.rows.first() == (2,)


@pytest.mark.parametrize(
    ("question", "client", "error"),
    [
        ("Toys?", ScriptedClient("", "DELETE FROM toys"), QueryRejectedError),
        ("Toys?", ScriptedClient("no such context", ""), ModelCallError),
        ("???", ScriptedClient("", "SELECT 1"), LookupError),
    ],
)
def test_unanswerable_question_raises_specific_error(
    spark, shop, question, client, error
):
    model = ClientModel(client, CallPolicy(on_failure="record"))
    with pytest.raises(error):
        answering.answer_question(spark, question, EMBEDDER, model, shop)


def test_failed_statement_does_not_abort_batch(
    spark, frame, shop, guard, namespace, tmp_path
):
    expected_by_sql = {
        "SELECT toy, stock, stock FROM toys": (3, "Sled|1|1\ndrum|NULL|NULL\nkite|2|2"),
        " SELECT toy FROM toys WHERE false": (0, ""),
        "SELECT toy FROM toys WHERE false ": (0, ""),
        "SELECT stock / 0 FROM toys": "DIVIDE_BY_ZERO",
        "SELECT colour FROM toys": "UNRESOLVED_COLUMN",
        f"TRUNCATE TABLE {shop}.toys": "not one query",
        None: "no statement",
    }
    runner = StatementRunner(guard, str(tmp_path))
    statements_df = frame("sql_text string", *zip(expected_by_sql))
    answers = answering.execute_statements(
        statements_df, runner, f"{namespace}.answers"
    ).collect()
    assert len(answers) == len(expected_by_sql)
    for row in answers:
        if row.answered:
            assert (row.result_rows, row.result) == expected_by_sql[row.sql_text]
        else:
            assert expected_by_sql[row.sql_text] in row.failure
            assert (row.result_rows, row.result) == (None, None)
    assert to_multiset(spark.table(f"{shop}.toys")) == to_multiset(TOYS)


def test_equivalent_statements_execute_once(frame, guard, shop, tmp_path):
    variants_by_result = {
        "kite": [
            "SELECT toy FROM toys WHERE toy = 'kite'",
            "select  TOY as gift\nfrom Toys t -- one of them\nwhere t.toy='kite'",
            f"SELECT toy FROM {shop}.toys WHERE 'kite' = toy",
            "SELECT toy FROM town.store.toys WHERE (toy = 'kite')",
        ],
        "": ["SELECT toy FROM toys WHERE toy = 'Kite'"],
        "3": ["SELECT count(*) AS n FROM toys", "SELECT COUNT(1) total FROM toys"],
        "2": ["SELECT count(stock) AS n FROM toys"],
        None: ["SELECT stock / 0 FROM toys", "SELECT STOCK/0 AS ratio FROM toys"],
    }
    expected = {
        sql: result
        for result, variants in variants_by_result.items()
        for sql in variants
    }
    runner = StatementRunner(guard, str(tmp_path))
    statements = list(expected)
    runs = [
        runner.run(frame("sql_text string", *zip(batch)))
        for batch in (statements[::2], statements[1::2])
    ]
    answers_df = runner.with_answers(runs[0].union(runs[1]))
    assert dict(answers_df.select("sql_text", "result").collect()) == expected
    assert len(list(tmp_path.glob("*/answers/*"))) == len(variants_by_result)


def test_evicted_or_nondeterministic_plans_are_not_reused(spark):
    cache = statement_runner.PlanCache(capacity=2)
    expressions = ["1", "2", "1 AS one", "3", "2 AS two", "rand()", "rand() AS again"]
    owners = [cache.claim(spark.sql(f"SELECT {expr}"), expr) for expr in expressions]
    assert owners == ["1", "2", "1", *expressions[3:]]


def test_large_result_is_not_truncated(frame, guard, tmp_path):
    runner = StatementRunner(guard, str(tmp_path))
    large_result_sql = "SELECT lpad(id % 350, 99999, '0') FROM range(700)"
    answers_df = runner.with_answers(
        runner.run(frame("sql_text string", (large_result_sql,)))
    )
    assert answers_df.select("answered", "result_rows", F.length("result")).first() == (
        True,
        700,
        70_000_000 - 1,
    )


def test_result_exceeding_cell_size_limit_fails(
    spark, frame, guard, tmp_path, monkeypatch
):
    monkeypatch.setattr(statement_runner, "MAX_CELL_BYTES", 100)
    runner = StatementRunner(guard, str(tmp_path))
    executed_df = runner.run(frame("sql_text string", ("SELECT * FROM range(500)",)))
    answer = runner.with_answers(executed_df).first()
    assert (answer.answered, answer.result_rows, answer.result) == (False, None, None)
    assert "too large" in answer.failure
    assert spark.read.parquet(answer.result_path).count() == 500


def test_time_limit_is_read_from_session_config(spark, small_data):
    with session_settings(spark, {wishes_namespace.TIME_LIMIT_SETTING: "1.5"}):
        assert (
            wishes_namespace.create_statement_runner(spark, small_data).time_limit
            == 1.5
        )


def test_statement_is_cancelled_on_timeout(frame, guard, tmp_path):
    runner = StatementRunner(guard, str(tmp_path), time_limit=2)
    slow_query_df = frame(
        "sql_text string", ("SELECT max(hash(id)) FROM range(100000000000)",)
    )
    assert "cancelled" in runner.with_answers(runner.run(slow_query_df)).first().failure


def test_failed_statement_is_retried_with_error_feedback(
    frame, guard, namespace, tmp_path
):
    def client(request):
        has_feedback = (
            "SELECT amount FROM toys" in request.prompt
            and "UNRESOLVED" in request.prompt
        )
        if "hopeless" in request.prompt or (
            "hard" in request.prompt and not has_feedback
        ):
            return "SELECT amount FROM toys"
        return "SELECT max(stock) FROM toys"

    questions = ["easy", "hard", "hopeless", None]
    answers_df = answering.answer_questions(
        frame("question_id int, question string", *enumerate(questions)),
        EMBEDDER,
        ClientModel(client),
        StatementRunner(guard, str(tmp_path)),
        f"{namespace}.answers",
    )
    results_df = answers_df.select("question", "tries", "result")
    assert to_multiset(results_df) == to_multiset(
        zip(questions, [1, 2, 3, 0], ["2", "2", None, None])
    )


def test_accepted_questions_are_not_retried(frame, tmp_path):
    log = CallLog(tmp_path / "calls")

    def client(request):
        log.add(request.prompt)
        should_answer = (
            "easy" in request.prompt
            or "hard" + sql_generation.RETRY_REMINDER in request.prompt
        )
        return "SELECT\n1" if should_answer else "No idea"

    rows = [(key, text, "tables") for key, text in enumerate(["easy", "hard", "never"])]
    questions_df = frame(
        "question_id int, question string, context string", *rows, (3, "easy", None)
    )
    results_df = sql_generation.retry_until_accepted(
        questions_df, ClientModel(client), max_rounds=3
    )
    assert to_multiset(results_df) == to_multiset(
        zip(range(4), [1, 2, 3, 0], ["SELECT\n1", "SELECT\n1", None, None])
    )
    assert len(log.entries()) == 6


def test_each_retry_round_makes_one_model_call(frame, tmp_path):
    log = CallLog(tmp_path / "calls")

    def client(request):
        log.add(request.prompt)
        return "SELECT 1" if len(log.entries()) == 9 else "No idea"

    questions_df = frame(
        "question_id int, question string, context string", (1, "q", "c")
    )
    results_df = sql_generation.retry_until_accepted(
        questions_df, ClientModel(client), max_rounds=None
    )
    assert (
        to_multiset(results_df) == to_multiset([(1, 9, "SELECT 1")])
        and len(log.entries()) == 9
    )


def test_reply_without_sql_adds_feedback_to_prompt(frame, guard, namespace, tmp_path):
    model = ClientModel(
        lambda request: "SELECT 1" if "no statement" in request.prompt else ""
    )
    questions_df = frame("question_id int, question string", (1, "toys"))
    runner = StatementRunner(guard, str(tmp_path))
    answers_df = answering.answer_questions(
        questions_df, EMBEDDER, model, runner, f"{namespace}.answers"
    )
    assert to_multiset(answers_df.select("tries", "result")) == to_multiset([(2, "1")])


def test_unlimited_repair_stops_on_success_or_exhausted_replies(
    frame, guard, namespace, tmp_path
):
    statements = [
        "SELECT a",
        "SELECT b",
        *["SELECT a"] * 50,
        "SELECT c",
        "SELECT 7",
        "SELECT 8",
    ]
    logged_calls = [
        (key, "completion", attempt, json.dumps({"candidates": [{"text": text}]}), None)
        for key, replies in ((1, statements), (2, statements[:30]))
        for attempt, text in enumerate(replies, 1)
    ]
    replay_model = sql_generation.replay_logged_attempts(
        frame(SCHEMAS["question_calls"], *logged_calls)
    )
    answers_df = answering.answer_questions(
        frame("question_id bigint, question string", (1, "toys"), (2, "toys")),
        EMBEDDER,
        FeedbackCheckingModel(replay_model),
        StatementRunner(guard, str(tmp_path)),
        f"{namespace}.answers",
        max_tries=None,
    )
    assert to_multiset(answers_df.select("tries", "result")) == to_multiset(
        [(54, "7"), (30, None)]
    )


def test_feedback_checking_model_requires_sql_and_error_in_prompt(frame):
    prompts = ["SELECT a gave no column", "SELECT a", "no column"]
    schema = "text string, sql_text string, failure string"
    prompts_df = frame(
        schema, *((prompt, "SELECT a", "no column") for prompt in prompts)
    )
    model = FeedbackCheckingModel(ClientModel(lambda request: "mended"))
    replies_df = model.reply(prompts_df, F.col("text")).select(
        "reply", F.isnull("error")
    )
    assert to_multiset(replies_df) == to_multiset(
        [("mended", True), (None, False), (None, False)]
    )


def test_statements_are_graded_by_result_set(frame, guard, tmp_path):
    reference_queries = {
        "stock": "SELECT toy, stock FROM toys",
        "none": "SELECT 1 WHERE false",
    }
    cases = [
        ("STOCK?", "SELECT toy AS a, string(stock) FROM toys ORDER BY 2", "correct"),
        ("none in stock", "FROM toys UNION ALL FROM toys", "wrong"),
        ("stock", "SELECT toy, coalesce(string(stock), 'NULL') FROM toys", "wrong"),
        ("stock", "SELECT stock, toy FROM toys", "wrong"),
        ("none", "SELECT toy FROM toys LIMIT 0", "correct"),
        (None, "SELECT 1", "unchecked"),
        ("stock", "DROP TABLE toys", "failed"),
        ("other", None, "failed"),
    ]
    cases_df = frame("question string, sql_text string", *(case[:2] for case in cases))
    runner = StatementRunner(guard, str(tmp_path))
    matched_df = cases_df.withColumn(
        "trusted_sql", grading.match_reference_query("question", reference_queries)
    )
    assert to_multiset(
        grading.grade_statements(matched_df, runner).drop("trusted_sql", "failure")
    ) == to_multiset(cases)
    with pytest.raises(ValueError, match="trusted query"):
        grading.grade_statements(
            cases_df.withColumn("trusted_sql", F.lit("FROM wages")), runner
        )


def test_answers_question_from_sqlite_database(spark, namespace, tmp_path):
    path = str(tmp_path / "shop.sqlite")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.executescript(
            "CREATE TABLE sleds (price INT); INSERT INTO sleds VALUES (3), (4);"
        )
    sql = f"SELECT sum(price) FROM spark_catalog.{namespace}.sleds"
    model = ClientModel(ScriptedClient("Table name: sleds", sql))
    answer = answering.answer_from_database(
        spark, path, namespace, "Sleds?", EMBEDDER, model
    )
    assert (answer.sql, answer.rows.first()) == (sql, (7,))
    assert spark.table(f"{namespace}.description_index").count() == 1


def test_replays_long_sequences_of_logged_failures(frame):
    valid_response = '{"candidates": [{"text": "SELECT 1"}]}'
    logged_calls = [
        (
            key,
            "completion",
            2 * round_no,
            valid_response if key == 1 and round_no >= 77 else None,
            None,
        )
        for key in (1, 2)
        for round_no in range(1, 101)
    ]
    model = sql_generation.replay_logged_attempts(
        frame(SCHEMAS["question_calls"], *logged_calls)
    )
    schema = "question_id bigint, question string, context string"
    questions_df = frame(schema, (1, "q", "c"), (2, "q", "c"))
    results_df = sql_generation.retry_until_accepted(
        questions_df, model, max_rounds=None
    )
    assert to_multiset(results_df) == to_multiset([(1, 77, "SELECT 1"), (2, 100, None)])


def duckdb_answer(data_dir, statement):
    """Run a statement from the test datasets in DuckDB and return (row count, formatted rows).

    Return None if the statement is not a query or fails to run.
    """
    tokens = (statement or "").lower().split()
    if tokens[:1] not in (["select"], ["with"]) or "insert" in tokens:
        return None
    try:
        rows = run_duckdb(data_dir, statement).fetchall()
    except Exception:
        return None
    lines = sorted(
        "|".join("NULL" if cell is None else str(cell) for cell in row) for row in rows
    )
    return len(rows), "\n".join(lines)


def test_batch_answers_match_duckdb(spark, any_data):
    sql = f"""SELECT question_id, statement FROM questions LEFT JOIN {queries.LAST_STATEMENTS}
              USING (question_id) WHERE namespace = 'mailroom.wishes'"""
    answers = {
        key: duckdb_answer(any_data, text)
        for key, text in run_duckdb(any_data, sql).fetchall()
    }
    expected = [
        (key, bool(answer), *(answer or (None, None)))
        for key, answer in answers.items()
    ]
    assert to_multiset(queries.answer_question_batch(spark, any_data)) == to_multiset(
        expected
    )


def test_repaired_answers_match_duckdb(spark, any_data):
    rows = queries.repair_sql_with_model(spark, any_data).collect()
    expected_ids = run_duckdb(
        any_data,
        "SELECT question_id FROM questions WHERE namespace = 'mailroom.wishes'",
    )
    assert to_multiset((row.question_id,) for row in rows) == to_multiset(
        expected_ids.fetchall()
    )
    assert any(row.answered and row.tries > 1 for row in rows)
    for row in rows:
        answer = (row.result_rows, row.result) if row.answered else None
        assert answer == duckdb_answer(any_data, row.sql_text)


def test_grades_match_duckdb(spark, any_data):
    def get_expected_grade(question, statement):
        question_lower = (question or "").lower()
        reference_queries = [
            sql
            for text, sql in queries.TRUSTED_QUERIES.items()
            if text.lower() in question_lower
        ]
        if not (answer := duckdb_answer(any_data, statement)):
            return "failed"
        if not reference_queries:
            return "unchecked"
        return (
            "correct"
            if answer == duckdb_answer(any_data, reference_queries[0])
            else "wrong"
        )

    sql = f"""SELECT question_id, attempt, question, statement FROM questions
              JOIN {queries.LOGGED_REPLIES} USING (question_id)
              WHERE namespace = 'mailroom.wishes'"""
    expected = [
        (*row[:2], get_expected_grade(*row[2:]))
        for row in run_duckdb(any_data, sql).fetchall()
    ]
    assert to_multiset(queries.grade_generated_sql(spark, any_data)) == to_multiset(
        expected
    )


def test_letters_are_generated_once_and_then_queried(spark, frame, namespace, tmp_path):
    log = CallLog(tmp_path / "calls")

    def letter_client(request):
        log.add(request.prompt)
        return "Bring A kite, an Owl and a kite."

    def sql_client(request):
        assert request.temperature == 0 and "Table name: top_items" in request.prompt
        return "SELECT * FROM top_items; DROP TABLE top_items"

    rows = [(1, "Ada", "toys"), (2, "Bo", "toys"), (3, None, "toys")]
    answer = answer_from_letters(
        frame("request_id int, name string, gift_list string", *rows),
        "How many requests per item?",
        EMBEDDER,
        LetterModels(*map(ClientModel, (letter_client, item_client, sql_client))),
        namespace,
    )
    assert answer.sql == "SELECT * FROM top_items"
    assert (
        to_multiset(answer.rows) == to_multiset([("kite", 4), ("owl", 2)])
        and len(log.entries()) == 2
    )
    assert spark.table(f"{namespace}.description_index").count() == 2
