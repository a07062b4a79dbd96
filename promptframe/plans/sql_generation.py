"""Batch text-to-SQL generation and static validation. The generated SQL is never executed here."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once
from promptframe.functions.prompts import fill_template, instruction_prompt
from promptframe.functions.responses import extract_completion_text
from promptframe.functions.sql_text import (
    extract_sql,
    extract_sql_robust,
    classify_sql,
    starts_like_query,
    extract_table_names,
)
from promptframe.operators.inference import TextModel
from promptframe.operators.relational import (
    join_lookup,
    get_latest_per_key,
    add_row_numbers,
    get_page_number,
)
from promptframe.operators.repetition import ReplayedRounds, iterate_until_done
from promptframe.operators.table_metadata import filter_permanent_tables
from promptframe.plans.retrieval import build_context, retrieve
from promptframe.sources.tables import overwrite_table

SQL_SYSTEM_PROMPT = (
    "Translate the question into one correct Spark SQL query. The tables described below may help,"
    " but not all of them need to be used. Reply with the query and no other text."
)
SQL_TEMPERATURE = 0.0
RETRY_REMINDER = "\nYour last reply held no query. Begin with SELECT or WITH."


@dataclass(frozen=True)
class SqlPromptConfig:
    """Prompt and reply parsing settings for SQL generation.

    Attributes:
        system: The system prompt.
        k: The number of table descriptions to include in each prompt.
        robust: Whether to parse replies with :func:`extract_sql_robust` instead of
            :func:`extract_sql`.
    """

    system: str = SQL_SYSTEM_PROMPT
    k: int = 1
    robust: bool = True

    def prompt(self, context: Column, question: Column) -> Column:
        """Return the completion prompt; null if the context or question is missing."""
        user_message = fill_template(
            "{context}\n\n{question}", context=context, question=question
        )
        return instruction_prompt(self.system, user_message, spaced=True)

    def statement(self, reply: Column | str) -> Column:
        """Extract the SQL statement from a reply."""
        return extract_sql_robust(reply) if self.robust else extract_sql(reply)

    def accepted_statement(self, reply: Column | str) -> Column:
        """Return a reply's statement if it starts like a query, else null."""
        return evaluate_once(
            self.statement(reply), lambda sql: F.when(starts_like_query(sql), sql)
        )


def generate_sql_from_hits(
    retrieved: DataFrame, model: TextModel, config: SqlPromptConfig
) -> DataFrame:
    """Prompt the model with each ``question`` and its ``hits``. The result is lazy.

    Replaces ``hits`` with ``context_id`` (the id of the nearest hit), ``context``, ``prompt``,
    ``sql_text`` and ``error``.
    """
    prompts = (
        retrieved.withColumns(
            {"context_id": F.get("hits", 0).id, "context": build_context()}
        )
        .withColumn("prompt", config.prompt(F.col("context"), F.col("question")))
        .drop("hits")
    )
    replies = model.reply(prompts, F.col("prompt"), SQL_TEMPERATURE)
    return replies.withColumn("sql_text", config.statement("reply")).drop("reply")


def retrieve_and_generate_sql(
    questions: DataFrame,
    descriptions: DataFrame,
    model: TextModel,
    dimension: int,
    config: SqlPromptConfig,
) -> DataFrame:
    """Retrieve context by each question's vector, then call :func:`generate_sql_from_hits`."""
    search_input = questions.select(
        "question_id", "namespace", "question", "query_vector"
    )
    return generate_sql_from_hits(
        retrieve(search_input, descriptions, dimension, config.k), model, config
    )


def generate_sql(
    questions: DataFrame,
    descriptions: DataFrame,
    model: TextModel,
    table: str,
    dimension: int,
    config: SqlPromptConfig = SqlPromptConfig(),
) -> DataFrame:
    """Overwrite ``table`` with every question, its context and prompt, and the generated SQL."""
    generated = retrieve_and_generate_sql(
        questions, descriptions, model, dimension, config
    )
    return overwrite_table(generated, table)


def retry_until_accepted(
    questions: DataFrame,
    model: TextModel,
    config: SqlPromptConfig = SqlPromptConfig(),
    max_rounds: int | None = 3,
    context_column: str = "context",
) -> DataFrame:
    """Prompt the model with each ``question`` and its context until a reply contains a query.

    Retries also stop on a permanent call failure or after ``max_rounds``, leaving ``sql_text``
    null. ``rounds`` is the number of replies received. Questions with a null ``context_column``
    are never sent to the model.
    """
    reminder = F.when(F.col("round_no") > 1, RETRY_REMINDER)
    prompt = config.prompt(F.col(context_column), F.concat_ws("", "question", reminder))
    is_unanswered = prompt.isNull() | F.isnotnull("error")
    result_columns = {
        "sql_text": config.accepted_statement("reply"),
        "unanswered": is_unanswered,
    }

    def run_round(pending: DataFrame) -> DataFrame:
        replies = model.reply(pending, prompt, SQL_TEMPERATURE).withColumns(
            result_columns
        )
        return replies.withColumn("done", F.col("unanswered") | F.isnotnull("sql_text"))

    pending = questions.select("question_id", "question", context_column).withColumns(
        {"sql_text": F.lit(None).cast("string"), "unanswered": F.lit(False)}
    )
    reply_count = F.col("round_no") - F.col("unanswered").cast("int")
    results = iterate_until_done(pending, run_round, max_rounds)
    return results.select("question_id", reply_count.alias("rounds"), "sql_text")


def check_table_references(
    statements: DataFrame, table_listing: DataFrame
) -> DataFrame:
    """List the tables each ``sql_text`` references and whether they exist in its ``namespace``."""
    qualified_name = F.concat_ws(".", "namespace", "table_name")
    name_variants = F.explode(
        F.array(F.lower("table_name"), F.lower(qualified_name))
    ).alias("table_ref")
    known_tables = (
        filter_permanent_tables(table_listing)
        .select("namespace", name_variants)
        .distinct()
    )
    references = statements.select(
        "question_id",
        "namespace",
        F.explode(extract_table_names("sql_text")).alias("table_ref"),
    )
    return (
        join_lookup(
            references,
            known_tables.withColumn("is_listed", F.lit(True)),
            ["namespace", "table_ref"],
        )
        .fillna({"is_listed": False})
        .select("question_id", "table_ref", "is_listed")
    )


def report_sql_quality(statements: DataFrame, table_listing: DataFrame) -> DataFrame:
    """Count the static validation outcomes of ``sql_text`` per ``namespace``.

    Each statement is classified as ``missing``, ``not_query``, ``dangerous`` (it would write data
    or access external resources), ``invents_table`` (it references a table that is not in the
    namespace) or otherwise ``plausible``.
    """
    unknown_table_flags = (
        check_table_references(statements, table_listing)
        .groupBy("question_id")
        .agg(F.bool_or(~F.col("is_listed")).alias("invents"))
    )
    verdict = F.col("verdict")
    has_unknown_table = F.col("invents").eqNullSafe(True)
    outcomes = {
        "missing": verdict == "empty",
        "not_query": verdict == "not_query",
        "dangerous": verdict.isin("writes", "unsafe"),
        "invents_table": (verdict == "ok") & has_unknown_table,
        "plausible": (verdict == "ok") & ~has_unknown_table,
    }
    counts = [F.count_if(condition).alias(name) for name, condition in outcomes.items()]
    return (
        statements.select(
            "question_id", "namespace", classify_sql("sql_text").alias("verdict")
        )
        .join(unknown_table_flags, "question_id", "left")
        .groupBy("namespace")
        .agg(F.count("*").alias("questions"), *counts)
    )


def get_logged_replies(calls: DataFrame) -> DataFrame:
    """Return ``question_id``, ``attempt`` and the ``reply`` of each distinct completion call."""
    reply = extract_completion_text("response").alias("reply")
    return (
        _filter_completion_calls(calls)
        .select("question_id", "attempt", reply)
        .distinct()
    )


def get_latest_replies(calls: DataFrame) -> DataFrame:
    """Return ``question_id`` and the ``reply`` of each question's latest completion attempt."""
    latest_calls = get_latest_per_key(
        _filter_completion_calls(calls), ["question_id"], ["attempt"]
    )
    return latest_calls.select(
        "question_id", extract_completion_text("response").alias("reply")
    )


def get_latest_statements(
    questions: DataFrame, calls: DataFrame, config: SqlPromptConfig
) -> DataFrame:
    """Return each question's ``namespace`` and the ``sql_text`` of its latest reply, if any."""
    joined = questions.join(get_latest_replies(calls), "question_id", "left")
    return joined.select(
        "question_id", "namespace", config.statement("reply").alias("sql_text")
    )


def replay_logged_attempts(
    calls: DataFrame, tracked_value: Column | str = "reply"
) -> ReplayedRounds:
    """Replay each question's logged replies in attempt order, one per round.

    ``tracked_value`` is the value the job derives from a ``reply``. Rounds that repeat a value
    need no extra iteration.
    """
    numbered_replies = add_row_numbers(
        get_logged_replies(calls),
        ["question_id"],
        ["attempt"],
        get_page_number("attempt"),
        "round_no",
    )
    return ReplayedRounds.of(
        numbered_replies, ["question_id"], news=F.array(tracked_value)
    )


def _filter_completion_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("kind") == "completion").select(
        "question_id", "attempt", "response"
    )
