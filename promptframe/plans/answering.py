"""Answer natural-language questions over live tables: retrieve, generate SQL, validate, execute."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.prompts import fill_template
from promptframe.models.base import Embedder
from promptframe.models.calls import ModelCallError
from promptframe.operators.inference import TextModel
from promptframe.operators.repetition import iterate_until_done
from promptframe.plans.catalog_docs import describe_tables
from promptframe.plans.indexing import CATALOG_INDEX_TABLES, index_catalog
from promptframe.plans.retrieval import build_context, retrieve_by_text
from promptframe.plans.sql_generation import (
    SQL_TEMPERATURE,
    SqlPromptConfig,
    generate_sql_from_hits,
)
from promptframe.session import create_arrow_dataframe
from promptframe.sources.catalog import ensure_namespace
from promptframe.sources.live_catalog import snapshot_namespace
from promptframe.sources.query_guard import QueryGuard
from promptframe.sources.sqlite import import_database, list_tables
from promptframe.sources.statement_runner import StatementRunner
from promptframe.sources.tables import overwrite_table
from promptframe.sources.vector_index import VectorIndex
from promptframe.workspace import materialize

REPAIR_TEMPLATE = (
    "{question}\n\nThis query failed:\n{sql_text}\nThe error was: {failure}\nFix it."
)


@dataclass(frozen=True)
class Answer:
    """The lazy result ``rows`` for a question, with the generated ``sql`` and its ``context``."""

    rows: DataFrame
    sql: str
    context: str


def answer_question(
    spark: SparkSession,
    question: str,
    embedder: Embedder,
    model: TextModel,
    namespace: str | None = None,
    include: Sequence[str] | None = None,
    index: VectorIndex | None = None,
    brief: SqlPromptConfig = SqlPromptConfig(),
) -> Answer:
    """Answer one question over the tables in ``namespace`` (default: the current namespace).

    Args:
        include: Allowlist of table names that may be queried.
        index: A prebuilt index of table descriptions, to avoid generating and embedding them again.

    Raises:
        LookupError: If no table can be retrieved for the question.
        ModelCallError: If the model returns no response.
        RefusedStatementError: If the response is not a single read-only query over those tables.
    """
    guard = QueryGuard(spark, namespace, include)
    question_df = create_arrow_dataframe(
        spark, [(0, question)], "question_id bigint, question string"
    )
    hits_df = search_live_tables(question_df, guard, embedder, brief.k, index)
    (result,) = generate_sql_from_hits(hits_df, model, brief).collect()
    if result.context is None:
        raise LookupError(
            f"No table of {guard.namespace} can be retrieved for {question!r}"
        )
    if result.error is not None:
        raise ModelCallError(result.error)
    return Answer(guard.query(result.sql_text or ""), result.sql_text, result.context)


def answer_from_database(
    spark: SparkSession,
    database: str,
    namespace: str,
    question: str,
    embedder: Embedder,
    model: TextModel,
    brief: SqlPromptConfig = SqlPromptConfig(k=2),
) -> Answer:
    """Import a SQLite file into ``namespace``, index its tables and answer a question.

    Only the imported tables can be queried. For further questions, pass the stored
    ``description_index`` to :func:`answer_question`.

    Raises:
        ValueError: If a table to import already exists or has the same name as an index table.
    """
    if conflicts := {table.lower() for table in list_tables(database)} & set(
        CATALOG_INDEX_TABLES
    ):
        raise ValueError(
            f"The index would replace the imported tables {sorted(conflicts)}"
        )
    ensure_namespace(spark, namespace)
    tables = list(import_database(spark, database, namespace))
    index = index_catalog(
        *snapshot_namespace(spark, namespace, tables), embedder, namespace
    )
    return answer_question(
        spark, question, embedder, model, namespace, tables, index, brief
    )


def execute_statements(
    statements: DataFrame, runner: StatementRunner, table: str
) -> DataFrame:
    """Execute each row's ``sql_text`` and overwrite ``table`` with the results and failures."""
    return overwrite_table(
        runner.with_answers(runner.run(materialize(statements))), table
    )


def answer_questions(
    questions: DataFrame,
    embedder: Embedder,
    model: TextModel,
    runner: StatementRunner,
    table: str,
    max_tries: int | None = 3,
    index: VectorIndex | None = None,
    brief: SqlPromptConfig = SqlPromptConfig(),
) -> DataFrame:
    """Answer a batch of questions, feeding each failed statement and its error back to the model.

    Overwrites ``table`` with each question's last ``sql_text``, the number of ``tries`` and the
    answer or the last ``failure``. Retries stop when the SQL succeeds, when the model returns no
    response, or after ``max_tries`` attempts (None means no limit).
    """
    # The repair prompt is null until an attempt has failed.
    repair_prompt = fill_template(
        REPAIR_TEMPLATE, sql_text=F.coalesce("sql_text", F.lit(""))
    )
    prompt = brief.prompt(F.col("context"), F.coalesce(repair_prompt, "question"))
    has_response = prompt.isNotNull() & F.isnull("error")
    attempt_cols = {
        "replied": has_response,
        "sql_text": F.coalesce(brief.statement("reply"), "sql_text"),
        "tries": F.when(has_response, F.col("round_no")).otherwise(F.col("tries")),
    }
    questions_df = questions.select("question_id", "question")
    hits_df = search_live_tables(questions_df, runner.guard, embedder, brief.k, index)
    contexts_df = materialize(
        hits_df.select(*questions_df.columns, build_context().alias("context"))
    )

    def run_attempt(pending_df: DataFrame) -> DataFrame:
        responses_df = model.reply(
            pending_df.join(contexts_df, "question_id"), prompt, SQL_TEMPERATURE
        )
        sql_df = responses_df.withColumns(attempt_cols).select(
            "question_id", "round_no", *attempt_cols
        )
        executed_df = runner.run(materialize(sql_df))
        return executed_df.withColumn("done", F.isnull("failure") | ~F.col("replied"))

    null_cols = dict.fromkeys(
        ("sql_text", "statement_id", "failure"), F.lit(None).cast("string")
    )
    pending_df = contexts_df.select("question_id", F.lit(0).alias("tries")).withColumns(
        null_cols
    )
    results_df = runner.with_answers(
        iterate_until_done(pending_df, run_attempt, max_tries).drop("round_no")
    )
    return overwrite_table(contexts_df.join(results_df, "question_id"), table)


def search_live_tables(
    questions: DataFrame,
    guard: QueryGuard,
    embedder: Embedder,
    k: int,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Add ``hits``: the ``k`` tables in the guard's namespace nearest to each ``question``."""
    scoped_df = questions.withColumn("namespace", F.lit(guard.namespace))
    if index is not None:
        return index.search_text(
            scoped_df, embedder, k, ["table_description"], within=["namespace"]
        )
    descriptions_df = describe_tables(
        *snapshot_namespace(guard.spark, guard.namespace, guard.tables)
    )
    return retrieve_by_text(scoped_df, descriptions_df, embedder, k)
