"""Grade generated SQL against reference queries, checking its results and not just that it runs."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.operators.relational import join_lookup
from promptframe.sources.statement_runner import StatementRunner
from promptframe.workspace import materialize


def match_reference_query(
    question: Column | str, queries_by_phrase: Mapping[str, str]
) -> Column:
    """Return the query for the first listed phrase found in the question, ignoring ASCII case."""
    candidates = (
        F.when(F.regexp_like(question, F.lit(f"(?i){re.escape(phrase)}")), query)
        for phrase, query in queries_by_phrase.items()
    )
    return F.coalesce(*candidates, F.lit(None).cast("string"))


def grade_statements(statements: DataFrame, runner: StatementRunner) -> DataFrame:
    """Run each row's ``sql_text`` and ``trusted_sql`` on the same tables, and add a ``verdict``.

    The verdict is 'failed' if the statement is rejected or fails, with the reason in ``failure``,
    and 'unchecked' if there is no reference query. Otherwise it is 'correct' if both return the
    same multiset of rows, comparing values as strings and ignoring row order, and 'wrong' if not.

    Raises:
        ValueError: If a reference query fails.
    """
    statements = materialize(statements)
    reference_sql_df = (
        statements.select(F.col("trusted_sql").alias("sql_text")).dropna().distinct()
    )
    reference_runs_df = runner.run(reference_sql_df)
    if failed_row := reference_runs_df.filter(F.isnotnull("failure")).first():
        raise ValueError(
            f"The trusted query {failed_row.sql_text!r} failed: {failed_row.failure}"
        )
    executed_df = runner.run(statements)
    digests_df = materialize(runner.answer_digests())
    expected_df = reference_runs_df.join(digests_df, "statement_id", "left").selectExpr(
        "sql_text AS trusted_sql", "digest AS expected"
    )
    verdict = (
        F.when(F.isnotnull("failure"), "failed")
        .when(F.isnull("trusted_sql"), "unchecked")
        .when(F.col("digest").eqNullSafe(F.col("expected")), "correct")
        .otherwise("wrong")
    )
    comparison_df = join_lookup(
        join_lookup(executed_df, digests_df, "statement_id"), expected_df, "trusted_sql"
    )
    return comparison_df.select(
        *statements.columns, "failure", verdict.alias("verdict")
    )
