"""Register the letter datasets in a catalog namespace that generated SQL can query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.sources.catalog import qualify
from promptframe.sources.datasets import SCHEMAS, dataset_path, read_dataset
from promptframe.sources.query_guard import QueryGuard
from promptframe.sources.statement_runner import StatementRunner
from promptframe.sources.tables import register_external_table
from promptframe.workspace import new_work_dir, create_temp_namespace

TIME_LIMIT_SETTING = "spark.promptframe.statement.timeLimit"

# The namespace referenced by questions about the letters, and the comment for each of its tables.
QUESTION_NAMESPACE = "mailroom.wishes"
TABLE_COMMENTS = {
    "wish_letters": "Wish letters written by kids, one row per letter",
    "kid_names": "First names to draw from",
    "gift_topics": "Gift themes to draw from",
}


def read_letter_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions about the letter tables."""
    return read_dataset(spark, data_dir, "questions").filter(
        F.col("namespace") == QUESTION_NAMESPACE
    )


def create_letter_namespace(spark: SparkSession, data_dir: str) -> str:
    """Register the letter datasets as external tables in a new namespace and return its name."""
    namespace = create_temp_namespace(spark, "wishes")
    for table, comment in TABLE_COMMENTS.items():
        path = dataset_path(data_dir, table)
        register_external_table(
            spark, qualify(namespace, table), path, SCHEMAS[table], comment
        )
    return namespace


def create_statement_runner(spark: SparkSession, data_dir: str) -> StatementRunner:
    """Create a runner that only allows queries on the letter tables.

    ``spark.promptframe.statement.timeLimit`` sets an optional timeout in seconds. A statement
    that exceeds it is cancelled and recorded as a failure.
    """
    guard = QueryGuard(
        spark, create_letter_namespace(spark, data_dir), known_as=QUESTION_NAMESPACE
    )
    timeout = float(spark.conf.get(TIME_LIMIT_SETTING, "0")) or None
    return StatementRunner(guard, new_work_dir(spark, "answers"), time_limit=timeout)
