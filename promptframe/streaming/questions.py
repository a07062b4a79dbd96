"""Generate SQL from a stream of questions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from promptframe.operators.inference import TextModel
from promptframe.operators.relational import filter_by_values
from promptframe.plans.sql_generation import SqlPromptConfig, retrieve_and_generate_sql
from promptframe.sources.batch_tables import BatchTable
from promptframe.streaming.runner import StreamOptions, start_stream

_STATEMENTS_SCHEMA = (
    "question_id bigint, namespace string, question string, context_id bigint, context string,"
    " sql_text string, error string"
)


def start_question_stream(
    questions: DataFrame,
    descriptions: DataFrame,
    model: TextModel,
    table: str,
    dimension: int,
    options: StreamOptions,
    prompt_config: SqlPromptConfig = SqlPromptConfig(),
) -> StreamingQuery:
    """Append each question's context and generated SQL exactly once to a :class:`BatchTable`.

    The SQL is not executed.
    """
    schema = StructType.fromDDL(_STATEMENTS_SCHEMA)
    target_table = BatchTable.open_or_create(questions.sparkSession, table, schema)

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        relevant_descriptions = filter_by_values(
            descriptions, batch_df.select("namespace")
        )
        generated_df = retrieve_and_generate_sql(
            batch_df, relevant_descriptions, model, dimension, prompt_config
        )
        target_table.append(generated_df.select(schema.names), label)

    return start_stream(questions, target_table, commit_batch, options)
