"""End-to-end pipeline: generate letters, extract their wishes and answer a question about them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.prompts import chat_messages
from promptframe.models.base import Embedder
from promptframe.operators.inference import TextModel
from promptframe.plans.answering import Answer, answer_question
from promptframe.plans.indexing import index_catalog
from promptframe.plans.letter_reports import parse_wished_items
from promptframe.plans.letters import LetterPromptConfig, generate_letters_for_requests
from promptframe.plans.sql_generation import SqlPromptConfig
from promptframe.sources.catalog import ensure_namespace, qualify
from promptframe.sources.live_catalog import snapshot_namespace
from promptframe.sources.tables import overwrite_table

WISH_EXTRACTION_SYSTEM_PROMPT = "List the presents that this letter asks for, separated by commas, and nothing else."


@dataclass(frozen=True)
class LetterModels:
    """The models used for letter generation, wish extraction and SQL generation."""

    writer: TextModel
    extractor: TextModel
    sql_writer: TextModel


def extract_wishes(letters: DataFrame, extractor: TextModel) -> DataFrame:
    """Add the extractor's ``final_list`` and ``error`` to each letter. The result is lazy."""
    responses_df = extractor.reply(
        letters, chat_messages(WISH_EXTRACTION_SYSTEM_PROMPT, F.col("letters")), 0.0
    )
    return responses_df.withColumnRenamed("reply", "final_list")


def answer_from_letters(
    requests: DataFrame,
    question: str,
    embedder: Embedder,
    models: LetterModels,
    namespace: str,
    other_tables: Mapping[str, DataFrame] | None = None,
    letter_config: LetterPromptConfig = LetterPromptConfig(),
    sql_config: SqlPromptConfig = SqlPromptConfig(),
) -> Answer:
    """Generate the requested letters, build and index the derived tables, and answer one question.

    Overwrites these tables in ``namespace``, with each stage reading the previous stage's output:

    - ``letters`` and ``listed_letters``: the writer's and extractor's responses, including failures
    - ``processed_letters``: each generated letter with its comma-separated ``final_list``
    - ``top_items``: the number of ``requests`` per ``item``, counting duplicates within a letter
    - each of ``other_tables`` under its name, and the three tables from :func:`index_catalog`

    Only ``processed_letters``, ``top_items`` and ``other_tables`` can be queried.
    """
    spark = requests.sparkSession
    other_tables = other_tables or {}
    ensure_namespace(spark, namespace)

    def write_table(df: DataFrame, table: str) -> DataFrame:
        return overwrite_table(df, qualify(namespace, table))

    requests_df = requests.select("request_id", "name", "gift_list")
    letters_df = generate_letters_for_requests(
        requests_df, models.writer, qualify(namespace, "letters"), letter_config
    )
    successful_df = letters_df.filter(F.isnotnull("letters")).select(
        *requests_df.columns, "letters"
    )
    wishes_df = write_table(
        extract_wishes(successful_df, models.extractor), "listed_letters"
    )
    processed_df = write_table(
        wishes_df.select(*successful_df.columns, "final_list"), "processed_letters"
    )
    items_df = processed_df.select(
        F.explode(parse_wished_items(processed_df)).alias("item")
    )
    write_table(
        items_df.groupBy("item").agg(F.count("*").alias("requests")), "top_items"
    )
    for table, df in other_tables.items():
        write_table(df, table)

    allowed_tables = ["processed_letters", "top_items", *other_tables]
    index = index_catalog(
        *snapshot_namespace(spark, namespace, allowed_tables), embedder, namespace
    )
    return answer_question(
        spark,
        question,
        embedder,
        models.sql_writer,
        namespace,
        allowed_tables,
        index,
        sql_config,
    )
