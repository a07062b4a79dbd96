"""Queries that call hosted models, configured via :mod:`promptframe.queries.hosted_settings`."""

from pyspark.sql import DataFrame, SparkSession

from promptframe.plans.answering import answer_questions
from promptframe.plans.letters import LETTERS_PER_NAME, generate_letters
from promptframe.queries.hosted_settings import (
    create_hosted_embedder,
    create_hosted_model,
)
from promptframe.queries.settings import SEED
from promptframe.queries.wishes_namespace import (
    read_letter_questions,
    create_statement_runner,
)
from promptframe.sources.datasets import read_dataset
from promptframe.workspace import new_table_name


def generate_letters_hosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate inoffensive, child-style letters for sampled pairs with a hosted chat model."""
    model = create_hosted_model(spark)
    names = read_dataset(spark, data_dir, "kid_names")
    themes = read_dataset(spark, data_dir, "gift_topics")
    table = new_table_name(spark, "letters")
    num_letters = LETTERS_PER_NAME * names.count()
    return generate_letters(names, themes, model, table, num_letters, SEED)


def answer_question_hosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the questions about the letters with a hosted embedder and a hosted model."""
    model = create_hosted_model(spark)
    embedder = create_hosted_embedder(spark)
    questions = read_letter_questions(spark, data_dir)
    runner = create_statement_runner(spark, data_dir)
    return answer_questions(
        questions, embedder, model, runner, new_table_name(spark, "answers")
    )
