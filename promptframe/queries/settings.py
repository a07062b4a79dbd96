"""Offline models, prompt configs and random seed used by the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.models.lexical import WordCountEmbedder
from promptframe.models.offline import digest_client
from promptframe.operators.inference import ClientModel, TextModel
from promptframe.plans.letters import LetterPromptConfig
from promptframe.plans.sql_generation import SqlPromptConfig
from promptframe.sources.datasets import DIMENSION

SEED = 42

DIGEST_MODEL = ClientModel(digest_client)
EMBEDDER = WordCountEmbedder(DIMENSION)

CHAT_PROMPT_CONFIG = LetterPromptConfig("chat", system="Write a kind wish letter.")
COMPLETION_PROMPT_CONFIG = LetterPromptConfig(
    "completion", system=CHAT_PROMPT_CONFIG.system
)
SQL_PROMPT_CONFIG = SqlPromptConfig(system="Reply with one SQL query.", robust=False)


@dataclass(frozen=True)
class FeedbackCheckingModel:
    """Wraps a replay model so that a dry run of :func:`answer_questions` checks error feedback.

    On a retry, it replies only if the prompt contains the failed statement and its error message.
    """

    model: TextModel

    def reply(
        self,
        df: DataFrame,
        prompt: Column,
        temperature: Column | float | None = None,
        max_tokens: int | None = None,
    ) -> DataFrame:
        statement, failure = (
            F.coalesce(name, F.lit("")) for name in ("sql_text", "failure")
        )
        has_feedback = prompt.contains(statement) & prompt.contains(failure)
        replies = self.model.reply(
            df, F.when(has_feedback, prompt), temperature, max_tokens
        )
        feedback_error = F.when(
            ~has_feedback, "The prompt lacks the failed statement or its error"
        )
        return replies.withColumn("error", F.coalesce(feedback_error, "error"))
