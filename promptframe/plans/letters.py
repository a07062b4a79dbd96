"""Generate wish letters with a model from (first name, gift theme) pairs."""

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptframe.functions.prompts import (
    chat_messages,
    fill_template,
    instruction_prompt,
)
from promptframe.operators.inference import TextModel
from promptframe.operators.repetition import instalments
from promptframe.operators.sampling import sample_combinations
from promptframe.plans.call_logs import STYLES, get_successful_letters
from promptframe.plans.vocabulary import (
    explode_vocabulary_entries,
    store_list_calls,
    store_names,
    store_themes,
)
from promptframe.sources.batch_tables import BatchTable
from promptframe.sources.catalog import ensure_namespace, qualify
from promptframe.sources.tables import overwrite_table
from promptframe.workspace import materialize

LETTER_SYSTEM_PROMPT = (
    "Write a short Christmas wish letter in the voice of the child named below, asking for"
    " presents from the given category. Use a child's words, and nothing hurtful or offensive."
)
# User message template. Each placeholder is filled from the request column of the same name.
LETTER_TEMPLATE = "Child's name: {name} Christmas present category: {gift_list}"

CALLS_PER_COMMIT = 100_000
LETTERS_PER_NAME = 10


@dataclass(frozen=True)
class LetterPromptConfig:
    """Letter generation settings: API style, prompt text and model parameters."""

    style: Literal["chat", "completion"] = "chat"
    system: str = LETTER_SYSTEM_PROMPT
    template: str = LETTER_TEMPLATE
    temperature: float = 0.8
    max_tokens: int = 1500

    def __post_init__(self) -> None:
        if self.style not in STYLES:
            raise ValueError(f"style must be one of {STYLES}, not {self.style!r}")

    def prompt(self) -> Column:
        """Return each row's chat messages or completion prompt; null if a value is missing."""
        build_prompt = chat_messages if self.style == "chat" else instruction_prompt
        return build_prompt(self.system, fill_template(self.template))


def add_letters(
    requests: DataFrame, model: TextModel, brief: LetterPromptConfig
) -> DataFrame:
    """Add ``letters`` and ``error`` columns. The result is lazy, so materialize it before reuse."""
    replies = model.reply(requests, brief.prompt(), brief.temperature, brief.max_tokens)
    return replies.withColumnRenamed("reply", "letters")


def generate_letters_for_requests(
    requests: DataFrame,
    model: TextModel,
    table: str,
    brief: LetterPromptConfig = LetterPromptConfig(),
) -> DataFrame:
    """Overwrite ``table`` with each request, its generated letter and a ``failed`` flag."""
    letters = add_letters(requests, model, brief).withColumn(
        "failed", F.isnotnull("error")
    )
    return overwrite_table(letters, table)


def generate_letters(
    names: DataFrame,
    themes: DataFrame,
    model: TextModel,
    table: str,
    n: int,
    seed: int,
    brief: LetterPromptConfig = LetterPromptConfig(),
) -> DataFrame:
    """Sample ``n`` pairs of non-null names and themes and overwrite ``table`` with their letters.

    Raises:
        ValueError: If ``names`` or ``themes`` (both single-column) has no non-null values.
    """
    pairs = sample_combinations(
        {"name": names.dropna(), "gift_list": themes.dropna()}, n, seed
    )
    return overwrite_table(add_letters(pairs, model, brief), table)


def generate_letters_from_list_replies(
    replies: DataFrame,
    model: TextModel,
    namespace: str,
    seed: int,
    n: int | None = None,
    brief: LetterPromptConfig = LetterPromptConfig(),
) -> DataFrame:
    """Run the full pipeline, overwriting ``names``, ``themes`` and ``letters`` in ``namespace``.

    ``n`` defaults to the number of names parsed from the replies.
    """
    ensure_namespace(replies.sparkSession, namespace)
    names = store_names(replies, qualify(namespace, "names")).select("names")
    themes = store_themes(replies, qualify(namespace, "themes")).select("gift_topics")
    n = names.count() if n is None else n
    return generate_letters(
        names, themes, model, qualify(namespace, "letters"), n, seed, brief
    )


def generate_letters_from_list_prompts(
    prompts: DataFrame,
    model: TextModel,
    namespace: str,
    seed: int,
    n: int | None = None,
    brief: LetterPromptConfig = LetterPromptConfig(),
) -> DataFrame:
    """Run the 'names' and 'topics' prompts, sample pairs from the replies and generate letters.

    Overwrites ``list_calls``, ``names``, ``themes`` and ``letters`` in ``namespace``.
    ``list_calls`` also records failed prompts and their errors. ``n`` defaults to ten times the
    number of names.

    Raises:
        ValueError: If the replies contain no names or no themes.
    """
    ensure_namespace(prompts.sparkSession, namespace)
    list_prompts = prompts.filter(F.col("kind").isin("names", "topics"))
    entries = explode_vocabulary_entries(
        store_list_calls(list_prompts, model, qualify(namespace, "list_calls"))
    )

    def store_vocabulary(kind: str, table: str) -> DataFrame:
        vocabulary = entries.filter(F.col("kind") == kind).drop("kind")
        return overwrite_table(vocabulary, qualify(namespace, table)).select("item")

    names = store_vocabulary("names", "names")
    themes = store_vocabulary("topics", "themes")
    n = LETTERS_PER_NAME * names.count() if n is None else n
    return generate_letters(
        names, themes, model, qualify(namespace, "letters"), n, seed, brief
    )


def resume_generation(
    requests: DataFrame,
    calls: DataFrame,
    model: TextModel,
    table: str,
    brief: LetterPromptConfig = LetterPromptConfig("completion"),
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> DataFrame:
    """Backfill ``table`` to one row per request, calling the model only for missing letters.

    ``origin`` is 'kept' for a letter recovered from the call log, 'skipped' for a request with a
    missing value, and 'new' for a newly generated letter. New letters are committed in batches of
    about ``calls_per_commit``, so an interruption loses at most one batch. Requests whose calls
    fail are left for the next run to retry.
    """
    schema = StructType.fromDDL("request_id bigint, origin string, letters string")
    target = BatchTable.open_or_create(requests.sparkSession, table, schema)
    origin = (
        F.when(F.isnotnull("letters"), "kept")
        .when(brief.prompt().isNull(), "skipped")
        .otherwise("new")
    )
    missing = materialize(
        requests.join(target.read(), "request_id", "left_anti")
        .join(get_successful_letters(calls, brief.style), "request_id", "left")
        .withColumn("origin", origin)
    )
    is_new = F.col("origin") == "new"
    resolved_count, pending_count = missing.agg(
        F.count_if(~is_new), F.count_if(is_new)
    ).first()
    if resolved_count:
        target.append(missing.filter(~is_new).select(schema.names))

    pending = missing.filter(is_new).drop("letters")
    for batch in instalments(
        pending, "request_id", math.ceil(pending_count / calls_per_commit)
    ):
        generated = add_letters(batch, model, brief)
        target.append(generated.filter(F.isnull("error")).select(schema.names))
    return target.read()
