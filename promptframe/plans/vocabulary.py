"""Build the first-name and gift-theme vocabularies from model-generated numbered lists.

Prompts and replies have a ``kind``: 'names' for first names, anything else for themes.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.common import strip_ascii_space
from promptframe.functions.lists import extract_numbered_items, split_names
from promptframe.functions.prompts import chat_messages
from promptframe.operators.inference import TextModel
from promptframe.operators.relational import add_row_numbers
from promptframe.operators.repetition import ReplayedRounds, iterate_until_done
from promptframe.sources.catalog import with_suffix
from promptframe.sources.tables import overwrite_table

LIST_SYSTEM_PROMPT = "Answer with a numbered list, one entry per line."
LIST_MAX_TOKENS = 1500
THEME_TEMPERATURE = 0.7
CALLS_SUFFIX = "_calls"

# Number of entries requested per prompt.
TARGET_NAME_COUNT = 100
TARGET_THEME_COUNT = 20

# Themes that the prompt tells the model to exclude.
EXCLUDED_THEMES = (
    "home decor",
    "organization",
    "travel accessories",
    "subscription boxes",
    "personalized items",
)


def parse_names(message: Column | str) -> Column:
    """Return the first names listed in a reply, in order of appearance."""
    return split_names(extract_numbered_items(message))


def explode_list_items(replies: DataFrame, anchored: bool = False) -> DataFrame:
    """Return one row per raw list item in each reply, with its zero-based position ``pos``."""
    items = F.posexplode(extract_numbered_items("message", anchored)).alias(
        "pos", "item"
    )
    return replies.select("reply_id", "kind", items).select(
        "reply_id", "pos", "kind", "item"
    )


def store_names(replies: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with one row per name in the replies of kind 'names'."""
    names = F.posexplode(parse_names("message")).alias("pos", "names")
    return overwrite_table(
        replies.filter(_is_names_prompt()).select("reply_id", names), table
    )


def store_themes(replies: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with one row per theme in the replies of kind 'topics'."""
    items = explode_list_items(replies.filter(F.col("kind") == "topics"))
    return overwrite_table(
        items.selectExpr("reply_id", "pos", "item AS gift_topics"), table
    )


def generate_vocabulary(prompts: DataFrame, model: TextModel, table: str) -> DataFrame:
    """Call a chat model once per distinct ``kind`` and ``prompt``, and store the parsed entries.

    All calls, including failures, are logged to a companion table; see :func:`store_list_calls`.
    """
    calls = store_list_calls(prompts, model, with_suffix(table, CALLS_SUFFIX))
    return overwrite_table(explode_vocabulary_entries(calls), table)


def store_list_calls(prompts: DataFrame, model: TextModel, table: str) -> DataFrame:
    """Overwrite ``table`` with each distinct prompt and its ``reply``, or ``error`` on failure."""
    return overwrite_table(_request_lists(_deduplicate_prompts(prompts), model), table)


def explode_vocabulary_entries(calls: DataFrame) -> DataFrame:
    """Explode each ``reply`` into one ``item`` per name or theme, with a zero-based ``pos``."""
    return calls.select(
        "kind", "prompt", F.posexplode(_parse_entries("reply")).alias("pos", "item")
    )


def top_up_vocabulary(
    prompts: DataFrame, model: TextModel, max_rounds: int | None = 10
) -> DataFrame:
    """Repeat each distinct prompt until it yields the target number of distinct entries.

    A prompt also stops when a call fails permanently or after ``max_rounds``. Returns one row per
    entry, with ``pos`` in collection order and the ``round_no`` that produced it.
    """
    parsed_items = F.array_remove(F.coalesce(_parse_entries("reply"), F.array()), "")
    remaining_count = _target_entry_count() - F.size("collected")
    new_items = F.slice(
        F.array_except(parsed_items, "collected.item"), 1, remaining_count
    )
    new_entries = F.transform(
        new_items, lambda item: F.struct(item.alias("item"), "round_no")
    )

    def run_round(pending: DataFrame) -> DataFrame:
        return (
            _request_lists(pending, model)
            .withColumn("collected", F.concat("collected", new_entries))
            .withColumn("done", F.isnotnull("error") | (remaining_count == 0))
        )

    empty_entries = F.array().cast("array<struct<item: string, round_no: int>>")
    pending = _deduplicate_prompts(prompts).withColumn("collected", empty_entries)
    return (
        iterate_until_done(pending, run_round, max_rounds)
        .select("kind", "prompt", F.posexplode("collected").alias("pos", "entry"))
        .select("kind", "prompt", "pos", "entry.*")
    )


def replay_logged_lists(replies: DataFrame) -> ReplayedRounds:
    """Replay logged replies for :func:`top_up_vocabulary`, in arrival order per prompt."""
    numbered_replies = add_row_numbers(
        replies.filter(F.isnotnull("prompt")),
        keys=["kind", "prompt"],
        order=["replied_at", "reply_id"],
        page=F.floor(F.unix_seconds("replied_at") / 60),
        name="round_no",
    )
    reply_log = numbered_replies.withColumnRenamed("message", "reply")
    return ReplayedRounds.of(
        reply_log, ["kind", "prompt"], news=_parse_entries("reply")
    )


def audit_replies(replies: DataFrame) -> DataFrame:
    """Check that each reply has the requested number of distinct items and no excluded themes."""
    normalized_items = F.transform(
        "items", lambda item: F.lower(strip_ascii_space(item))
    )
    excluded_pattern = "(?i)" + "|".join(map(re.escape, EXCLUDED_THEMES))
    excluded_count = F.size(
        F.filter("items", lambda item: item.rlike(excluded_pattern))
    )
    return (
        replies.withColumn(
            "items", F.coalesce(extract_numbered_items("message"), F.array())
        )
        .withColumn(
            "distinct_items",
            F.size(F.array_remove(F.array_distinct(normalized_items), "")),
        )
        .select(
            "reply_id",
            F.size("items").alias("item_count"),
            "distinct_items",
            F.greatest(_target_entry_count() - F.col("distinct_items"), F.lit(0)).alias(
                "shortfall"
            ),
            F.when(_is_names_prompt(), 0).otherwise(excluded_count).alias("unwanted"),
        )
    )


def _is_names_prompt() -> Column:
    return F.col("kind") == "names"


def _target_entry_count() -> Column:
    return F.when(_is_names_prompt(), TARGET_NAME_COUNT).otherwise(TARGET_THEME_COUNT)


def _parse_entries(message: str) -> Column:
    return F.when(_is_names_prompt(), parse_names(message)).otherwise(
        extract_numbered_items(message)
    )


def _deduplicate_prompts(prompts: DataFrame) -> DataFrame:
    return prompts.filter(F.isnotnull("prompt")).select("kind", "prompt").distinct()


def _request_lists(prompts: DataFrame, model: TextModel) -> DataFrame:
    temperature = F.when(~_is_names_prompt(), THEME_TEMPERATURE)
    messages = chat_messages(LIST_SYSTEM_PROMPT, F.col("prompt"))
    return model.reply(prompts, messages, temperature, LIST_MAX_TOKENS)
