"""Streaming jobs that generate letters and incrementally update their vocabularies and counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promptframe.operators.inference import TextModel
from promptframe.operators.relational import count_entries
from promptframe.plans.letter_reports import count_daily_item_requests
from promptframe.plans.letters import LetterPromptConfig, add_letters
from promptframe.plans.vocabulary import parse_names
from promptframe.sources.batch_tables import BatchTable, KeyedTable
from promptframe.streaming.runner import StreamOptions, start_aggregation, start_stream


def start_letter_generation_stream(
    requests: DataFrame,
    model: TextModel,
    table: str,
    options: StreamOptions,
    prompt_config: LetterPromptConfig = LetterPromptConfig(),
) -> StreamingQuery:
    """Generate a letter for each request and append it exactly once to a :class:`BatchTable`."""
    output_columns = dict.fromkeys(("letters", "error"), F.lit(None).cast("string"))
    schema = requests.withColumns(output_columns).schema
    target_table = BatchTable.open_or_create(requests.sparkSession, table, schema)

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        target_table.append(add_letters(batch_df, model, prompt_config), label)

    return start_stream(requests, target_table, commit_batch, options)


def start_name_count_stream(
    replies: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain a :class:`KeyedTable` of mention and reply counts per name."""
    counts = count_entries(
        replies.filter(F.col("kind") == "names"), parse_names("message")
    )
    return _start_upsert_stream(
        counts.toDF("names", "mentions", "replies"), "names", table, options
    )


def start_item_request_stream(
    letters: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain a :class:`KeyedTable` of request counts per UTC date and item.

    Duplicate letters can arrive arbitrarily late, so the deduplication state retains every letter.
    """
    return _start_upsert_stream(
        count_daily_item_requests(letters), "letter_date,item", table, options
    )


def _start_upsert_stream(
    totals: DataFrame, key: str, table: str, options: StreamOptions
) -> StreamingQuery:
    target_table = KeyedTable.open_or_create(
        totals.sparkSession, table, totals.schema, key_columns=key
    )
    return start_aggregation(totals, target_table, options)
