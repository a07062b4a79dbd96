"""Queries that parse model-generated numbered lists into vocabularies."""

from pyspark.sql import DataFrame, SparkSession

from promptframe.models.offline import list_client
from promptframe.operators.inference import ClientModel
from promptframe.plans import vocabulary
from promptframe.queries import sql_fragments as sql
from promptframe.sources.datasets import read_dataset
from promptframe.workspace import new_table_name


def build_name_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged lists of first names and store one row per name."""
    replies = read_dataset(spark, data_dir, "list_replies")
    return vocabulary.store_names(replies, new_table_name(spark, "names"))


BUILD_NAME_VOCABULARY_SQL = f"""
SELECT reply_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS names
FROM (SELECT reply_id, {sql.listed_names("message")} pieces FROM list_replies WHERE kind = 'names')
"""


def build_topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged lists of gift themes and store one row per theme."""
    replies = read_dataset(spark, data_dir, "list_replies")
    return vocabulary.store_themes(replies, new_table_name(spark, "themes"))


BUILD_TOPIC_VOCABULARY_SQL = f"""
SELECT reply_id, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS gift_topics
FROM (SELECT reply_id, {sql.list_items("message")} items FROM list_replies WHERE kind = 'topics')
"""


def extract_list_items_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged lists, matching item numbers only at the start of a line."""
    return vocabulary.explode_list_items(
        read_dataset(spark, data_dir, "list_replies"), anchored=True
    )


EXTRACT_LIST_ITEMS_ANCHORED_SQL = f"""
SELECT reply_id, (generate_subscripts(items, 1) - 1)::INT AS pos, kind, unnest(items) AS item
FROM (SELECT *, regexp_extract_all(message, '(?m)^{sql.LIST_ITEM_PATTERN}', 1) items FROM list_replies)
"""


def generate_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each distinct list prompt to a chat model and store the parsed names and themes."""
    prompts = read_dataset(spark, data_dir, "list_replies")
    table = new_table_name(spark, "vocabulary")
    return vocabulary.generate_vocabulary(prompts, ClientModel(list_client), table)


GENERATE_VOCABULARY_SQL = """
SELECT kind, prompt, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
FROM (
    SELECT DISTINCT kind, prompt,
           md5(prompt || if(kind = 'names', '||1500', '|0.7|1500')) AS d,
           if(kind = 'names', [d[1:16], d[17:24], d[25:32]],
              [d[1:8] || ' ' || d[9:16], d[17:24] || ', ' || d[25:32]]) AS items
    FROM list_replies WHERE prompt IS NOT NULL)
"""


def top_up_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each list prompt, replaying logged replies, until it yields enough distinct items."""
    replies = read_dataset(spark, data_dir, "list_replies")
    model = vocabulary.replay_logged_lists(replies)
    return vocabulary.top_up_vocabulary(replies, model, max_rounds=None)


TOP_UP_VOCABULARY_SQL = f"""
WITH answers AS (
    SELECT kind, prompt,
           row_number() OVER (PARTITION BY kind, prompt ORDER BY replied_at, reply_id) AS round_no,
           if(kind = 'names', {sql.listed_names("message")}, {sql.list_items("message")}) AS items
    FROM list_replies WHERE prompt IS NOT NULL
), firsts AS (
    FROM (SELECT *, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM answers)
    WHERE item <> ''
    QUALIFY row_number() OVER (PARTITION BY kind, prompt, item ORDER BY round_no, place) = 1
)
SELECT kind, prompt,
       (row_number() OVER (PARTITION BY kind, prompt ORDER BY round_no, place) - 1)::INT AS pos,
       item, round_no::INT AS round_no
FROM firsts QUALIFY pos < if(kind = 'names', 100, 20)
"""


def list_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged list for too few distinct items and for excluded themes."""
    return vocabulary.audit_replies(read_dataset(spark, data_dir, "list_replies"))


LIST_REPLY_AUDIT_SQL = f"""
SELECT reply_id, len(items)::INT AS item_count,
       list_unique([nullif(lower(trim(item, {sql.ASCII_WHITESPACE})), '') FOR item IN items])::INT
           AS distinct_items,
       greatest(if(kind = 'names', 100, 20) - distinct_items, 0) AS shortfall,
       len([item FOR item IN items IF kind <> 'names'
            AND regexp_matches(item, '{"|".join(vocabulary.EXCLUDED_THEMES)}', 'i')])::INT
           AS unwanted
FROM (SELECT *, coalesce({sql.list_items("message")}, []) AS items FROM list_replies)
"""
