"""Queries that sample requests, build prompts, generate letters and analyze the model call logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.models.calls import CallPolicy
from promptframe.models.offline import (
    RateLimitedClient,
    list_or_digest_client,
    unreliable_client,
)
from promptframe.operators.inference import ClientModel
from promptframe.operators.relational import union_all
from promptframe.operators.sampling import sample_combinations
from promptframe.plans import call_logs, letters
from promptframe.queries import sql_fragments as sql
from promptframe.queries.settings import (
    CHAT_PROMPT_CONFIG,
    COMPLETION_PROMPT_CONFIG,
    DIGEST_MODEL,
    SEED,
)
from promptframe.sources import tables
from promptframe.sources.catalog import qualify
from promptframe.sources.datasets import read_dataset
from promptframe.sources.tracking import CHANGE_TRACKING
from promptframe.workspace import create_temp_namespace, new_table_name

SAMPLED_PAIRS = 1000


def sample_name_topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 random name-theme pairs with a fixed seed."""
    vocabularies = {
        "name": read_dataset(spark, data_dir, "kid_names"),
        "gift_list": read_dataset(spark, data_dir, "gift_topics"),
    }
    return sample_combinations(vocabularies, SAMPLED_PAIRS, SEED)


def render_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system and user messages for every letter request with a name and a theme."""
    messages = F.posexplode(CHAT_PROMPT_CONFIG.prompt()).alias("pos", "message")
    requests = read_dataset(spark, data_dir, "letter_requests")
    return requests.select("request_id", messages).select(
        "request_id", "pos", "message.*"
    )


RENDER_CHAT_MESSAGES_SQL = f"""
SELECT request_id, unnest([0, 1]) AS pos, unnest(['system', 'user']) AS role,
       unnest(['Write a kind wish letter.', {sql.LETTER_USER_MESSAGE}]) AS content
FROM letter_requests WHERE name IS NOT NULL AND gift_list IS NOT NULL
"""


def render_letter_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the completion prompt for every letter request."""
    requests = read_dataset(spark, data_dir, "letter_requests")
    return requests.select(
        "request_id", COMPLETION_PROMPT_CONFIG.prompt().alias("prompt")
    )


RENDER_LETTER_PROMPTS_SQL = (
    f"SELECT request_id, {sql.LETTER_PROMPT} AS prompt FROM letter_requests"
)


def generate_letters_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten pairs per listed name and store a chat model's letter for each."""
    return _generate_letters(spark, data_dir, CHAT_PROMPT_CONFIG)


def generate_letters_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten pairs per listed name and store a completion model's letter for each."""
    return _generate_letters(spark, data_dir, COMPLETION_PROMPT_CONFIG)


def _generate_letters(
    spark: SparkSession, data_dir: str, brief: letters.LetterPromptConfig
) -> DataFrame:
    names = read_dataset(spark, data_dir, "kid_names")
    themes = read_dataset(spark, data_dir, "gift_topics")
    table = new_table_name(spark, "letters")
    num_letters = letters.LETTERS_PER_NAME * names.count()
    stored = letters.generate_letters(
        names, themes, DIGEST_MODEL, table, num_letters, SEED, brief
    )
    return stored.drop("error")


def generate_letters_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabularies from logged list replies, then generate letters, storing both."""
    replies = read_dataset(spark, data_dir, "list_replies")
    namespace = create_temp_namespace(spark, "letter_workflow")
    stored = letters.generate_letters_from_list_replies(
        replies, DIGEST_MODEL, namespace, SEED, brief=CHAT_PROMPT_CONFIG
    )
    return stored.drop("error")


def generate_letters_from_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabularies from list prompts, then generate letters, storing both."""
    prompts = read_dataset(spark, data_dir, "list_replies")
    model = ClientModel(list_or_digest_client)
    namespace = create_temp_namespace(spark, "letter_workflow")
    stored = letters.generate_letters_from_list_prompts(
        prompts, model, namespace, SEED, brief=CHAT_PROMPT_CONFIG
    )
    return stored.drop("error")


def chat_complete_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a letter per request, retrying timeouts and recording calls that still fail."""
    policy = CallPolicy(max_attempts=3, backoff=0.0, on_failure="record")
    stored = letters.generate_letters_for_requests(
        read_dataset(spark, data_dir, "letter_requests"),
        ClientModel(unreliable_client, policy),
        new_table_name(spark, "letters"),
        CHAT_PROMPT_CONFIG,
    )
    return stored.select("request_id", "letters", "failed", "error")


CHAT_COMPLETE_WITH_RETRIES_SQL = f"""
SELECT request_id, if(lasting, NULL, digest) AS letters, lasting AS failed,
       if(lasting, 'TimeoutError(''the model did not answer in time'') on try 3', NULL) AS error
FROM (SELECT request_id, {sql.CHAT_DIGEST} AS digest, coalesce(digest[1] = '0', false) AS lasting
      FROM letter_requests)
"""


def generate_letters_under_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a letter per request with a rate-limited service, backing off when throttled."""
    stored = letters.generate_letters_for_requests(
        read_dataset(spark, data_dir, "letter_requests"),
        ClientModel(RateLimitedClient(), count_refusals=True),
        new_table_name(spark, "letters"),
        COMPLETION_PROMPT_CONFIG,
    )
    return stored.select("request_id", "letters", "refusals")


def resume_letter_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted completion run, reusing logged letters and generating the rest."""
    return letters.resume_generation(
        read_dataset(spark, data_dir, "letter_requests"),
        read_dataset(spark, data_dir, "letter_calls"),
        DIGEST_MODEL,
        new_table_name(spark, "letters"),
        COMPLETION_PROMPT_CONFIG,
    )


RESUME_LETTER_GENERATION_SQL = f"""
SELECT request_id,
       CASE WHEN kept IS NOT NULL THEN 'kept' WHEN fresh IS NULL THEN 'skipped' ELSE 'new' END
           AS origin,
       coalesce(kept, fresh) AS letters
FROM (SELECT request_id, md5({sql.LETTER_PROMPT} || '|0.8|1500') AS fresh FROM letter_requests)
LEFT JOIN (
    SELECT request_id, arg_min({sql.COMPLETION_TEXT}, attempt) AS kept
    FROM letter_calls WHERE style = 'completion' AND status = 200 GROUP BY request_id
) USING (request_id)
"""


def extract_letter_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the letter text from every logged chat and completion response."""
    return call_logs.parse_letter_responses(
        read_dataset(spark, data_dir, "letter_calls")
    )


EXTRACT_LETTER_RESPONSES_SQL = f"""
SELECT DISTINCT request_id, style, attempt, {sql.RESPONSE_TEXT} AS letters FROM letter_calls
"""


def pending_letter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests left pending by interrupted runs, with the status of the last attempt."""
    return call_logs.find_pending_requests(
        read_dataset(spark, data_dir, "letter_requests"),
        read_dataset(spark, data_dir, "letter_calls"),
    )


PENDING_LETTER_REQUESTS_SQL = f"""
SELECT request_id, style, count(DISTINCT attempt)::INT AS attempts,
       arg_max(status, attempt) AS last_status
FROM (SELECT request_id, unnest(['chat', 'completion']) AS style
      FROM letter_requests WHERE name IS NOT NULL AND gift_list IS NOT NULL)
LEFT JOIN letter_calls USING (request_id, style)
GROUP BY request_id, style
HAVING count({sql.RESPONSE_TEXT}) FILTER (status = 200) = 0
"""


def model_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successes, timeouts, retries and latency per day and API style."""
    return call_logs.build_daily_report(read_dataset(spark, data_dir, "letter_calls"))


MODEL_CALL_REPORT_SQL = f"""
SELECT make_timestamp(epoch_us(called_at))::DATE AS call_date, style, count(*) AS calls,
       count(DISTINCT request_id) AS requests,
       count({sql.RESPONSE_TEXT}) FILTER (status = 200) AS successes,
       count(*) FILTER (status = 504) AS timeouts, count(*) FILTER (attempt > 1) AS retries,
       avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM letter_calls) GROUP BY call_date, style
"""


def union_letter_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the id, name and theme columns of the existing letters and the new requests."""

    def read_pairs(dataset: str) -> DataFrame:
        df = read_dataset(spark, data_dir, dataset)
        return df.select(F.lit(dataset), *df.columns[:3])

    combined = union_all([read_pairs("wish_letters"), read_pairs("letter_requests")])
    return combined.toDF("source", "id", "name", "gift_list")


UNION_LETTER_TABLES_SQL = """
SELECT 'wish_letters' AS source, letter_id AS id, name, gift_list FROM wish_letters
UNION ALL SELECT 'letter_requests', request_id, name, gift_list FROM letter_requests
"""


def replace_letters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a name-theme table, overwrite its rows, then replace it to add a letters column."""
    requests = read_dataset(spark, data_dir, "letter_requests")
    wish_letters = read_dataset(spark, data_dir, "wish_letters")
    namespace = create_temp_namespace(spark, "letters")
    table = qualify(namespace, "letters")
    pair_cols = ["name", "gift_list"]
    tables.create_table(
        requests.select(pair_cols), table, comment="Names and themes of wish letters"
    )
    tables.overwrite_table(wish_letters.select(pair_cols), table)
    tables.replace_table(
        wish_letters.select(*pair_cols, "letters"), table, CHANGE_TRACKING
    )
    return tables.read_table(spark, "letters", namespace)


REPLACE_LETTERS_TABLE_SQL = "SELECT name, gift_list, letters FROM wish_letters"
