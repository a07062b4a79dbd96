"""Queries that generate SQL from questions, validate it and execute it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions import sql_text
from promptframe.functions.prompts import fill_template
from promptframe.models.calls import CallPolicy
from promptframe.models.offline import ScriptedClient, item_client, sql_client
from promptframe.operators.changes import apply_changes
from promptframe.operators.inference import ClientModel, RecordedModel
from promptframe.plans import answering, grading, sql_generation
from promptframe.plans.call_logs import get_successful_letters
from promptframe.plans.letter_questions import LetterModels, answer_from_letters
from promptframe.queries import sql_fragments as sql
from promptframe.queries.settings import (
    COMPLETION_PROMPT_CONFIG,
    EMBEDDER,
    SQL_PROMPT_CONFIG,
    FeedbackCheckingModel,
)
from promptframe.queries.wishes_namespace import (
    create_letter_namespace,
    read_letter_questions,
    create_statement_runner,
)
from promptframe.sources.datasets import DIMENSION, read_dataset
from promptframe.sources.reply_cache import CachedModel
from promptframe.workspace import create_temp_namespace, new_table_name

EXAMPLE_QUESTION = "How many wish letters per name, for Elijah and Gabriel?"
EXAMPLE_CLIENT = ScriptedClient(
    required_text="Table name: wish_letters\n",
    reply=(
        "```\nSELECT name, count(*) AS kid_letters\nFROM wish_letters\n"
        "WHERE name IN ('Elijah', 'Gabriel')\nGROUP BY name;\n``` Done."
    ),
)

_TWO_KIDS = "wish_letters WHERE name IN ('Elijah', 'Gabriel')"
# Maps a phrase in a question to the reference query that returns its expected answer.
TRUSTED_QUERIES = {
    "have kids sent": "SELECT count(*) FROM wish_letters",
    "did Elijah send": "SELECT count(*) FROM wish_letters WHERE name = 'Elijah'",
    "Gabriel plus": f"SELECT count(*) FROM {_TWO_KIDS}",
    "per kid": f"SELECT name, count(*) FROM {_TWO_KIDS} GROUP BY name",
}

LOGGED_REPLIES = f"""(
    SELECT DISTINCT question_id, attempt, {sql.COMPLETION_TEXT} AS reply,
           {sql.plain_statement("reply")} AS statement
    FROM question_calls WHERE kind = 'completion')"""
LAST_STATEMENTS = f"""(
    SELECT question_id, statement FROM {LOGGED_REPLIES}
    QUALIFY attempt = max(attempt) OVER (PARTITION BY question_id))"""
_NOT_CODE = r"""''(?:[^''\\]|\\.?)*''?|"(?:[^"\\]|\\.?)*"?|--[^\n]*|/\*.*?(?:\*/|$)|`([^`]*)`?"""


def answer_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a question about the letters: retrieve a table, generate SQL, validate and run it."""
    namespace = create_letter_namespace(spark, data_dir)
    answer = answering.answer_question(
        spark,
        EXAMPLE_QUESTION,
        EMBEDDER,
        ClientModel(EXAMPLE_CLIENT),
        namespace,
        brief=SQL_PROMPT_CONFIG,
    )
    return answer.rows


ANSWER_QUESTION_SQL = """
SELECT name, count(*) AS kid_letters FROM wish_letters
WHERE name IN ('Elijah', 'Gabriel') GROUP BY name
"""


def answer_from_generated_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the letters, count the requested items and answer a question about the counts."""
    logged_letters = get_successful_letters(
        read_dataset(spark, data_dir, "letter_calls"), "completion"
    )
    sql_client = ScriptedClient(
        "Table name: top_items\n", "SELECT item, requests FROM top_items;"
    )
    models = LetterModels(
        writer=RecordedModel(
            logged_letters.withColumnRenamed("letters", "reply"), on=["request_id"]
        ),
        extractor=ClientModel(item_client),
        sql_writer=ClientModel(sql_client),
    )
    answer = answer_from_letters(
        read_dataset(spark, data_dir, "letter_requests"),
        "How many requests per item in top items?",
        EMBEDDER,
        models,
        create_temp_namespace(spark, "wishes"),
        {
            name: read_dataset(spark, data_dir, name)
            for name in ("kid_names", "gift_topics")
        },
        COMPLETION_PROMPT_CONFIG,
        SQL_PROMPT_CONFIG,
    )
    return answer.rows


ANSWER_FROM_GENERATED_LETTERS_SQL = f"""
WITH written AS (
    SELECT arg_min({sql.COMPLETION_TEXT}, attempt) AS letter
    FROM letter_calls JOIN letter_requests USING (request_id)
    WHERE style = 'completion' AND status = 200 AND name IS NOT NULL AND gift_list IS NOT NULL
    GROUP BY request_id
)
SELECT item, count(*) AS requests
FROM (SELECT unnest([lower(words[place + 1]) FOR place IN range(1, len(words))
                     IF lower(words[place]) IN ('a', 'an')]) AS item
      FROM (SELECT regexp_extract_all(letter, '[A-Za-z0-9]+') AS words FROM written))
GROUP BY item
"""


def answer_question_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the latest logged SQL for each question about the letters and store the answers."""
    questions = read_letter_questions(spark, data_dir)
    calls = _calls(spark, data_dir)
    statements = sql_generation.get_latest_statements(
        questions, calls, SQL_PROMPT_CONFIG
    )
    table = new_table_name(spark, "answers")
    answers = answering.execute_statements(
        statements, create_statement_runner(spark, data_dir), table
    )
    return answers.select("question_id", "answered", "result_rows", "result")


def repair_sql_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the questions about the letters, re-prompting with the error when the SQL fails."""
    prompt_config = sql_generation.SqlPromptConfig()
    replay_model = sql_generation.replay_logged_attempts(
        _calls(spark, data_dir), prompt_config.statement("reply")
    )
    answers = answering.answer_questions(
        read_letter_questions(spark, data_dir),
        EMBEDDER,
        FeedbackCheckingModel(replay_model),
        create_statement_runner(spark, data_dir),
        new_table_name(spark, "answers"),
        max_tries=None,
        brief=prompt_config,
    )
    return answers.select(
        "question_id",
        "tries",
        "sql_text",
        "answered",
        "failure",
        "result_rows",
        "result",
    )


def grade_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each logged statement about the letters and grade it against its reference query."""
    replies = sql_generation.get_logged_replies(_calls(spark, data_dir))
    statements = replies.join(
        read_letter_questions(spark, data_dir), "question_id"
    ).select(
        "question_id",
        "attempt",
        SQL_PROMPT_CONFIG.statement("reply").alias("sql_text"),
        grading.match_reference_query("question", TRUSTED_QUERIES).alias("trusted_sql"),
    )
    graded = grading.grade_statements(
        statements, create_statement_runner(spark, data_dir)
    )
    return graded.select("question_id", "attempt", "verdict")


def generate_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's prompt from its nearest description and store the replayed SQL."""
    generated = sql_generation.generate_sql(
        read_dataset(spark, data_dir, "questions"),
        read_dataset(spark, data_dir, "embedded_descriptions"),
        RecordedModel(
            sql_generation.get_latest_replies(_calls(spark, data_dir)),
            on=["question_id"],
        ),
        new_table_name(spark, "generated_sql"),
        DIMENSION,
        SQL_PROMPT_CONFIG,
    )
    return generated.select("question_id", "context_id", "prompt", "sql_text")


GENERATE_SQL_SQL = f"""
SELECT question_id, id AS context_id, {sql.sql_prompt("table_description")} AS prompt,
       if(prompt IS NULL, NULL, statement) AS sql_text
FROM questions LEFT JOIN (FROM {sql.ranked_by_distance()} WHERE rank = 1) USING (question_id)
LEFT JOIN {LAST_STATEMENTS} USING (question_id)
"""


def regenerate_sql_with_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SQL before and after the catalog changes, with one model call per unique prompt."""
    base_model = ClientModel(sql_client, CallPolicy(journal_every=1000))
    model = CachedModel(base_model, "offline-sql", new_table_name(spark, "reply_cache"))
    questions = read_dataset(spark, data_dir, "questions")
    before = read_dataset(spark, data_dir, "embedded_descriptions")
    after = apply_changes(before, read_dataset(spark, data_dir, "description_changes"))

    def run(run_number: int, descriptions: DataFrame) -> DataFrame:
        generated = sql_generation.retrieve_and_generate_sql(
            questions, descriptions, model, DIMENSION, SQL_PROMPT_CONFIG
        )
        return generated.select(
            F.lit(run_number).alias("run_no"), "question_id", "sql_text", "cached"
        )

    return run(1, before).union(run(2, after))


REGENERATE_SQL_WITH_CACHE_SQL = f"""
WITH runs AS (
    SELECT 1 AS run_no, question_id, {sql.sql_prompt("table_description")} AS prompt
    FROM questions LEFT JOIN (FROM {sql.ranked_by_distance()} WHERE rank = 1) USING (question_id)
    UNION ALL
    SELECT 2, question_id, {sql.sql_prompt("table_description")}
    FROM questions LEFT JOIN (FROM {sql.ranked_by_distance(sql.SYNCED_DESCRIPTIONS)} WHERE rank = 1)
    USING (question_id)
)
SELECT run_no, question_id, 'SELECT ''' || md5(prompt) || '''' AS sql_text,
       prompt IS NOT NULL AND run_no > min(run_no) OVER (PARTITION BY prompt) AS cached
FROM runs
"""


def retry_sql_until_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each question, replaying logged attempts, until the reply contains a query."""
    context = fill_template("Use the tables of the namespace {namespace}.")
    questions = read_dataset(spark, data_dir, "questions").withColumn(
        "context", context
    )
    is_accepted = SQL_PROMPT_CONFIG.accepted_statement("reply").isNotNull()
    replay_model = sql_generation.replay_logged_attempts(
        _calls(spark, data_dir), is_accepted
    )
    return sql_generation.retry_until_accepted(
        questions, replay_model, SQL_PROMPT_CONFIG, max_rounds=None
    )


RETRY_SQL_UNTIL_ACCEPTED_SQL = f"""
WITH tries AS (
    SELECT *, regexp_matches(statement, '^ *(select|with) ', 'i') AS accepted FROM {LOGGED_REPLIES}
    QUALIFY coalesce(
        attempt <= min(attempt) FILTER (accepted) OVER (PARTITION BY question_id), true)
)
SELECT question_id, count(attempt)::INT AS rounds, min(statement) FILTER (accepted) AS sql_text
FROM questions LEFT JOIN tries USING (question_id) GROUP BY question_id
"""


def extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL from each logged reply by truncating at the first semicolon."""
    replies = sql_generation.get_logged_replies(_calls(spark, data_dir))
    return replies.withColumn("sql_text", sql_text.extract_sql("reply")).drop("reply")


EXTRACT_SQL_SQL = (
    f"SELECT question_id, attempt, statement AS sql_text FROM {LOGGED_REPLIES}"
)


def extract_sql_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL from each logged reply, handling code fences, literals and comments."""
    replies = sql_generation.get_logged_replies(_calls(spark, data_dir))
    return replies.withColumn("sql_text", sql_text.extract_sql_robust("reply")).drop(
        "reply"
    )


EXTRACT_SQL_ROBUST_SQL = f"""
SELECT question_id, attempt,
       nullif(trim(regexp_extract(block, '(?s)^(?:{_NOT_CODE}|[^;])*'), {sql.ASCII_WHITESPACE}), '')
           AS sql_text
FROM (SELECT *, coalesce(regexp_replace(string_split(reply, '```')[2], '^sql', '', 'i'), reply)
             AS block FROM {LOGGED_REPLIES})
"""


def screen_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged statements that would write data, read files or call external code."""
    replies = sql_generation.get_logged_replies(_calls(spark, data_dir))
    verdict = sql_text.classify_sql(sql_text.extract_sql("reply"))
    return replies.withColumn("verdict", verdict).drop("reply")


SCREEN_GENERATED_SQL_SQL = rf"""
SELECT question_id, attempt,
       CASE WHEN coalesce(len(words), 0) = 0 THEN 'empty'
            WHEN words[1] NOT IN ('select', 'with') THEN 'not_query'
            WHEN list_has_any(words, {list(sql_text.WRITE_KEYWORDS)}) THEN 'writes'
            WHEN list_has_any(words || names, {list(sql_text.UNSAFE_FUNCTIONS)})
              OR list_has_all(words, ['transform', 'using'])
              OR contains(array_to_string(names, ''), '/') THEN 'unsafe'
            ELSE 'ok' END AS verdict
FROM (SELECT *, lower(statement) AS text,
             regexp_extract_all(regexp_replace(text, '(?s){_NOT_CODE}', ' ', 'g'), '\w+') AS words,
             regexp_extract_all(text, '(?s){_NOT_CODE}', 1) AS names
      FROM {LOGGED_REPLIES})
"""


def sql_table_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the table references in each question's latest SQL against the catalog listing."""
    listing = read_dataset(spark, data_dir, "catalog_listing")
    return sql_generation.check_table_references(
        _read_latest_statements(spark, data_dir), listing
    )


SQL_TABLE_GROUNDING_SQL = rf"""
WITH mentions AS (
    SELECT *, unnest(regexp_extract_all(code, '\b(?:from|join) +([a-z0-9_.]+)', 1)) AS table_ref
    FROM (SELECT question_id, namespace,
                 regexp_replace(replace(lower(statement), '`', ''), '''[^'']*''', ' ', 'g') AS code
          FROM questions JOIN {LAST_STATEMENTS} USING (question_id))
)
SELECT DISTINCT question_id, table_ref, EXISTS (
    FROM catalog_listing AS listed
    WHERE listed.namespace = mentions.namespace AND NOT is_temporary
      AND table_ref IN (lower(table_name), lower(listed.namespace || '.' || table_name))
) AS is_listed
FROM mentions WHERE NOT list_contains(regexp_extract_all(code, '(\w+) as \(', 1), table_ref)
"""


def generated_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per namespace how often the SQL is missing, unsafe or references unknown tables."""
    listing = read_dataset(spark, data_dir, "catalog_listing")
    return sql_generation.report_sql_quality(
        _read_latest_statements(spark, data_dir), listing
    )


GENERATED_SQL_REPORT_SQL = f"""
SELECT namespace, count(*) AS questions,
       count(*) FILTER (coalesce(verdict, 'empty') = 'empty') AS missing,
       count(*) FILTER (verdict = 'not_query') AS not_query,
       count(*) FILTER (verdict IN ('writes', 'unsafe')) AS dangerous,
       count(invents) FILTER (verdict = 'ok') AS invents_table,
       count(*) FILTER (verdict = 'ok' AND invents IS NULL) AS plausible
FROM questions
LEFT JOIN (SELECT question_id, arg_max(verdict, attempt) AS verdict
           FROM ({SCREEN_GENERATED_SQL_SQL}) GROUP BY question_id) USING (question_id)
LEFT JOIN (SELECT DISTINCT question_id, true AS invents
           FROM ({SQL_TABLE_GROUNDING_SQL}) WHERE NOT is_listed) USING (question_id)
GROUP BY namespace
"""


def _read_latest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = read_dataset(spark, data_dir, "questions")
    return sql_generation.get_latest_statements(
        questions, _calls(spark, data_dir), SQL_PROMPT_CONFIG
    )


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "question_calls")
