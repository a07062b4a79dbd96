"""Queries over the stored wish letters."""

from pyspark.sql import DataFrame, SparkSession

from promptframe.plans import letter_reports, wish_lists
from promptframe.queries import sql_fragments as sql
from promptframe.sources.datasets import read_dataset, repartition_if_small
from promptframe.workspace import new_table_name

# One row per requested item in each distinct letter.
WISHES = """(
    FROM (SELECT *, lower(trim(unnest(string_split(final_list, ',')), ' ')) AS item
          FROM (SELECT DISTINCT letter_id, name, final_list, written_at FROM wish_letters))
    WHERE item <> '')"""


def count_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and distinct letters."""
    return letter_reports.count_letters(_read_letters(spark, data_dir))


COUNT_LETTERS_SQL = """
SELECT count(*) AS letter_rows, count(DISTINCT letter_id) AS distinct_letters FROM wish_letters
"""


def count_letters_of_kid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Elijah's letters."""
    return letter_reports.count_letters_for_kids(
        _read_letters(spark, data_dir), ["Elijah"], "elijah_count"
    )


COUNT_LETTERS_OF_KID_SQL = (
    "SELECT count(*) AS elijah_count FROM wish_letters WHERE name = 'Elijah'"
)


def count_letters_of_two_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Elijah's and Gabriel's letters as one total."""
    kids = ["Elijah", "Gabriel"]
    return letter_reports.count_letters_for_kids(
        _read_letters(spark, data_dir), kids, "kid_letters"
    )


COUNT_LETTERS_OF_TWO_KIDS_SQL = """
SELECT count(*) AS kid_letters FROM wish_letters WHERE name IN ('Elijah', 'Gabriel')
"""


def count_letters_by_kid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count letters per kid."""
    return letter_reports.count_letters_by_kid(_read_letters(spark, data_dir))


COUNT_LETTERS_BY_KID_SQL = (
    "SELECT name, count(*) AS kid_letters FROM wish_letters GROUP BY name"
)


def count_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for a basketball and the distinct letters that contain one."""
    return letter_reports.count_item_requests(
        _read_letters(spark, data_dir), "basketball"
    )


COUNT_ITEM_REQUESTS_SQL = f"""
SELECT count(*) AS requests, count(DISTINCT letter_id) AS letter_count
FROM {WISHES} WHERE item = 'basketball'
"""


def top_requested_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all requested items, ranked by request count."""
    table = new_table_name(spark, "top_items")
    return letter_reports.store_top_items(_read_letters(spark, data_dir), table)


TOP_REQUESTED_ITEMS_SQL = f"""
SELECT item, count(*) AS requests, count(DISTINCT letter_id) AS letter_count,
       rank() OVER (ORDER BY requests DESC) AS rank
FROM {WISHES} GROUP BY item
"""


def top_items_per_kid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most requested items per kid."""
    return letter_reports.top_items_per_kid(_read_letters(spark, data_dir), k=3)


TOP_ITEMS_PER_KID_SQL = f"""
SELECT name, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, item)::INT AS rank,
       item, count(*) AS requests
FROM {WISHES} WHERE name IS NOT NULL GROUP BY name, item QUALIFY rank <= 3
"""


def approx_kids_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct kids requesting each item."""
    return letter_reports.estimate_kids_per_item(_read_letters(spark, data_dir))


def approx_letter_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the letter length distribution per theme to detect abnormally long replies."""
    return letter_reports.estimate_letter_lengths(_read_letters(spark, data_dir))


def letter_share_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each theme's share of the letters with its expected share under uniform sampling."""
    themes = read_dataset(spark, data_dir, "gift_topics")
    return letter_reports.compare_theme_shares(_read_letters(spark, data_dir), themes)


LETTER_SHARE_BY_TOPIC_SQL = """
SELECT gift_list, coalesce(written, 0) AS letter_count,
       sum(letter_count) OVER ()::BIGINT AS total_letters,
       letter_count / nullif(total_letters, 0) AS share,
       coalesce(listed, 0) / sum(listed) OVER () AS expected_share
FROM (SELECT gift_list, count(DISTINCT letter_id) AS written FROM wish_letters GROUP BY gift_list)
FULL JOIN (SELECT gift_list, count(*) AS listed FROM gift_topics GROUP BY 1) USING (gift_list)
WHERE gift_list IS NOT NULL
"""


def letter_prompt_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per theme how many letters mention the name and the theme from their prompt."""
    return letter_reports.report_prompt_adherence(_read_letters(spark, data_dir))


LETTER_PROMPT_ADHERENCE_SQL = f"""
SELECT gift_list, count(*) AS letter_count,
       count(*) FILTER (coalesce(text, '') = '') AS without_text,
       count(*) FILTER (kid <> '' AND contains(text, kid)) AS with_name,
       count(*) FILTER (theme <> '' AND contains(text, theme)) AS with_topic
FROM (SELECT DISTINCT letter_id, gift_list, lower(letters) AS text,
             lower(trim(name, {sql.ASCII_WHITESPACE})) AS kid,
             lower(trim(gift_list, {sql.ASCII_WHITESPACE})) AS theme
      FROM wish_letters)
GROUP BY gift_list
"""


def extract_final_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every letter with its wish list, backfilling missing lists from the letter text."""
    table = new_table_name(spark, "processed_letters")
    letters = repartition_if_small(_read_letters(spark, data_dir), "letter_id")
    return wish_lists.backfill_lists(letters, table)


def _read_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "wish_letters")
