"""Analyze letter-generation call logs: responses, pending requests and service metrics.

A log has one row per attempt, keyed by ``request_id``, ``style`` and ``attempt``, and may contain
duplicates. Response bodies are parsed before deduplication so that only narrow rows are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.common import utc_date
from promptframe.functions.responses import extract_response_text

STYLES = ("chat", "completion")
HTTP_OK = 200
HTTP_TIMEOUT = 504

_CALL_KEY = ("request_id", "style", "attempt")


def parse_letter_responses(calls: DataFrame) -> DataFrame:
    """Extract each call's response text regardless of status; null if the body has no text."""
    letter_text = extract_response_text("response", F.col("style")).alias("letters")
    return calls.select(*_CALL_KEY, letter_text).distinct()


def get_successful_letters(calls: DataFrame, style: str) -> DataFrame:
    """Return each request's letter from its first successful call in the given style."""
    successful_attempt = F.when(F.isnotnull("letters"), F.col("attempt"))
    return (
        calls.filter((F.col("style") == style) & (F.col("status") == HTTP_OK))
        .select("request_id", "attempt", _successful_response_text().alias("letters"))
        .groupBy("request_id")
        .agg(F.min_by("letters", successful_attempt).alias("letters"))
        .filter(F.isnotnull("letters"))
    )


def find_pending_requests(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the (request, style) pairs with no successful call, with their attempt counts.

    Requests with a null ``name`` or ``gift_list`` are excluded.
    """
    call_stats_df = (
        _deduplicate_calls(calls)
        .groupBy("request_id", "style")
        .agg(
            F.count("*").cast("int").alias("attempts"),
            F.max_by("status", "attempt").alias("last_status"),
            F.bool_or("succeeded").alias("succeeded"),
        )
    )
    return (
        requests.dropna(subset=["name", "gift_list"])
        .select("request_id", F.explode(F.lit(list(STYLES))).alias("style"))
        .join(call_stats_df, ["request_id", "style"], "left")
        .fillna({"attempts": 0, "succeeded": False})
        .filter("NOT succeeded")
        .drop("succeeded")
    )


def build_daily_report(calls: DataFrame) -> DataFrame:
    """Aggregate successes, timeouts, retries and latency by UTC date and style."""
    return (
        _deduplicate_calls(
            calls, utc_date("called_at").alias("call_date"), F.col("latency_ms")
        )
        .groupBy("call_date", "style")
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("request_id").alias("requests"),
            F.count_if("succeeded").alias("successes"),
            F.count_if(F.col("status") == HTTP_TIMEOUT).alias("timeouts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def _successful_response_text() -> Column:
    return F.when(
        F.col("status") == HTTP_OK, extract_response_text("response", F.col("style"))
    )


def _deduplicate_calls(calls: DataFrame, *extra_cols: Column) -> DataFrame:
    succeeded = _successful_response_text().isNotNull().alias("succeeded")
    return calls.select(*_CALL_KEY, "status", succeeded, *extra_cols).distinct()
