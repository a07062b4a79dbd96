"""Text and date expressions shared by several jobs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
SECONDS_PER_DAY = 86_400


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def strip_ascii_space(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def words(text: Column | str) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens."""
    normalized = F.regexp_replace(text, "[^A-Za-z0-9]+", " ")
    return F.array_remove(F.split(F.lower(normalized), " "), "")


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's date in UTC, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
