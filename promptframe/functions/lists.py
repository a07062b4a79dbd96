"""Parse numbered lists in model output and the comma-separated lists stored with letters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches what follows an item number: a dot, optional whitespace (including the four ASCII
# separator characters) and the item text, captured to the end of the line.
_AFTER_NUMBER = r"\.[\s\x1c-\x1f]*([^\n]*)"
_ITEM_ANYWHERE = r"(?U)\d" + _AFTER_NUMBER
_ITEM_AT_LINE_START = r"(?Udm)^\d+" + _AFTER_NUMBER


def extract_numbered_items(text: Column | str, anchored: bool = False) -> Column:
    """Return the items of a numbered list as an array, unmodified and in their original order.

    By default a number matches anywhere, so "Rated 3.5 stars" yields "5 stars". With ``anchored``
    it must be at the start of a line.
    """
    return F.regexp_extract_all(
        text, F.lit(_ITEM_AT_LINE_START if anchored else _ITEM_ANYWHERE)
    )


def split_names(items: Column) -> Column:
    """Split items on commas and remove spaces: ["Ula Vel, Osk"] becomes ["UlaVel", "Osk"]."""
    return F.flatten(
        F.transform(items, lambda item: F.split(F.replace(item, F.lit(" ")), ","))
    )


def clean_entries(entries: Column) -> Column:
    """Trim and lowercase array entries, dropping null and empty ones."""
    cleaned = F.transform(entries, lambda entry: F.lower(F.trim(entry)))
    return F.filter(cleaned, lambda entry: entry != "")
