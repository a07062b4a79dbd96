"""Test corpus builders and reference tokenizers."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.datasets import SCHEMAS
from promptframe.session import create_arrow_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = "an ber co da el fin go hu is jo ka lé mi no or pu".split()
VOCABULARY = [
    a + b + c for c in ("", *SYLLABLES) for b in ("", *SYLLABLES) for a in SYLLABLES
]
WEIGHTS = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "ÉCOLE école İstanbul ſ K",
    "no break space\x85next line",
    "nul\x00byte \x1c\x1f controls",
    "😀 👩‍👩‍👧 日本語のテキスト",
    "!!! ??? ...",
    "same same same same same same same same same same same same",
    "x" * 5000,
]


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        map(str.__add__, rng.choices(VOCABULARY, WEIGHTS, k=num_words), separators)
    ).strip()


def whitespace_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWER))


def make_corpus(spark, texts, lang="en", source="web", first_id=0) -> DataFrame:
    """Build a DataFrame with the documents schema, assigning sequential IDs to the texts."""
    indexed_texts = enumerate(texts, first_id)
    rows = [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in indexed_texts
    ]
    return create_arrow_dataframe(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each set to its own name, to test for column name collisions."""
    return df.withColumns({name: F.lit(name) for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def read_sorted_rows(data_dir: str, name: str) -> list[dict]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
