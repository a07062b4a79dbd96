"""Tests that the pipeline catches injected defects and leaves clean documents unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from promptframe.llm.bpe import load_default_tokenizer
from promptframe.llm.datasets import SCHEMAS, read_table
from promptframe.llm.frames import store
from tests.llm.support import make_corpus, prose, with_conflicting_columns
from tests.support import to_multiset

BENCHMARK_PASSAGE = " ".join(f"question{n}" for n in range(20))
CLEAN_DOCS = {n: prose(n, 150) for n in range(60)}
# Synthetic low-quality, duplicate and benchmark-contaminated documents.
JUNK_DOCS = {n: prose(n, 150).replace(" ", "$$$ ") for n in range(60, 70)}
INJECTED_DOCS = {
    70: f"{prose(70, 100)} {prose(71, 30)} {prose(71, 30)}",
    71: CLEAN_DOCS[3],
    72: CLEAN_DOCS[4].replace(" ", "  ", 3),
    73: f"{prose(73, 150)} {BENCHMARK_PASSAGE}",
    74: f"{prose(74, 500)} {BENCHMARK_PASSAGE}",
}
STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = {
    "null id": (None, prose(100, 150), "en", "web", 0),
    "null metadata": (101, prose(101, 150), None, None, None),
    "null text": (102, None, "en", "web", 0),
    "empty text": (103, "", "en", "web", 0),
    "all null": (None,) * 5,
    "long": (104, prose(104, 400_000), "en", "web", 0),
    "twin": (105, prose(105, 150), "en", "web", 0),
    "later twin": (106, prose(105, 150), "en", "web", 0),
}
EMPTY_TEXT_CASES = {"null text", "empty text", "all null"}


@pytest.fixture
def data_dir(spark, frame, tmp_path) -> str:
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in (*range(40), *range(60, 67))]
    tables = {
        "documents": make_corpus(
            spark, [*(CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).values(), None, ""]
        ),
        "labels": frame(SCHEMAS["labels"], *labels),
        "benchmark": frame(SCHEMAS["benchmark"], (1, BENCHMARK_PASSAGE)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, data_dir):
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "key", "score", "kept", "spans"
    )
    input_dtypes = docs.dtypes
    remaining_defective_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        ids = {row.doc_id for row in docs.collect()}
        assert ids >= CLEAN_DOCS.keys()
        remaining_defective_ids.append(ids & (JUNK_DOCS | INJECTED_DOCS).keys())
    assert remaining_defective_ids == [
        {70, 71, 72, 73, 74},
        {71, 72, 73, 74},
        {73, 74},
        {74},
    ]


@pytest.fixture
def odd_docs(frame):
    """Return each edge-case row twice, with conflicting or special-character column names and a map column."""
    rows = [(*row, case) for case, row in EDGE_CASE_ROWS.items()] * 2
    docs = frame(f"{SCHEMAS['documents']}, odd_case string", *rows)
    extra_columns = (
        "Key",
        "count",
        "unwanted",
        "tokens",
        "n_tokens",
        "original",
        "row",
        "a.b c",
    )
    return with_conflicting_columns(docs, *extra_columns).withColumn(
        "tags", F.create_map(F.lit("k"), F.lit(1))
    )


@pytest.mark.parametrize(
    ("name", "dropped", "times"),
    [
        ("quality_classifier", set(), 2),
        ("quality_rules", EMPTY_TEXT_CASES, 2),
        ("near_duplicates", {"empty text", "all null", "later twin"}, 1),
        ("decontamination", set(), 2),
    ],
)
def test_filter_stages_handle_edge_case_rows(
    spark, data_dir, odd_docs, name, dropped, times
):
    filtered_df = store(STAGES[name](spark, odd_docs, data_dir), name)
    assert filtered_df.dtypes == odd_docs.dtypes
    rows = filtered_df.collect()
    assert sorted(row.odd_case for row in rows) == sorted(
        [*EDGE_CASE_ROWS.keys() - dropped] * times
    )
    assert all(
        row[:5] == EDGE_CASE_ROWS[row.odd_case] and row.Key == "Key" for row in rows
    )


def test_encodes_all_edge_case_rows(spark, data_dir, odd_docs):
    encoded_df = STAGES["bpe_encoding"](spark, odd_docs, data_dir)
    expected = [
        (row[0], case in EMPTY_TEXT_CASES, True) for case, row in EDGE_CASE_ROWS.items()
    ] * 2
    assert to_multiset(
        encoded_df.select("doc_id", F.col("n_tokens") == 0, "decodes_back")
    ) == to_multiset(expected)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, data_dir, name):
    assert (
        store(STAGES[name](spark, make_corpus(spark, []), data_dir), name).collect()
        == []
    )


def test_output_tokens_decode_to_clean_corpus(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert encoded_df.filter("NOT decodes_back").isEmpty()
    decoded_df = encoded_df.select(
        "doc_id", load_default_tokenizer(spark).decode("token_ids")
    )
    assert dict(decoded_df.collect()) == CLEAN_DOCS | {
        74: INJECTED_DOCS[74].removesuffix(BENCHMARK_PASSAGE)
    }
