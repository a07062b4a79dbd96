"""Test the FM-index and benchmark contamination search against brute-force references."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptframe.llm import queries
from promptframe.llm.datasets import SCHEMAS
from promptframe.llm.decontamination import decontaminate, find_contamination
from promptframe.llm.fm_index import FMIndex, build_suffix_array
from promptframe.llm.window_search import IndexedShard, Windows, number_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    plain_words,
    prose,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, run_duckdb, get_physical_plan

SYMBOLS = st.lists(st.sampled_from([1, 1, 1, 2, 3, 9]), min_size=1, max_size=200)


def find_contamination_hits(
    texts: list, items: list[tuple]
) -> list[tuple[int, set, list]]:
    """Return each text's word count, matched word positions and matched benchmark item IDs."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    results = []
    lengths = {len(ngram) for ngram in ids_by_ngram}
    for words in map(plain_words, texts):
        hits, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ids_by_ngram:
                    hits.update(range(start, start + length))
                    matched_ids |= ids_by_ngram[ngram]
        results.append((len(words), hits, sorted(map(str, matched_ids - {None}))))
    return results


@settings(deadline=None)
@given(SYMBOLS, st.sampled_from([1, 1 << 22]))
def test_suffix_array_is_sorted(symbols, scale):
    terminated = [symbol * scale for symbol in symbols] + [0]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert build_suffix_array(np.array(terminated)).tolist() == expected


@settings(deadline=None)
@given(SYMBOLS, st.data())
def test_search_and_locate_find_every_occurrence(symbols, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=5))
    index = FMIndex(np.array(symbols))
    length = np.array([len(pattern)])
    rows = np.arange(*index.search(np.array(pattern), length, length).ravel())
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(rows)) == expected


@pytest.mark.parametrize("length", [1, 12, 13, 14, 21, 22, 23, 40])
def test_seed_search_finds_every_window(length):
    words = [f"w{n}" for n in range(length)]
    texts = [
        " ".join(words[start : start + n]) for start in range(length) for n in (12, 13)
    ]
    block = number_words(pa.table({"item_id": ["1"], "text": [" ".join(words)]}))
    expected = find_contamination_hits(texts, [(1, " ".join(words))])
    for text, (_, hits, ids) in zip(texts, expected, strict=True):
        shard = IndexedShard(pa.array([text]))
        shard.search(Windows.of(block, 13))
        (result,) = shard.hits().to_pylist()
        covered = {
            n for s in result["spans"] for n in range(s["first_word"], s["end_word"])
        }
        assert (covered, result["item_ids"]) == (hits, ids)


def test_query_matches_brute_force(spark, any_data):
    documents = read_sorted_rows(any_data, "documents")
    items = [tuple(item.values()) for item in read_sorted_rows(any_data, "benchmark")]
    expected = [
        (
            d["doc_id"],
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
        )
        + (bool(hits) and 20 * len(hits) >= n_words,)
        for d, (n_words, hits, ids) in zip(
            documents, find_contamination_hits([d["text"] for d in documents], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_contamination(spark, any_data)) == to_multiset(
        expected
    )
    assert to_multiset(
        run_duckdb(any_data, queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    ) == to_multiset(expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_edge_cases_with_single_and_multiple_benchmark_blocks(
    spark, frame, block_bytes
):
    rng, passage = random.Random(1), prose(7, 40)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(5, 16)))) for n in range(20)]
    items += [
        (100, passage),
        (9, passage),
        (9, passage),
        (None, "One!"),
        (30, None),
        (31, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        passage[:90],
        passage[90:],
        f"{prose(1, 50_000)} {passage.title()}",
    ]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(50)]
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "spans", "key", "more", "n_hit"
    )
    benchmark = frame(SCHEMAS["benchmark"], *items)
    duplicated_df = documents.union(documents)
    rows = collect_sorted(
        find_contamination(duplicated_df, benchmark, block_bytes=block_bytes)
    )
    assert rows[::2] == rows[1::2] and (rows[0].key, rows[0].more) == ("key", "more")
    for row, (n_words, hits, ids) in zip(
        rows[::2], find_contamination_hits(texts, items), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (n_words, len(hits), ids)
        assert [span.first_word for span in row.spans] == sorted(
            n for n in hits if n - 1 not in hits
        )
        for first_word, end_word, start_byte, end_byte in row.spans:
            span_text = row.text.encode()[start_byte:end_byte].decode()
            assert plain_words(span_text) == plain_words(row.text)[first_word:end_word]


def test_multiple_blocks_use_single_pass_without_shuffle(frame):
    items = [(n, prose(n, 30)) for n in range(20)]
    documents = frame("doc_id bigint, text string", *items)
    result_df = find_contamination(
        documents, frame(SCHEMAS["benchmark"], *items), block_bytes=500
    )
    assert all(str(row.doc_id) in row.item_ids for row in result_df.collect())
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Join" not in get_physical_plan(result_df)


def test_drops_contaminated_documents_and_strips_spans_below_threshold(spark, frame):
    benchmark = frame(SCHEMAS["benchmark"], (1, "the café question"))
    at_threshold, below_threshold = ("é " * n + "The café, question!" for n in (57, 58))
    documents = with_conflicting_columns(
        make_corpus(spark, [at_threshold, below_threshold, "clean", None]),
        "spans",
        "original",
    )
    clean_df = decontaminate(documents, benchmark)
    assert clean_df.dtypes == documents.dtypes
    assert [
        (row.doc_id, row.text, row.n_chars, row.spans)
        for row in collect_sorted(clean_df)
    ] == [
        (1, "é " * 58 + "!", 117, "spans"),
        (2, "clean", 5, "spans"),
        (3, None, 0, "spans"),
    ]


def test_empty_tables(spark, frame):
    documents = make_corpus(spark, ["some text"])
    assert to_multiset(
        decontaminate(documents, frame(SCHEMAS["benchmark"]))
    ) == to_multiset(documents)
    assert (
        decontaminate(
            make_corpus(spark, []), frame(SCHEMAS["benchmark"], (1, "a"))
        ).collect()
        == []
    )
