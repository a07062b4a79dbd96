"""Tests for text metrics (against brute force), quantile sketch error and per-group thresholds."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptframe.llm import frames, quantile_sketch, queries
from promptframe.llm.quality_rules import (
    RULES,
    QualityRule,
    filter_by_rules,
    apply_quality_rules,
)
from promptframe.llm.text_measures import measure_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    prose,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts_of(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "# ")


def test_query_matches_reference_counts_and_keeps_good_documents(spark, any_data):
    rows = collect_sorted(queries.adaptive_quality_rules(spark, any_data))
    expected = [
        counts_of(document["text"])
        for document in read_sorted_rows(any_data, "documents")
    ]
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == expected
    assert not any(row.kept and row.base_failed for row in rows)
    quality_by_id = {
        label["doc_id"]: label["quality"]
        for label in read_sorted_rows(any_data, "labels")
    }
    confusion_matrix = Counter(
        (quality_by_id.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na\r\n \nb",
        prose(1, 100_000) + " " + prose(1, 50),
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n", "A\t"], k=n)) for n in range(60)]
    extra_columns = ("n_words", "kept", "group", "thresholds", "rule", "n", "fields")
    documents = with_conflicting_columns(
        make_corpus(spark, texts, lang=None, source=None), *extra_columns
    )
    rows = collect_sorted(apply_quality_rules(documents.union(documents)))
    assert rows[::2] == rows[1::2] and (rows[0].group, rows[0].rule) == (
        "group",
        "rule",
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows[::2]] == list(
        map(counts_of, texts)
    )
    assert {row.kept for row in rows} <= {True, False}
    assert filter_by_rules(make_corpus(spark, [])).collect() == []


def test_thresholds_are_computed_per_group(spark, monkeypatch):
    plain_texts = [prose(seed, 200) for seed in range(60)]
    symbol_texts = list(map(with_symbols, plain_texts))
    documents = (
        make_corpus(spark, [symbol_texts[0], *plain_texts], "en", None)
        .union(make_corpus(spark, symbol_texts, "code", "forum", first_id=100))
        .union(make_corpus(spark, symbol_texts[:2], "code", "tiny", first_id=200))
        .union(make_corpus(spark, symbol_texts[:2], "en", "tiny", first_id=300))
    )
    rejected = {
        row.doc_id: row
        for row in apply_quality_rules(documents).where("NOT kept").collect()
    }
    assert rejected.keys() == {0, 300, 301} and "symbols" in rejected[0].broken_rules
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    assert to_multiset(filter_by_rules(documents)) == to_multiset(
        documents.where("doc_id NOT IN (0, 300, 301)")
    )


def test_merged_sketches_estimate_quantiles_within_one_percent(frame):
    values = np.random.default_rng(1).lognormal(size=2001)
    df = frame(
        "part int, value double", *((n % 7, v) for n, v in enumerate(values)), (1, None)
    )
    sketches = quantile_sketch.build_sketch(
        with_conflicting_columns(df, "key"), ["key", "part"], "value"
    )
    (actual,) = quantile_sketch.estimate_quantiles(
        sketches, ["key"], low=0.05, mid=0.5, top=0.99
    ).collect()
    expected = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert actual.n == 2001 and [actual.low, actual.mid, actual.top] == pytest.approx(
        expected, rel=0.01
    )


def test_measure_text_uses_no_python_udf_or_shuffle(spark, small_data):
    documents = spark.read.parquet(f"{small_data}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(documents.select(measure_text("text"))),
    )


def test_rule_violations_match_exact_quartile_reference(spark, any_data):
    documents = spark.read.parquet(f"{any_data}/documents.parquet")
    result_pdf = (
        apply_quality_rules(documents, min_group_size=1)
        .where("NOT base_failed")
        .toPandas()
    )
    violation_count = 0
    for (_, group), rule in product(
        result_pdf.groupby(["lang", "source"], dropna=False), RULES
    ):
        ratios = group[rule.count] / group[rule.per]
        q1, q3 = np.quantile(ratios, [0.25, 0.75], method="inverted_cdf")
        margin = 3 * max(q3 - q1, rule.min_spread) + rule.noise / np.sqrt(
            group[rule.per]
        )
        excess = np.maximum(ratios - q3, (q1 - ratios) * rule.two_sided) - margin
        # Each sketched quartile can be off by 1%, which can shift a threshold by up to 7% of Q3.
        is_unambiguous = abs(excess) > 0.07 * q3 + 1e-5
        violations = group.broken_rules.map(lambda names: rule.name in names)
        assert (
            violations[is_unambiguous].tolist() == (excess[is_unambiguous] > 0).tolist()
        )
        violation_count += violations[is_unambiguous].sum()
    assert violation_count > 0


def test_ratio_equal_to_threshold_passes(frame):
    rule = QualityRule("symbols", "n_symbols", "n_words", min_spread=0, noise=0)
    thresholds = F.struct(F.lit(0.0).alias("low"), F.lit(0.25).alias("high"))
    df = frame("n_symbols int, n_words int", (1, 4), (2, 7))
    assert df.select(rule.is_broken(thresholds)).collect() == [(False,), (True,)]
