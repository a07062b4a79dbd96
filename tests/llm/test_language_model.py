"""Test the language model's token counts, probability normalization and held-out performance."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from promptframe.llm import language_model, queries
from promptframe.llm.chunks import BATCH_BYTES_CONF_KEY
from promptframe.llm.language_model import FEATURES, LanguageModel, train_language_model
from promptframe.llm.maxent import MaxEnt
from promptframe.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    prose,
    whitespace_tokenize,
    read_sorted_rows,
    with_conflicting_columns,
)


def assert_unigram_columns(rows: list, texts: list, train_texts: list) -> None:
    counts = Counter(
        token for text in train_texts for token in (*whitespace_tokenize(text), None)
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in (*whitespace_tokenize(text), None)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        unigram_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        assert -math.inf < row.score <= 0


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, any_data
):
    documents = read_sorted_rows(any_data, "documents")
    held_out = [zlib.crc32(str(d["doc_id"]).encode()) % 7 == 2 for d in documents]
    train_texts = [
        d["text"] for d, is_held_out in zip(documents, held_out) if not is_held_out
    ]
    batch_bytes = spark.conf.get(BATCH_BYTES_CONF_KEY)
    rows = collect_sorted(queries.language_model_scores(spark, any_data))
    assert spark.conf.get(BATCH_BYTES_CONF_KEY) == batch_bytes
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(whitespace_tokenize(t)) + 1 for t in train_texts)
    }
    assert_unigram_columns(rows, [d["text"] for d in documents], train_texts)
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gains) > 0 and np.mean(np.array(gains) > 0) > 0.7


def test_edge_case_scores_match_for_cached_and_joined_word_counts(spark, monkeypatch):
    train_texts = [*EDGE_CASE_TEXTS, prose(1, 40_000), prose(2, 300), prose(2, 300)]
    model = train_language_model(make_corpus(spark, train_texts), hash_bits=12)
    texts = [*train_texts, "never seen " + prose(3, 100)]
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "score", "row", "rare", "word", "count"
    )
    scores_with_cache = [row.score for row in collect_sorted(model.score(documents))]
    monkeypatch.setattr(language_model, "CACHED_WORDS", 20)
    rows = collect_sorted(model.score(documents.union(documents)))
    assert [row.score for row in rows[::2]] == pytest.approx(scores_with_cache)
    assert_unigram_columns(rows[::2], texts, train_texts)
    assert [row.score for row in rows[::2]] == pytest.approx(
        [row.score for row in rows[1::2]]
    )
    assert {(row["row"], row.rare, row.word) for row in rows} == {
        ("row", "rare", "word")
    }


def test_untrained_model_matches_unigram_baseline(spark):
    documents = make_corpus(spark, [prose(n, 200) for n in range(5)])
    model = train_language_model(documents.filter("doc_id > 0"), rounds=0, leaf_bits=5)
    for row in model.score(documents).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


@pytest.mark.parametrize("symbols", [1, 2, 8, 9, 300])
def test_next_token_probabilities_sum_to_one(symbols):
    rng = np.random.default_rng(symbols)
    model = MaxEnt.untrained(rng.integers(1, 1000, symbols), FEATURES, hash_bits=10)
    model.learn(rng.integers(0, symbols, 5000), np.array([5000]))
    texts = np.array(
        [[0, symbols // 2, symbols - 1, next_token] for next_token in range(symbols)]
    )
    scores = model.log10_probabilities(texts.ravel(), np.full(symbols, 4))
    assert (10 ** scores[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_scores_are_independent_of_batching():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.integers(1, 1000, 100), FEATURES, hash_bits=12)
    lengths = np.array([1, 2, 20_000, 1, 3, 5000])
    texts = [rng.integers(0, 100, length) for length in lengths]
    model.learn(np.concatenate(texts), lengths)
    individual_scores = [
        model.log10_probabilities(text, np.array([len(text)])) for text in texts
    ]
    batched_scores = model.log10_probabilities(np.concatenate(texts), lengths)
    assert np.allclose(batched_scores, np.concatenate(individual_scores), atol=1e-5)


def test_skip_gram_features_learn_dependency_at_distance_two(spark, tmp_path):
    rng = random.Random(1)

    def make_text(shift: int) -> str:
        starts = rng.choices(range(10), k=60)
        return " ".join(
            f"a{n} x{rng.randrange(500)} b{(n + shift) % 10}" for n in starts
        )

    model = train_language_model(
        make_corpus(spark, [make_text(0) for _ in range(200)]), hash_bits=16
    )
    test_df = make_corpus(spark, [make_text(0), make_text(3)])
    in_distribution, shifted = collect_sorted(model.score(test_df))
    assert in_distribution.score > shifted.score + 50
    model.save(str(tmp_path))
    assert collect_sorted(LanguageModel.load(spark, str(tmp_path)).score(test_df)) == [
        in_distribution,
        shifted,
    ]


def test_learns_large_uniform_vocabulary(spark):
    pairs = [f"first{n} second{n}" for n in range(130_000)] * 8
    random.Random(2).shuffle(pairs)
    texts = [" ".join(pairs[start::400]) for start in range(400)]
    model = train_language_model(
        make_corpus(spark, texts[1:]), hash_bits=20, features=((1,),)
    )
    (held_out,) = model.score(make_corpus(spark, texts[:1])).collect()
    assert model.distinct_tokens > 260_000
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.1


def test_weights_are_independent_of_partitioning_and_batch_size(spark):
    documents = make_corpus(spark, [prose(seed % 30, 300) for seed in range(40)])

    def train_weights(num_partitions: int) -> np.ndarray:
        batch_conf = {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(num_partitions)
        }
        with session_settings(spark, batch_conf):
            repartitioned_df = documents.repartition(num_partitions)
            return train_language_model(repartitioned_df, hash_bits=10).maxent.weights

    first, *others = map(train_weights, (1, 4, 32))
    assert first.any() and all(np.array_equal(first, other) for other in others)


def test_empty_table(spark):
    model = train_language_model(make_corpus(spark, []), hash_bits=10)
    assert model.score(make_corpus(spark, [])).collect() == []
    (row,) = model.score(make_corpus(spark, ["any words"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_scores_after_one_training_step_match_reference_softmax():
    rng = np.random.default_rng(5)
    unigram_counts = rng.integers(1, 50, 6)
    text = rng.integers(0, 6, 200)
    model = MaxEnt.untrained(unigram_counts, ((1,), (2,)), hash_bits=20)
    model.learn(text, np.array([len(text)]))

    contexts = [
        [(d, text[i - d] if i >= d else None) for d in (1, 2)] for i in range(len(text))
    ]
    context_counts = Counter(sum(contexts, []))
    priors = unigram_counts / unigram_counts.sum()
    weights = {context: np.zeros(6) for context in context_counts}
    for symbol, context in (
        (s, c) for s, features in zip(text, contexts) for c in features
    ):
        weights[context] += (np.eye(6)[symbol] - priors) / (
            16 + 0.375 * context_counts[context]
        )
    unnormalized = [
        priors * np.exp(sum(map(weights.get, features))) for features in contexts
    ]
    expected = [
        math.log10(row[symbol] / row.sum()) for symbol, row in zip(text, unnormalized)
    ]
    scores = model.log10_probabilities(text, np.array([len(text)]))
    assert scores == pytest.approx(expected, abs=1e-5)
