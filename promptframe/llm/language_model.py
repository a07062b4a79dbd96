"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Counts
for every token in the corpus are kept in a distributed table. Each word is hashed into one of a
bounded number of leaf classes, which represents it both as a target and as context, so all words
are modeled the same way regardless of vocabulary size. Within a leaf, word probabilities use
add-one smoothing, and all out-of-vocabulary words share one additional count.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.llm.chunks import (
    chunked_udf,
    split_into_chunks,
    coalesce_batches,
    records,
    broadcast_with_code,
    rechunk_batches,
)
from promptframe.llm.frames import unique_column_name, store
from promptframe.llm.maxent import CLASS_SIZE, MAX_WEIGHT, MaxEnt, weight_precision
from promptframe.llm.ragged import to_list_array, lengths_to_row_indices
from promptframe.llm.words import WHITE_SPACE, Words
from promptframe.operators.matrices import from_matrix, to_matrix

# Words are never empty, so the empty string can serve as the end-of-text token.
END = b""
# The bigram, the trigram, and the two skip bigrams with gaps of one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Broadcast the counts of up to this many short, frequent words and join the rest. This only reduces
# shuffling: scores do not depend on which words are broadcast.
CACHED_WORDS = 250_000
MAX_CACHED_BYTES = 64
# A small vocabulary gets at least this many leaves per word, to keep hash collisions rare.
LEAVES_PER_WORD = 8
TOKENS_PER_SHARD = 3_000_000
MIN_SHARDS = 8
# Each task pre-aggregates its per-chunk word counts whenever they reach this many rows.
TALLY_ROWS = 1_000_000
BLOCKS = 1024
# Weight deltas are quantized to 16-bit multiples of this for the shuffle, so their sums are exact.
WEIGHT_UNIT = 2.0**-11


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the ``word`` and ``count`` of every training token."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    leaf_masses: np.ndarray
    maxent: MaxEnt

    def save(self, folder: str) -> None:
        """Write the model as Parquet tables under a new directory."""
        maxent = self.maxent
        spark = self.counts.sparkSession
        slots = {"slot": np.arange(len(maxent.visits)), "visits": maxent.visits}
        settings = {
            "features": [json.dumps(maxent.features)],
            "leaves": [len(self.leaf_masses)],
        }
        weights = pa.table({**slots, "weights": from_matrix(maxent.weights)})
        self.counts.write.parquet(f"{folder}/counts")
        spark.createDataFrame(weights).write.parquet(f"{folder}/weights")
        spark.createDataFrame(pa.table(settings)).write.parquet(f"{folder}/settings")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        features, n_leaves = spark.read.parquet(f"{folder}/settings").first()
        slots = spark.read.parquet(f"{folder}/weights").toArrow().sort_by("slot")
        counts = spark.read.parquet(f"{folder}/counts")
        bits = len(slots).bit_length() - 1
        untrained = _init_model(
            counts, n_leaves, tuple(map(tuple, json.loads(features))), bits
        )
        weights = to_matrix(slots["weights"], CLASS_SIZE)
        visits = slots["visits"].to_numpy()
        return replace(
            untrained, maxent=replace(untrained.maxent, weights=weights, visits=visits)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each document, replacing ``text`` with the score columns.

        ``score`` is the text's log10 probability under the model, and ``base_score`` is the same
        under an add-one unigram baseline. ``n_known`` is how many of the ``n_tokens`` were seen in
        training. A null or empty text is scored as just the end-of-text token. Each input row
        produces exactly one output row, regardless of its other columns.
        """
        row_id_col, stats_col, rare_col = (
            unique_column_name(documents, name) for name in ("row", "found", "rare")
        )
        scored_df = documents.withColumns(
            {
                row_id_col: F.monotonically_increasing_id(),
                stats_col: self._scorer()("text"),
            }
        )
        scored_df = store(scored_df.drop("text"), "text_scores")
        stats = F.col(stats_col)
        rare_agg = F.struct(
            F.count("*").alias("n"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
        )
        rare_counts_df = (
            scored_df.select(row_id_col, F.explode(stats["rare_words"]).alias("word"))
            .join(self.counts, "word")
            .groupBy(row_id_col)
            .agg(rare_agg.alias(rare_col))
        )
        total_mass = float(self.train_tokens + self.distinct_tokens + 1)
        n_tokens = stats["n_tokens"]
        n_rare = F.array_size(stats["rare_words"])
        rare_log_counts = F.coalesce(F.col(rare_col)["logs"], F.lit(0.0))
        score = stats["log_model"] + stats["log_counts"] + rare_log_counts
        output_cols = {
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_rare + F.coalesce(F.col(rare_col)["n"], F.lit(0)),
            "base_score": stats["log_counts"]
            + rare_log_counts
            - n_tokens * F.log10(F.lit(total_mass)),
            "score": score,
            "perplexity": F.pow(10.0, -score / n_tokens),
        }
        return (
            scored_df.join(rare_counts_df, row_id_col, "left")
            .withColumns(output_cols)
            .drop(row_id_col, stats_col, rare_col)
        )

    def _scorer(self):
        top_counts = _collect_top_word_counts(self.counts)
        log_counts = np.log10(np.append(top_counts["count"].to_numpy(), 0) + 1)
        # Each worker builds the hash table for this index only once.
        vocab_index = pd.Index(top_counts["word"].to_numpy(), dtype=object)
        state = (vocab_index, log_counts, np.log10(self.leaf_masses), self.maxent)
        broadcast_state = broadcast_with_code(self.counts.sparkSession, state)

        def score(texts: pa.Array) -> pa.Array:
            vocab_index, log_counts, log_masses, maxent = broadcast_state.value
            token_ids, vocab, lengths = _tokenize(texts)
            words = vocab.to_numpy(zero_copy_only=False)
            row_indices = lengths_to_row_indices(lengths)
            cache_indices = vocab_index.get_indexer(words)[token_ids]
            leaves = _hash_to_leaves(words, maxent)[token_ids]
            log_prob_per_count = (
                maxent.log10_probabilities(leaves, lengths) - log_masses[leaves]
            )
            is_rare = cache_indices < 0
            rare_words = vocab.take(token_ids[is_rare]).cast(pa.binary())
            return records(
                n_tokens=lengths,
                log_counts=np.bincount(row_indices, log_counts[cache_indices]),
                log_model=np.bincount(row_indices, log_prob_per_count),
                rare_words=to_list_array(rare_words, row_indices[is_rare], len(texts)),
            )

        schema = "n_tokens long, log_counts double, log_model double, rare_words array<binary>"
        return chunked_udf(score, schema)


def train_language_model(
    documents: DataFrame,
    rounds: int = 2,
    hash_bits: int = 18,
    leaf_bits: int = 18,
    features: tuple[tuple[int, ...], ...] = FEATURES,
) -> LanguageModel:
    """Train a model for one epoch over every token in the ``text`` column.

    A hash of ``doc_id`` and ``text`` assigns each row to one of ``rounds`` rounds, to a shard of
    about three million tokens, and to a sort position. In each round, every task runs gradient
    steps on one shard starting from the broadcast weights, and a shuffle merges the updates. The
    weights therefore depend only on the rows, not on file layout, partitioning or input order. The
    driver holds only ``2 ** hash_bits`` weight slots and the masses of at most ``2 ** leaf_bits``
    leaves.

    Null text is treated as empty, and duplicate rows are each counted. Empty input yields a model
    that treats every token as the single out-of-vocabulary word, with probability one.
    """
    if 1 << hash_bits < BLOCKS:
        raise ValueError(f"The weights need at least {BLOCKS} slots")
    texts = documents.select("text")
    partial_counts_df = texts.mapInArrow(_count_tokens, "word binary, count long")
    counts = store(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "token_counts",
    )
    model = _init_model(counts, 1 << leaf_bits, features, hash_bits)
    n_shards = max(
        math.ceil(model.train_tokens / max(rounds, 1) / TOKENS_PER_SHARD), MIN_SHARDS
    )
    hashed_df = documents.select("text", F.xxhash64("doc_id", "text").alias("draw"))
    shard_id = F.pmod(F.shiftright("draw", 16), F.lit(n_shards)).cast("int")
    for round_idx in range(rounds):
        sharded_df = hashed_df.where(
            F.pmod("draw", F.lit(rounds)) == round_idx
        ).repartitionById(n_shards, shard_id)
        sorted_df = sharded_df.sortWithinPartitions("draw").select("text")
        model = replace(model, maxent=_train_round(sorted_df, model.maxent))
    return model


def _init_model(
    counts: DataFrame, max_leaves: int, features: tuple, bits: int
) -> LanguageModel:
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    n_leaves = min(1 << (LEAVES_PER_WORD * vocab_size).bit_length(), max_leaves)
    leaf_counts = (
        counts.groupBy(F.crc32("word") % n_leaves)
        .agg(F.sum(F.col("count") + 1))
        .toArrow()
    )
    masses = np.full(n_leaves, 1 / n_leaves)
    masses[leaf_counts[0].to_numpy()] += leaf_counts[1].to_numpy()
    return LanguageModel(
        counts, n_tokens, vocab_size, masses, MaxEnt.untrained(masses, features, bits)
    )


def _collect_top_word_counts(counts: DataFrame) -> pa.Table:
    """Collect the most frequent short words, using a count cutoff that fits ``CACHED_WORDS``."""
    short_words_df = counts.where(F.length("word") <= MAX_CACHED_BYTES)
    # The histogram is safe to collect: N tokens have at most sqrt(2N) distinct counts.
    histogram = (
        short_words_df.groupBy("count")
        .agg(F.count("*"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies, n_words = (column.to_numpy() for column in histogram.columns)
    max_rare_count = int(frequencies[np.cumsum(n_words) > CACHED_WORDS].max(initial=1))
    return short_words_df.where(F.col("count") > max_rare_count).toArrow()


def _train_round(texts: DataFrame, maxent: MaxEnt) -> MaxEnt:
    broadcast_model = broadcast_with_code(texts.sparkSession, maxent)
    schema = "block int, visits binary, change binary"
    merged_updates = (
        texts.mapInArrow(
            lambda batches: _compute_local_updates(batches, broadcast_model), schema
        )
        .repartition("block")
        .mapInArrow(lambda batches: _merge_updates(batches, broadcast_model), schema)
        .collect()
    )
    broadcast_model.unpersist()
    weights = maxent.weights.copy()
    total_visits = maxent.visits.copy()
    for block, visits, delta in merged_updates:
        slots = _block_slice(block, maxent)
        total_visits[slots] += np.frombuffer(visits, np.int64)
        weights[slots] += np.frombuffer(delta, np.float32).reshape(-1, CLASS_SIZE)
    return replace(
        maxent, weights=weights.clip(-MAX_WEIGHT, MAX_WEIGHT), visits=total_visits
    )


def _compute_local_updates(
    batches: Iterator[pa.RecordBatch], broadcast_model: Broadcast
) -> Iterator:
    """Train on one partition and yield the visit counts and weight deltas of each updated block."""
    base_model = broadcast_model.value
    local_model = base_model.working_copy()
    initial_visits = local_model.visits.copy()
    for texts in rechunk_batches(batch["text"] for batch in batches):
        token_ids, vocab, lengths = _tokenize(texts)
        local_model.learn(
            _hash_to_leaves(vocab.to_numpy(zero_copy_only=False), base_model)[
                token_ids
            ],
            lengths,
        )
    visits = (local_model.visits - initial_visits).astype(np.uint32)
    delta = np.rint((local_model.weights - base_model.weights) / WEIGHT_UNIT).astype(
        np.int16
    )
    block_slices = ((block, _block_slice(block, base_model)) for block in range(BLOCKS))
    yield from _blocks_to_batches(
        {b: (visits[s], delta[s]) for b, s in block_slices if visits[s].any()}
    )


def _merge_updates(
    batches: Iterator[pa.RecordBatch], broadcast_model: Broadcast
) -> Iterator:
    """Merge task deltas weighted by precision, so rare features sum and frequent ones average."""
    base_model = broadcast_model.value
    block_totals: dict[int, tuple] = {}

    def compute_precision(block: int, visits: np.ndarray) -> np.ndarray:
        return weight_precision(
            base_model.visits[_block_slice(block, base_model)] + visits
        )[:, None]

    for batch in batches:
        for block, visits, delta in zip(batch["block"].to_pylist(), *batch.columns[1:]):
            visits = np.frombuffer(visits.as_buffer(), np.uint32).astype(np.int64)
            delta = np.frombuffer(delta.as_buffer(), np.int16).reshape(-1, CLASS_SIZE)
            total_visits, weighted_sum = block_totals.get(block, (0, 0))
            block_totals[block] = (
                total_visits + visits,
                weighted_sum + delta * compute_precision(block, visits),
            )
    for block, (visits, weighted_delta) in block_totals.items():
        block_totals[block] = visits, (
            WEIGHT_UNIT * weighted_delta / compute_precision(block, visits)
        ).astype(np.float32)
    yield from _blocks_to_batches(block_totals)


def _blocks_to_batches(block_updates: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
    rows = [
        {
            "block": np.int32(block),
            "visits": visits.tobytes(),
            "change": delta.tobytes(),
        }
        for block, (visits, delta) in block_updates.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _block_slice(block: int, maxent: MaxEnt) -> slice:
    block_size = len(maxent.visits) // BLOCKS
    return slice(block * block_size, (block + 1) * block_size)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_counts = (
        pa.record_batch(
            {"word": vocab.cast(pa.binary()), "count": np.bincount(token_ids)}
        )
        for batch in batches
        for token_ids, vocab, _ in map(_tokenize, split_into_chunks(batch["text"]))
    )
    for table in coalesce_batches(chunk_counts, TALLY_ROWS):
        totals = table.group_by("word", use_threads=False).aggregate([("count", "sum")])
        yield from pa.table(
            {"word": totals["word"], "count": totals["count_sum"]}
        ).to_batches()


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the token ids, the vocabulary they index into, and the token count of each text."""
    words = Words.split(texts, WHITE_SPACE)
    word_ids, vocab = words.numbered()
    token_ids = np.insert(word_ids, words.offsets[1:], len(vocab))
    return (
        token_ids,
        pa.concat_arrays([vocab, pa.array([END], vocab.type)]),
        words.counts + 1,
    )


def _hash_to_leaves(words: np.ndarray, maxent: MaxEnt) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % maxent.n_symbols
