"""Learn document quality from pairwise preferences using the Bradley-Terry model (1952).

A text's strength is a weighted sum of its features, and the log-odds that one text is preferred to
another equal the difference in their strengths. Strengths only define a ranking, so the
classification threshold is set at a quantile of their distribution.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.chunks import chunked_udf
from promptframe.llm.frames import row_key, store, anti_join_keys
from promptframe.llm.optimize import minimize
from promptframe.llm.quality_features import N_FEATURES, extract_quality_features

MAX_PER_LABEL = 2_000
OPPONENTS_PER_DOCUMENT = 16
MAX_PAIRS = 100_000
MAX_DOCUMENTS = 10_000
L2_PENALTY = 1e-5
# The score of a text whose strength is exactly at the threshold.
PASS_SCORE = 0.3


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model. With no training pairs, its weights are zero and all texts tie."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        preferences: DataFrame,
        max_pairs: int = MAX_PAIRS,
        max_documents: int = MAX_DOCUMENTS,
    ) -> "QualityRanker":
        """Minimise the logistic loss on the feature differences of ``(winner_id, loser_id)`` pairs.

        The model is fitted on the driver, on a deterministic sample of pairs capped by
        ``max_pairs`` and ``max_documents``. Pairs that reference an unknown document are dropped.
        """
        pairs_df = preferences.select("winner_id", "loser_id").dropna()
        sample_df = pairs_df.orderBy(
            F.xxhash64(*pairs_df.columns), *pairs_df.columns
        ).limit(max_pairs)
        id_pairs = np.stack(
            [column.to_numpy() for column in sample_df.toArrow().columns], axis=1
        )
        first_occurrences = np.sort(np.unique(id_pairs, return_index=True)[1])
        id_pairs = id_pairs[
            : first_occurrences[max_documents:].min(initial=id_pairs.size) // 2
        ]
        doc_ids, features = _collect_features(documents, np.unique(id_pairs))
        winners, losers = np.searchsorted(
            doc_ids, id_pairs[np.isin(id_pairs, doc_ids).all(1)]
        ).T
        if not len(winners):
            return cls(np.zeros(N_FEATURES))

        def pairwise_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            strengths = features @ weights
            margins = strengths[winners] - strengths[losers]
            residuals = np.exp(-np.logaddexp(0, margins)) / len(margins)
            strength_grad = np.bincount(losers, residuals, len(doc_ids)) - np.bincount(
                winners, residuals, len(doc_ids)
            )
            return np.logaddexp(0, -margins).mean(), strength_grad @ features

        return cls(minimize(pairwise_loss, N_FEATURES, L2_PENALTY, tolerance=1e-6))

    def strength(self, text: Column | str) -> Column:
        """Return each text's strength. Null is treated as empty; identical texts score the same."""
        return chunked_udf(
            lambda texts: pa.array(
                (extract_quality_features(texts) * self.weights).sum(1)
            ),
            "double",
        )(text)


def preferences_from_labels(
    labels: DataFrame,
    max_per_label: int = MAX_PER_LABEL,
    rivals: int = OPPONENTS_PER_DOCUMENT,
) -> DataFrame:
    """Build preference pairs that rank ``quality`` 1 above ``quality`` 0, ignoring other labels.

    Takes a deterministic sample of at most ``max_per_label`` documents per class. Each is paired
    with at least ``rivals`` documents of the other class, or with all of them if there are fewer.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids_df = labels.filter(F.col("quality") == quality).select("doc_id").dropna()
        return (
            ids_df.orderBy(F.xxhash64("doc_id"))
            .limit(max_per_label)
            .toArrow()[0]
            .to_numpy()
        )

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    n_minority, n_majority = sorted([len(positive_ids), len(negative_ids)])
    majority_idx, shift = (
        grid.ravel() for grid in np.indices([n_majority, min(rivals, n_minority)])
    )
    minority_idx = (majority_idx + shift) % max(n_minority, 1)
    winners, losers = (
        (majority_idx, minority_idx)
        if len(positive_ids) >= len(negative_ids)
        else (minority_idx, majority_idx)
    )
    pairs = pa.table(
        {"winner_id": positive_ids[winners], "loser_id": negative_ids[losers]}
    )
    return labels.sparkSession.createDataFrame(pairs)


def strength_quantile(ranked_df: DataFrame, fraction: float) -> float:
    """Return the strength threshold that puts as close as possible to ``fraction`` of rows below it.

    Strengths are bucketed to two decimal places; the features are bounded, so the histogram stays
    small. The threshold is the midpoint between two non-empty buckets, so equal strengths fall on
    the same side. Ties resolve to the lower threshold. Returns zero for empty input.
    """
    histogram = (
        ranked_df.groupBy(F.round("strength", 2).alias("step"))
        .count()
        .toArrow()
        .sort_by("step")
    )
    if not histogram.num_rows:
        return 0.0
    buckets, counts = (column.to_numpy() for column in histogram.columns)
    cumulative_counts = np.append(0, np.cumsum(counts))
    thresholds = np.concatenate(
        [buckets[:1] - 1, (buckets[:-1] + buckets[1:]) / 2, buckets[-1:] + 1]
    )
    return float(
        thresholds[
            np.argmin(np.abs(cumulative_counts - fraction * cumulative_counts[-1]))
        ]
    )


def classify_documents(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_label: int = MAX_PER_LABEL,
    max_pairs: int = MAX_PAIRS,
    max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """Train on ``labels`` and replace ``text`` with ``strength``, ``score`` and ``predicted``.

    ``score`` maps ``strength`` to [0, 1], with 0.3 at the threshold, and ``predicted`` is 1 at or
    above it. The threshold is the ``reject_share`` quantile over all documents. By default it is
    instead the quantile over labelled documents that matches the fraction labelled 0.

    Scores depend only on the text, and null text is scored as empty. Returns one row per input row,
    so empty input yields empty output. Null labels and labels for unknown documents are ignored.
    Unless both classes are present, no model can be trained and all documents pass.

    The three ``max_*`` limits apply only to the training sample; see
    :func:`preferences_from_labels` and :meth:`QualityRanker.fit`.
    """
    labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    labels = store(
        labels.join(documents.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    preferences = preferences_from_labels(labels, max_per_label)
    ranker = QualityRanker.fit(documents, preferences, max_pairs, max_documents)
    ranked_df = documents.withColumn("strength", ranker.strength("text")).drop("text")
    ranked_df = store(ranked_df, "strengths")
    if not ranker.weights.any():
        threshold = -1.0
    elif reject_share is None:
        labelled_df = ranked_df.select("doc_id", "strength").join(labels, "doc_id")
        threshold = strength_quantile(
            labelled_df, 1 - labels.agg(F.avg("quality")).first()[0]
        )
    else:
        threshold = strength_quantile(ranked_df, reject_share)
    log_odds = F.col("strength") - threshold + math.log(PASS_SCORE / (1 - PASS_SCORE))
    scored_df = ranked_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored_df.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def filter_by_classifier(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    **sample_limits: int,
) -> DataFrame:
    """Keep the rows for which :func:`classify_documents` predicts 1, preserving all columns."""
    keyed_df = documents.select("doc_id", "text", row_key().alias("key"))
    rejected_df = classify_documents(
        keyed_df, labels, reject_share, **sample_limits
    ).filter("predicted = 0")
    return anti_join_keys(documents, row_key(), rejected_df.select("key"))


def _collect_features(
    documents: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``doc_ids`` present in ``documents``, sorted, with one feature vector per ID."""

    def encode_features(texts: pa.Array) -> pa.Array:
        vectors = extract_quality_features(texts).astype(np.float32)
        return pa.array([vector.tobytes() for vector in vectors], pa.binary())

    ids_df = documents.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
    feature_table = (
        documents.select("doc_id", "text")
        .join(F.broadcast(ids_df), "doc_id", "left_semi")
        .select(
            "doc_id", chunked_udf(encode_features, "binary")("text").alias("features")
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(
        b"".join(feature_table["features"].to_pylist()), np.float32
    )
    return feature_table["doc_id"].to_numpy(), features.reshape(-1, N_FEATURES).astype(
        np.float64
    )
