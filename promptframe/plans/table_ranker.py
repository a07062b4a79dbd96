"""Learn to rank tables from user picks, to select better context than vector distance alone.

A table's score for a question is a weighted sum of three features: the squared distance between
their vectors, the cosine similarity of their word sets, and the table's log pick count. The weights
are fitted by pairwise logistic regression on picked tables (positives) and nearby tables that were
not picked (hard negatives).

The score can be written as an inner product of augmented vectors. Ranking is therefore a single
exact nearest-neighbour join over all tables in a namespace, with no candidate generation stage
that could miss the best table.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.common import words
from promptframe.functions.vectors import is_valid_vector
from promptframe.operators.block_search import VectorExtension
from promptframe.operators.matrices import squared_norms
from promptframe.operators.neighbours import Vectors, ranked_hits, with_nearest
from promptframe.operators.relational import join_lookup
from promptframe.plans.retrieval import retrieve
from promptframe.sources.catalog import table_properties
from promptframe.sources.tables import replace_table
from promptframe.workspace import materialize

FEATURES = ("squared_distance", "word_cosine", "log_picks")
DISTANCE_ONLY_WEIGHTS = (-1.0, 0.0, 0.0)

WORD_HASH_BUCKETS = 512
NEGATIVES_PER_POSITIVE = 10
# Strength of L2 regularization towards DISTANCE_ONLY_WEIGHTS. Negligible with many training pairs.
PRIOR_STRENGTH = 0.1
MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class TableRanker:
    """A linear ranker with one weight per entry of ``FEATURES`` and pick counts per table ``id``."""

    weights: tuple[float, ...]
    picks: DataFrame
    dimension: int

    @classmethod
    def train(
        cls,
        questions: DataFrame,
        descriptions: DataFrame,
        table: str,
        dimension: int,
        rivals: int = NEGATIVES_PER_POSITIVE,
    ) -> Self:
        """Fit on all questions with a ``picked_id``, save the ranker to ``table`` and reload it.

        Args:
            rivals: The number of nearest other tables used as negatives for each picked table,
                regardless of the picked table's own rank.
        """
        labelled = questions.filter(F.isnotnull("picked_id"))
        pick_counts = labelled.groupBy(F.col("picked_id").alias("id")).agg(
            F.count("*").alias("picks")
        )
        pairs = _build_training_pairs(
            labelled, _candidates(descriptions, pick_counts), dimension, rivals
        )
        weights = _fit_weights(materialize(pairs))
        properties = {
            f"weight_{name}": repr(weight) for name, weight in zip(FEATURES, weights)
        }
        replace_table(pick_counts, table, {**properties, "dimension": str(dimension)})
        return cls.load(questions.sparkSession, table)

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> Self:
        """Load a ranker saved by :meth:`train`."""
        properties = table_properties(spark, table)
        weights = tuple(float(properties[f"weight_{name}"]) for name in FEATURES)
        return cls(weights, spark.table(table), int(properties["dimension"]))

    def rank(
        self, questions: DataFrame, descriptions: DataFrame, k: int = 1
    ) -> DataFrame:
        """Return ``rank``, ``id`` and ``score`` of each question's top ``k`` tables."""
        distance_weight, word_weight, popularity_weight = self.weights

        def augment_question_vectors(vectors: np.ndarray, rows: pa.Table) -> np.ndarray:
            word_matrix = _to_normalized_word_matrix(rows["slots"])
            return np.column_stack(
                [vectors, word_matrix, squared_norms(vectors), np.ones(len(rows))]
            )

        def augment_table_vectors(vectors: np.ndarray, rows: pa.Table) -> np.ndarray:
            popularity = np.log1p(rows["picks"].to_numpy())
            components = [
                -2 * distance_weight * vectors.astype(np.float64),
                word_weight * _to_normalized_word_matrix(rows["slots"]),
                np.full(len(rows), distance_weight),
                distance_weight * squared_norms(vectors)
                + popularity_weight * popularity,
            ]
            return np.column_stack(components)

        results = with_nearest(
            Vectors(_prepare_questions(questions), "question_id", "query_vector"),
            Vectors(_candidates(descriptions, self.picks), "id", "embeddings"),
            dimension=self.dimension,
            k=k,
            within=["namespace"],
            metric="dot",
            extension=VectorExtension(
                augment_question_vectors, augment_table_vectors, query_columns=["slots"]
            ),
        )
        hits = ranked_hits(results.drop("slots"))
        return hits.selectExpr("question_id", "rank", "id", "-distance AS score")


def _hash_words(text_column: str) -> Column:
    buckets = F.transform(
        words(text_column), lambda word: F.pmod(F.hash(word), F.lit(WORD_HASH_BUCKETS))
    )
    return F.coalesce(F.array_distinct(buckets), F.array())


def _to_normalized_word_matrix(word_buckets: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(word_buckets).to_numpy()
    row_indices = np.repeat(np.arange(len(word_buckets)), sizes)
    matrix = np.zeros((len(word_buckets), WORD_HASH_BUCKETS))
    matrix[row_indices, pc.list_flatten(word_buckets).to_numpy()] = 1 / np.sqrt(
        sizes[row_indices]
    )
    return matrix


def _prepare_questions(questions: DataFrame, *extra_columns: str) -> DataFrame:
    word_buckets = _hash_words("question").alias("slots")
    return questions.select(
        "question_id", "namespace", "query_vector", word_buckets, *extra_columns
    )


def _candidates(descriptions: DataFrame, pick_counts: DataFrame) -> DataFrame:
    word_buckets = _hash_words("table_description").alias("slots")
    table_features = descriptions.select("id", "namespace", "embeddings", word_buckets)
    return table_features.join(pick_counts, "id", "left").fillna({"picks": 0})


def _build_training_pairs(
    labelled: DataFrame, candidates: DataFrame, dimension: int, rivals: int
) -> DataFrame:
    """Return the ``features`` difference between each picked table and each of its hard negatives."""

    def build_features(
        table: Column, squared_distance: Column, excluded_picks: int
    ) -> Column:
        overlap = F.size(F.array_intersect("slots", table.slots))
        cosine = overlap / F.sqrt(
            F.greatest(F.size("slots") * F.size(table.slots), F.lit(1))
        )
        # Exclude the question's own pick from the popularity feature to avoid target leakage.
        return F.array(squared_distance, cosine, F.log1p(table.picks - excluded_picks))

    queries = _prepare_questions(labelled, "picked_id")
    valid_candidates = candidates.filter(is_valid_vector("embeddings", dimension))
    lookup = valid_candidates.select(
        "namespace", F.col("id").alias("picked_id"), F.struct("*").alias("pick")
    )
    diffs = F.zip_with(
        "query_vector", "pick.embeddings", lambda a, b: a.cast("double") - b
    )
    positive_squared_distance = F.aggregate(
        diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    positives = join_lookup(
        queries, lookup, ["namespace", "picked_id"], "inner"
    ).select(
        "question_id",
        build_features(F.col("pick"), positive_squared_distance, 1).alias("picked"),
    )
    negative_hits = F.slice(
        F.filter("hits", lambda hit: hit.id != F.col("picked_id")), 1, rivals
    )
    negative_features = F.transform(
        negative_hits, lambda hit: build_features(hit, hit.distance**2, 0)
    )
    return (
        retrieve(queries, candidates, dimension, rivals + 1, ("slots", "picks"))
        .select("question_id", F.explode(negative_features).alias("rival"))
        .join(positives, "question_id")
        .select(F.zip_with("picked", "rival", lambda a, b: a - b).alias("features"))
    )


def _fit_weights(pairs: DataFrame) -> list[float]:
    """Minimise the pairwise logistic loss by Newton's method, with one aggregation per step."""
    prior = np.array(DISTANCE_ONLY_WEIGHTS)
    feature_indices = range(len(FEATURES))
    feature_exprs = [f"features[{i}]" for i in feature_indices]
    agg_exprs = [
        "sum(greatest(-lead, 0) + log1p(exp(-abs(lead))))",
        *(f"sum(-upset * {feature})" for feature in feature_exprs),
        *(
            f"sum(upset * (1 - upset) * {a} * {b})"
            for a in feature_exprs
            for b in feature_exprs
        ),
    ]

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margin = sum(
            weight * F.expr(feature)
            for weight, feature in zip(weights.tolist(), feature_exprs)
        )
        scored = pairs.withColumn("lead", margin).withColumn(
            "upset", 1 / (1 + F.exp("lead"))
        )
        totals = np.array(
            [total or 0.0 for total in scored.selectExpr(*agg_exprs).first()]
        )
        (loss,), gradient, hessian = np.split(totals, [1, 1 + len(feature_exprs)])
        deviation = weights - prior
        return (
            loss + PRIOR_STRENGTH * deviation @ deviation / 2,
            gradient + PRIOR_STRENGTH * deviation,
            hessian.reshape(len(feature_exprs), -1)
            + PRIOR_STRENGTH * np.eye(len(feature_exprs)),
        )

    weights, step, best_loss = prior, np.zeros(len(feature_exprs)), np.inf
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = evaluate_objective(weights + step)
        if loss > best_loss:
            step /= 2
            continue
        weights, step, best_loss = (
            weights + step,
            -np.linalg.solve(hessian, gradient),
            loss,
        )
        if -gradient @ step <= 1e-4 * (1 + loss):
            return (weights + step).tolist()
    raise RuntimeError(f"The ranker has not converged after {MAX_NEWTON_STEPS} steps")
