"""Exact nearest-neighbour search over tables of vectors.

Vector pairs are never materialized as rows, and large groups are split across tasks; see
:mod:`promptframe.operators.block_search` for details.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.functions.vectors import is_valid_vector, valid_vector_or_null
from promptframe.operators.block_search import (
    BLOCK_ROWS,
    NO_EXTENSION,
    BlockScorer,
    BlockSearch,
    VectorExtension,
    Notes,
    Vectors,
    build_hit_schema,
    count_large_group_blocks,
    merge_hits,
)
from promptframe.operators.matrices import Metric, closest, to_matrix

__all__ = [
    "Notes",
    "Vectors",
    "merge_hits",
    "nearest_to_vector",
    "ranked_hits",
    "with_nearest",
]


def with_nearest(
    queries: Vectors,
    candidates: Vectors,
    *,
    dimension: int,
    k: int,
    within: Sequence[str] = (),
    metric: Metric = "euclidean",
    as_of: str | None = None,
    block_rows: int = BLOCK_ROWS,
    extension: VectorExtension = NO_EXTENSION,
    per: str | None = None,
    notes: Notes | None = None,
) -> DataFrame:
    """Return every query row, without its vector, with its ``k`` nearest candidates in ``hits``.

    ``hits`` is an array of structs, nearest first, with ties broken by lowest key. Each struct
    holds ``distance`` and the candidate's non-vector columns. For 'cosine' and 'dot' the distance
    is the negated similarity, rounded to six decimals. A vector that does not contain exactly
    ``dimension`` finite numbers matches nothing.

    Args:
        within: Equi-join keys present in both tables, such as a namespace. They define a group,
            within which the query keys must be unique.
        as_of: A timestamp column of the queries, for point-in-time search. A candidate then only
            matches from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null is unbounded.
        block_rows: Number of rows from each side that a task scores at a time. Very large groups
            use up to four times as many.
        extension: How to extend the vectors with extra dimensions just before comparison.
        per: A low-cardinality column that partitions the candidates. ``hits`` then holds the ``k``
            nearest for each value, at the cost of a single search.
        notes: A narrow table that enriches the candidates with extra columns during the search.
    """
    _validate_search_args(k, metric)
    group_cols, query_df, candidate_df = (
        list(within) or ["_everything"],
        queries.rows,
        candidates.rows,
    )
    if not within:
        query_df, candidate_df = (
            df.withColumn("_everything", F.lit(True)) for df in (query_df, candidate_df)
        )
        notes = notes and replace(
            notes, rows=notes.rows.withColumn("_everything", F.lit(True))
        )
    if query_df.select(group_cols).dtypes != candidate_df.select(group_cols).dtypes:
        raise ValueError(f"{group_cols} must have the same types in both tables")
    clean_query_df = query_df.withColumn(
        queries.vector, valid_vector_or_null(queries.vector, dimension)
    )
    if notes:
        # A ``notes`` row may refer to a candidate with an invalid vector, so keep it with a null one.
        clean_vector = valid_vector_or_null(candidates.vector, dimension)
        clean_candidate_df = notes.stacked_on(
            candidate_df.withColumn(candidates.vector, clean_vector)
        )
    else:
        clean_candidate_df = candidate_df.filter(
            is_valid_vector(candidates.vector, dimension)
        )
    vector_cols = queries.vector, candidates.vector
    search = BlockSearch(
        replace(queries, rows=clean_query_df),
        replace(candidates, rows=clean_candidate_df.dropna(subset=group_cols)),
        group_cols,
        BlockScorer(*vector_cols, dimension, k, metric, as_of, extension, per=per),
        notes,
    )
    sizing_df = notes.rows if notes and notes.complete else candidate_df
    result_df = search.run(
        count_large_group_blocks(query_df, sizing_df, group_cols, block_rows)
    )
    return result_df.select(*queries.rows.drop(queries.vector).columns, "hits")


def nearest_to_vector(
    candidates: Vectors,
    vector: Sequence[float],
    *,
    dimension: int,
    k: int,
    metric: Metric = "euclidean",
) -> DataFrame:
    """Return the ``k`` candidates nearest to one vector, with their ``rank`` and ``distance``.

    Distances and tie-breaking are as in :func:`with_nearest`. Runs as a single scan in which each
    task keeps only its top ``k`` rows.

    Raises:
        ValueError: If the vector does not contain exactly ``dimension`` finite numbers.
    """
    _validate_search_args(k, metric)
    query = np.array([vector], float)
    key_col = candidates.key
    vector_col = candidates.vector
    if query.shape != (1, dimension) or not np.isfinite(query).all():
        raise ValueError(f"The query vector must hold {dimension} finite numbers")

    def select_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(key_col)
            indices, distances = closest(
                query, to_matrix(batch[vector_col], dimension), k, metric
            )
            top_k = batch.drop_columns(vector_col).take(indices[0])
            yield top_k.add_column(0, "distance", pa.array(distances[0]))

    payload_df = candidates.rows.select(
        key_col, *candidates.rows.drop(key_col, vector_col).columns
    )
    valid_df = candidates.rows.filter(is_valid_vector(vector_col, dimension)).select(
        *payload_df.columns, vector_col
    )
    top_k_df = (
        valid_df.mapInArrow(select_top_k_per_batch, build_hit_schema(payload_df))
        .orderBy("distance", key_col)
        .limit(k)
    )
    hits_df = top_k_df.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("hits"))
    return ranked_hits(hits_df).select("rank", *payload_df.columns, "distance")


def ranked_hits(df: DataFrame) -> DataFrame:
    """Explode ``hits`` into one row per hit, with a 1-based ``rank``."""
    passthrough_cols = df.drop("hits").columns
    exploded_df = df.select(
        *passthrough_cols, F.posexplode("hits").alias("_place", "_hit")
    )
    return exploded_df.select(
        *passthrough_cols, (F.col("_place") + 1).alias("rank"), "_hit.*"
    )


def _validate_search_args(k: int, metric: Metric) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if metric not in get_args(Metric):
        raise ValueError(f"Unknown metric {metric!r}")
