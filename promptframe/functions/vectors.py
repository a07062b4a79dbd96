"""Validate and measure ``array<float>`` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_error_reason(vector: Column | str, dimension: int) -> Column:
    """Return the validation error ('no_vector', 'wrong_length' or 'bad_number'), or null if valid."""
    return (
        F.when(F.isnull(vector), "no_vector")
        .when(F.array_size(vector) != dimension, "wrong_length")
        .when(~_all_finite(vector), "bad_number")
    )


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Return whether a vector has exactly ``dimension`` elements, all finite. Never null."""
    return F.array_size(vector).eqNullSafe(dimension) & _all_finite(vector)


def valid_vector_or_null(vector: str, dimension: int) -> Column:
    """Return the vector if it is valid, otherwise null."""
    return F.when(is_valid_vector(vector, dimension), F.col(vector))


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm, in double precision."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def _all_finite(vector: Column | str) -> Column:
    # Spark orders NaN above infinity, and a null element makes the result null.
    return F.forall(
        vector, lambda x: F.abs(x) < F.lit(math.inf).cast("float")
    ).eqNullSafe(True)
