"""A mergeable quantile sketch for non-negative values, stored as DataFrame rows.

Values are counted in logarithmic buckets, as in DDSketch (Masson et al., 2019), so every quantile
is accurate to within 1% relative error. Sketches are merged by summing counts. Unlike with a
randomised sketch, the result is therefore independent of partitioning, row order and task retries.
Partial aggregation reduces a group of any size to a few hundred rows before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_GROWTH_FACTOR = 1.02
# Smaller values are clamped to this minimum.
MIN_TRACKED_VALUE = 1e-6


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Aggregate the non-null values for each key into ``(*keys, bucket, n)`` rows."""
    bucket = F.round(
        F.log(F.greatest(value, F.lit(MIN_TRACKED_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    ).cast("int")
    grouped = df.filter(F.isnotnull(value)).groupBy(*keys, bucket.alias("bucket"))
    return grouped.agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the value count ``n`` per key, plus one quantile column per named probability."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )

    def quantile(probability: float) -> Column:
        return F.pow(
            BUCKET_GROWTH_FACTOR,
            F.min(F.when(F.col("reached") >= probability, F.col("bucket"))),
        )

    quantile_cols = (
        quantile(probability).alias(name) for name, probability in probabilities.items()
    )
    merged_df = merge(sketches, keys).withColumn("reached", cumulative_fraction)
    return merged_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
