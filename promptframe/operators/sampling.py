"""Sample an exact number of random combinations from vocabularies of any size."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptframe.operators.relational import join_small_lookup, union_all

BUCKETS = 4096
SLOTS_PER_RUN = 65_536
DRAWS_PER_TASK = 250_000
BYTES_PER_SLOT = 24
BROADCAST_BYTES = 16 << 20


def sample_combinations(
    vocabularies: Mapping[str, DataFrame],
    n: int,
    seed: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n`` rows, each with a 0-based ``row_id`` and one sampled value per vocabulary.

    Rows are sampled uniformly, independently and with replacement, so duplicate values have a
    higher weight. Samples depend only on the seed and the values, not on input order or
    partitioning, and are deterministic across task retries.

    Each vocabulary row is assigned a slot number, each sample hashes to a slot number, and the two
    are joined on it. Only the sizes of a fixed number of hash buckets are collected to the driver.

    Args:
        vocabularies: A single-column DataFrame for each output column.
        broadcast_bytes: Maximum estimated size of a broadcast vocabulary. Larger ones are shuffled.

    Raises:
        ValueError: If a vocabulary is empty.
    """
    if n < 0:
        raise ValueError(f"Cannot draw {n} rows")
    if not vocabularies:
        raise ValueError("There is no vocabulary to draw from")
    bucket = F.pmod(F.xxhash64("value"), F.lit(BUCKETS))
    bucketed = {
        name: rows.toDF("value").withColumn("bucket", bucket)
        for name, rows in vocabularies.items()
    }
    all_sizes = union_all(
        [_compute_bucket_sizes(name, rows) for name, rows in bucketed.items()]
    ).toArrow()

    spark = next(iter(bucketed.values())).sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = parallelism * max(math.ceil(n / (parallelism * DRAWS_PER_TASK)), 1)
    samples_df = spark.range(0, n, numPartitions=n_partitions).toDF("row_id")
    for name, rows in bucketed.items():
        bucket_sizes = all_sizes.filter(pc.field("vocabulary") == name).sort_by(
            "bucket"
        )
        if bucket_sizes.num_rows == 0:
            raise ValueError(f"The vocabulary for {name!r} is empty")
        ranges_df = _assign_slot_ranges(rows, bucket_sizes)
        if pc.sum(bucket_sizes["bytes"]).as_py() <= broadcast_bytes:
            slots_df = F.broadcast(_slots(ranges_df, name))
        else:
            slots_df = _slots(ranges_df.repartition(n_partitions, "first"), name)
        sample_hash = F.xxhash64(F.lit(seed).cast("long"), F.lit(name), "row_id")
        slot = F.pmod(sample_hash, F.lit(pc.sum(bucket_sizes["rows"]).as_py()))
        samples_df = (
            samples_df.withColumn("_slot", slot).join(slots_df, "_slot").drop("_slot")
        )
    return samples_df


def _compute_bucket_sizes(name: str, rows: DataFrame) -> DataFrame:
    value_bytes = F.coalesce(F.octet_length(F.col("value").cast("string")), F.lit(0))
    return rows.groupBy("bucket").agg(
        F.lit(name).alias("vocabulary"),
        F.count("*").alias("rows"),
        F.sum(value_bytes + BYTES_PER_SLOT).alias("bytes"),
    )


def _assign_slot_ranges(rows: DataFrame, bucket_sizes: pa.Table) -> DataFrame:
    """Assign each value consecutive slots, one per row, split into ranges of bounded length."""
    row_counts = bucket_sizes["rows"].to_numpy()
    offsets = pa.table(
        {"bucket": bucket_sizes["bucket"], "start": np.cumsum(row_counts) - row_counts}
    )
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    end = F.col("start") + F.sum("count").over(bucket_window)
    range_starts = F.sequence(
        F.col("end") - F.col("count"), F.col("end") - 1, F.lit(SLOTS_PER_RUN)
    )
    value_counts = join_small_lookup(
        rows.groupBy("bucket", "value").count(), offsets, ["bucket"]
    )
    return value_counts.withColumn("end", end).withColumn(
        "first", F.explode(range_starts)
    )


def _slots(ranges_df: DataFrame, name: str) -> DataFrame:
    last_slot = F.least(F.col("first") + SLOTS_PER_RUN, F.col("end")) - 1
    slot = F.explode(F.sequence("first", last_slot))
    return ranges_df.select(slot.alias("_slot"), F.col("value").alias(name))
