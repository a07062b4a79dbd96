"""Detect the keys that changed between two versions of a table without shuffling full rows.

Each version stores a 64-bit digest per row and a checksum per hash bucket of keys. Buckets with
matching checksums are skipped, so only the keys and digests of changed buckets are shuffled. The
probability that a hash collision hides a change is one in 2**64.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructField, StructType

from promptframe.sources.catalog import quote

# Bounds the number of checksums each task shuffles and the size of the changed-bucket broadcast.
NUM_BUCKETS = 1 << 16


@dataclass(frozen=True)
class StoredDigests:
    """Row digests and bucket checksums for one version of a table, keyed by the column ``key``."""

    spark: SparkSession
    folder: str
    key: StructField

    @classmethod
    def write(cls, df: DataFrame, key: str, output_dir: str) -> Self:
        """Hash ``df`` in a single scan and write the result to a new directory, ``output_dir``."""
        stored_digests = cls(df.sparkSession, output_dir, df.schema[key])
        bucket = F.pmod(F.hash(quote(key)), F.lit(NUM_BUCKETS))
        digests_df = df.select(quote(key), bucket, row_digest(df.schema))
        digests_df.toDF("key", "bucket", "digest").write.parquet(f"{output_dir}/rows")
        agg_exprs = F.count("*").alias("size"), F.bit_xor("digest").alias("checksum")
        stored_digests._rows().groupBy("bucket").agg(*agg_exprs).write.parquet(
            f"{output_dir}/buckets"
        )
        return stored_digests

    def changed_buckets(self, newer: Self) -> DataFrame:
        """Return each ``bucket`` whose checksum differs in the ``newer`` version."""
        union_df = self._buckets().union(newer._buckets())
        return (
            union_df.groupBy(union_df.columns)
            .count()
            .filter("count = 1")
            .select("bucket")
            .distinct()
        )

    def changed_keys(self, newer: Self) -> DataFrame:
        """Return each ``key`` whose rows differ, with its ``before`` and ``after`` row counts."""
        union_df = self._rows().withColumn("is_new", F.lit(False))
        union_df = union_df.union(newer._rows().withColumn("is_new", F.lit(True)))
        return (
            union_df.join(
                F.broadcast(self.changed_buckets(newer)), "bucket", "left_semi"
            )
            .groupBy("key")
            .agg(
                F.count_if(~F.col("is_new")).alias("before"),
                F.count_if("is_new").alias("after"),
                F.bit_xor("digest").alias("difference"),
            )
            .filter("before <> 1 OR after <> 1 OR difference <> 0")
            .drop("difference")
        )

    def _rows(self) -> DataFrame:
        schema = StructType().add("key", self.key.dataType).add("bucket", "integer")
        return self.spark.read.schema(schema.add("digest", "long")).parquet(
            f"{self.folder}/rows"
        )

    def _buckets(self) -> DataFrame:
        schema = "bucket int, size bigint, checksum bigint"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/buckets")


def row_digest(schema: StructType) -> Column:
    """Hash all columns of a row so that nulls in different positions produce different digests."""
    return F.xxhash64(
        *(
            _with_null_and_length_markers(F.col(quote(field.name)), field.dataType)
            for field in schema
        )
    )


def _with_null_and_length_markers(column: Column, data_type: DataType) -> Column:
    """Wrap a column with null flags and array lengths, which Spark's hash would otherwise ignore."""
    if isinstance(data_type, StructType):
        parts = [
            _with_null_and_length_markers(column[field.name], field.dataType)
            for field in data_type
        ]
    elif not isinstance(data_type, ArrayType):
        parts = [column]
    elif isinstance(data_type.elementType, AtomicType):
        parts = [F.array_size(column), column, F.transform(column, F.isnull)]
    else:
        elements = F.transform(
            column,
            lambda element: _with_null_and_length_markers(
                element, data_type.elementType
            ),
        )
        parts = [F.array_size(column), elements]
    return F.struct(column.isNull(), *parts)
