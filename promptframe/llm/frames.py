"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.workspace import new_work_dir

BROADCAST_KEYS = 500_000
# The Bloom filter uses one 64-bit word per six keys, capped at a size that is safe to broadcast.
KEYS_PER_WORD = 6
MAX_FILTER_WORDS = 1 << 20
# Above this many keys, the false positive rate is about a third, too high to justify a second scan.
FILTERED_KEYS = 24 * MAX_FILTER_WORDS


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared work directory and read it back.

    This truncates the lineage, so later stages avoid recomputation and survive executor loss.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy rows across all shuffle partitions, without coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast.

    Spark estimates size from the files on disk, but narrow rows take many times that in memory.
    """
    return rows.hint("merge")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct's fields into top-level columns, replacing any with the same names."""
    struct_col = unique_column_name(rows, "fields")
    nested_df = rows.withColumn(struct_col, struct)
    fields = nested_df.schema[struct_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def row_key(content: Sequence[str] = ("text",), id_column: str = "doc_id") -> Column:
    """Return a compact (id, content hash) key that distinguishes rows with null or equal ids."""
    hash_inputs = [expr for name in content for expr in (F.col(name), F.isnull(name))]
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*hash_inputs).alias("content")
    )


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and those whose key is not.

    ``keys`` must have a single column, and ``count`` is its row count. The rows are not shuffled.
    They are joined to a broadcast Bloom filter: a table of up to about a million 64-bit words, in
    which each key sets three bits of a single word.
    """
    index_col = unique_column_name(rows, "filter_place")
    bits_col = unique_column_name(rows, "filter_bits")
    n_words = min(count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def hash_to_index_and_mask(value: Column) -> tuple[Column, Column]:
        # Cast to string so that equal numbers of different types get the same hash.
        digest = F.xxhash64(value.cast("string"))
        shifts = (
            F.shiftright(digest, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return F.shiftrightunsigned(digest, 18) % n_words, reduce(
            lambda a, b: a.bitwiseOR(b), bit_masks
        )

    hashed_keys_df = keys.select(*hash_to_index_and_mask(keys[0])).toDF(
        index_col, bits_col
    )
    bloom_df = store(
        hashed_keys_df.groupBy(index_col).agg(F.bit_or(bits_col).alias(bits_col)),
        "bloom_filter",
    )
    probe_index, probe_mask = hash_to_index_and_mask(key)
    joined_df = rows.join(
        F.broadcast(bloom_df), probe_index == F.col(index_col), "left"
    )
    might_contain = (
        F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(probe_mask) == probe_mask
    )
    return joined_df.filter(might_contain).drop(index_col, bits_col), joined_df.filter(
        ~might_contain
    ).drop(index_col, bits_col)


def anti_join_keys(rows: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the single column of ``excluded_df``, which is read twice.

    The join strategy depends on the key count. Small key sets are broadcast, avoiding a shuffle. Up
    to 25 million keys, the rows are scanned twice and only Bloom filter matches are shuffled.
    """
    key_col = unique_column_name(rows, "unwanted")
    keys = excluded_df.toDF(key_col)
    join_condition = key == F.col(key_col)
    if (count := keys.count()) <= BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), join_condition, "left_anti")
    if count > FILTERED_KEYS:
        return rows.join(disable_broadcast(keys), join_condition, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, key, keys, count)
    return unmatched_df.union(
        candidates_df.join(disable_broadcast(keys), join_condition, "left_anti")
    )
