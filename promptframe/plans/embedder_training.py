"""Fit an embedder on a catalog's own descriptions, for retrieval without a hosted model.

Training learns a weight and a vector position for each word. The weight is the square root of the
inverse document frequency (IDF), so a word shared by two texts contributes its IDF once to their
dot product. Positions are assigned in frequency order, so common words never collide.

Words are counted exactly and then hashed into buckets, each of which takes the frequency of its
most common word. This bounds the embedder's size without dropping any words.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.common import words
from promptframe.models.lexical import DEFAULT_DIMENSION, WeightedWordEmbedder
from promptframe.session import create_arrow_dataframe
from promptframe.sources.catalog import table_properties
from promptframe.sources.tables import replace_table

WORD_BUCKETS = 1 << 19


def train_embedder(
    texts: DataFrame,
    table: str,
    dimension: int = DEFAULT_DIMENSION,
    num_buckets: int = WORD_BUCKETS,
) -> WeightedWordEmbedder:
    """Fit an embedder on a single-column DataFrame of texts, save it to ``table`` and load it."""
    texts = texts.toDF("text")
    doc_count = texts.filter(F.isnotnull("text")).count()
    doc_frequencies = (
        texts.select(F.explode(F.array_distinct(words("text"))).alias("word"))
        .groupBy("word")
        .count()
        .groupBy((F.crc32(F.col("word").cast("binary")) % num_buckets).alias("bucket"))
        .agg(F.max("count").alias("frequency"))
        .toArrow()
        .sort_by([("frequency", "descending"), ("bucket", "ascending")])
    )

    def compute_weight(doc_frequency: int) -> float:
        return math.sqrt(1 + math.log((1 + doc_count) / (1 + doc_frequency)))

    def assign_position(rank: int) -> int:
        # Alternate direction, so the second pass collides first with the first pass's rarest words.
        pass_index, offset = divmod(rank, dimension)
        return dimension - 1 - offset if pass_index % 2 else offset

    ranked_buckets = enumerate(zip(*doc_frequencies.to_pydict().values()))
    model_rows = [
        (bucket, assign_position(rank), compute_weight(count))
        for rank, (bucket, count) in ranked_buckets
    ]
    model_df = create_arrow_dataframe(
        texts.sparkSession, model_rows, "bucket int, position int, weight double"
    )
    replace_table(
        model_df, table, {"dimension": str(dimension), "buckets": str(num_buckets)}
    )
    return load_embedder(texts.sparkSession, table)


def load_embedder(spark: SparkSession, table: str) -> WeightedWordEmbedder:
    """Load an embedder saved by :func:`train_embedder`."""
    properties = table_properties(spark, table)
    rows = spark.table(table).collect()
    return WeightedWordEmbedder(
        dimension=int(properties["dimension"]),
        buckets=int(properties["buckets"]),
        learned={bucket: (position, weight) for bucket, position, weight in rows},
    )
