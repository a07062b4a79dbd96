"""The corpus datasets and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SMALL_TABLE_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with enough partitions to use all cores.

    A small table with fewer files than cores is repartitioned by id. Any other is read as is.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < num_cores:
        return df
    files_df = spark.read.format("binaryFile").load(dataset_path(data_dir, name))
    is_small = (
        files_df.agg(F.sum("length")).first()[0]
        <= num_cores * SMALL_TABLE_BYTES_PER_CORE
    )
    return df.repartition(num_cores, df.columns[0]) if is_small else df
