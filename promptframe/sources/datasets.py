"""Schemas of the input datasets, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "list_replies": (
        "reply_id bigint, kind string, prompt string, message string, replied_at timestamp"
    ),
    "kid_names": "names string",
    "gift_topics": "gift_list string",
    "letter_requests": "request_id bigint, name string, gift_list string, requested_at timestamp",
    "letter_calls": (
        "request_id bigint, style string, attempt int, status int, latency_ms int,"
        " response string, called_at timestamp"
    ),
    "wish_letters": (
        "letter_id bigint, name string, gift_list string, letters string, final_list string,"
        " written_at timestamp"
    ),
    "catalog_listing": "table_id bigint, namespace string, table_name string, is_temporary boolean",
    "describe_lines": (
        "table_id bigint, line_no int, col_name string, data_type string, comment string"
    ),
    "embedded_descriptions": (
        "id bigint, namespace string, table_description string, embeddings array<float>"
    ),
    "description_changes": (
        "id bigint, namespace string, table_description string, embeddings array<float>,"
        " change_type string, commit_version bigint, commit_timestamp timestamp"
    ),
    "questions": (
        "question_id bigint, namespace string, question string, query_vector array<float>,"
        " picked_id bigint, asked_at timestamp"
    ),
    "question_calls": (
        "question_id bigint, kind string, attempt int, response string, called_at timestamp"
    ),
}

# Embedding dimension of the vectors in these datasets.
DIMENSION = 768
SMALL_BYTES_PER_CORE = 4 << 20


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which is a Parquet file or a directory of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read an exported catalog and return its table listing and DESCRIBE output."""
    listing_df = read_dataset(spark, data_dir, "catalog_listing")
    return listing_df, read_dataset(spark, data_dir, "describe_lines")


def stream_dataset(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the schema of dataset ``name``."""
    # By default, Spark silently skips files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(input_dir)


def repartition_if_small(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by ``key`` if its files are too few and too small to use all cores."""
    spark = scan_df.sparkSession
    files = scan_df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return scan_df
    max_file_size = scan_df.agg(F.max("_metadata.file_size")).first()[0] or 0
    is_small = max_file_size * len(files) <= cores * SMALL_BYTES_PER_CORE
    return scan_df.repartition(cores, key) if is_small else scan_df
