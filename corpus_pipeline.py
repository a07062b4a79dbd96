"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. All but the last preserve their input columns, including
extra columns of any name. No stage truncates text, and empty input always produces an empty
DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.llm.bpe import load_default_tokenizer
from promptframe.llm.chunks import set_default_batch_size, scoped_batch_size
from promptframe.llm.datasets import read_corpus, read_table
from promptframe.llm.decontamination import decontaminate
from promptframe.llm.frames import store
from promptframe.llm.quality_ranker import filter_by_classifier
from promptframe.llm.quality_rules import filter_by_rules
from promptframe.llm.simhash import drop_near_duplicates


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality ranker on the labels and drop documents that score below the threshold.

    Scores depend only on the text (null is treated as empty), so duplicates get the same result.
    The threshold is inclusive. Nothing is dropped unless both labels occur among the documents.
    """
    set_default_batch_size(spark)
    return filter_by_classifier(docs, read_table(spark, sf_dir, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers in their group.

    Null and empty texts are dropped. Null is a valid language or source group, and ids are ignored.
    A ratio equal to its threshold passes, and duplicate rows get the same result.
    """
    return filter_by_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null texts and texts with no words form one cluster, and duplicate rows are kept at most once.
    A row with a null id is kept only if no row with a non-null id shares its fingerprint.
    """
    set_default_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    A document is contaminated if at least 5% of its words match. Texts with no match, including
    null and empty ones, are unchanged. Duplicate rows and null ids get no special handling.
    """
    set_default_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and whether the ids decode to its text.

    Produces one output row per input row, including duplicates and rows with a null id. Null and
    empty texts have no tokens.
    """
    set_default_batch_size(spark)
    return docs.withColumn(
        "tokens", load_default_tokenizer(spark).round_trip("text")
    ).select(
        "doc_id",
        F.col("tokens.ids").alias("token_ids"),
        F.array_size("tokens.ids").cast("long").alias("n_tokens"),
        (F.col("tokens.decoded") == F.coalesce("text", F.lit(""))).alias(
            "decodes_back"
        ),
    )


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    with scoped_batch_size(spark):
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), name)
    return docs
