"""Queries that describe, embed and index the tables of a catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.models.calls import CallPolicy
from promptframe.models.hosted import ServiceEmbedder
from promptframe.models.offline import UnreliableEmbeddingService
from promptframe.operators.table_metadata import parse_table_columns
from promptframe.plans import catalog_docs, indexing
from promptframe.queries import sql_fragments as sql
from promptframe.queries.settings import EMBEDDER
from promptframe.sources.datasets import DIMENSION, read_catalog, read_dataset
from promptframe.sources.vector_index import IndexSettings, VectorIndex
from promptframe.workspace import create_temp_namespace, new_table_name

LETTER_TABLES = ("gift_topics", "kid_names", "wish_letters", "top_items")


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the letter tables in every namespace, with their comments."""
    return catalog_docs.list_tables(
        *read_catalog(spark, data_dir), include=LETTER_TABLES
    )


CATALOG_TABLES_SQL = f"""
SELECT table_id, namespace, table_name, table_comment
FROM catalog_listing LEFT JOIN {sql.TABLE_COMMENTS} USING (table_id)
WHERE NOT is_temporary AND table_name IN {LETTER_TABLES}
"""


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``DESCRIBE`` output into one row per column."""
    return parse_table_columns(read_dataset(spark, data_dir, "describe_lines"))


CATALOG_COLUMNS_SQL = f"""
WITH partition_lines AS (
    SELECT DISTINCT table_id, col_name, true AS is_partition
    FROM (SELECT DISTINCT * FROM describe_lines)
    QUALIFY arg_max(col_name, line_no) FILTER (col_name IN ('', '# Partition Information'))
        OVER (PARTITION BY table_id ORDER BY line_no) <> ''
)
SELECT table_id, (row_number() OVER (PARTITION BY table_id ORDER BY line_no) - 1)::INT AS ordinal,
       col_name, data_type, comment, coalesce(is_partition, false) AS is_partition
FROM {sql.COLUMN_LINES} LEFT JOIN partition_lines USING (table_id, col_name)
"""


def catalog_comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tables and columns in each namespace have a comment."""
    return catalog_docs.compute_comment_coverage(*read_catalog(spark, data_dir))


CATALOG_COMMENT_COVERAGE_SQL = f"""
SELECT namespace, count(DISTINCT table_id) AS table_count,
       count(DISTINCT table_id) FILTER (table_comment <> '') AS commented_tables,
       count(col_name) AS column_count, count(*) FILTER (comment <> '') AS commented_columns
FROM catalog_listing LEFT JOIN {sql.TABLE_COMMENTS} USING (table_id)
LEFT JOIN {sql.COLUMN_LINES} USING (table_id)
WHERE NOT is_temporary GROUP BY namespace
"""


def build_table_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one searchable document per table, with its comments and data types."""
    table = new_table_name(spark, "descriptions")
    return catalog_docs.store_descriptions(*read_catalog(spark, data_dir), table).drop(
        "namespace"
    )


BUILD_TABLE_DESCRIPTIONS_SQL = f"""
SELECT id, table_name, table_comment, column_names, data_types, comments,
       full_text AS table_description
FROM {sql.TABLE_DOCUMENTS}
"""


def build_table_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the short description of every table, with one bullet per column."""
    table = new_table_name(spark, "sentences")
    stored = catalog_docs.store_sentences(*read_catalog(spark, data_dir), table)
    return stored.selectExpr("id AS ids", "table_description AS table_descriptions")


BUILD_TABLE_SENTENCES_SQL = f"""
SELECT id AS ids, short_text AS table_descriptions FROM {sql.TABLE_DOCUMENTS}
"""


def embed_table_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed every stored description and replace the embeddings table."""
    descriptions = read_dataset(spark, data_dir, "embedded_descriptions")
    table = new_table_name(spark, "embedded_descriptions")
    return indexing.embed_descriptions(descriptions, EMBEDDER, table).drop(
        "namespace", "error"
    )


EMBED_TABLE_DESCRIPTIONS_SQL = f"""
SELECT id, table_description, counts AS embeddings
FROM {sql.with_word_counts("embedded_descriptions", "table_description")}
"""


def embed_through_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the descriptions during a simulated service outage, then retry the failed rows."""
    descriptions = read_dataset(spark, data_dir, "embedded_descriptions")
    table = new_table_name(spark, "embedded_descriptions")
    policy = CallPolicy(backoff=0.0, on_failure="record")
    for outage in (True, False):
        service = UnreliableEmbeddingService(DIMENSION, outage)
        embedder = ServiceEmbedder(service, EMBEDDER.name, DIMENSION)
        stored = indexing.embed_missing(descriptions, embedder, table, policy)
    return stored.drop("table_description")


EMBED_THROUGH_SERVICE_SQL = f"""
SELECT id,
       CASE md5(table_description)[1] WHEN '0' THEN 'failed' WHEN '1' THEN 'repaired'
            ELSE if(table_description IS NULL, 'skipped', 'embedded') END AS status,
       if(status IN ('failed', 'skipped'), NULL, coalesce(counts, repeat([0::FLOAT], 768)))
           AS embeddings,
       if(status = 'failed', 'PermanentError(''Expected 1 vectors of length 768'') on try 1', NULL)
           AS error
FROM {sql.with_word_counts("embedded_descriptions", "table_description")}
"""


def vector_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the valid stored vectors, quarantine the rest and report each row's status."""
    descriptions = read_dataset(spark, data_dir, "embedded_descriptions")
    index_name = new_table_name(spark, "description_index")
    return VectorIndex.build(
        descriptions, index_name, IndexSettings(DIMENSION)
    ).report()


VECTOR_INDEX_BUILD_SQL = f"""
SELECT id,
       CASE WHEN embeddings IS NULL THEN 'no_vector' WHEN len(embeddings) <> 768 THEN 'wrong_length'
            WHEN {sql.usable("embeddings")} THEN 'indexed' ELSE 'bad_number' END AS status,
       len(embeddings)::INT AS dimension,
       if(status = 'indexed', sqrt(list_sum([x::DOUBLE * x FOR x IN embeddings])), NULL) AS norm
FROM embedded_descriptions
"""


def index_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe, embed and index all catalog tables in one run."""
    namespace = create_temp_namespace(spark, "catalog_index")
    index = indexing.index_catalog(*read_catalog(spark, data_dir), EMBEDDER, namespace)
    return index.rows().drop("commit_version")


INDEX_CATALOG_SQL = f"""
SELECT id, namespace, full_text AS table_description, counts AS embeddings
FROM {sql.with_word_counts(sql.TABLE_DOCUMENTS, "full_text")}
"""


def index_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the synced index and the catalog listing."""
    return indexing.find_drift(
        read_dataset(spark, data_dir, "catalog_listing"),
        read_dataset(spark, data_dir, "embedded_descriptions"),
        read_dataset(spark, data_dir, "description_changes"),
        DIMENSION,
    )


INDEX_CATALOG_DRIFT_SQL = f"""
SELECT coalesce(table_id, synced.id) AS id,
       coalesce(listed.namespace, synced.namespace) AS namespace,
       CASE WHEN synced.id IS NULL THEN 'missing' WHEN table_id IS NULL THEN 'orphan'
            WHEN listed.namespace <> synced.namespace THEN 'moved'
            WHEN NOT {sql.usable("embeddings")} THEN 'bad_vector'
            WHEN coalesce(table_description, '') = '' THEN 'no_text' END AS problem
FROM (FROM catalog_listing WHERE NOT is_temporary) AS listed
FULL JOIN {sql.SYNCED_DESCRIPTIONS} AS synced ON table_id = synced.id
WHERE problem IS NOT NULL
"""


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change feed to the latest record per id and store it, including tombstones."""
    changes = read_dataset(spark, data_dir, "description_changes")
    stored = indexing.compact_log(changes, new_table_name(spark, "compacted_changes"))
    dimension = F.array_size("embeddings").alias("dimension")
    return stored.select(
        "id",
        "commit_version",
        "is_deleted",
        "table_description",
        dimension,
        "superseded",
    )


COMPACT_CHANGE_LOG_SQL = f"""
SELECT id, commit_version, change_type = 'delete' AS is_deleted,
       if(is_deleted, NULL, table_description) AS table_description,
       if(is_deleted, NULL, len(embeddings))::INT AS dimension, superseded
FROM {sql.LATEST_CHANGES} JOIN (
    SELECT id, count(DISTINCT (commit_version, change_type)) - 1 AS superseded
    FROM description_changes WHERE {sql.CHANGE_PRECEDENCE} > 0 GROUP BY id
) USING (id)
"""
