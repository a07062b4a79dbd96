"""Queries for retrieving table descriptions, evaluating retrieval and training retrieval models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.vectors import is_valid_vector
from promptframe.models.lexical import WordCountEmbedder
from promptframe.models.offline import MeteredEmbedder
from promptframe.operators.clustering import CellSettings
from promptframe.operators.neighbours import Vectors, nearest_to_vector, ranked_hits
from promptframe.operators.relational import union_all
from promptframe.plans import retrieval
from promptframe.plans.catalog_docs import store_sentences
from promptframe.plans.cell_index import CellIndex
from promptframe.plans.embedder_training import train_embedder
from promptframe.plans.indexing import index_descriptions, switch_embedder
from promptframe.plans.table_ranker import TableRanker
from promptframe.queries import sql_fragments as sql
from promptframe.queries.settings import EMBEDDER, SEED
from promptframe.session import create_arrow_dataframe
from promptframe.sources.datasets import DIMENSION, read_catalog, read_dataset
from promptframe.sources.embedding_cache import EmbeddingCache
from promptframe.sources.tables import create_table
from promptframe.sources.tracking import CHANGE_TRACKING, create_synced_index
from promptframe.sources.vector_index import IndexSettings
from promptframe.workspace import materialize, create_temp_namespace, new_table_name

RANKER_CUTOFF = datetime(2025, 12, 15, tzinfo=UTC)
DECEMBER = datetime(2025, 12, 1, tzinfo=UTC)
UPKEEP_DAYS = (datetime(2025, 11, 20, tzinfo=UTC), datetime(2025, 12, 10, tzinfo=UTC))
# The embedder that produced the datasets' precomputed vectors, and the dimension of a larger one.
HOSTED_EMBEDDER = "hosted"
WIDE_DIMENSION = 1024


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two nearest descriptions across all namespaces for the earliest valid question."""
    valid_df = _read_questions(spark, data_dir).filter(
        is_valid_vector("query_vector", DIMENSION)
    )
    earliest = (
        valid_df.orderBy("asked_at", "question_id").select("query_vector").first()
    )
    if earliest is None:
        schema = "rank int, id bigint, table_description string, distance double"
        return create_arrow_dataframe(spark, [], schema)
    candidates = Vectors(
        _read_descriptions(spark, data_dir).drop("namespace"), "id", "embeddings"
    )
    return nearest_to_vector(
        candidates, earliest.query_vector, dimension=DIMENSION, k=2
    )


VECTOR_SEARCH_SQL = f"""
SELECT row_number() OVER (ORDER BY distance, id)::INT AS rank, id, table_description, distance
FROM (
    SELECT *, list_distance(embeddings::DOUBLE[], (
        SELECT query_vector::DOUBLE[] FROM questions WHERE {sql.usable("query_vector")}
        ORDER BY asked_at, question_id LIMIT 1)) AS distance
    FROM embedded_descriptions WHERE {sql.usable("embeddings")})
QUALIFY rank <= 2 AND distance IS NOT NULL
"""


def vector_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two nearest descriptions in each question's namespace using exact kNN."""
    questions = _read_questions(spark, data_dir)
    descriptions = _read_descriptions(spark, data_dir)
    return retrieval.find_nearest_descriptions(questions, descriptions, DIMENSION, k=2)


VECTOR_KNN_JOIN_SQL = f"""
SELECT question_id, rank, id, distance FROM {sql.ranked_by_distance()} WHERE rank <= 2
"""


def exact_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two nearest descriptions across the catalog using exact kNN with cell pruning."""
    inputs = _read_questions(spark, data_dir), _read_descriptions(spark, data_dir)
    return retrieval.find_nearest_descriptions(
        *inputs, DIMENSION, k=2, within=(), prune_from=0
    )


EXACT_KNN_JOIN_SQL = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, id)::INT AS rank,
       id, distance
FROM (SELECT question_id, id, list_distance(query_vector::DOUBLE[], embeddings::DOUBLE[]) distance
      FROM (FROM questions WHERE {sql.usable("query_vector")}),
           (FROM embedded_descriptions WHERE {sql.usable("embeddings")}))
QUALIFY rank <= 2
"""


def cosine_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top two descriptions across the catalog by cosine similarity, with pruning."""
    inputs = _read_questions(spark, data_dir), _read_descriptions(spark, data_dir)
    matches = retrieval.find_nearest_descriptions(
        *inputs, DIMENSION, k=2, within=(), prune_from=0, metric="cosine"
    )
    return matches.selectExpr("question_id", "rank", "id", "0 - distance AS similarity")


COSINE_KNN_JOIN_SQL = f"""
WITH asked AS (
    SELECT question_id, query_vector::DOUBLE[] AS q, list_dot_product(q, q) AS q_square
    FROM questions WHERE {sql.usable("query_vector")}
), offered AS (
    SELECT id, embeddings::DOUBLE[] AS d, list_dot_product(d, d) AS d_square
    FROM embedded_descriptions WHERE {sql.usable("embeddings")}
), pairs AS (
    SELECT question_id, id, list_dot_product(q, d) AS dot,
           floor(if(dot = 0, 0, dot / sqrt(q_square * d_square)) * 1e6 + 0.5) / 1e6 AS similarity
    FROM asked, offered
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, id)::INT AS rank,
       id, similarity
FROM pairs QUALIFY rank <= 2
"""


def search_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of the catalog that exact search prunes, per question namespace."""
    inputs = _read_questions(spark, data_dir), _read_descriptions(spark, data_dir)
    return retrieval.build_pruning_report(
        *inputs, DIMENSION, k=2, within=(), prune_from=0
    )


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each question's two nearest descriptions into its prompt context."""
    questions = _read_questions(spark, data_dir)
    descriptions = _read_descriptions(spark, data_dir)
    return retrieval.assemble_contexts(questions, descriptions, DIMENSION, k=2)


ASSEMBLE_CONTEXT_SQL = (
    f"SELECT * FROM {sql.aggregate_contexts(sql.ranked_by_distance())}"
)


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the descriptions by word counts and find the two most similar to each question."""
    index_name = new_table_name(spark, "text_index")
    index = index_descriptions(
        _read_descriptions(spark, data_dir), EMBEDDER, index_name
    )
    matches = index.search_text(
        _read_question_texts(spark, data_dir), EMBEDDER, k=2, within=["namespace"]
    )
    return ranked_hits(matches).selectExpr(
        "question_id", "rank", "id", "0 - distance AS similarity"
    )


TEXT_SEARCH_SQL = f"""
SELECT question_id, rank, id, similarity
FROM {sql.ranked_by_word_cosine("embedded_descriptions")} WHERE rank <= 2
"""


def sentence_search_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and index the short descriptions, and return each question's top two as context."""
    namespace = create_temp_namespace(spark, "sentence_index")
    sentences = store_sentences(
        *read_catalog(spark, data_dir), f"{namespace}.sentences"
    )
    matches = index_descriptions(sentences, EMBEDDER, f"{namespace}.index").search_text(
        _read_question_texts(spark, data_dir),
        EMBEDDER,
        k=2,
        columns=["table_description"],
        within=["namespace"],
    )
    return matches.select("question_id", retrieval.build_context().alias("context"))


_SENTENCES = f"(SELECT id, namespace, short_text AS table_description FROM {sql.TABLE_DOCUMENTS})"
SENTENCE_SEARCH_CONTEXT_SQL = f"""
SELECT question_id, context FROM {sql.aggregate_contexts(sql.ranked_by_word_cosine(_SENTENCES))}
"""


def retrieval_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retrieval hit rate per namespace, with the user's chosen table as the label."""
    questions = _read_questions(spark, data_dir)
    descriptions = _read_descriptions(spark, data_dir)
    return retrieval.compute_hit_rates(questions, descriptions, DIMENSION)


RETRIEVAL_HIT_RATE_SQL = f"""
SELECT namespace, count(*) AS labelled, count(*) FILTER (rank = 1) AS top1_hits,
       count(*) FILTER (rank <= 2) AS top2_hits, top1_hits / labelled AS top1_rate
FROM questions LEFT JOIN {sql.ranked_by_distance()} AS hit
  ON hit.question_id = questions.question_id AND hit.id = picked_id
WHERE picked_id IS NOT NULL GROUP BY namespace
"""


def retrieval_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misses per (expected, retrieved) table pair to identify descriptions to improve."""
    questions = _read_questions(spark, data_dir)
    descriptions = _read_descriptions(spark, data_dir)
    return retrieval.count_confused_tables(questions, descriptions, DIMENSION)


RETRIEVAL_CONFUSIONS_SQL = f"""
SELECT namespace, picked_id, id AS retrieved_id, count(*) AS misses,
       min(question_id) AS example_question_id
FROM questions JOIN {sql.ranked_by_distance()} USING (question_id)
WHERE rank = 1 AND id <> picked_id GROUP BY namespace, picked_id, id
"""


def stale_question_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions whose context changes after a sync, so only their SQL needs regenerating."""
    questions = _read_questions(spark, data_dir)
    descriptions = _read_descriptions(spark, data_dir)
    changes = read_dataset(spark, data_dir, "description_changes")
    return retrieval.find_stale_contexts(questions, descriptions, changes, DIMENSION)


STALE_QUESTION_CONTEXTS_SQL = f"""
SELECT question_id, earlier.id AS old_id, later.id AS new_id
FROM (FROM {sql.ranked_by_distance()} WHERE rank = 1) AS earlier
FULL JOIN (FROM {sql.ranked_by_distance(sql.SYNCED_DESCRIPTIONS)} WHERE rank = 1) AS later
  USING (question_id)
WHERE earlier.id IS DISTINCT FROM later.id
   OR earlier.table_description IS DISTINCT FROM later.table_description
"""


def search_as_of_question_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run point-in-time retrieval for each question, as of its ``asked_at`` timestamp."""
    questions = _read_questions(spark, data_dir)
    descriptions = _read_descriptions(spark, data_dir)
    changes = read_dataset(spark, data_dir, "description_changes")
    return retrieval.retrieve_point_in_time(questions, descriptions, changes, DIMENSION)


SEARCH_AS_OF_QUESTION_TIME_SQL = f"""
WITH states AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY commit_version NULLS FIRST, {sql.CHANGE_PRECEDENCE}) state
    FROM (FROM description_changes WHERE {sql.CHANGE_PRECEDENCE} > 0
          UNION ALL BY NAME SELECT *, 'insert' AS change_type FROM embedded_descriptions)
), seen AS (
    SELECT question_id, max(state) AS state
    FROM questions JOIN states ON coalesce(commit_timestamp <= asked_at, true)
    GROUP BY question_id, id
)
SELECT question_id, id, commit_version,
       list_distance(query_vector::DOUBLE[], embeddings::DOUBLE[]) AS distance
FROM (FROM questions WHERE {sql.usable("query_vector")}) JOIN seen USING (question_id)
JOIN (FROM states WHERE change_type <> 'delete' AND {sql.usable("embeddings")})
  USING (state, namespace)
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY distance, id) = 1
"""


def backfill_question_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing or invalid question vectors from logged responses into a new table."""
    backfilled = retrieval.backfill_vectors(
        _read_questions(spark, data_dir),
        read_dataset(spark, data_dir, "question_calls"),
        new_table_name(spark, "questions"),
        DIMENSION,
    )
    return backfilled.select("question_id", "origin", "attempt", "query_vector")


BACKFILL_QUESTION_VECTORS_SQL = f"""
SELECT question_id,
       CASE WHEN sound THEN 'stored' WHEN best IS NULL THEN 'missing' ELSE 'response' END AS origin,
       if(sound, NULL, best) AS attempt, if(sound, query_vector, repair) AS query_vector
FROM (SELECT *, {sql.usable("query_vector")} AS sound FROM questions)
LEFT JOIN (
    SELECT question_id, max(attempt) AS best, arg_max(offered, attempt) AS repair
    FROM (SELECT *, try_cast(try_cast(response AS JSON) -> '$.embeddings' AS FLOAT[]) AS offered
          FROM question_calls WHERE kind = 'embedding')
    WHERE {sql.usable("offered")} GROUP BY question_id
) USING (question_id)
"""


def cluster_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the description vectors into cells and store the centroids."""
    return _build_cell_index(spark, data_dir, CellSettings(DIMENSION, SEED)).spread()


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each question's two nearest descriptions across all namespaces using approximate kNN."""
    queries = Vectors(_read_questions(spark, data_dir), "question_id", "query_vector")
    settings = CellSettings(DIMENSION, SEED, metric="cosine")
    return _build_cell_index(spark, data_dir, settings).search(queries, k=2)


def approx_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a stored approximate index in three batches, then search it."""
    index = _build_cell_index(
        spark, data_dir, CellSettings(DIMENSION, SEED, metric="cosine")
    )
    changes = read_dataset(spark, data_dir, "description_changes")
    before_first, before_second = (
        F.col("commit_timestamp") < cutoff for cutoff in UPKEEP_DAYS
    )
    for batch_filter in (before_first, before_second & ~before_first, ~before_second):
        index.apply(changes.filter(batch_filter))
    queries = Vectors(_read_questions(spark, data_dir), "question_id", "query_vector")
    return CellIndex(spark, index.table.name).search(queries, k=2)


def switch_index_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search an index with every question before and after each of two embedder migrations."""
    namespace = create_temp_namespace(spark, "switched")
    questions = _read_questions(spark, data_dir)
    table = f"{namespace}.descriptions"
    settings = IndexSettings(DIMENSION)
    properties = {**CHANGE_TRACKING, "embedder": HOSTED_EMBEDDER}
    create_table(
        _read_descriptions(spark, data_dir),
        table,
        "Embedded table descriptions",
        properties,
    )
    index = create_synced_index(spark, table, f"{namespace}.index", settings)

    def snapshot_hits(version: int, matches: DataFrame) -> DataFrame:
        hits = ranked_hits(
            matches.select(F.lit(version).alias("version"), "question_id", "hits")
        )
        return materialize(hits)

    query_df = questions.select("question_id", "namespace", "query_vector")
    vectors = Vectors(query_df, "question_id", "query_vector")
    texts = _read_question_texts(spark, data_dir)
    result = snapshot_hits(
        0, index.search_vectors(vectors, HOSTED_EMBEDDER, 1, within=["namespace"])
    )
    migrations = {
        DIMENSION: {},
        WIDE_DIMENSION: {"text_length": F.length("table_description")},
    }
    for version, (dimension, extra_columns) in enumerate(migrations.items(), 1):
        embedder = WordCountEmbedder(dimension)
        switch_embedder(spark, table, embedder, extra_columns)
        matches = index.search_text(
            texts, embedder, 1, list(extra_columns), within=["namespace"]
        )
        result = result.unionByName(
            snapshot_hits(version, matches), allowMissingColumns=True
        )
    return result.select("version", "question_id", "id", "distance", "text_length")


def _word_count_search_sql(version: int, dimension: int) -> str:
    return f"""
    SELECT {version}, question_id, id, list_distance(q.counts::DOUBLE[], d.counts::DOUBLE[]),
           table_description
    FROM {sql.with_word_counts("questions", "question", dimension)} AS q
    JOIN {sql.with_word_counts("embedded_descriptions", "table_description", dimension)} AS d
      USING (namespace)
    WHERE q.counts IS NOT NULL AND d.counts IS NOT NULL"""


SWITCH_INDEX_EMBEDDER_SQL = f"""
SELECT version, question_id, id, distance,
       if(version = 2, length(table_description)::INT, NULL) AS text_length
FROM (SELECT 0 AS version, question_id, id, distance, table_description
      FROM {sql.ranked_by_distance()}
      UNION ALL {_word_count_search_sql(1, DIMENSION)} UNION ALL {_word_count_search_sql(2, WIDE_DIMENSION)})
QUALIFY row_number() OVER (PARTITION BY version, question_id ORDER BY distance, id) = 1
"""


def embed_with_stored_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the questions in four runs that share a cache, and count the embedder calls per run."""
    cache_table = new_table_name(spark, "cache")
    all_questions = _read_questions(spark, data_dir)
    early_questions = all_questions.filter(F.col("asked_at") < DECEMBER)

    def run(
        run_number: int, questions: DataFrame, dimension: int = DIMENSION
    ) -> DataFrame:
        embedder = MeteredEmbedder(dimension, spark.sparkContext.accumulator(0))
        embedded = (
            EmbeddingCache(spark, cache_table)
            .embed(questions, "question", embedder)
            .rows
        )
        run_no = F.lit(run_number).alias("run_no")
        calls = F.lit(embedder.meter.value).cast("long")
        return embedded.select(
            run_no, "question_id", "embeddings", "cached", calls.alias("run_calls")
        )

    return union_all(
        [
            run(1, early_questions),
            run(2, all_questions),
            run(3, all_questions, WIDE_DIMENSION),
            run(4, all_questions),
        ]
    )


EMBED_WITH_STORED_CACHE_SQL = f"""
WITH runs AS (
    SELECT unnest(if(epoch(asked_at) < {DECEMBER.timestamp()}, [1, 2, 4], [2, 4])) AS run_no,
           {DIMENSION} AS dimension, question_id, question, counts
    FROM {sql.with_word_counts("questions", "question")}
    UNION ALL
    SELECT 3, {WIDE_DIMENSION}, question_id, question, counts
    FROM {sql.with_word_counts("questions", "question", WIDE_DIMENSION)}
), marked AS (
    SELECT *, question IS NOT NULL
              AND run_no > min(run_no) OVER (PARTITION BY dimension, question) AS cached
    FROM runs
)
SELECT run_no, question_id,
       if(question IS NULL, NULL, coalesce(counts, repeat([0::FLOAT], dimension))) AS embeddings,
       cached, count(DISTINCT if(cached, NULL, question)) OVER (PARTITION BY run_no) AS run_calls
FROM marked
"""


def learn_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedder on the descriptions and use it to retrieve a table for each question."""
    descriptions = _read_descriptions(spark, data_dir)
    table = new_table_name(spark, "embedder")
    embedder = train_embedder(descriptions.select("table_description"), table)
    matches = retrieval.retrieve_by_text(
        _read_question_texts(spark, data_dir), descriptions, embedder, 1
    )
    return ranked_hits(matches).select("question_id", "id")


def learn_table_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on user selections before a cutoff and predict tables for later questions."""
    questions = _read_questions(spark, data_dir)
    descriptions = _read_descriptions(spark, data_dir)
    is_train = F.col("asked_at") < RANKER_CUTOFF
    table = new_table_name(spark, "ranker")
    ranker = TableRanker.train(
        questions.filter(is_train), descriptions, table, DIMENSION
    )
    return ranker.rank(questions.filter(~is_train), descriptions).drop("rank")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "questions")


def _read_question_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_questions(spark, data_dir).select(
        "question_id", "namespace", "question"
    )


def _read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "embedded_descriptions")


def _build_cell_index(
    spark: SparkSession, data_dir: str, settings: CellSettings
) -> CellIndex:
    index_name = new_table_name(spark, "cell_index")
    return CellIndex.build(_read_descriptions(spark, data_dir), index_name, settings)
