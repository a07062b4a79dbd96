"""Retrieve table descriptions for questions, evaluate retrieval quality and maintain the vectors.

``questions`` has the columns ``question_id``, ``namespace`` and ``query_vector``.
``descriptions`` has ``id``, ``namespace``, ``table_description`` and ``embeddings``. By default,
a question is matched only against descriptions in its own namespace.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from promptframe.functions.responses import extract_embedding
from promptframe.functions.vectors import is_valid_vector
from promptframe.models.base import Embedder
from promptframe.models.calls import CallPolicy
from promptframe.operators.changes import (
    apply_changes,
    get_effective_changes,
    build_row_history,
)
from promptframe.operators.inference import embed_text
from promptframe.operators.matrices import Metric
from promptframe.operators.neighbours import Notes, Vectors, ranked_hits, with_nearest
from promptframe.operators.pruned_search import (
    PRUNE_FROM,
    search_exactly,
    with_nearest_pruned,
)
from promptframe.operators.relational import deduplicate_if_needed, filter_by_keys
from promptframe.session import scale_shuffle_partitions
from promptframe.sources.batch_tables import KeyedTable
from promptframe.workspace import materialize

# Delimiter between descriptions in a prompt context.
CONTEXT_SEPARATOR = " \n "


def retrieve(
    questions: DataFrame,
    descriptions: DataFrame,
    dimension: int,
    k: int,
    columns: Sequence[str] = ("table_description",),
    as_of: str | None = None,
    per: str | None = None,
    notes: Notes | None = None,
) -> DataFrame:
    """Replace each question's vector with ``hits``, its ``k`` nearest descriptions.

    Each hit contains ``distance``, ``id`` and ``columns``; see :func:`with_nearest`. Large
    namespaces use pruned search unless ``as_of`` is set, since the candidates then vary by question.
    """
    candidates = descriptions.select("id", "namespace", "embeddings", *columns)
    search_inputs = Vectors(questions, "question_id", "query_vector"), Vectors(
        candidates, "id", "embeddings"
    )
    options = {
        "dimension": dimension,
        "k": k,
        "within": ["namespace"],
        "per": per,
        "notes": notes,
    }
    if as_of is None:
        return search_exactly(*search_inputs, **options)
    return with_nearest(*search_inputs, as_of=as_of, **options)


def retrieve_by_text(
    questions: DataFrame,
    descriptions: DataFrame,
    embedder: Embedder,
    k: int,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Like :func:`retrieve`, but embed both inputs on the fly and use cosine distance.

    The embeddings are not stored. A failure to embed a question can be recorded in its ``error``
    column. A failure to embed a description always fails the job, since it could affect the
    results of every question in that namespace.
    """
    texts = descriptions.select("id", "namespace", "table_description")
    strict_policy = replace(policy, on_failure="raise")
    embedded_descriptions = embed_text(
        texts, "table_description", embedder, policy=strict_policy
    ).drop("error")
    embedded_questions = embed_text(questions, "question", embedder, policy=policy)
    return with_nearest(
        Vectors(embedded_questions, "question_id", "embeddings"),
        Vectors(embedded_descriptions, "id", "embeddings"),
        dimension=embedder.dimension,
        k=k,
        within=["namespace"],
        metric="cosine",
    )


def build_context(hits: Column | str = "hits") -> Column:
    """Concatenate the hits' descriptions, nearest first; null if no hit has a description."""
    texts = F.array_compact(F.transform(hits, lambda hit: hit.table_description))
    return F.when(F.size(texts) > 0, F.array_join(texts, CONTEXT_SEPARATOR))


def find_nearest_descriptions(
    questions: DataFrame,
    descriptions: DataFrame,
    dimension: int,
    k: int,
    within: Sequence[str] = ("namespace",),
    prune_from: int = PRUNE_FROM,
    metric: Metric = "euclidean",
) -> DataFrame:
    """Return one row for each of a question's ``k`` nearest descriptions.

    The search is exact, and spans the whole catalog if ``within`` is empty. With at least
    ``prune_from`` descriptions, those that cannot be in the top ``k`` are pruned; see
    :func:`with_nearest_pruned`.
    """
    results = _find_pruned_hits(
        questions, descriptions, dimension, k, within, prune_from, metric
    )
    return ranked_hits(results).select("question_id", "rank", "id", "distance")


def build_pruning_report(
    questions: DataFrame,
    descriptions: DataFrame,
    dimension: int,
    k: int,
    within: Sequence[str] = ("namespace",),
    prune_from: int = PRUNE_FROM,
    metric: Metric = "euclidean",
) -> DataFrame:
    """Report the share of pairs :func:`find_nearest_descriptions` prunes, by question namespace."""
    results = _find_pruned_hits(
        questions, descriptions, dimension, k, within, prune_from, metric
    )
    return (
        results.filter(F.size("hits") > 0)
        .join(questions.select("question_id", "namespace"), "question_id")
        .groupBy("namespace")
        .agg(
            F.count("*").alias("questions"),
            F.avg("skipped_share").alias("skipped_share"),
        )
    )


def assemble_contexts(
    questions: DataFrame, descriptions: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Return each question's hit count and the context built from its hits."""
    results = retrieve(_select_search_columns(questions), descriptions, dimension, k)
    return results.select(
        "question_id", F.size("hits").alias("hits"), build_context().alias("context")
    )


def compute_hit_rates(
    questions: DataFrame, descriptions: DataFrame, dimension: int
) -> DataFrame:
    """Compute top-1 and top-2 hit counts and the top-1 rate per namespace, against ``picked_id``."""
    rank = F.col("picked_rank")
    return (
        _rank_picks(questions, descriptions, dimension, k=2)
        .groupBy("namespace")
        .agg(
            F.count("*").alias("labelled"),
            F.count_if(rank == 1).alias("top1_hits"),
            F.count_if(rank > 0).alias("top2_hits"),
        )
        .withColumn("top1_rate", F.col("top1_hits") / F.col("labelled"))
    )


def count_confused_tables(
    questions: DataFrame, descriptions: DataFrame, dimension: int
) -> DataFrame:
    """Count how often each table is retrieved instead of the one the user picked.

    The pairs with the most ``misses`` are the descriptions to disambiguate first.
    ``example_question_id`` identifies one affected question.
    """
    return (
        _rank_picks(questions, descriptions, dimension, k=1)
        .filter("picked_rank = 0")
        .withColumn("retrieved_id", F.explode("hits.id"))
        .groupBy("namespace", "picked_id", "retrieved_id")
        .agg(
            F.count("*").alias("misses"),
            F.min("question_id").alias("example_question_id"),
        )
    )


def find_stale_contexts(
    questions: DataFrame, descriptions: DataFrame, changes: DataFrame, dimension: int
) -> DataFrame:
    """Find the questions whose nearest description has a different id or text after ``changes``.

    Only namespaces that contain a changed id before or after the changes are searched. A single
    search covers the old and new indexes by finding the nearest kept, dropped and added row. The
    kept rows are determined without the vector column.
    """
    old_namespaces = descriptions.join(changes, "id", "left_semi").select("namespace")
    affected_namespaces = materialize(
        old_namespaces.union(changes.select("namespace")).distinct()
    )
    queries = filter_by_keys(_select_search_columns(questions), affected_namespaces)
    candidates = filter_by_keys(descriptions, affected_namespaces)
    stored = candidates.withColumn("is_stored", F.lit(True))
    incoming = changes.withColumn("is_stored", F.lit(False))
    unchanged = apply_changes(
        stored.select("id", "namespace", "is_stored"), incoming
    ).filter("is_stored")
    added = materialize(apply_changes(stored.limit(0), incoming))
    results = retrieve(
        queries,
        stored.union(added),
        dimension,
        k=1,
        columns=("table_description", "is_stored"),
        per="fate",
        notes=Notes(unchanged, on=["is_stored"], read=_with_sync_status),
    )
    old_hit = _nearest_hit_excluding("added").alias("old")
    new_hit = _nearest_hit_excluding("dropped").alias("new")
    # The search covers two indexes, so use more shuffle partitions to keep tasks from growing.
    with scale_shuffle_partitions(questions.sparkSession, 2):
        hits = materialize(results.select("question_id", old_hit, new_hit))
    return (
        hits.drop("new")
        .join(hits.drop("old"), "question_id")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .selectExpr("question_id", "old.id AS old_id", "new.id AS new_id")
    )


def retrieve_point_in_time(
    questions: DataFrame, descriptions: DataFrame, changes: DataFrame, dimension: int
) -> DataFrame:
    """Find each question's nearest description in the index as of ``asked_at``.

    Every row version is a candidate with a validity interval, so a single search covers all
    timestamps without building index snapshots. The intervals are computed without the vectors,
    which are shuffled only for the search.
    """
    stored = descriptions.select("id", "namespace", "embeddings").withColumn(
        "change_type", F.lit(None).cast("string")
    )
    upserts = get_effective_changes(changes, stored.columns).filter("NOT is_deleted")
    history = materialize(build_row_history(stored.drop("embeddings"), changes))
    version_columns = ["commit_version", "change_type"]
    deduplicated = deduplicate_if_needed(upserts, ["id", "namespace", *version_columns])
    results = retrieve(
        _select_search_columns(questions, "asked_at"),
        stored.unionByName(deduplicated, allowMissingColumns=True),
        dimension,
        k=1,
        columns=version_columns,
        as_of="asked_at",
        notes=Notes(history, on=version_columns, read=_with_validity, complete=True),
    )
    hits = ranked_hits(results).select(
        "question_id", "id", "commit_version", "distance"
    )
    # Validity intervals and a few duplicates are shuffled with the vectors, so use more shuffle
    # partitions to keep tasks from growing.
    with scale_shuffle_partitions(questions.sparkSession, 2):
        return materialize(hits)


def backfill_vectors(
    questions: DataFrame, calls: DataFrame, table: str, dimension: int
) -> DataFrame:
    """Upsert questions into ``table``, repairing invalid vectors from logged embedding responses.

    ``origin`` is 'stored' if the existing vector was valid, 'response' if it came from the latest
    valid ``attempt``, and 'missing' otherwise. Reruns write only new questions and new repairs.
    """
    repaired = _repair_vectors(questions, calls, dimension)
    target = KeyedTable.open_or_create(
        questions.sparkSession, table, repaired.schema, key_columns="question_id"
    )
    if not target.batches():
        target.upsert(repaired)
        return target.read()
    existing = target.read().select("question_id", F.col("origin").alias("held"))
    needs_upsert = F.isnull("held") | (
        (F.col("held") == "missing") & (F.col("origin") != "missing")
    )
    updates = materialize(
        repaired.join(existing, "question_id", "left").filter(needs_upsert).drop("held")
    )
    if not updates.isEmpty():
        target.upsert(updates)
    return target.read()


def _with_sync_status(rows: DataFrame, alike: WindowSpec) -> DataFrame:
    """Label each row 'added', 'kept' or 'dropped' in the ``fate`` column.

    A stored row is kept if it has a matching ``Notes`` row. A sync keeps only one row per id.
    """
    is_kept = F.first("is_note").over(alike) & F.lead("is_note").over(alike).isNull()
    sync_status = (
        F.when(~F.col("is_stored"), "added").when(is_kept, "kept").otherwise("dropped")
    )
    return rows.withColumn("fate", sync_status).drop("is_stored")


def _nearest_hit_excluding(sync_status: str) -> Column:
    """Return the id and text of the nearest hit whose ``fate`` is not ``sync_status``."""
    remaining_hits = F.filter("hits", lambda hit: hit.fate != sync_status)
    return F.get(remaining_hits, 0).dropFields("distance", "fate")


def _with_validity(rows: DataFrame, alike: WindowSpec) -> DataFrame:
    """Add the validity interval from the matching ``Notes`` row to each row version.

    Change rows are deduplicated, and those without a match are dropped.
    """
    validity_columns = {
        name: F.first(name).over(alike) for name in ("valid_from", "valid_to")
    }
    should_keep = F.isnull("change_type") | F.lag("is_note").over(alike)
    annotated = rows.withColumns({**validity_columns, "counts": should_keep})
    return annotated.filter("counts").drop("counts", "change_type")


def _repair_vectors(
    questions: DataFrame, calls: DataFrame, dimension: int
) -> DataFrame:
    valid_attempt = F.when(is_valid_vector("offered", dimension), F.col("attempt"))
    logged_vectors = (
        calls.filter(F.col("kind") == "embedding")
        .withColumn("offered", extract_embedding("response"))
        .withColumn("attempt", valid_attempt)
        .groupBy("question_id")
        .agg(
            F.max("attempt").alias("attempt"),
            F.max_by("offered", "attempt").alias("offered"),
        )
    )
    origin = (
        F.when(is_valid_vector("query_vector", dimension), "stored")
        .when(F.isnotnull("attempt"), "response")
        .otherwise("missing")
    )
    is_stored = F.col("origin") == "stored"
    repaired_columns = {
        "attempt": F.when(~is_stored, F.col("attempt")),
        "query_vector": F.when(is_stored, F.col("query_vector")).otherwise(
            F.col("offered")
        ),
    }
    joined = questions.join(logged_vectors, "question_id", "left")
    return (
        joined.withColumn("origin", origin)
        .withColumns(repaired_columns)
        .drop("offered")
    )


def _rank_picks(
    questions: DataFrame, descriptions: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Retrieve hits for labelled questions and add ``picked_rank`` (0 if not in the top ``k``)."""
    labelled = _select_search_columns(questions, "picked_id").filter(
        F.isnotnull("picked_id")
    )
    results = retrieve(labelled, descriptions, dimension, k, columns=())
    return results.withColumn(
        "picked_rank", F.array_position("hits.id", F.col("picked_id"))
    )


def _find_pruned_hits(
    questions: DataFrame,
    descriptions: DataFrame,
    dimension: int,
    k: int,
    within: Sequence[str],
    prune_from: int,
    metric: Metric,
) -> DataFrame:
    return with_nearest_pruned(
        Vectors(questions, "question_id", "query_vector"),
        Vectors(descriptions, "id", "embeddings"),
        dimension=dimension,
        k=k,
        within=within,
        metric=metric,
        prune_from=prune_from,
    )


def _select_search_columns(questions: DataFrame, *extra_columns: str) -> DataFrame:
    return questions.select("question_id", "namespace", "query_vector", *extra_columns)
