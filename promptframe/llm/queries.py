"""Queries that run the corpus operators on a dataset directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.llm import warc
from promptframe.llm.bpe import load_default_tokenizer
from promptframe.llm.chunks import scoped_batch_size
from promptframe.llm.datasets import read_corpus, read_table
from promptframe.llm.decontamination import find_contamination
from promptframe.llm.filter_audit import FilterAudit, default_filters
from promptframe.llm.language_model import train_language_model
from promptframe.llm.licenses import best_matches, scan_licenses, sorted_labels
from promptframe.llm.main_text import MainTextExtractor
from promptframe.llm.quality_ranker import classify_documents
from promptframe.llm.quality_rules import apply_quality_rules
from promptframe.llm.secret_scan import RULES, scan_secrets
from promptframe.llm.sharding import assign_shards
from promptframe.llm.simhash import group_near_duplicates
from promptframe.workspace import new_work_dir

SHARDS = 24


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(_read_texts(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and score every document."""
    documents = _read_texts(spark, data_dir).withColumn(
        "held_out", _assign_fold("doc_id", 7) == 2
    )
    with scoped_batch_size(spark):
        model = train_language_model(documents.filter("NOT held_out"))
        scored = model.score(documents)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    count_cols = ("n_tokens", "n_known", train_tokens)
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions or quotes, and its best template match score."""
    positions = F.col("mentions.first_word")
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.array_size("mentions").cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        F.array_join(sorted_labels(F.col("mentions")), ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.coalesce(F.array_max(best_matches()["containment"]), F.lit(0.0)).alias(
            "score"
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    tokens = (
        load_default_tokenizer(spark).round_trip("text", packed=True).alias("tokens")
    )
    encoded = _read_texts(spark, data_dir).select("doc_id", tokens)
    return encoded.select(
        "doc_id",
        F.expr("length(tokens.ids) DIV 4").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(read_corpus(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the records back by range."""
    pages = read_corpus(spark, data_dir, "pages")
    records = warc.read_packages(
        warc.write_packages(pages, new_work_dir(spark, "web_archive"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n : n + 4])::INT + 1]
                        FOR n IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
             max(page_id) OVER (PARTITION BY payload) AS original
      FROM pages)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps with the benchmark, and which items it matches."""
    overlap = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[0-9a-z[:^ascii:]]+')"""
BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, width, unnest([array_to_string(words[n + 1 : n + width], ' ')
                                   FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark)
    WHERE width > 0
), runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
          FROM (SELECT *, array_to_string(ahead[:width], ' ') AS phrase
                FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead))
          JOIN windows USING (phrase, width))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
       coalesce(list_count(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality ranker on four of five label folds and score every document."""
    held_out = _assign_fold("doc_id", 5) == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    classified = classify_documents(_read_texts(spark, data_dir), train_labels)
    return classified.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 24 shards of roughly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    documents = read_corpus(spark, data_dir, "documents").withColumn(
        "text_crc32", checksum
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(documents, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page with the default extractor."""
    text = MainTextExtractor.stock().extract("html").alias("text")
    extracted = read_corpus(spark, data_dir, "pages").select("page_id", "url", text)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials in each document, detected by pattern or by entropy."""
    rule_names = [rule.name for rule in RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_names
        ),
        F.sha2(format_spans(filter_by_kind(*rule_names)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def filter_interaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per source and step, for all 120 orderings of five filters."""
    documents = read_corpus(spark, data_dir, "documents")
    audit = FilterAudit(
        documents, read_table(spark, data_dir, "labels"), default_filters()
    )
    return audit.steps().drop("filter")


FILTER_INTERACTION_AUDIT_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders
    JOIN unnest(['A', 'B', 'C', 'D', 'E']) AS filters(letter) ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^ \t-\r]+') AS words
    FROM documents
), verdicts AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           [if(len(words) < 50, 'A', NULL),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
            if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', NULL),
            if(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
            if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)] AS failed
    FROM texts
), runs AS (
    SELECT *, [instr(filter_order, letter) FOR letter IN failed IF letter IS NOT NULL] AS fails_at,
           coalesce(list_min(fails_at), 6) AS gone_at, unnest([1, 2, 3, 4, 5]) AS step
    FROM (SELECT part, good, toxic, failed, count(*) AS n FROM verdicts GROUP BY ALL)
    JOIN orders ON length(filter_order) = 5
), steps AS (
    SELECT part, filter_order, step, sum(if(gone_at > step, n, 0))::BIGINT AS kept,
           sum(if(gone_at = step, n, 0))::BIGINT AS removed,
           sum(if(gone_at < step AND list_contains(fails_at, step), n, 0))::BIGINT AS redundant,
           sum(if(fails_at = [step], n, 0))::BIGINT AS unique_fails,
           sum(if(gone_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(gone_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM runs GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
"""


def _assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the id string, so other tools can reproduce the split."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")
