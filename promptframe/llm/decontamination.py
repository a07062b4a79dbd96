"""Detect and remove benchmark passages in training documents.

Each task splits its texts into shards of a few megabytes, builds a word-level FM-index per shard,
and searches it for all benchmark windows. Words are compared exactly, never by hash. A word is a
run of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.common import evaluate_once
from promptframe.llm.chunks import CHUNK_SIZE, broadcast_with_code, rechunk_batches
from promptframe.llm.frames import expand_struct
from promptframe.llm.window_search import (
    BLOCK_SCHEMA,
    HITS_SCHEMA,
    IndexedShard,
    Windows,
    number_words,
)
from promptframe.workspace import arrow_file_system, new_work_dir

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BLOCK_BYTES = 16 << 20
# Every shard is searched for the whole benchmark, so shards scale with it, capped by task memory.
MAX_SHARD_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns locating each ``text``'s overlap with ``benchmark``, a table of ``(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item.

    - ``spans``: the merged intervals covered by matching windows, in order, as half-open ranges of
      words and of UTF-8 bytes.
    - ``item_ids``: the distinct ids of the items that those windows belong to, as sorted strings.
    - ``n_words`` and ``n_hit``: the word counts of the text and of its spans.
    - ``contaminated``: whether there are hits covering at least ``contaminated_percent`` of the words.

    Texts that are null or have no words, on either side, match nothing. An item with a null id still
    matches but is omitted from ``item_ids``. There is one output row per document row, so empty input
    gives empty output. With an empty benchmark, no document is flagged.

    The documents are read and indexed once, and never shuffled. The benchmark's size is computed,
    and it is broadcast if it fits in ``block_bytes``. A larger one is written to the shared work
    directory in blocks of about that size, which tasks read one at a time.
    """
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    benchmark_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    )
    if benchmark_bytes <= block_bytes:
        load_blocks = _broadcast_block(items_df, window_words)
    else:
        load_blocks = _store_blocks(
            items_df, window_words, math.ceil(benchmark_bytes / block_bytes)
        )
    shard_bytes = min(max(benchmark_bytes, CHUNK_SIZE), MAX_SHARD_BYTES)
    hits_df = expand_struct(documents, _search_windows(load_blocks, shard_bytes))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    meets_threshold = 100 * F.col("n_hit") >= contaminated_percent * F.col("n_words")
    return hits_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", F.expr("n_hit > 0") & meets_threshold
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop contaminated documents, and remove the matching spans from those below the threshold.

    ``options`` are passed to :func:`find_contamination`. Texts without hits, including nulls, and
    all other columns are unchanged, except that ``n_chars`` is recomputed for modified texts.
    """
    packed_df = documents.select("doc_id", "text", F.struct("*").alias("original"))
    retained_df = find_contamination(packed_df, benchmark, **options).filter(
        "NOT contaminated"
    )
    cleaned_row = F.col("original").withField("text", F.col("rest"))
    if "n_chars" in documents.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", F.length("rest").cast(documents.schema["n_chars"].dataType)
        )
    has_hits = F.col("n_hit") > 0
    return (
        retained_df.withColumn(
            "rest", F.when(has_hits, remove_spans(F.col("text"), F.col("spans")))
        )
        .select(F.when(has_hits, cleaned_row).otherwise(F.col("original")).alias("row"))
        .select("row.*")
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with ``spans`` removed, preserving the separators around each span."""

    def concat_remaining(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end_byte"], 0)
        ends = F.array_append(spans["start_byte"], F.octet_length(text_bytes))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )
        return F.array_join(segments.cast("array<string>"), "")

    return evaluate_once(text.cast("binary"), concat_remaining)


def _broadcast_block(
    items_df: DataFrame, window_words: int
) -> Callable[[], Iterable[Windows]]:
    windows_bc = broadcast_with_code(
        items_df.sparkSession,
        Windows.of(number_words(items_df.toArrow()), window_words),
    )
    return lambda: [windows_bc.value]


def _store_blocks(
    items_df: DataFrame, window_words: int, num_blocks: int
) -> Callable[[], Iterable[Windows]]:
    spark = items_df.sparkSession
    blocks_dir = new_work_dir(items_df.sparkSession, "benchmark_blocks")
    bucketed_df = items_df.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )
    encoded_df = bucketed_df.groupBy("block").applyInArrow(number_words, BLOCK_SCHEMA)
    encoded_df.write.option("maxRecordsPerFile", 1).parquet(blocks_dir)
    files = spark.read.schema(BLOCK_SCHEMA).parquet(blocks_dir).inputFiles()

    def load_blocks() -> Iterator[Windows]:
        for file_system, path in map(arrow_file_system, files):
            if len(
                block := pq.read_table(path, filesystem=file_system, use_threads=False)
            ):
                yield Windows.of(block, window_words)

    return load_blocks


def _search_windows(
    load_blocks: Callable[[], Iterable[Windows]], shard_bytes: int
) -> Column:
    def search_shard(texts: pa.Array) -> pa.Array:
        shard = IndexedShard(texts)
        for windows in load_blocks():
            shard.search(windows)
        return shard.hits()

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(search_shard, rechunk_batches(batches, shard_bytes))

    # Mark the UDF non-deterministic so a filter on its result does not duplicate it in the plan.
    return F.arrow_udf(search_batches, HITS_SCHEMA).asNondeterministic()("text")
