"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

Texts are read once and never shuffled. Fingerprints are deduplicated, paired using the anchors of
a covering code, and grouped into connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from promptframe.llm.chunks import chunked_udf
from promptframe.llm.components import connected_components
from promptframe.llm.covering_code import HammingCode, find_hamming_pairs
from promptframe.llm.frames import (
    row_key,
    unique_column_name,
    store,
    disable_broadcast,
    anti_join_keys,
)
from promptframe.llm.ragged import (
    flatten_to_bytes,
    lengths_to_row_indices,
    concat_ranges,
)
from promptframe.llm.words import WHITE_SPACE, Words
from promptframe.operators.relational import join_lookup

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit fingerprint, the bitwise majority vote of its shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words hash to zero,
    and a tied bit is set to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, shingle_counts = _shingle_hashes(
            Words.split(texts, WHITE_SPACE), shingle_words
        )
        return pa.array(_majority_bits(hashes, shingle_counts))

    return chunked_udf(compute_fingerprints, "long")(text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    code: HammingCode | None = None,
) -> DataFrame:
    """Group near duplicates, replacing ``text`` with ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component's id is
    its smallest ``doc_id``. Null and empty texts have fingerprint zero and are matched like any
    other. Duplicate rows are preserved. A row with a null id takes the component of a row with the
    same fingerprint and a non-null id, or null if there is none. Empty input gives empty output.

    ``code`` only affects performance. The default depends on the number of distinct fingerprints.
    """
    fingerprinted = documents.withColumn("fingerprint", simhash("text", shingle_words))
    fingerprinted = store(fingerprinted.drop("text", "component_id"), "fingerprints")
    nodes = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node")
    )
    nodes = store(nodes.filter("node IS NOT NULL"), "distinct_fingerprints")
    code = code or HammingCode.cheapest(nodes.count(), max_distance)
    roots = connected_components(find_hamming_pairs(nodes, max_distance, code))
    components = nodes.join(disable_broadcast(roots), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return join_lookup(fingerprinted, components, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component from :func:`group_near_duplicates`, with all of its columns.

    The row with the smallest ``doc_id`` is kept, and only once if it is duplicated. Rows with a
    null component are deduplicated by text.
    """
    keyed = documents.select("doc_id", "text", row_key().alias("key"))
    grouped = group_near_duplicates(keyed, shingle_words, max_distance)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("leads")
    duplicate_keys = (
        grouped.groupBy("key", is_canonical).count().filter("NOT leads OR count > 1")
    )
    duplicate_keys = store(duplicate_keys, "surplus_documents")
    unique_rows = anti_join_keys(documents, row_key(), duplicate_keys.select("key"))
    key_col = unique_column_name(documents, "key")
    repeated_canonical_keys = duplicate_keys.filter("leads").select(
        F.col("key").alias(key_col)
    )
    if repeated_canonical_keys.count() == 0:
        return unique_rows
    repeated_rows = documents.withColumn(key_col, row_key()).join(
        repeated_canonical_keys, key_col, "left_semi"
    )
    return unique_rows.unionByName(
        repeated_rows.dropDuplicates([key_col]).drop(key_col)
    )


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles in each text."""
    word_bytes, word_starts = flatten_to_bytes(words.strings(spaced=True))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_word_idx = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    data = word_bytes.tobytes()
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    hashes = (xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans)
    return np.fromiter(hashes, "<u8", len(first_word_idx)), shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    bin_offsets = lengths_to_row_indices(shingle_counts) * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
