"""Detect license notices in documents using an exact set-containment join against templates.

The first pass computes corpus-wide frequencies of the template words to order them rarest first.
The second joins every text block against the templates. The template set is small, so it is
shipped to the executors and the text is never shuffled.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A block ends at a
blank line or at a line break following the end of a sentence, so wrapped lines stay in one block.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.chunks import chunked_udf, split_into_chunks, records
from promptframe.llm.containment import TemplateIndex
from promptframe.llm.frames import expand_struct
from promptframe.llm.license_templates import LICENSE_NAMES, TEMPLATES, LicenseTemplate
from promptframe.llm.ragged import to_list_array, run_start_mask
from promptframe.llm.words import NOT_ALPHANUMERIC, Words, lookup_word_indices

FINDINGS_SCHEMA = (
    "n_words long, mentions array<struct<label: string, first_word: long>>,"
    " matches array<struct<label: string, template: long, first_word: long, end_word: long,"
    " containment: double, is_signed: boolean, is_best: boolean>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    license_names: Mapping[str, str] = LICENSE_NAMES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan the ``text`` column for licenses and append the following columns.

    - ``matches``: every (block, template) pair where the block contains at least ``threshold`` of
      the template's distinct words. Word sets can overlap by chance, so ``is_signed`` is true only
      if the block also contains the template's exact signature phrase. ``is_best`` marks the signed
      match with the highest containment per block and license family; ties are broken by the longer
      template, then by template order.
    - ``mentions``: every exact phrase match of an entry in ``license_names``.
    - ``licenses``: the sorted labels of the mentions and best matches.
    - ``n_words``: the word count. Word positions are zero-based.

    Null or empty text yields zero words and empty arrays. Returns one row per input row, so empty
    input yields empty output. Only the ``text`` column is read.
    """
    phrases = [
        *(t.text for t in templates),
        *(t.signature for t in templates),
        *license_names,
    ]
    phrase_words = Words.split(pa.array(phrases, pa.string()), NOT_ALPHANUMERIC)
    if not phrase_words.counts.all():
        raise ValueError("Every template, signature and name needs a word")
    word_ids, vocabulary = phrase_words.numbered()
    rarest_first = np.argsort(
        _count_vocabulary_words(documents, vocabulary), kind="stable"
    )
    phrase_ranks = np.split(
        np.argsort(rarest_first)[word_ids], phrase_words.offsets[1:-1]
    )
    scanner = _LicenseScanner(
        vocabulary.take(rarest_first),
        tuple(templates),
        TemplateIndex(phrase_ranks[: len(templates)], len(vocabulary), threshold),
        phrase_ranks[len(templates) : 2 * len(templates)],
        phrase_ranks[2 * len(templates) :],
        pa.array(license_names.values(), pa.string()),
    )
    scanned_df = expand_struct(
        documents, chunked_udf(scanner.scan, FINDINGS_SCHEMA)("text")
    )
    return scanned_df.withColumn(
        "licenses", sorted_labels(F.col("mentions"), best_matches())
    )


def best_matches() -> Column:
    """Filter the ``matches`` array to the entries flagged ``is_best``."""
    return F.filter("matches", lambda match: match["is_best"])


def sorted_labels(*findings: Column) -> Column:
    """Return the sorted, distinct labels from arrays of mentions or matches."""
    return F.sort_array(
        F.array_distinct(F.concat(*(column["label"] for column in findings)))
    )


def _count_vocabulary_words(documents: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in split_into_chunks(batch["text"]):
                word_ids = lookup_word_indices(
                    vocabulary, Words.split(texts, NOT_ALPHANUMERIC).strings()
                )
                counts += np.bincount(word_ids[word_ids >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = documents.select("text").mapInArrow(
        count_partition, "place long, n long"
    )
    totals = dict(partial_counts_df.groupBy("place").sum("n").collect())
    return np.array([totals.get(word_id, 0) for word_id in range(len(vocabulary))])


@dataclass(frozen=True)
class _LicenseScanner:
    vocabulary: pa.Array
    templates: tuple[LicenseTemplate, ...]
    index: TemplateIndex
    signatures: list[np.ndarray]
    names: list[np.ndarray]
    name_labels: pa.Array

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NOT_ALPHANUMERIC)
        ranks = lookup_word_indices(self.vocabulary, words.strings())
        text_ids = words.text_numbers()
        return records(
            n_words=words.counts,
            mentions=self._mentions(words, ranks, text_ids),
            matches=self._matches(words, ranks, text_ids),
        )

    def _mentions(
        self, words: Words, ranks: np.ndarray, text_ids: np.ndarray
    ) -> pa.Array:
        hits = [np.empty((0, 2), np.int64)]
        for name_id, name in enumerate(self.names):
            starts = _find_phrase_starts(ranks, name, text_ids)
            hits.append(np.stack([starts, np.full_like(starts, name_id)], axis=1))
        hit_starts, name_ids = np.unique(np.concatenate(hits), axis=0).T
        first_word = hit_starts - words.offsets[text_ids[hit_starts]]
        mentions = records(label=self.name_labels.take(name_ids), first_word=first_word)
        return to_list_array(mentions, text_ids[hit_starts], len(words.counts))

    def _matches(
        self, words: Words, ranks: np.ndarray, text_ids: np.ndarray
    ) -> pa.Array:
        is_block_start = _block_start_mask(words)
        block_offsets = np.append(np.flatnonzero(is_block_start), len(is_block_start))
        in_vocab = np.flatnonzero(ranks >= 0)
        word_block_ids = np.cumsum(is_block_start) - 1
        block_ids, template_ids, overlap = self.index.join(
            word_block_ids[in_vocab], ranks[in_vocab]
        )
        is_signed = np.zeros(len(block_ids), bool)
        for template_id in np.unique(template_ids):
            signed_blocks = word_block_ids[
                _find_phrase_starts(ranks, self.signatures[template_id], word_block_ids)
            ]
            is_signed |= (template_ids == template_id) & np.isin(
                block_ids, signed_blocks
            )
        containment = overlap / self.index.sizes[template_ids]
        labels, families, *_ = zip(*self.templates, strict=True)
        group_keys = (
            block_ids * len(families)
            + np.unique(families, return_inverse=True)[1][template_ids]
        )
        sort_order = np.lexsort(
            [template_ids, -overlap, -containment, ~is_signed, group_keys]
        )
        is_best = np.empty(len(block_ids), bool)
        is_best[sort_order] = run_start_mask(group_keys[sort_order])
        match_text_ids = text_ids[block_offsets[block_ids]]
        matches = records(
            label=pa.array(labels).take(template_ids),
            template=template_ids,
            first_word=block_offsets[block_ids] - words.offsets[match_text_ids],
            end_word=block_offsets[block_ids + 1] - words.offsets[match_text_ids],
            containment=containment,
            is_signed=is_signed,
            is_best=is_best & is_signed,
        )
        return to_list_array(matches, match_text_ids, len(words.counts))


def _find_phrase_starts(
    ranks: np.ndarray, phrase: np.ndarray, segment_ids: np.ndarray
) -> np.ndarray:
    """Return the start positions of exact phrase matches within one segment (a text or block)."""
    starts = np.flatnonzero(ranks[: max(len(ranks) - len(phrase) + 1, 0)] == phrase[0])
    starts = starts[segment_ids[starts] == segment_ids[starts + len(phrase) - 1]]
    return starts[(ranks[starts[:, None] + np.arange(len(phrase))] == phrase).all(1)]


def _block_start_mask(words: Words) -> np.ndarray:
    """Return a boolean mask that is true for the first word of each block."""

    def count_before_each_word(characters: bytes) -> np.ndarray:
        positions = np.concatenate(
            [np.flatnonzero(words.original == code) for code in characters]
        )
        return np.bincount(
            np.searchsorted(words.starts, positions), minlength=len(words.starts) + 1
        )

    line_breaks = count_before_each_word(b"\n")
    is_block_start = (line_breaks > 1) | (line_breaks > 0) & (
        count_before_each_word(b".!?") > 0
    )
    is_block_start[words.offsets] = True
    return is_block_start[:-1]
