"""Test the containment join and the resulting license labels against brute-force references."""

import re
import textwrap
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from promptframe.llm import queries
from promptframe.llm.containment import TemplateIndex
from promptframe.llm.license_templates import LICENSE_NAMES, TEMPLATES, LicenseTemplate
from promptframe.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    plain_words,
    prose,
    read_sorted_rows,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(0, 11), min_size=1, max_size=14)
TOKENIZED_TEMPLATES = [
    (t, set(plain_words(t.text)), " ".join(plain_words(t.signature))) for t in TEMPLATES
]


def reference_license_mentions(text: str | None) -> list[tuple[str, int]]:
    words = plain_words(text)
    names = [(name.split(), label) for name, label in LICENSE_NAMES.items()]
    positions = range(len(words))
    return [
        (label, pos)
        for pos in positions
        for n, label in names
        if words[pos : pos + len(n)] == n
    ]


def reference_best_matches(text: str | None) -> list[tuple[str, float]]:
    """Return the best (label, containment) per block and license family, comparing all pairs."""
    separator_pattern = r"[^0-9A-Za-z\x80-\U0010ffff]+"

    def normalize_separator(match: re.Match) -> str:
        newlines = match[0].count("\n")
        return "\n" if newlines > 1 or newlines and set(match[0]) & set(".!?") else " "

    best_matches = []
    for words in map(
        plain_words,
        re.sub(separator_pattern, normalize_separator, text or "").split("\n"),
    ):
        block_words, by_family = set(words), {}
        for i, (template, template_words, signature) in enumerate(TOKENIZED_TEMPLATES):
            overlap = len(template_words & block_words)
            if (
                5 * overlap >= 4 * len(template_words)
                and f" {signature} " in f" {' '.join(words)} "
            ):
                candidate = (overlap / len(template_words), overlap, -i, template.label)
                by_family[template.family] = max(
                    candidate, by_family.get(template.family, candidate)
                )
        best_matches += [
            (label, containment) for containment, _, _, label in by_family.values()
        ]
    return best_matches


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TOKENS, min_size=1),
    st.lists(TOKENS),
    st.sampled_from(["0.3", "0.7", "0.8", "1"]),
)
def test_containment_join_matches_brute_force(templates, blocks, threshold):
    index = TemplateIndex(
        [np.array(template) for template in templates], 12, float(threshold)
    )
    block_ids = np.array(
        [block_id for block_id, block in enumerate(blocks) for _ in block], int
    )
    matches = index.join(block_ids, np.array(sum(blocks, []), int))
    assert list(zip(*matches)) == [
        (b, t, overlap)
        for b, block in enumerate(blocks)
        for t, template in enumerate(map(set, templates))
        if (overlap := len(template & set(block)))
        >= Fraction(threshold) * len(template)
    ]


def test_query_matches_brute_force(spark, any_data):
    rows = collect_sorted(queries.license_scan(spark, any_data))
    for row, document in zip(
        rows, read_sorted_rows(any_data, "documents"), strict=True
    ):
        mentions = reference_license_mentions(document["text"])
        labels = {label for label, _ in mentions}
        positions = [pos for _, pos in mentions] or [None]
        assert (row.n_words, row.n_base) == (
            len(plain_words(document["text"])),
            len(mentions),
        )
        assert (row.first_word, row.last_word) == (positions[0], positions[-1])
        assert row.base_labels == ",".join(sorted(labels))
        best_matches = reference_best_matches(document["text"])
        assert row.labels == ",".join(
            sorted(labels | {label for label, _ in best_matches})
        )
        assert row.score == max(
            (containment for _, containment in best_matches), default=0
        )
    assert any(row.labels != row.base_labels for row in rows)


def test_each_template_is_best_match_for_its_line_wrapped_text(spark):
    texts = [
        f"{prose(1, 30)}.\n{textwrap.fill(t.text, 30)}.\n{prose(2, 30)}"
        for t in TEMPLATES
    ]
    for row, template in zip(
        collect_sorted(scan_licenses(make_corpus(spark, texts))), TEMPLATES, strict=True
    ):
        best_matches = {
            (m.label, m.containment, m.first_word) for m in row.matches if m.is_best
        }
        assert best_matches == {(template.label, 1.0, 30)}


def test_matches_reworded_text_but_not_across_block_or_row_boundaries(spark):
    texts = [
        "This is FREE and unencumbered code, released into the public domain!",
        "This is free and unencumbered.\nSoftware released into the public domain.",
        "all rights\n\nreserved",
        "ends with mit",
        "license begins; MIT\nLicense, mit license and the GNU General Public-License",
    ]
    rows = collect_sorted(scan_licenses(make_corpus(spark, texts).coalesce(1)))
    assert [row.licenses for row in rows] == [["unlicense"], [], [], [], ["gpl", "mit"]]
    assert rows[0].matches[0].containment == 10 / 11
    assert [tuple(mention) for mention in rows[4].mentions] == [
        ("mit", 2),
        ("mit", 4),
        ("gpl", 9),
    ]


def test_label_requires_signature_phrase(spark):
    cases = {
        "This work is licensed under the Mozilla Public License.": ["mpl"],
        "This work is licensed under the Eclipse Public License.": ["epl"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under the Acme Proprietary License, Version 2.0.": [],
        "Here the work of a licensed taxi is public, and this falls under a city license.": [],
        "All seats are reserved for the human rights talk.": [],
        "Rights are reserved for all.\nRights reserved": [],
    }
    rows = collect_sorted(scan_licenses(make_corpus(spark, cases)))
    assert [row.licenses for row in rows] == list(cases.values())
    assert all(row.matches for row in rows)


def test_breaks_ties_by_template_length_then_order(spark):
    template_texts = {"short": "a b", "long": "a b c", "twin": "c b a"}
    templates = [
        LicenseTemplate(label, "family", text, "b")
        for label, text in template_texts.items()
    ]
    assert scan_licenses(make_corpus(spark, ["a b c"]), templates).first().licenses == [
        "long"
    ]


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 500_000) + ".\nReleased under the MIT License."]
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "matches", "fields", "licenses"
    )
    rows = collect_sorted(scan_licenses(documents.union(documents)).drop("text"))
    assert rows[::2] == rows[1::2] and rows[0].fields == "fields"
    assert [row.n_words for row in rows[::2]] == [
        len(plain_words(text)) for text in texts
    ]
    assert [row.licenses for row in rows[::2]] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["mit"]
    ]
    assert scan_licenses(make_corpus(spark, [])).collect() == []
