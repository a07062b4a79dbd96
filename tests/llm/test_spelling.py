"""Tests for spelling variant detection against a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import pytest

from promptframe.llm.spelling import (
    correct_spellings,
    group_variants,
    find_spelling_variants,
)
from promptframe.llm.trie_search import find_one_edit_pairs, build_trie_levels
from promptframe.session import session_settings
from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, to_multiset


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_groups(
    counts: dict[str, int], dominance: float = 5
) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    candidates = {
        w: min(neighbours[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbours[w]
    }
    forms = {
        word: form
        for word, form in candidates.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def generate_similar_words(
    seed: int, alphabet: str, max_length: int, num_samples: int
) -> list[str]:
    rng = random.Random(seed)
    lengths = rng.choices(range(1, max_length + 1), k=num_samples)
    return sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})


@pytest.mark.parametrize(("alphabet", "longest"), [("ab", 13), ("a:<1é😀", 6)])
def test_trie_finds_each_pair_exactly_once(frame, alphabet, longest):
    words = generate_similar_words(1, alphabet, longest, 900)
    expected = [
        pair for pair in itertools.combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    actual = find_one_edit_pairs(frame("word string", *zip(words))).collect()
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_trie_depth_depends_on_branch_points_not_word_length(frame):
    base_word = "".join(random.Random(2).choices("abc", k=30_000))
    variants = [
        base_word[:i] + edit + base_word[i + 1 :]
        for i in (0, 29_000)
        for edit in ("", "x", "xy")
    ]
    words_df = frame("word string", *zip([base_word, *variants]))
    assert len(list(build_trie_levels(words_df))) <= 3
    index_by_word = {word: index for index, word in enumerate([base_word, *variants])}
    actual = sorted(
        sorted(map(index_by_word.get, pair))
        for pair in find_one_edit_pairs(words_df).collect()
    )
    assert actual == [[0, 1], [0, 2], [0, 4], [0, 5], [1, 2], [2, 3], [4, 5], [5, 6]]


def test_shared_prefix_node_has_at_most_one_edge_per_letter(frame):
    words = [
        "commonprefix" + "".join(suffix)
        for suffix in itertools.product("abcd", repeat=4)
    ]
    for edges in build_trie_levels(frame("word string", *zip(words))):
        assert max(Counter(row.node for row in edges.collect()).values()) <= 4


def test_forms_and_roots_match_reference_with_shuffle(spark, frame):
    rng = random.Random(3)
    counts = {
        word: 2 ** rng.randrange(12)
        for word in generate_similar_words(3, "abé", 6, 400)
    }
    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "7"}
    ):
        grouped_df = group_variants(
            frame("word string, n bigint", *counts.items()), dominance=2
        )
        assert to_multiset(grouped_df) == to_multiset(
            reference_spelling_groups(counts, dominance=2)
        )


def test_handles_ties_thresholds_and_long_chains(frame):
    chain = {"z" * (30 - step): 5**step for step in range(18)}
    counts = {"cat": 2, "bat": 10, "éat": 10, "dog": 2, "dot": 9, "alone": 1, **chain}
    rows = group_variants(frame("word string, n bigint", *counts.items())).collect()
    assert to_multiset(rows) == to_multiset(reference_spelling_groups(counts))
    by_word = {row.word: row for row in rows}
    assert (by_word["cat"].form, by_word["dog"].form) == ("bat", None)
    assert by_word["z" * 30].root == "z" * 13


def test_handles_edge_case_words_and_counts(frame):
    rows = [
        ("cart", 1),
        ("cart", 4),
        ("cast", 1),
        ("card", None),
        ("care", 0),
        (None, 9),
        ("", 9),
    ]
    vocabulary = with_conflicting_columns(
        frame("word string, n bigint", *rows), "form", "node", "near"
    )
    assert to_multiset(group_variants(vocabulary)) == to_multiset(
        reference_spelling_groups({"cart": 5, "cast": 1})
    )
    with pytest.raises(ValueError, match="dominance"):
        group_variants(vocabulary, dominance=1)


def test_counts_words_in_full_texts_with_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(4, 40_000) + " ÉCOLES Écoles écoles×2" * 3]
    documents = with_conflicting_columns(
        make_corpus(spark, texts, lang=None), "word", "run", "n"
    )
    tokens = re.findall(
        "[a-zÀ-ÿ]{6,}", " ".join(filter(None, texts * 2)).translate(ASCII_LOWER)
    )
    counts = {word: n for word, n in Counter(tokens).items() if n >= 5}
    assert {"Écoles", "écoles×"} < counts.keys()
    assert to_multiset(
        find_spelling_variants(documents.union(documents))
    ) == to_multiset(reference_spelling_groups(counts))
    assert find_spelling_variants(documents.limit(0)).collect() == []


def test_corrections_preserve_case_surrounding_text_and_other_columns(frame):
    # The misspellings are intentional test data.
    roots = [
        ("leters", "letters"),
        ("écols", "écoles"),
        ("letters", "letters"),
        (None, "x"),
    ]
    groups = frame("word string, root string", *roots, ("same", None))
    misspelled = "Leters, LETERS 😀leters\nleters2 newsleters écols LeTTers; "
    corrected = "Letters, LETTERS 😀letters\nletters2 newsleters écoles LeTTers; "
    expected_by_text = {
        misspelled: corrected,
        misspelled * 9000: corrected * 9000,
        "leters": "letters",
    }
    expected_by_text |= {text: text for text in EDGE_CASE_TEXTS}
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in expected_by_text]
    extra_columns = ("key", "fixes", "word", "root", "place")
    documents = with_conflicting_columns(
        frame("doc_id bigint, text string", *rows), *extra_columns
    )
    expected = [
        (doc_id, expected_by_text[text], *extra_columns) for doc_id, text in rows
    ]
    assert to_multiset(correct_spellings(documents, groups)) == to_multiset(expected)
    assert to_multiset(correct_spellings(documents, groups.limit(0))) == to_multiset(
        documents
    )
    assert correct_spellings(documents.limit(0), groups).isEmpty()
