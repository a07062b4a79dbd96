"""Tests for SimHash fingerprints, the anchor join and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from promptframe.llm import queries
from promptframe.llm.components import connected_components
from promptframe.llm.covering_code import HammingCode, find_hamming_pairs
from promptframe.llm.frames import store
from promptframe.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    prose,
    whitespace_tokenize,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def fingerprint(text: str | None) -> int:
    words = whitespace_tokenize(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def pairs_within_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_query_matches_brute_force(spark, any_data):
    documents = read_sorted_rows(any_data, "documents")
    fingerprints = [fingerprint(document["text"]) for document in documents]
    roots = reference_connected_components(
        range(len(fingerprints)), pairs_within_hamming_distance(fingerprints, 2)
    )
    ids = [document["doc_id"] for document in documents]
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[roots[n]]) for n in range(len(ids))
    ]
    assert to_multiset(queries.simhash_near_duplicates(spark, any_data)) == to_multiset(
        expected
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000)]
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "fingerprint", "component_id", "node", "root"
    )
    rows = collect_sorted(group_near_duplicates(documents))
    assert [row.fingerprint for row in rows] == [
        signed(fingerprint(text)) for text in texts
    ]
    assert [row.component_id for row in rows] == [0, 0, 0, *range(3, len(texts))]
    assert {(row.node, row.root) for row in rows} == {("node", "root")}


@pytest.mark.parametrize(("parity_bits", "distance"), [(5, 2), (6, 2), (4, 3), (3, 1)])
def test_anchor_join_finds_each_pair_within_distance_once(frame, parity_bits, distance):
    rng = random.Random(5)
    fingerprints = {0, 2**64 - 1, 2**63} | {rng.getrandbits(64) for _ in range(10)}
    while len(fingerprints) < 500:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    fingerprints = sorted(fingerprints)
    fingerprints_df = frame(
        "node long, fingerprint long", *enumerate(map(signed, fingerprints))
    )
    actual = find_hamming_pairs(
        fingerprints_df, distance, HammingCode(parity_bits)
    ).collect()
    assert sorted(
        tuple(sorted(pair)) for pair in actual
    ) == pairs_within_hamming_distance(fingerprints, distance)


def test_anchor_join_does_not_broadcast_small_fingerprint_file(spark):
    fingerprints_df = store(
        spark.range(200).selectExpr("id AS node", "id AS fingerprint"), "points"
    )
    pairs_df = find_hamming_pairs(fingerprints_df, 2, HammingCode())
    assert len(pairs_df.collect()) == len(
        pairs_within_hamming_distance(list(range(200)), 2)
    )
    assert "Broadcast" not in get_physical_plan(pairs_df)


def test_fingerprint_maps_to_every_anchor_within_radius(frame):
    code = HammingCode(3)
    fingerprints_df = frame("fingerprint long", *((word,) for word in range(128)))
    anchors = {row.anchor for row in code.anchors_within(fingerprints_df, 0).collect()}
    expected = [(w, a) for w in range(128) for a in anchors if (w ^ a).bit_count() <= 3]
    assert len(anchors) == 16
    assert to_multiset(code.anchors_within(fingerprints_df, 3)) == to_multiset(expected)


def test_selects_longer_code_for_large_fingerprint_counts():
    counts = [0, 10**6, 10**9, 3 * 10**10, 10**12]
    assert [HammingCode.cheapest(count, 2).parity_bits for count in counts] == [
        5,
        5,
        5,
        6,
        6,
    ]


def test_components_span_multiple_blocks(frame):
    nodes = random.Random(2).sample(range(-100, 200), 300)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], node) for node in nodes[150:]),
    ]
    edges += [(1000, 1001), (1001, 1000), (7000, 7000)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        frame("a long, b long", *edges, (5, None)), links_per_block=100
    )
    assert to_multiset(components_df) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_component_roots_are_not_broadcast_based_on_file_size(spark):
    text = prose(1, 3000)
    grouped_df = group_near_duplicates(
        make_corpus(spark, [text + " end" * n for n in range(8)])
    )
    rows = grouped_df.collect()
    assert len({row.component_id for row in rows}) < len(
        {row.fingerprint for row in rows}
    )
    assert "SortMergeJoin [node" in get_physical_plan(grouped_df)


def test_keeps_one_row_per_duplicate_group(frame):
    long_text = prose(1, 3000)
    short_text = prose(2, 50)
    rows = [
        (5, long_text),
        (3, long_text + " end"),
        (9, long_text.upper().replace("É", "é")),
    ]
    rows += [
        (7, short_text),
        (7, short_text),
        (None, short_text),
        (None, "alone"),
        (1, None),
        (2, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(frame("doc_id long, text string", *rows), "key")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key"]
    expected = [rows[1], (7, short_text), (None, "alone"), (1, None)]
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, "key") for row in expected
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
