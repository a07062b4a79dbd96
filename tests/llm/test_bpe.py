"""Test BPE encoding and decoding against the tokenizers library, and merges against naive BPE."""

import hashlib
import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from promptframe.llm import bpe_merges, queries
from promptframe.llm.bpe import TOKENIZER_FILE, Tokenizer, load_default_tokenizer
from promptframe.llm.bpe_merges import MergeRules
from promptframe.llm.pretokenizer import word_offsets
from promptframe.llm.ragged import flatten_to_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    prose,
    read_sorted_rows,
)

TEXT_FRAGMENTS = [
    *"'' \n\tstdm1.é٣  😀\x1c",
    "  ",
    "re",
    "ve",
    "ll",
    "'S",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_default_tokenizer(spark)


def assert_pretokenization_matches_library(texts: list[str]) -> None:
    pretokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    expected = [
        len(word) for text in texts for word, _ in pretokenizer.pre_tokenize_str(text)
    ]
    offsets = word_offsets(*flatten_to_bytes(pa.array(texts, pa.string())), specials=[])
    assert np.diff(offsets).tolist() == expected


def reference_bpe_merge(word: bytes, merges: list) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_query_matches_library(spark, any_data, library):
    rows = collect_sorted(queries.bpe_round_trip(spark, any_data))
    for row, document in zip(
        rows, read_sorted_rows(any_data, "documents"), strict=True
    ):
        text = document["text"] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_edge_case_texts_round_trip(spark, library, tokenizer):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 200_001,
        "=" * 999,
        " " * 500 + "x",
        prose(1, 100_000),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=99_000))
        for alphabet in ("abcdeXYZq", "日本語文字", "01")
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    encoded_df = make_corpus(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    rows = collect_sorted(encoded_df.withColumn("decoded", tokenizer.decode("ids")))
    assert [row.ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert (
        make_corpus(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )
    round_trip_cols = (tokenizer.round_trip("text", packed) for packed in (False, True))
    assert make_corpus(spark, [None]).select(*round_trip_cols).first() == (
        ([], ""),
        (b"", ""),
    )


def test_decodes_arbitrary_and_invalid_token_ids(frame, library, tokenizer):
    rng = random.Random(4)
    id_lists = [rng.choices(range(300), k=8) for _ in range(200)] + [[50256, 64]]
    edge_cases = [None, [], [None, -1, 99999, 64]]
    df = frame("doc_id int, ids array<int>", *enumerate(id_lists + edge_cases))
    decoded = [
        row[1] for row in collect_sorted(df.select("doc_id", tokenizer.decode("ids")))
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_pretokenization_matches_library(texts):
    assert_pretokenization_matches_library(texts)


def test_character_classes_match_library():
    code_points = [*range(0xD800), *range(0xE000, 0x33500)]
    assert_pretokenization_matches_library(
        [f"a{chr(cp)}1{chr(cp)}!" for cp in code_points]
    )


@pytest.mark.parametrize("seed", range(8))
def test_compatibility_and_merging_on_random_vocabularies(seed, monkeypatch):
    monkeypatch.setattr(bpe_merges, "LONG_WORD", 12)
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = [bytes([byte]) for byte in range(256)] + tokens[2:]
    rules = MergeRules(vocab, merges)
    pairs = list(
        product([t for t in tokens if reference_bpe_merge(t, merges) == [t]], repeat=2)
    )
    is_compatible = rules.compatible(
        *np.array([list(map(vocab.index, p)) for p in pairs]).T
    )
    assert is_compatible.tolist() == [
        reference_bpe_merge(a + b, merges) == [a, b] for a, b in pairs
    ]
    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 20))) for _ in range(300)]
    ids, _ = rules.encode(*flatten_to_bytes(pa.array(words)))
    assert [vocab[n] for n in ids] == [
        t for w in words for t in reference_bpe_merge(w, merges)
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spark, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
