"""Encode and decode text with a byte-level BPE tokenizer.

Token ids match those of the ``tokenizers`` library for the same file, without added special
tokens, truncation or padding. Encoding and decoding are column functions and need no shuffle.
"""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from promptframe.llm.bpe_merges import MergeRules
from promptframe.llm.chunks import CHUNK_SIZE, chunked_udf, records, broadcast_with_code
from promptframe.llm.pretokenizer import word_offsets
from promptframe.llm.ragged import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from promptframe.llm.words import lookup_word_indices

TOKENIZER_FILE = "byte_bpe_50k.json"


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a ``tokenizer.json`` file and broadcast to executors.

    Only the driver reads the file. Files that require unsupported steps, such as normalization,
    are rejected. Rows are encoded independently, so duplicate rows get the same ids, other
    columns have no effect and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        to_bytes = _build_byte_decoder()
        vocab = {
            token_id: to_bytes(text)
            for text, token_id in spec["model"]["vocab"].items()
        }
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        rules = MergeRules(
            _order_tokens_by_id(vocab),
            [(to_bytes(left), to_bytes(right)) for left, right in merges],
        )
        special_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._encoder = broadcast_with_code(spark, _Encoder(rules, special_tokens))
        self._spellings = broadcast_with_code(
            spark, pa.array(_order_tokens_by_id(vocab | special_tokens))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids (none if null or empty). Special tokens map to their own ids."""
        encoder = self._encoder
        return chunked_udf(lambda texts: encoder.value.encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null and empty arrays decode to an empty string, and null or unknown ids are skipped.
        Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        vocab = self._spellings
        chunk_size = CHUNK_SIZE // 2
        return chunked_udf(
            lambda id_lists: _decode(id_lists, vocab.value), "string", chunk_size
        )(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return a struct of the token ``ids`` and the text ``decoded`` from them.

        Uses one Python worker, whereas chaining :meth:`encode` and :meth:`decode` would use two.
        With ``packed``, the ids are returned as binary, in 32-bit little-endian format.
        """
        encoder, vocab = self._encoder, self._spellings

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            decoded = _decode(ids, vocab.value)
            return records(ids=_pack_token_ids(ids) if packed else ids, decoded=decoded)

        ids_type = "binary" if packed else "array<int>"
        return chunked_udf(encode_and_decode, f"ids {ids_type}, decoded string")(text)


def load_default_tokenizer(
    spark: SparkSession, directory: str | None = None
) -> Tokenizer:
    """Load the byte-level tokenizer from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark, Path(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@dataclass(frozen=True)
class _Encoder:
    rules: MergeRules
    specials: dict[int, bytes]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word in the chunk once, then assemble the ids for each text."""
        data, text_offsets = flatten_to_bytes(texts)
        offsets = word_offsets(data, text_offsets, self.specials.values())
        words = to_binary_array(data, offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        row_offsets = encoded.offsets.take(np.searchsorted(offsets, text_offsets))
        return pa.ListArray.from_arrays(row_offsets, encoded.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        token_ids, counts = self.rules.encode(*flatten_to_bytes(words))
        encoded = to_list_array(
            token_ids.astype(np.int32), lengths_to_row_indices(counts), len(words)
        )
        special_indices = lookup_word_indices(
            pa.array(self.specials.values(), words.type), words
        )
        combined = pa.concat_arrays(
            [encoded, pa.array([[t] for t in self.specials], encoded.type)]
        )
        return combined.take(
            np.where(
                special_indices < 0, np.arange(len(words)), len(words) + special_indices
            )
        )


def _decode(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocab))
    data, offsets = flatten_to_bytes(vocab.take(pa.array(ids, mask=is_unknown)))
    row_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    texts = to_binary_array(data, offsets[row_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    data = id_lists.values.to_numpy().astype("<u4")
    return to_binary_array(data, data.itemsize * id_lists.offsets.to_numpy()).cast(
        pa.binary()
    )


def _order_tokens_by_id(vocab: dict[int, bytes]) -> Sequence[bytes]:
    return [vocab.get(token_id, b"") for token_id in range(max(vocab) + 1)]


def _build_byte_decoder() -> Callable[[str], bytes]:
    """Return a decoder for vocabulary strings, which map space and unprintable bytes to U+0100+."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    translation_table = dict(enumerate(remapped_bytes, 0x100))
    return lambda text: text.translate(translation_table).encode("latin-1")


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    unsupported_settings = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(token.get(flag) for token in spec["added_tokens"] for flag in token_flags),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_settings)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
