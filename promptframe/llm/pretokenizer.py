r"""Pre-tokenize texts into the words within which byte-level BPE merges are applied.

Compares adjacent characters to produce the same matches as the standard GPT-2 regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from promptframe.llm.ragged import to_binary_array, run_start_mask

OTHER, LETTER, NUMBER, BLANK = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
UNICODE_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, specials: Iterable[bytes]
) -> np.ndarray:
    """Return the starting byte offset of each word in UTF-8 ``data``, followed by ``len(data)``.

    ``text_offsets`` delimits the texts in ``data``. Each occurrence of a special token from
    ``specials`` becomes a single word, and the text on either side is split independently.
    """
    special_spans = _find_special_token_spans(data, text_offsets, specials)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[np.array(special_spans, int)] = True
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True) | is_boundary)
    first_bytes = data[char_offsets[:-1]]
    char_classes = _classify_characters(pa.array(map(chr, range(128)))).take(
        first_bytes, mode="clip"
    )
    non_ascii = np.flatnonzero(first_bytes >= 128)
    encoded = to_binary_array(data, char_offsets).take(non_ascii).dictionary_encode()
    distinct_chars = [
        raw.decode(errors="replace")[0] for raw in encoded.dictionary.to_pylist()
    ]
    char_classes[non_ascii] = _classify_characters(
        pa.array(distinct_chars, pa.string())
    )[encoded.indices.to_numpy()]
    is_boundary[char_offsets[:-1]] = _word_start_mask(
        first_bytes, char_classes, is_boundary[char_offsets]
    )
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _word_start_mask(
    first_bytes: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    is_word_start = np.append(run_start_mask(char_classes), True) | is_text_start
    # Split off the last whitespace character before a word; a plain space becomes the word's prefix.
    is_whitespace = char_classes == BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace + 1] = first_bytes[last_whitespace] != ord(" ")
    # A contraction matches only if its apostrophe is already at a word start.
    apostrophes = np.flatnonzero((first_bytes == ord("'")) & is_word_start[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            starts = starts[~is_text_start[starts + offset]]
            starts = starts[first_bytes[starts + offset] == byte]
        is_word_start[starts + 1], is_word_start[starts + len(contraction)] = (
            False,
            True,
        )
    return is_word_start[:-1]


def _classify_characters(characters: pa.Array) -> np.ndarray:
    masks = {
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        BLANK: pc.match_substring_regex(characters, UNICODE_WHITE_SPACE),
    }
    return np.select(list(map(np.asarray, masks.values())), list(masks), OTHER).astype(
        np.uint8
    )


def _find_special_token_spans(
    data: np.ndarray, text_offsets: np.ndarray, specials: Iterable[bytes]
) -> list:
    longest_first = sorted(specials, key=len, reverse=True)
    if not longest_first:
        return []
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    raw = data.tobytes()
    return [
        match.span()
        for bounds in pairwise(text_offsets.tolist())
        for match in pattern.finditer(raw, *bounds)
    ]
