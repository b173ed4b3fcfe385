r"""Vectorised byte-level BPE pre-tokenization: find the word boundaries for a whole batch at once.

The boundaries match the standard GPT-2 pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from postlake.llm.arrays import concat_ranges

_LETTER, _NUMBER, _SIGN, _BLANK = range(4)
_SPACE, _APOSTROPHE = b" '"
# Contraction suffixes, which form a word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_PADDING = 4


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in the concatenated UTF-8 texts in ``data``."""
    size = len(data)
    data = np.concatenate([data, np.zeros(_PADDING, np.uint8)])
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[text_offsets] = True
    char_classes = _classify_bytes(data)
    is_space = char_classes == _BLANK

    is_word_start = is_text_boundary.copy()
    is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != _SPACE)

    # Split off the last whitespace character before a word. A space becomes the word's prefix, and
    # any other whitespace character becomes a word of its own.
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:])
    while (is_continuation := (data[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= is_continuation
    is_word_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_word_start & (data == _APOSTROPHE))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + i] == byte) & ~is_text_boundary[matches + i]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_word_start[: size + 1])


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ascii_class_table()), np.uint8
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    indices = concat_ranges(lead_offsets, widths)
    code_points = np.frombuffer(
        data[indices].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = _classify_character(chr(code_point))
    char_classes[indices] = np.repeat(class_lookup[code_points], widths)
    return char_classes


@cache
def _ascii_class_table() -> bytes:
    return bytes(_classify_character(chr(byte)) for byte in range(128)) + bytes(128)


@cache
def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK
