r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

The splits match the GPT-2 pattern, but are computed for a whole batch from character classes::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE, _APOSTROPHE = b" '"


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the word offsets in valid UTF-8 texts. No word crosses one of ``text_offsets``."""
    size = len(data)
    data = np.concatenate([data, np.zeros(3, np.uint8)])
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it joins the word.
    is_whitespace = classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:]
    )
    is_split[last_whitespace + 1] = data[last_whitespace] != _SPACE
    for _ in range(2):
        last_whitespace -= (data[last_whitespace] & 0xC0) == 0x80
    is_split[last_whitespace] = True

    apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_split)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_text_boundary[matches + offset]
            ]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_split[: size + 1])


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the UTF-8 character that each byte belongs to."""
    classes = _ascii_class_table().take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = (code_points << 6) | (data[starts + offset] & 0x3F)
        unique_points, inverse = np.unique(code_points, return_inverse=True)
        unique_classes = np.array(
            [_classify_character(point) for point in unique_points.tolist()], np.uint8
        )
        classes[starts[:, None] + np.arange(width)] = unique_classes[inverse, None]
    return classes


@cache
def _ascii_class_table() -> np.ndarray:
    return np.array(
        [_classify_character(point) for point in range(128)] + [_OTHER] * 128, np.uint8
    )


@cache
def _classify_character(point: int) -> int:
    # Probe the tokenizers library to match its Unicode version, which may differ from Python's.
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe, char_class in (("a", _LETTER), ("1", _NUMBER), ("\n", _WHITE)):
        if len(pre_tokenizer.pre_tokenize_str(probe + chr(point))) == 1:
            return char_class
    return _OTHER
