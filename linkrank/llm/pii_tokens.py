"""Vectorized tokenization for PII detection.

A token is a run of cased letters, combining marks and digits, a run of uncased letters, or any
other single non-whitespace character.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

from linkrank.llm.arrays import mix64

GLUED, SPACED, NEW_LINE = range(3)
HASH_BASE = 0x9E3779B97F4A7C15

_OTHER, _SPACE, _UNCASED, _CASED = range(4)
_RUN_PATTERNS = {
    _SPACE: r"\s+",
    _UNCASED: r"\p{L}+",
    _CASED: r"[\p{Cased_Letter}\p{M}0-9]+",
}
_SAFE_TOKEN_BOUNDARY = regex.compile(r"[^\s\p{L}\p{M}0-9]|\S(?=\s)")
_CHUNK_CHARS = 16_384


class Tokens(NamedTuple):
    """Token spans as code point offsets, each with the type of gap that precedes it.

    ``words`` are case-insensitive hashes. ``skeletons`` are hashes of the token with each cased
    letter replaced by ``x`` or ``X`` and all other characters unchanged.
    """

    starts: np.ndarray
    stops: np.ndarray
    gaps: np.ndarray
    words: np.ndarray
    skeletons: np.ndarray


class RollingHashes:
    """Polynomial hashes of named columns. The hash of any span is computed from two prefix sums."""

    def __init__(self, **columns: np.ndarray) -> None:
        size = max(map(len, columns.values())) + 1
        powers = np.full(size, HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(size, pow(HASH_BASE, -1, 2**64), np.uint64).cumprod()
        self._totals = {name: np.zeros(size, np.uint64) for name in columns}
        for name, values in columns.items():
            np.cumsum(mix64(values + 1) * powers[:-1], out=self._totals[name][1:])

    def of(self, name: str, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (
            self._totals[name][stops] - self._totals[name][starts]
        ) * self._inverses[starts]

    def of_all(self, name: str, starts: slice, max_length: int) -> np.ndarray:
        """Return hashes with one row per start and one column per length, 1 to ``max_length``."""
        windows = np.lib.stride_tricks.sliding_window_view(
            self._totals[name], max_length + 1
        )[starts]
        hashes = windows[:, 1:] - windows[:, :1]
        hashes *= self._inverses[starts, None]
        return hashes


def tokenise(text: str) -> Iterator[Tokens]:
    """Yield the tokens of a text in chunks of a few thousand."""
    start = 0
    while start < len(text):
        boundary = _SAFE_TOKEN_BOUNDARY.search(text, start + _CHUNK_CHARS)
        stop = boundary.end() if boundary else len(text)
        yield _tokens(text[start:stop], start)
        start = stop


@cache
def word_hashes(phrase: str) -> np.ndarray:
    return _tokens(phrase, 0).words


def _tokens(text: str, offset: int) -> Tokens:
    code_points = np.frombuffer(
        text.encode("utf-32-le", "surrogatepass"), "<u4"
    ).astype(np.intp)
    classes, lowercase, skeleton = (
        table.take(code_points) for table in _build_character_tables()
    )
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _OTHER)
    starts = np.flatnonzero(is_boundary[:-1] & (classes != _SPACE))
    stops = np.flatnonzero(is_boundary[1:] & (classes != _SPACE)) + 1
    gaps = np.where(np.append(starts, 0) > np.append(0, stops), SPACED, GLUED).astype(
        np.int8
    )
    gaps[np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))] = NEW_LINE
    hashes = RollingHashes(word=lowercase, skeleton=skeleton)
    return Tokens(
        (offset + starts).astype(np.intc),
        (offset + stops).astype(np.intc),
        gaps[:-1],
        (hashes.of("word", starts, stops) >> 32).astype(np.uint32),
        hashes.of("skeleton", starts, stops),
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class, lowercase form and skeleton form."""
    lowercase = np.arange(sys.maxunicode + 1, dtype="<u4")
    classes = np.full(len(lowercase), _OTHER, np.int8)
    skeleton = lowercase.copy()
    characters = lowercase.tobytes().decode("utf-32-le", "surrogatepass")
    for char_class, pattern in _RUN_PATTERNS.items():
        for run in regex.finditer(pattern, characters):
            classes[run.start() : run.end()] = char_class
    for letter in regex.findall(r"\p{Cased_Letter}", characters):
        lowercase[ord(letter)] = ord(letter.lower()[0])
        if letter.islower() or letter.isupper():
            skeleton[ord(letter)] = ord("x" if letter.islower() else "X")
    return classes, lowercase, skeleton
