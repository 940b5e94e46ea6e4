"""Candidate segment generation and segment-level features for PII detection.

A candidate is any span of up to ``MAX_TOKENS`` tokens in a text. Cues such as digits, at signs and
salutations are ordinary features, so what can be detected depends only on the training data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from linkrank.llm.arrays import mix64, lengths_to_offsets
from linkrank.llm.pii_rules import extract_digits, luhn_sum
from linkrank.llm.pii_tokens import (
    GLUED,
    HASH_BASE,
    NEW_LINE,
    RollingHashes,
    tokenise,
    word_hashes,
)
from linkrank.llm.semi_crf import FEATURE_SLOTS, Segments, SemiMarkovCrf

MAX_TOKENS = 20
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Mme", "Sra")
SALUTATIONS = (
    "Dear",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
    "name is",
)

_SPELLED_OUT_SYMBOLS = ("at", "dot")
_STARTS_AT_ONCE = 4096
_PADDING_TOKENS = 2
_CACHE_SLOTS = 2**20
_CACHE_STEPS_PER_POINT = 64
# Well above the rounding error from summing 32-bit weights in a different order.
_ROUNDING_TOLERANCE = 1e-3

_Templates = dict[str, tuple[np.ndarray, ...]]


class _TokenAttributes(NamedTuple):
    """Per-token attributes used to build features. ``form`` and ``shape`` are hashes."""

    form: int = 0
    shape: int = 0
    is_code: int = 0
    is_alphanumeric: int = 0
    is_word: int = 0
    is_at: int = 0
    is_dot: int = 0
    is_large_number: int = 0
    digits: int = 0
    luhn_as_last: int = 0
    luhn_before_last: int = 0


class ScoreBoundCache:
    """A CRF with a fixed-size cache of score upper bounds for recently seen segment bodies.

    The low bits of a body's hash select its slot. In the stored entry, those bits hold the
    quantized bound, rounded up.
    """

    def __init__(self, crf: SemiMarkovCrf) -> None:
        self.field = crf
        self._entries = np.zeros(_CACHE_SLOTS, np.uint64)

    def of_bodies(
        self, keys: np.ndarray, score: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the upper bound for each key, calling ``score`` on the indices of cache misses."""
        mask = _CACHE_SLOTS - 1
        zero_point = _CACHE_SLOTS // 2
        slots = keys.view(np.int64) & mask
        entries = self._entries.take(slots)
        quantized = entries.astype(np.uint32) & mask
        entries ^= keys
        misses = np.flatnonzero(entries > mask)
        unique_indices, inverse = _factorize(keys[misses])
        unique_misses = misses[unique_indices]
        new_bounds = (
            (np.ceil(score(unique_misses) * _CACHE_STEPS_PER_POINT) + zero_point)
            .clip(0, mask)
            .astype(np.uint64)
        )
        self._entries[slots[unique_misses]] = (
            keys[unique_misses] & ~np.uint64(mask) | new_bounds
        )
        quantized[misses] = new_bounds[inverse]
        return (quantized.astype(np.float32) - zero_point) / _CACHE_STEPS_PER_POINT


class TokenTable:
    """The concatenated tokens of a batch of texts, with padding tokens around each text.

    Each token takes 25 bytes. All other feature inputs are computed one window at a time.

    Attributes:
        texts: The index of the text that each token belongs to.
        starts: The start offset of each token in its text.
        stops: The exclusive end offset of each token in its text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = "\n" + "\n".join(texts)
        attribute_codes = {_TokenAttributes(): 0}
        chunks = []
        for starts, stops, gaps, words, skeletons in tokenise(joined):
            # Tokens with the same skeleton share attributes, except for spelled-out symbols.
            is_symbol = np.isin(words, word_hashes(" ".join(_SPELLED_OUT_SYMBOLS)))
            unique_indices, inverse = _factorize(skeletons + words * is_symbol)
            spans = zip(starts[unique_indices].tolist(), stops[unique_indices].tolist())
            codes = [
                attribute_codes.setdefault(
                    _get_token_attributes(joined[a:b]), len(attribute_codes)
                )
                for a, b in spans
            ]
            chunks.append(
                (starts, stops, gaps, words, np.array(codes, np.intc)[inverse])
            )
        starts, stops, gaps, words, codes = map(np.concatenate, zip(*chunks))
        del chunks

        text_offsets = (
            1 + lengths_to_offsets([len(text) + 1 for text in texts])
        ).astype(np.intc)
        token_offsets = np.searchsorted(starts, text_offsets)
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.intc), np.diff(token_offsets)
        )
        pad_positions = np.repeat(token_offsets, _PADDING_TOKENS)
        shifts = text_offsets[text_indices]
        self.texts, self.starts, self.stops, self._words, self._codes = (
            np.insert(column, pad_positions, 0)
            for column in (text_indices, starts - shifts, stops - shifts, words, codes)
        )
        self._gaps = np.insert(gaps, pad_positions, NEW_LINE)
        self._descriptions = _TokenAttributes(
            *np.array(list(attribute_codes), np.int64).T
        )
        self._traits = np.array(
            [hash(attributes) for attributes in attribute_codes], np.int64
        )
        is_code = (self._descriptions.is_code > 0)[self._codes]
        self._words[is_code] = self._descriptions.form[self._codes[is_code]]
        is_word_or_pad = (self._descriptions.is_word > 0)[self._codes] | (
            self._codes == 0
        )
        self._latest_word = np.maximum.accumulate(
            np.arange(len(is_word_or_pad), dtype=np.intc) * is_word_or_pad
        )

    def candidates(
        self, bound_cache: ScoreBoundCache | None = None
    ) -> Iterator[Segments]:
        """Yield candidate segments in bounded batches, ordered by start position.

        If ``bound_cache`` is given, prune segments that cannot be in its CRF's best labelling.
        """
        for offset in range(0, len(self._codes), _STARTS_AT_ONCE):
            rows = slice(
                offset, offset + _STARTS_AT_ONCE + MAX_TOKENS + 2 * _PADDING_TOKENS
            )
            starts, stops, features = self._window(rows).candidates(bound_cache)
            yield Segments(offset + starts, offset + stops, features)

    def _window(self, rows: slice) -> _TokenWindow:
        padding = np.zeros(MAX_TOKENS + 2 * _PADDING_TOKENS, np.int64)
        codes, words, gaps, latest_word_indices = (
            np.concatenate([column[rows], padding])
            for column in (self._codes, self._words, self._gaps, self._latest_word)
        )
        return _TokenWindow(
            _TokenAttributes(*(column[codes] for column in self._descriptions)),
            self._traits[codes],
            words,
            gaps,
            self._words[
                np.stack(
                    [latest_word_indices, self._latest_word[latest_word_indices - 1]]
                )
            ],
        )


class _TokenWindow:
    """A batch of candidate start tokens, plus the tokens those candidates span or use as context.

    ``attribute_hashes`` holds a hash of each token's attributes. ``latest_words`` holds the two
    most recent words at or before each token, even if they precede the window.
    """

    def __init__(
        self,
        tokens: _TokenAttributes,
        attribute_hashes: np.ndarray,
        words: np.ndarray,
        gaps: np.ndarray,
        latest_words: np.ndarray,
    ) -> None:
        self._tokens = tokens
        self._words = words
        self._gaps = gaps
        self._latest_words = latest_words
        is_odd = np.cumsum(tokens.digits) % 2 == 1
        self._running = {
            name: lengths_to_offsets(values)
            for name, values in {
                "new_lines": gaps == NEW_LINE,
                "spaces": gaps != GLUED,
                "digits": tokens.digits,
                "words": tokens.is_word,
                "ats": tokens.is_at,
                "dots": tokens.is_dot,
                "large_numbers": tokens.is_large_number,
                "even_luhn": np.where(
                    is_odd, tokens.luhn_before_last, tokens.luhn_as_last
                ),
                "odd_luhn": np.where(
                    is_odd, tokens.luhn_as_last, tokens.luhn_before_last
                ),
            }.items()
        }
        self._hashes = RollingHashes(
            body=attribute_hashes * 3 + gaps,
            form=tokens.form,
            shape=tokens.shape,
            gap=gaps,
        )

    def candidates(self, bound_cache: ScoreBoundCache | None) -> Segments:
        positions = np.arange(_PADDING_TOKENS, len(self._gaps) - _PADDING_TOKENS)
        start_positions = positions[:-MAX_TOKENS][:_STARTS_AT_ONCE]
        pad_positions = np.flatnonzero(self._tokens.form == 0)
        max_lengths = (
            pad_positions[np.searchsorted(pad_positions, start_positions)]
            - start_positions
        )
        is_candidate = np.arange(MAX_TOKENS) < max_lengths[:, None]
        if bound_cache is not None:
            is_candidate &= (
                self._ceilings(bound_cache, start_positions, positions)
                > -_ROUNDING_TOLERANCE
            )
        rows, last_offsets = np.divmod(np.flatnonzero(is_candidate), MAX_TOKENS)
        starts = start_positions[rows]
        stops = start_positions[rows] + last_offsets + 1
        templates = {
            **self._opening(starts),
            **self._lead_in(starts, self._total("spaces", starts + 1, stops) > 0),
            **self._body(starts, stops),
            **self._closing(stops),
        }
        return Segments(starts, stops, _slots(templates))

    def _ceilings(
        self,
        bound_cache: ScoreBoundCache,
        start_positions: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each segment's score over all PII kinds, by start and length.

        A segment's score is the sum of its opening, body and closing scores. Many segments share
        these components, so each distinct one is scored only once.
        """

        def score_templates(templates: _Templates) -> np.ndarray:
            return bound_cache.field.scores(_slots(templates))

        def max_over_kinds(scores_by_kind: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray(scores_by_kind.T, np.float32).max(axis=0)

        def compute_body_bounds(flat_indices: np.ndarray) -> np.ndarray:
            rows, last_offsets = np.divmod(flat_indices, MAX_TOKENS)
            return max_over_kinds(
                score_templates(
                    self._body(
                        start_positions[rows], start_positions[rows] + last_offsets + 1
                    )
                )
            )

        keys = self._hashes.of_all(
            "body", slice(start_positions[0], start_positions[-1] + 1), MAX_TOKENS
        )
        body_bounds = bound_cache.of_bodies(keys.ravel(), compute_body_bounds).reshape(
            keys.shape
        )
        lead_in_scores = [
            score_templates(
                self._lead_in(start_positions, np.full(len(start_positions), flag))
            )
            for flag in (0, 1)
        ]
        opening_scores = (
            score_templates(self._opening(start_positions))
            + np.maximum(*lead_in_scores)
            + bound_cache.field.bonus()
        )
        closing_bounds = sliding_window_view(
            max_over_kinds(score_templates(self._closing(positions + 1))), MAX_TOKENS
        )
        return (
            max_over_kinds(opening_scores)[:, None]
            + body_bounds
            + closing_bounds[: len(start_positions)]
        )

    def _total(self, name: str, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return self._running[name][stops] - self._running[name][starts]

    def _opening(self, starts: np.ndarray) -> _Templates:
        word = self._words
        form = self._tokens.form
        gaps = self._gaps
        prev_word, second_prev_word = self._latest_words.take(starts - 1, axis=1)
        has_salutation = np.zeros(len(starts), bool)
        for *prefix, last in map(word_hashes, (*TITLES, *SALUTATIONS)):
            has_salutation |= (prev_word == last) & (
                second_prev_word == prefix[0] if prefix else True
            )
        return {
            "address": (has_salutation,),
            "address and form": (has_salutation, form[starts]),
            "first word": (word[starts],),
            "label": (prev_word,),
            "label and mark": (prev_word, form[starts - 1], gaps[starts]),
            "earlier label": (second_prev_word,),
            "both labels": (second_prev_word, prev_word),
            "left edge": (has_salutation, form[starts - 1], gaps[starts], form[starts]),
            "before": (
                form[starts - 2],
                gaps[starts - 1],
                form[starts - 1],
                gaps[starts],
            ),
        }

    def _lead_in(self, starts: np.ndarray, has_spaces: np.ndarray) -> _Templates:
        prev_word = self._latest_words[0, starts - 1]
        return {"lead-in": (prev_word, self._tokens.form[starts], has_spaces)}

    def _body(self, starts: np.ndarray, stops: np.ndarray) -> _Templates:
        """Build the features that depend only on the attributes and gaps of a segment's tokens."""
        form = self._tokens.form
        shape = self._tokens.shape
        gaps = self._gaps
        digits, words, ats, large_numbers, even_luhn, odd_luhn = (
            self._total(name, starts, stops)
            for name in (
                "digits",
                "words",
                "ats",
                "large_numbers",
                "even_luhn",
                "odd_luhn",
            )
        )
        spaces = self._total("spaces", starts + 1, stops)
        size = stops - starts
        last = stops - 1
        luhn = np.where(self._running["digits"][stops] % 2, odd_luhn, even_luhn)
        is_card_length = (words == 0) & (digits >= 13) & (digits <= 19)
        checksum = is_card_length * (1 + (luhn % 10 == 0))
        gap_hash = mix64(self._hashes.of("gap", starts + 1, stops))
        pattern_hash = self._hashes.of("form", starts, stops) + gap_hash
        is_alphanumeric = self._tokens.is_alphanumeric
        dots = self._total("dots", starts, stops)
        return {
            "cue": (digits + ats > 0,),
            "lines": (self._total("new_lines", starts + 1, stops) > 0,),
            "marks at ends": (is_alphanumeric[starts], is_alphanumeric[last]),
            "outline": (pattern_hash,),
            "outline and magnitude": (pattern_hash, large_numbers > 0),
            "shapes": (self._hashes.of("shape", starts, stops) + gap_hash, checksum),
            "checksum": (checksum, form[starts]),
            "checksum and ends": (checksum, form[starts], form[last], gaps[starts] > 0),
            "digits": (digits.clip(max=35), words > 0, form[starts]),
            "size": (size, spaces),
            "words": (words, spaces, ats, dots > 0),
            "ats": (ats, dots > 0, spaces > 0, form[last]),
            "first shape": (shape[starts], size == 1),
            "last shape": (shape[last], form[last - 1] * (size > 1), gaps[last]),
        }

    def _closing(self, stops: np.ndarray) -> _Templates:
        word = self._words
        form = self._tokens.form
        gaps = self._gaps
        return {
            "last word": (word[stops - 1],),
            "right edge": (form[stops - 1], gaps[stops], form[stops]),
            "after": (gaps[stops], form[stops], gaps[stops + 1], form[stops + 1]),
        }


def _slots(templates: _Templates) -> np.ndarray:
    """Hash feature values to slot indices, returning one row per template."""
    rows = []
    for name, parts in templates.items():
        hashed = np.full(len(parts[0]), crc32(name.encode()), np.uint64)
        for part in parts:
            hashed *= np.uint64(HASH_BASE)
            hashed += part.astype(np.uint64)
        rows.append(mix64(hashed) & (FEATURE_SLOTS - 1))
    return np.array(rows, np.int32)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and the inverse mapping from keys to distinct keys."""
    encoded = pa.array(keys).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, inverse


@lru_cache(maxsize=2**16)
def _get_token_attributes(token: str) -> _TokenAttributes:
    digits = extract_digits(token)
    # About half the letters of a random key are uppercase, more than in a camel-case name.
    looks_random = (
        len(token) >= 12 and 0.25 < sum(map(str.isupper, token)) / len(token) < 0.8
    )
    is_code = bool(digits) or looks_random
    if not token[0].isalnum() or token.lower() in _SPELLED_OUT_SYMBOLS:
        form = shape = token.lower()
    elif digits == token:
        form, shape = "number", f"number {min(len(token), 20)}"
    elif is_code:
        form = "code" if len(token) < 12 else "long code"
        shape = f"code {min(len(token) // 4, 12)} {token.isupper()}"
    else:
        form = shape = (
            "lower" if token.islower() else "upper" if token.isupper() else "title"
        )
    return _TokenAttributes(
        *(crc32(text.encode()) for text in (form, shape)),
        is_code=is_code,
        is_alphanumeric=token[0].isalnum(),
        is_word=token[0].isalpha() and not is_code,
        is_at=token.lower() in ("@", "at"),
        is_dot=token.lower() in (".", "dot"),
        is_large_number=digits == token and (len(token) > 3 or int(token) > 255),
        digits=len(digits),
        luhn_as_last=luhn_sum(digits),
        luhn_before_last=luhn_sum(digits + "0"),
    )
