"""Language-agnostic document-level features that distinguish prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.arrays import flatten_to_bytes, offsets_to_segment_ids, run_offsets

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\r\n",
    "full_stops": b".",
    "pauses": b",;:",
    "outbursts": b"!?",
    "enclosures": b"\"'()-",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+<>@[]^`{}",
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "wordless_tokens",
    "stuttered_words",
    "top_word",
)
_REPETITION_FEATURES = ("repeated_words", "repeated_triples", "repeated_lines")

FEATURES = (
    *_BYTE_CLASSES,
    "control_bytes",
    *_WORD_RATIO_FEATURES,
    *_REPETITION_FEATURES,
    "log_words",
)

_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES.values())
                if byte in members
            ),
            -1,
        )
        for byte in range(256)
    ]
) % (len(_BYTE_CLASSES) + 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All but the last are ratios; empty texts get zeros."""
    num_texts = len(texts)
    data, offsets = flatten_to_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_ids = offsets_to_segment_ids(offsets) * num_classes + _BYTE_CLASS_LOOKUP[data]
    byte_counts = np.bincount(bin_ids, minlength=num_texts * num_classes)

    vocab, word_codes, word_text_ids = _dictionary_encode(
        pc.ascii_split_whitespace(texts)
    )
    word_lengths = pc.utf8_length(vocab).to_numpy()[word_codes]
    has_no_alnum = ~pc.match_substring_regex(vocab, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    keys = word_text_ids * len(vocab) + word_codes
    sorted_keys = np.sort(keys)
    runs = run_offsets(sorted_keys)
    top_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_repeats, word_text_ids[runs[:-1]], np.diff(runs) - 1)
    trigram_starts = np.flatnonzero(word_text_ids[2:] == word_text_ids[:-2])
    bigram_ids = np.unique(
        keys[trigram_starts] * len(vocab) + word_codes[trigram_starts + 1],
        return_inverse=True,
    )[1]
    distinct_lines, line_codes, line_text_ids = _dictionary_encode(
        pc.split_pattern(texts, "\n")
    )

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=num_texts)

    def count_duplicates(text_ids: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Count the ``items`` per text that repeat an earlier one. Items must sort by text first."""
        return count_per_text(text_ids[1:][np.diff(np.sort(items)) == 0])

    word_counts = [
        count_per_text(word_text_ids[word_lengths <= 3]),
        count_per_text(word_text_ids[word_lengths > 20]),
        count_per_text(word_text_ids[has_no_alnum[word_codes]]),
        count_per_text(word_text_ids[1:][keys[1:] == keys[:-1]]),
        top_word_repeats,
        count_duplicates(word_text_ids, sorted_keys),
        count_duplicates(
            word_text_ids[trigram_starts],
            bigram_ids * len(vocab) + word_codes[trigram_starts + 2],
        ),
    ]
    repeated_lines = count_duplicates(
        line_text_ids, line_text_ids * len(distinct_lines) + line_codes
    )
    return np.column_stack(
        [
            byte_counts.reshape(num_texts, num_classes)
            / np.maximum(np.diff(offsets), 1)[:, None],
            *(np.array(word_counts) / np.maximum(count_per_text(word_text_ids), 1)),
            repeated_lines / np.maximum(count_per_text(line_text_ids), 1),
            np.log1p(count_per_text(word_text_ids)),
        ]
    )


def _dictionary_encode(tokens: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, and the code and text index of each non-empty token."""
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().dictionary_encode()
    text_ids = offsets_to_segment_ids(tokens.offsets.to_numpy())
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        text_ids[is_nonempty],
    )
