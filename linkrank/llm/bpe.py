"""Byte-level byte-pair encoding (BPE) and decoding with vectorised merge rounds.

Each task flattens the symbols of a batch's distinct words into one array. Each round merges the
lowest-ranked pair of every word at once, then looks up the resulting pairs by binary search over
the sorted pair keys. There is no shuffle, and only the vocabulary is broadcast.

A word of many kilobytes would need a round for nearly every rank, so it is encoded in short
pieces. A token sequence is the correct encoding of a word if and only if every adjacent pair is
the correct encoding of its own bytes. Only the piece boundaries therefore need validating, and
the context around an invalid boundary is re-encoded.

Token ids and decoded texts match the ``tokenizers`` library without added special tokens. Each
input row produces one output row. Nulls are treated as empty, and other columns pass through,
except that an output column overwrites an input column of the same name.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from linkrank.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from linkrank.llm.pretokens import word_offsets
from linkrank.llm.tasks import CHUNK_BYTES, make_arrow_udf, sanitize_text

_NO_MERGE = np.iinfo(np.int32).max
_INSIDE_TOKEN = -1
_PIECE_BYTES = 64
# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
_ENCODE_CHUNK_BYTES = 2 * CHUNK_BYTES
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of the full ``text``."""
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        BytePairCodec.encode,
        codec,
        "ARRAY<INT>",
        _ENCODE_CHUNK_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(rows: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``token_ids``.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = make_arrow_udf(
        rows.sparkSession, BytePairCodec.decode, codec, "STRING"
    )
    return rows.withColumn("decoded", decode_udf(coalesce("token_ids", array())))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run ``encode`` then ``decode`` in one UDF, to avoid sending the ids to the JVM and back."""
    schema = "token_ids ARRAY<INT>, decoded STRING"
    round_trip_udf = make_arrow_udf(
        docs.sparkSession, _round_trip, codec, schema, _ENCODE_CHUNK_BYTES
    )
    result = round_trip_udf(sanitize_text())
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _round_trip(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, codec.decode(ids)], ["token_ids", "decoded"]
    )


class BytePairCodec:
    """A BPE encoder and decoder that stores its vocabulary and merge rules as arrays.

    Args:
        vocabulary: Mapping from token to id. Must include all 256 single-byte tokens.
        merges: Token pairs to merge, highest priority first.
        special: Special tokens, each encoded as a single id wherever it appears in a text.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special: Mapping[bytes, int],
    ) -> None:
        rules = [[vocabulary[token] for token in (a, b, a + b)] for a, b in merges]
        left, right, self._merged_ids = (
            np.array(rules, np.int32).reshape(-1, 3).T.copy()
        )
        id_to_token = {
            token_id: token
            for token, token_id in (*vocabulary.items(), *special.items())
        }
        self._tokens = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.large_binary(),
        )
        rank_by_id = np.full(len(self._tokens), -1)
        rank_by_id[self._merged_ids] = ranks = np.arange(len(rules))
        if (np.maximum(rank_by_id[left], rank_by_id[right]) > ranks).any():
            raise ValueError("a merge must rank after those that make its two tokens")
        keys = self._pair_keys(left, right)
        order = np.argsort(keys)
        self._sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._key_ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._byte_ids = np.array(
            [vocabulary[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_sizes = pc.binary_length(self._tokens).to_numpy()
        self._special = dict(special)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a codec from a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(non_printable)
        }
        token_bytes = {
            token: token.translate(unicode_to_byte).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"].encode(): token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = flatten_to_bytes(texts)
        word_bounds = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_offsets)],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        empty_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        data, offsets = flatten_to_bytes(
            self._tokens.take(np.where(ids < 0, empty_id, ids.clip(max=empty_id)))
        )
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the word offsets. A special token is one word and splits the text around it."""
        content = data.tobytes()
        special_tokens = sorted(
            (token for token in self._special if token in content), reverse=True
        )
        if not special_tokens:
            return word_offsets(data, text_offsets)
        pattern = re.compile(b"|".join(map(re.escape, special_tokens)))
        text_spans = zip(text_offsets[:-1], text_offsets[1:])
        special_spans = np.ravel(
            [
                match.span()
                for span in text_spans
                for match in pattern.finditer(content, *span)
            ]
        )
        word_bounds = word_offsets(data, np.union1d(text_offsets, special_spans))
        return np.union1d(
            word_bounds[np.searchsorted(special_spans, word_bounds) % 2 == 0],
            special_spans,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        special_indices = pc.index_in(words, pa.array(list(self._special), words.type))
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        bpe_ids = self._encode_in_pieces(*flatten_to_bytes(words))
        return (
            bpe_ids
            if special_indices.null_count == len(words)
            else pc.coalesce(special_ids.take(special_indices), bpe_ids)
        )

    def _encode_in_pieces(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode words in short pieces, then re-encode growing ranges around invalid boundaries."""
        piece_counts = -(-np.diff(offsets) // _PIECE_BYTES)
        starts = (
            np.repeat(offsets[:-1], piece_counts)
            + concat_ranges(0, piece_counts) * _PIECE_BYTES
        )
        stops = np.append(starts, len(data))[1:]
        id_at_byte = np.empty(len(data), np.int32)
        context_size = 2
        while True:
            byte_positions = concat_ranges(starts, stops - starts)
            ids, _ = self._encode_ranges(data, starts, stops)
            id_at_byte[byte_positions] = _INSIDE_TOKEN
            id_at_byte[
                byte_positions[lengths_to_offsets(self._token_sizes[ids])[:-1]]
            ] = ids
            token_bounds = np.append(
                np.flatnonzero(id_at_byte != _INSIDE_TOKEN), len(data)
            )

            endpoints = np.append(starts, stops)
            boundaries = np.searchsorted(
                token_bounds,
                np.unique(endpoints[~np.isin(endpoints, offsets, kind="table")]),
            )
            ids, first_indices = self._encode_ranges(
                data, token_bounds[boundaries - 1], token_bounds[boundaries + 1]
            )
            invalid_boundaries = boundaries[
                ids[first_indices] != id_at_byte[token_bounds[boundaries - 1]]
            ]
            if not len(invalid_boundaries):
                return to_list_array(
                    id_at_byte[token_bounds[:-1]],
                    np.searchsorted(token_bounds, offsets),
                )
            starts, stops = _boundary_context_ranges(
                invalid_boundaries, context_size, token_bounds, offsets
            )
            context_size *= 4

    def _encode_ranges(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each byte range as a word. Return the flat ids and each range's start offset."""
        symbols = self._byte_ids[data[concat_ranges(starts, stops - starts)]]
        range_ids = offsets_to_segment_ids(lengths_to_offsets(stops - starts)).astype(
            np.int32
        )
        symbols, range_ids = self._merge_rounds(symbols, range_ids)
        lengths = np.bincount(range_ids, minlength=len(starts))
        return (
            symbols[np.argsort(range_ids, kind="stable")],
            lengths_to_offsets(lengths)[:-1],
        )

    def _merge_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain. Words are returned in completion order."""
        final_symbols = [symbols[:0]]
        final_word_ids = [word_ids[:0]]
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        while len(symbols):
            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            final_symbols.append(symbols[finished])
            final_word_ids.append(word_ids[finished])

            merge_positions = _without_overlaps(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self._merged_ids[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = True
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            is_stale = is_stale[active]
            is_stale[:-1] |= is_stale[1:]
            stale = np.flatnonzero(is_stale)
            ranks[stale] = self._ranks_at(stale, symbols, word_ids)
        return np.concatenate(final_symbols), np.concatenate(final_word_ids)

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``_NO_MERGE``."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = self._pair_keys(symbols[positions], symbols[next_positions])
        key_indices = np.searchsorted(self._sorted_keys, keys)
        is_merge = (self._sorted_keys[key_indices] == keys) & (
            word_ids[positions] == word_ids[next_positions]
        )
        return np.where(
            is_merge & (next_positions > positions),
            self._key_ranks[key_indices],
            _NO_MERGE,
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self._tokens) + right


def _boundary_context_ranges(
    boundaries: np.ndarray,
    context_size: int,
    token_bounds: np.ndarray,
    word_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte ranges covering ``context_size`` tokens on either side of each boundary.

    Ranges are clipped to the enclosing word, and overlapping ranges are merged.
    """
    word_end_indices = np.searchsorted(word_bounds, token_bounds[boundaries])
    starts = np.maximum(
        token_bounds.take(boundaries - context_size, mode="clip"),
        word_bounds[word_end_indices - 1],
    )
    stops = np.minimum(
        token_bounds.take(boundaries + context_size, mode="clip"),
        word_bounds[word_end_indices],
    )
    is_disjoint = starts[1:] >= stops[:-1]
    return starts[np.append(True, is_disjoint)], stops[np.append(is_disjoint, True)]


def _without_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so ``aaa`` merges only its first pair."""
    indices = np.arange(len(positions))
    run_bounds = run_offsets(positions - indices)
    return positions[
        (indices - np.repeat(run_bounds[:-1], np.diff(run_bounds))) % 2 == 0
    ]
