"""Exact token counts using a two-tier map-side lookup.

Tokens never span the boundary between a word and the following space, so a text's token count is
the sum over the pre-tokens split at those boundaries. Frequent pre-tokens are looked up in a
compact broadcast hash table. Misses fall back to a cache in the Python worker, and only cache
misses are sent to the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkrank.llm.arrays import (
    WORD_BYTES,
    to_binary_array,
    flatten_to_bytes,
    sliding_uint64_words,
    mix64,
    segment_sums,
)
from linkrank.llm.tasks import make_arrow_udf, map_batches, sanitize_text

TABLE_ENTRIES = 200_000
SAMPLED_DOCUMENTS = 5_000
CACHE_BYTES = 48 * 2**20

_KEY_BYTES = 2 * WORD_BYTES - 1
_BYTE_MASKS = np.array([256**size - 1 for size in range(WORD_BYTES + 1)], np.uint64)
_BYTES_PER_CACHE_ENTRY = 100
_SPACE = ord(" ")
_PROBE_TEXT = "It's one of the  two,\n or\t 3 4.5 of é  ▁ 中 文 ' s   "


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    sampled_documents: int = SAMPLED_DOCUMENTS,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` excluding BOS and EOS tokens.

    Every row is counted; null or empty text has a count of 0. Other columns are preserved, but an
    existing ``n_tokens`` is overwritten. The three size parameters affect only performance.

    Args:
        tokenizer_path: Path to a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file.
        table_entries: Maximum number of pre-tokens in the broadcast table (under 70 bytes each).
        sampled_documents: Approximate number of documents sampled to find frequent pre-tokens.
        cache_bytes: Size of each worker's cache in bytes.
    """
    encoder = PreTokenEncoder(tokenizer_path)
    fraction = min(1.0, sampled_documents / max(docs.count(), 1))
    sample = (
        docs.sample(fraction, seed=0)
        .select(sanitize_text().alias("text"))
        .repartition(1)
    )
    find_frequent = partial(_find_frequent_pre_tokens, encoder, table_entries)
    frequent = map_batches(
        sample, find_frequent, "pre_token BINARY, length INT"
    ).toArrow()
    table = LengthTable(
        frequent["pre_token"].combine_chunks(), frequent["length"].to_numpy()
    )
    counter = TokenCounter(encoder, table, cache_bytes)
    count_udf = make_arrow_udf(docs.sparkSession, TokenCounter.count, counter, "BIGINT")
    return docs.withColumn("n_tokens", count_udf(sanitize_text()))


class PreTokenEncoder:
    """Splits texts into pre-tokens and counts their tokens with the underlying tokenizer.

    Raises ``ValueError`` if a probe text shows that the tokenizer's tokens span multiple words.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()
        self._is_json = path.endswith(".json")
        data, offsets, _ = self.split(pa.array([_PROBE_TEXT]))
        pre_token_lengths = self.lengths(to_binary_array(data, offsets).to_pylist())
        if [sum(pre_token_lengths)] != self.lengths([data.tobytes()]):
            raise ValueError(f"the tokens of {path} depend on neighbouring words")

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer | SentencePieceProcessor:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._definition)
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte buffer, pre-token offsets into it, and text offsets into pre-tokens."""
        data, text_offsets = flatten_to_bytes(texts)
        if not self._is_json:
            # SentencePiece implicitly prepends a space to each text.
            starts = text_offsets[:-1][np.diff(text_offsets) > 0]
            data = np.insert(data, starts, _SPACE)
            text_offsets = text_offsets + np.searchsorted(starts, text_offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] > _SPACE)
        # A whitespace run may be a single token. All non-ASCII whitespace and the SentencePiece
        # word marker have the lead byte C2, E1, E2 or E3, so never split after such characters.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return data, offsets, np.searchsorted(offsets, text_offsets)

    def lengths(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the token count of each pre-token produced by ``split``."""
        if self._is_json:
            texts = [pre_token.decode() for pre_token in pre_tokens]
            return list(
                map(len, self._tokenizer.encode_batch(texts, add_special_tokens=False))
            )
        # SentencePiece restores the stripped leading space, unless the remaining text is empty.
        encoded = self._tokenizer.encode(
            [word[1:].decode() for word in pre_tokens], num_threads=1
        )
        return [len(ids) or 1 for ids in encoded]


class LengthTable:
    """An open-addressing hash table mapping short pre-tokens to their token counts.

    Each key packs the pre-token's bytes and size into two machine words, so hash collisions
    cannot cause false hits.
    """

    def __init__(self, pre_tokens: pa.Array, lengths: np.ndarray) -> None:
        low, high = _pack_keys(*flatten_to_bytes(pre_tokens))
        capacity = 2 << len(pre_tokens).bit_length()
        self._low = np.zeros(capacity, np.uint64)
        self._high = np.zeros(capacity, np.uint64)
        self._lengths = np.full(capacity, -1, np.int8)
        pending = np.arange(len(low))
        slots = self._home_slots(low, high)
        while len(pending):
            free = np.flatnonzero(self._lengths[slots] < 0)
            claimed_slots, first = np.unique(slots[free], return_index=True)
            inserted = pending[free[first]]
            self._low[claimed_slots], self._high[claimed_slots] = (
                low[inserted],
                high[inserted],
            )
            self._lengths[claimed_slots] = lengths[inserted]
            pending = np.delete(pending, free[first])
            slots = (np.delete(slots, free[first]) + 1) % capacity

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or -1 for a miss."""
        low, high = _pack_keys(data, offsets)
        result = np.full(len(low), -1)
        pending = np.arange(len(low))
        slots = self._home_slots(low, high)
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = (self._low[slots] == low) & (self._high[slots] == high)
            result[pending] = np.where(is_hit, lengths, -1)
            collisions = np.flatnonzero(~is_hit & (lengths >= 0))
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = (slots[collisions] + 1) % len(self._lengths)
        return result

    def _home_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix64(low ^ mix64(high)).view(np.int64) & (len(self._lengths) - 1)


class TokenCounter:
    """Counts tokens using both lookup tiers. Workers reuse their copy and cache across tasks."""

    def __init__(
        self, encoder: PreTokenEncoder, table: LengthTable, cache_bytes: int
    ) -> None:
        self._encoder = encoder
        self._table = table
        self._cache_bytes = cache_bytes
        self._cache: dict[bytes, int] = {}
        self._cached_bytes = 0

    def count(self, texts: pa.Array) -> pa.Array:
        data, offsets, text_offsets = self._encoder.split(texts)
        lengths = self._table.look_up(data, offsets)
        miss_indices = np.flatnonzero(lengths < 0)
        misses = to_binary_array(data, offsets).take(miss_indices).dictionary_encode()
        miss_lengths = self._through_cache(misses.dictionary.to_pylist())
        lengths[miss_indices] = miss_lengths[misses.indices.to_numpy()]
        return pa.array(segment_sums(lengths, text_offsets))

    def _through_cache(self, pre_tokens: list[bytes]) -> np.ndarray:
        lengths = np.array(
            [self._cache.get(pre_token, -1) for pre_token in pre_tokens], np.int64
        )
        miss_indices = np.flatnonzero(lengths < 0)
        uncached = [pre_tokens[index] for index in miss_indices.tolist()]
        lengths[miss_indices] = new_lengths = self._encoder.lengths(uncached)
        self._cache.update(zip(uncached, new_lengths))
        self._cached_bytes += sum(map(len, uncached)) + _BYTES_PER_CACHE_ENTRY * len(
            uncached
        )
        if self._cached_bytes > self._cache_bytes:
            self._cache, self._cached_bytes = {}, 0
        return lengths


def _pack_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's low and high words. Oversized pre-tokens get a size no entry matches."""
    words = sliding_uint64_words(data)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    low = words[starts] & _BYTE_MASKS[np.minimum(sizes, WORD_BYTES)]
    high = (
        words[starts + WORD_BYTES]
        & _BYTE_MASKS[(sizes - WORD_BYTES).clip(0, WORD_BYTES - 1)]
    )
    return low, (high << 8) | sizes.astype(np.uint64)


def _find_frequent_pre_tokens(
    encoder: PreTokenEncoder, entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for start in range(0, len(batch), 256):
            data, offsets, _ = encoder.split(batch["text"].slice(start, 256))
            eligible = to_binary_array(data, offsets).filter(
                np.diff(offsets) <= _KEY_BYTES
            )
            pre_tokens, frequencies = eligible.value_counts().flatten()
            counts.update(dict(zip(pre_tokens.to_pylist(), frequencies.to_pylist())))
            if len(counts) > 3 * entries:
                counts = Counter(dict(counts.most_common(entries)))
    frequent = [pre_token for pre_token, _ in counts.most_common(entries)]
    lengths = pa.array(encoder.lengths(frequent), pa.int32())
    yield pa.record_batch(
        {"pre_token": pa.array(frequent, pa.binary()), "length": lengths}
    )
