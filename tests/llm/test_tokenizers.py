"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

from __future__ import annotations

import random
import string
from collections import Counter
from functools import cache
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkrank.llm import bpe, queries
from linkrank.llm.arrays import flatten_to_bytes
from linkrank.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_path
from linkrank.llm.token_counts import (
    LengthTable,
    PreTokenEncoder,
    TokenCounter,
    count_tokens,
)
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"

FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0   　▁'''stmdSa1٣²!.é中😀\0",
    *["re", "ve", "ll", "aaaaaaa", "the", "<|endoftext|>", "<|endof", "<s>", "</s>"],
]
TEXTS = st.lists(
    st.one_of(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text())
)


@cache
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec.from_file(tokenizer_path(BYTE_TOKENIZER))


@cache
def library(name: str) -> Tokenizer | SentencePieceProcessor:
    path = tokenizer_path(name)
    return (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else SentencePieceProcessor(path)
    )


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    if name.endswith(".json"):
        return library(name).encode(text or "", add_special_tokens=False).ids
    return library(name).encode(text or "")


@cache
def counter(name: str) -> TokenCounter:
    encoder = PreTokenEncoder(tokenizer_path(name))
    frequent_pre_tokens = [b" the", b" a", b" ", b" a\0"]
    table = LengthTable(
        pa.array(frequent_pre_tokens), np.array(encoder.lengths(frequent_pre_tokens))
    )
    return TokenCounter(encoder, table, cache_bytes=5_000)


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_bpe_encoding_matches_reference_and_round_trips(texts):
    ids = codec().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encode_with_reference_tokenizer(BYTE_TOKENIZER, text) for text in texts
    ]
    assert codec().decode(ids).to_pylist() == texts


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_token_ids_are_independent_of_word_chunk_size(texts, chunk_bytes):
    with patch.object(bpe, "_PIECE_BYTES", chunk_bytes):
        ids = codec().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encode_with_reference_tokenizer(BYTE_TOKENIZER, text) for text in texts
    ]


@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, "ACGT", "01", "-=", "中文字", "a"]
)
def test_long_word_needs_few_merge_rounds(alphabet):
    word = " " + "".join(random.Random(0).choices(alphabet, k=100_000))
    with patch.object(
        bpe, "_without_overlaps", wraps=bpe._without_overlaps
    ) as merge_round_spy:
        ids = codec().encode(pa.array([word]))
    assert ids.to_pylist() == [encode_with_reference_tokenizer(BYTE_TOKENIZER, word)]
    assert merge_round_spy.call_count < 300


@settings(deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 255), st.integers(0, 50_300)))))
def test_decoding_arbitrary_ids_matches_reference(id_lists):
    expected = library(BYTE_TOKENIZER).decode_batch(id_lists, skip_special_tokens=False)
    assert (
        codec().decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


@pytest.mark.parametrize("name", [PIECE_TOKENIZER, BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_two_tier_token_count_matches_reference(name, texts):
    counts = counter(name).count(pa.array(texts, pa.string())).to_pylist()
    assert counts == [
        len(encode_with_reference_tokenizer(name, text)) for text in texts
    ]


def test_length_table_lookup_has_no_false_matches():
    present = [b" %d" % number for number in range(1000)] + [b"x" * 15, b"y" * 8]
    absent = [b" 1000", b" 1\0", b"x" * 14, b"x" * 16, b"x" * 300, b"y" * 8 + b"\0"]
    lengths = np.arange(len(present)) % 16
    actual = LengthTable(pa.array(present), lengths).look_up(
        *flatten_to_bytes(pa.array(present + absent))
    )
    assert actual.tolist() == [*lengths, *[-1] * len(absent)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(tokenizer_path(WORD_TOKENIZER))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (8, generate_prose(8, 9000).replace(" ", "").replace(".", "")),
        (9, " " * 9999),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "n_tokens", lit("old")
    )
    counts_df = count_tokens(docs, tokenizer_path(PIECE_TOKENIZER), table_entries=50)
    result = bpe.decode(bpe.encode(counts_df, codec()), codec())
    assert result.columns == [*docs.columns, "token_ids", "decoded"]
    actual = collect_rows(
        result.select("doc_id", "text", "n_tokens", "token_ids", "decoded")
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for _, text, n_tokens, ids, decoded in actual:
        assert n_tokens == len(encode_with_reference_tokenizer(PIECE_TOKENIZER, text))
        assert (ids, decoded) == (
            encode_with_reference_tokenizer(BYTE_TOKENIZER, text),
            text or "",
        )


def test_invalid_utf8_becomes_replacement_characters(spark):
    docs = spark.range(1).select(lit(b"ab\xff c\xe2\x82").cast("string").alias("text"))
    assert bpe.round_trip(docs, codec()).first()["decoded"] == "ab� c�"


def test_handles_empty_input(spark):
    counts_df = count_tokens(
        make_documents_df(spark, []), tokenizer_path(PIECE_TOKENIZER)
    )
    assert bpe.round_trip(counts_df, codec()).collect() == []


def test_queries_on_sample_data_match_reference_without_shuffle(spark, small_crawl):
    expected_encodings, expected_counts = [], []
    for doc_id, text in sorted(
        read_table_rows(small_crawl, "documents", "doc_id", "text")
    ):
        ids, n_tokens = encode_with_reference_tokenizer(BYTE_TOKENIZER, text), len(
            encode_with_reference_tokenizer(PIECE_TOKENIZER, text)
        )
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        ]
        expected_encodings.append((doc_id, len(ids), *digests))
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 4096))
    for query, expected in (
        (queries.bpe_round_trip, expected_encodings),
        (queries.token_counts, expected_counts),
    ):
        result = query(spark, small_crawl)
        assert sorted(collect_rows(result)) == expected
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
