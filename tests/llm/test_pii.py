"""Test the PII rules against reference regexes, and the CRF against brute force and held-out data.

All addresses, numbers, keys and names here are synthetic.
"""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import pii_segments, queries
from linkrank.llm.pii import PiiTagger, default_tagger, detect_pii, mask_pii
from linkrank.llm.pii_examples import generate_synthetic_examples
from linkrank.llm.pii_rules import Span, find_rule_spans
from linkrank.llm.semi_crf import OUTSIDE, LabelledBatch, Segments, SemiMarkovCrf
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a.@+- (é٣0",
    "1.2",
    ".255",
    ".256",
    "x@y.z",
    "4111 1111 1111 1111",
    "+44 20",
    "7946",
]


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [
                int(character)
                for character in reversed(match[0])
                if character.isdigit()
            ]
            luhn_sum = sum(
                sum(divmod(digit << index % 2, 10))
                for index, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert find_rule_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("seed", range(10))
def test_decoding_and_expected_counts_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    bounds = [
        (start, stop) for start, stop in combinations(range(6), 2) if stop - start <= 3
    ]
    segments = Segments(*np.array(bounds).T, np.arange(len(bounds))[None])
    crf = SemiMarkovCrf(rng.normal(-1, 2, (len(bounds), 2)), rng.normal(0, 2, (2, 2)))

    def enumerate_labellings(position: int, previous_kind: int | None):
        if position == 5:
            yield 0.0, []
            return
        yield from enumerate_labellings(position + 1, None)
        for row, (start, stop) in enumerate(bounds):
            for kind in range(2) if start == position else ():
                transition_score = (
                    0 if previous_kind is None else crf.transitions[previous_kind, kind]
                )
                for score, rest in enumerate_labellings(stop, kind):
                    yield score + transition_score + crf.weights[row, kind], [
                        (start, stop, kind),
                        *rest,
                    ]

    labellings = list(enumerate_labellings(0, None))
    assert crf.decode([segments]) == max(labellings)[1]
    normaliser = sum(np.exp(score) for score, _ in labellings)
    feature_counts = np.zeros((len(bounds), 2))
    transition_counts = np.zeros((2, 2))
    for score, entities in labellings:
        for start, stop, kind in entities:
            feature_counts[bounds.index((start, stop)), kind] += (
                np.exp(score) / normaliser
            )
        for left, right in zip(entities, entities[1:]):
            transition_counts[left[2], right[2]] += (
                np.exp(score) / normaliser * (left[1] == right[0])
            )
    no_entity_batch = LabelledBatch(
        segments, np.zeros(len(bounds), int), np.full(len(bounds), OUTSIDE)
    )
    for actual, expected in zip(
        crf.gradient(no_entity_batch), (feature_counts, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_precision_and_recall_on_held_out_sentences():
    examples = list(generate_synthetic_examples(1500, seed=1))
    tagged = default_tagger().tag([text for text, _ in examples])
    predicted = {(index, span) for index, spans in enumerate(tagged) for span in spans}
    expected = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize("starts_at_once", [1, 7, 100])
def test_entities_are_independent_of_window_boundaries(monkeypatch, starts_at_once):
    text = " ".join(text for text, _ in generate_synthetic_examples(40, seed=2))
    (expected,) = default_tagger().tag([text])
    monkeypatch.setattr(pii_segments, "_STARTS_AT_ONCE", starts_at_once)
    assert default_tagger().tag([text]) == [expected]
    assert len(expected) > 10


def test_memory_per_token_is_bounded_on_long_pii_like_text():
    tagger, peak_bytes = default_tagger(), []
    for n_tokens in (10_000, 50_000):
        tracemalloc.start()
        tagger.tag(["7," * (n_tokens // 2)])
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] - peak_bytes[0] < 60 * 40_000


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Our desk answers on (212) 555-0187 until noon.",
            [("telephone", "(212) 555-0187")],
        ),
        (
            "Write to kim [at] example [dot] org, too.",
            [("mailbox", "kim [at] example [dot] org")],
        ),
        ("Thanks to Dr. Robin Okafor for the notes.", [("name", "Robin Okafor")]),
        ("The form lists 078-05-1120 as theirs.", [("national_id", "078-05-1120")]),
        ("It was paid with 378282246310005 today.", [("account", "378282246310005")]),
        (
            "They moved to 742 Evergreen Avenue in May.",
            [("street", "742 Evergreen Avenue")],
        ),
        (
            "set api_key=9f86d081884c7d659a2feaa0 first",
            [("secret", "9f86d081884c7d659a2feaa0")],
        ),
        ("Parcel 4111111111111112 left on 2021-03-04 at 10:45 and cost $1,250.00.", []),
        ("Licensed under the Apache License, Version 2.0. See pages 112-118.", []),
    ],
)
def test_tags_handwritten_sentences(text, expected):
    (spans,) = default_tagger().tag([text])
    assert [(kind, text[start:stop]) for kind, start, stop in spans] == expected


def test_masks_pii_without_digits_or_at_signs(spark):
    # The password, key and email address are synthetic test data.
    masked_by_text = {
        "password: correcthorse": "password: [SECRET]",
        "set api_key=qHzRkWpLmXvTbNcYdJfGsAeU first": "set api_key=[SECRET] first",
        "Write to kim [AT] example [DOT] org, too.": "Write to [MAILBOX], too.",
        "Choose a password that is long.": "Choose a password that is long.",
    }
    result = mask_pii(make_documents_df(spark, list(enumerate(masked_by_text))))
    assert sorted(collect_rows(result.select("doc_id", "text"))) == list(
        enumerate(masked_by_text.values())
    )


def test_tagger_learns_names_without_honorifics():
    # The names are synthetic test data.
    names = map(
        " ".join, product(["Ana", "Bo", "Cem", "Dara"], ["Ito", "Lund", "Mora", "Nash"])
    )
    examples = [
        (f"{prefix}{name}{suffix}", [Span("name", len(prefix), len(prefix + name))])
        for name, prefix, suffix in product(
            names, ["we met ", "ask "], [" today.", " about it."]
        )
    ]
    tagger = PiiTagger.train(examples, epochs=20)
    assert tagger.tag(["we met Robin Okafor today.", "we met today."]) == [
        [("name", 7, 19)],
        [],
    ]


def test_training_warns_about_skipped_spans():
    with pytest.warns(UserWarning, match="left out 1 spans"):
        PiiTagger.train([("half a word", [Span("part", 0, 2), Span("part", 7, 11)])])


def test_candidates_include_all_spans_up_to_max_tokens():
    (segments,) = pii_segments.TokenTable(["plain words ,\n" * 10]).candidates()
    expected = [
        span
        for span in combinations(range(31), 2)
        if span[1] - span[0] <= pii_segments.MAX_TOKENS
    ]
    offset = segments.starts[0]
    assert list(zip(segments.starts - offset, segments.stops - offset)) == expected


def test_score_bound_pruning_preserves_best_labelling():
    texts = [
        generate_prose(3, 300),
        "",
        *(text for text, _ in generate_synthetic_examples(200, seed=3)),
    ]
    table = pii_segments.TokenTable(texts)
    trained_crf = default_tagger().field
    noise = (
        np.random.default_rng(0)
        .normal(0, 0.5, trained_crf.weights.shape)
        .astype(np.float32)
    )
    for crf in (
        trained_crf,
        SemiMarkovCrf(trained_crf.weights + noise, trained_crf.transitions + 1),
    ):
        expected, bound_cache = crf.decode(
            table.candidates()
        ), pii_segments.ScoreBoundCache(crf)
        # The second pass reads the upper bounds cached by the first.
        assert [crf.decode(table.candidates(bound_cache)) for _ in range(2)] == [
            expected
        ] * 2


def test_handles_edge_case_rows_overlapping_spans_and_conflicting_columns(spark):
    long_text = generate_prose(9, 30_000)
    masked_by_text = {
        "😀 kim@example.org, 415-555-0134": "😀 [EMAIL], [TELEPHONE]",
        "see +10.20.30.40@example.org now": "see [EMAIL] now",
        f"{long_text} 4111-1111-1111-1111": f"{long_text} [CARD]",
    }
    rows = [
        *make_edge_case_rows(),
        *enumerate([*masked_by_text, "a" * 200_000 + "@", "7" * 9000 + ".1.1.1"], 20),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    result = mask_pii(docs)
    assert result.dtypes == docs.dtypes
    expected = Counter(
        (doc_id, masked_by_text.get(text, text)) for doc_id, text in rows
    )
    assert Counter(collect_rows(result.select("doc_id", "text"))) == expected
    spans = dict(detect_pii(docs).select("doc_id", "spans").collect())
    assert (spans[1], spans[2], spans[20]) == (
        [],
        [],
        [("email", 2, 17), ("telephone", 19, 31)],
    )
    assert spans[21] == [("email", 4, 28), ("ip", 5, 16), ("phone", 4, 16)]
    assert detect_pii(make_documents_df(spark, [])).collect() == []


def test_personal_data_query_on_sample_data(spark, medium_crawl):
    texts = dict(read_table_rows(medium_crawl, "documents", "doc_id", "text"))
    result = collect_rows(queries.personal_data(spark, medium_crawl))
    assert sorted(row[0] for row in result) == sorted(texts)
    for doc_id, *counts, digest, spans in result:
        expected = find_reference_spans(texts[doc_id])
        serialised = ",".join(
            f"{kind}:{start}:{stop}" for kind, start, stop in expected
        )
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        ]
        assert digest == sha256(serialised.encode()).hexdigest()
        assert spans.startswith(serialised)
        # The CRF also detects access keys, and numbers the rules miss because another number follows.
        for kind, start, stop in re.findall(
            r"(\w+):(\d+):(\d+)", spans[len(serialised) :]
        ):
            value = texts[doc_id][int(start) : int(stop)]
            assert (
                re.fullmatch(r"\w{40}", value)
                if kind == "secret"
                else find_reference_spans(value)
            )
