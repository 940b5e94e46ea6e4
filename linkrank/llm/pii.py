"""Detect and mask personally identifiable information (PII).

Rules detect email addresses, IP addresses, card numbers and international phone numbers, and always
take precedence. A semi-Markov conditional random field (CRF) adds what the rules miss, such as local
phone numbers, obfuscated addresses, access keys and names. It scores whole candidate segments and
predicts their boundaries and entity types jointly.

The model has a fixed size and is broadcast, so texts are tagged without a shuffle.
Every row gets a result, and other columns are preserved unless an output column has the same name.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from linkrank.llm.pii_examples import Example, generate_synthetic_examples
from linkrank.llm.pii_rules import RULE_PREFILTER_PATTERN, Span, find_rule_spans
from linkrank.llm.pii_segments import MAX_TOKENS, ScoreBoundCache, TokenTable
from linkrank.llm.semi_crf import OUTSIDE, LabelledBatch, Segments, SemiMarkovCrf
from linkrank.llm.tasks import CHUNK_BYTES, make_arrow_udf, sanitize_text

TRAINING_EXAMPLES = 6_000

_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, stop: INT>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})
_EXAMPLES_PER_BATCH = 64
# Token-dense text needs tens of bytes of working memory per input byte.
_TAGGING_CHUNK_BYTES = CHUNK_BYTES // 4


def detect_pii(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``stop`` of each match in ``text``.

    Offsets are in code points and ``stop`` is exclusive. Rule matches come first and may overlap
    each other; ``tagger`` spans never overlap another span. Each group is ordered by kind, then by
    start. Null or empty text has no spans.
    """
    tagger = tagger or default_tagger()
    detect_udf = make_arrow_udf(
        docs.sparkSession, _span_lists, tagger, _SPANS_SCHEMA, _TAGGING_CHUNK_BYTES
    )
    return docs.withColumn("spans", detect_udf(sanitize_text()))


def mask_pii(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, and null text stays null.
    """
    tagger = tagger or default_tagger()
    mask_udf = make_arrow_udf(
        docs.sparkSession, _masked_texts, tagger, "STRING", _TAGGING_CHUNK_BYTES
    )
    return docs.withColumn(
        "text", when(col("text").isNotNull(), mask_udf(sanitize_text()))
    )


@dataclass(frozen=True)
class PiiTagger:
    """A trained semi-Markov CRF and the entity types it predicts."""

    kinds: tuple[str, ...]
    field: SemiMarkovCrf

    @classmethod
    def train(cls, examples: Sequence[Example], epochs: int = 3) -> PiiTagger:
        """Train a tagger on short labelled texts.

        Spans that are not token-aligned or exceed ``MAX_TOKENS`` tokens are skipped with a warning.
        """
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("the examples have no spans to learn from")
        batches = [
            _build_labelled_batch(examples[start : start + _EXAMPLES_PER_BATCH], kinds)
            for start in range(0, len(examples), _EXAMPLES_PER_BATCH)
        ]
        return cls(kinds, SemiMarkovCrf.fit(batches, len(kinds), epochs))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted entity spans for each text, in order."""
        tokens = TokenTable(texts)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for start_token, stop_token, kind_idx in self.field.decode(
            tokens.candidates(self._ceilings)
        ):
            offsets = int(tokens.starts[start_token]), int(tokens.stops[stop_token - 1])
            spans_by_text[tokens.texts[start_token]].append(
                Span(self.kinds[kind_idx], *offsets)
            )
        return spans_by_text

    @cached_property
    def _ceilings(self) -> ScoreBoundCache:
        return ScoreBoundCache(self.field)


@cache
def default_tagger() -> PiiTagger:
    """Return a tagger trained deterministically on ``TRAINING_EXAMPLES`` synthetic sentences."""
    return PiiTagger.train(list(generate_synthetic_examples(TRAINING_EXAMPLES)))


def _build_labelled_batch(
    examples: Sequence[Example], kinds: Sequence[str]
) -> LabelledBatch:
    tokens = TokenTable([text for text, _ in examples])
    starts, stops, features = map(np.hstack, zip(*tokens.candidates()))
    gold_labels = {
        (example_idx, span.start, span.stop): kinds.index(span.kind)
        for example_idx, (_, spans) in enumerate(examples)
        for span in spans
    }
    sequence_ids = tokens.texts[starts]
    span_keys = zip(
        sequence_ids.tolist(),
        tokens.starts[starts].tolist(),
        tokens.stops[stops - 1].tolist(),
    )
    labels = np.array([gold_labels.get(key, OUTSIDE) for key in span_keys], np.int64)
    if n_skipped := len(gold_labels) - np.count_nonzero(labels != OUTSIDE):
        warnings.warn(
            f"left out {n_skipped} spans that are not runs of up to {MAX_TOKENS} tokens"
        )
    base_offsets = starts[np.searchsorted(sequence_ids, sequence_ids)]
    return LabelledBatch(
        Segments(starts - base_offsets, stops - base_offsets, features),
        sequence_ids,
        labels,
    )


def _iter_detections(
    tagger: PiiTagger, texts: pa.Array
) -> Iterable[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans of each text with at least one span."""
    strings = texts.to_pylist()
    may_match = pc.match_substring_regex(texts, RULE_PREFILTER_PATTERN).to_pylist()
    for row, (text, model_spans) in enumerate(zip(strings, tagger.tag(strings))):
        rule_spans = find_rule_spans(text) if may_match[row] else []
        if not rule_spans and not model_spans:
            continue
        is_covered = np.zeros(len(text), bool)
        for span in rule_spans:
            is_covered[span.start : span.stop] = True
        extra_spans = [
            span for span in model_spans if not is_covered[span.start : span.stop].any()
        ]
        yield row, text, rule_spans + sorted(extra_spans)


def _span_lists(tagger: PiiTagger, texts: pa.Array) -> pa.Array:
    spans_by_row = {row: spans for row, _, spans in _iter_detections(tagger, texts)}
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], pa.list_(_SPAN_TYPE)
    )


def _masked_texts(tagger: PiiTagger, texts: pa.Array) -> pa.Array:
    has_pii = np.zeros(len(texts), bool)
    masked_texts = []
    for row, text, spans in _iter_detections(tagger, texts):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.stop)
        has_pii[row] = True
        masked_texts.append("".join(parts) + text[cursor:])
    return pc.replace_with_mask(
        texts, pa.array(has_pii), pa.array(masked_texts, texts.type)
    )
