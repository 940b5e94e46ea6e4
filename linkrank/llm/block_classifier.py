"""A logistic classifier that separates a page's content blocks from boilerplate.

Training is weakly supervised. Pages with article markup provide the block labels, and features
are extracted with semantic tags replaced by ``div``, so the model generalises to pages without
that markup. Fitting starts from prior weights, which are retained where the sample has no signal.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from linkrank.functions.draws import deterministic_uniform
from linkrank.llm.html_blocks import Block, parse_blocks
from linkrank.llm.page_layout import PARAGRAPH_TAGS, PageLayout
from linkrank.llm.tasks import make_arrow_udf, sanitize_text

SAMPLE_PAGES = 2_000

_LONG_BLOCK_CHARS = 300
_SENTENCE_ENDS = (".", "!", "?", "。", '"', "”")
_NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|cookies|privacy policy|subscribe|sign up)\b"
)
_CAPTION_PATTERN = re.compile(
    r"(advert(isement)?|sponsored|share( this)?|read more|\d* ?comments)\W*"
)
_SEMANTIC_TAGS = frozenset("article aside footer header main nav".split())
# Pages from the same site are highly correlated, so cap the effective sample size (in blocks).
_MAX_EFFECTIVE_SAMPLES = 300
_TRAINING_STEPS = 2_000


class BlockFeatures(NamedTuple):
    """A block's feature values in [0, 1], or the corresponding model weights in log-odds."""

    bias: float
    in_main: float
    in_furniture: float
    is_title: float
    is_main_paragraph: float
    length: float
    ends_sentence: float
    link_share: float
    has_notice_words: float
    is_widget_caption: float


PRIOR_WEIGHTS = BlockFeatures(
    bias=-3.0,
    in_main=4.5,
    in_furniture=-12.0,
    is_title=3.0,
    is_main_paragraph=0.5,
    length=1.5,
    ends_sentence=0.5,
    link_share=-4.5,
    has_notice_words=-1.5,
    is_widget_caption=-6.0,
)


def extract_block_features(block: Block, layout: PageLayout) -> BlockFeatures:
    text, link_share, element = block
    match_text = text.lower() if len(text) < _LONG_BLOCK_CHARS else ""
    return BlockFeatures(
        bias=1.0,
        in_main=element in layout.main,
        in_furniture=element in layout.furniture,
        is_title=element.tag == "h1",
        is_main_paragraph=element.tag in PARAGRAPH_TAGS and element in layout.main,
        length=min(1.0, math.log(len(text), _LONG_BLOCK_CHARS)),
        ends_sentence=text.endswith(_SENTENCE_ENDS),
        link_share=link_share,
        has_notice_words=bool(_NOTICE_PATTERN.search(match_text)),
        is_widget_caption=bool(_CAPTION_PATTERN.fullmatch(match_text)),
    )


def train_block_weights(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> BlockFeatures:
    """Fit maximum a posteriori weights on the ``html`` of about ``sample_pages`` distinct pages.

    Features are rounded to one decimal place and aggregated on the executors, which bounds the
    data collected to the driver.
    """
    examples_udf = make_arrow_udf(
        pages.sparkSession, _labelled_blocks, None, "ARRAY<ARRAY<DOUBLE>>"
    )
    is_sampled = deterministic_uniform(0, "html") < sample_pages / max(pages.count(), 1)
    sample = pages.select("html").filter(is_sampled).distinct()
    examples = sample.select(
        explode(examples_udf(sanitize_text("html"))).alias("example")
    )
    example_counts = sorted(examples.groupBy("example").count().collect())
    weights = prior = np.array(PRIOR_WEIGHTS)
    if example_counts:
        rows, counts = map(np.array, zip(*example_counts))
        labels, features = rows[:, 0], rows[:, 1:]
        sample_weights = counts * min(1.0, _MAX_EFFECTIVE_SAMPLES / counts.sum())
        lipschitz_bound = 1 + sample_weights @ (features**2).sum(axis=1) / 4
        for _ in range(_TRAINING_STEPS):
            errors = 1 / (1 + np.exp(-features @ weights)) - labels
            weights = (
                weights
                - (sample_weights * errors @ features + weights - prior)
                / lipschitz_bound
            )
    return BlockFeatures(*weights.tolist())


def _labelled_blocks(_: None, pages: pa.Array) -> pa.Array:
    return pa.array(
        map(_extract_page_examples, pages.to_pylist()), pa.list_(pa.list_(pa.float64()))
    )


def _extract_page_examples(html: str) -> list[list[float]]:
    """Return each block's label and features, or ``[]`` if the main content is not an article."""
    blocks, elements = parse_blocks(html)
    semantic_layout = PageLayout(blocks, elements)
    content = semantic_layout.main - semantic_layout.furniture
    if not any(
        element.tag == "article" and element.parent not in content
        for element in content
    ):
        return []
    for element in elements:
        element.tag = "div" if element.tag in _SEMANTIC_TAGS else element.tag
    plain_layout = PageLayout(blocks, elements)
    rows = [
        (block.element in content, *extract_block_features(block, plain_layout))
        for block in blocks
    ]
    return np.round(rows, 1).tolist()
