"""Extract the main text of web pages using minimum-cut labelling.

Each block of a page is a graph node. ``block_classifier`` gives the log-odds that it is content,
which set its capacity from the source or to the sink. Smoothness edges connect it to the next
block and to its nearest siblings and cousins in the DOM. The minimum cut assigns all labels
jointly, so a short line between two paragraphs is kept while an isolated sentence among menus is
dropped.

Each page is processed within its input partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame

from linkrank.llm.block_classifier import (
    PRIOR_WEIGHTS,
    BlockFeatures,
    extract_block_features,
)
from linkrank.llm.html_blocks import Block, Element, parse_blocks
from linkrank.llm.min_cut import min_cut_source_side
from linkrank.llm.page_layout import PageLayout
from linkrank.llm.tasks import make_arrow_udf, sanitize_text

_CAPACITY_PER_LOG_ODDS = 100


@dataclass(frozen=True)
class BlockModel:
    """Classifier weights and edge cut costs, all in log-odds."""

    weights: BlockFeatures = PRIOR_WEIGHTS
    adjacent_edge: float = 0.3
    sibling_edge: float = 0.9
    cousin_edge: float = 0.1


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Add or replace ``text`` with the content blocks of the full ``html``, separated by blank lines.

    Character references are decoded, and whitespace and line breaks within a block collapse to one
    space. ``text`` is never null: it is empty if the page is null or has no content. Malformed HTML
    is parsed on a best-effort basis. Other columns pass through unchanged.
    """
    extract_udf = make_arrow_udf(pages.sparkSession, _main_texts, model, "STRING")
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


def extract_page_text(html: str, model: BlockModel = BlockModel()) -> str:
    """Extract the main text of a single page, as described in ``extract_main_text``."""
    blocks, elements = parse_blocks(html)
    layout = PageLayout(blocks, elements)
    log_odds = [
        sum(map(mul, model.weights, extract_block_features(block, layout)))
        for block in blocks
    ]
    content_mask = min_cut_source_side(
        list(map(_log_odds_to_capacity, log_odds)), _smoothness_edges(blocks, model)
    )
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _main_texts(model: BlockModel, pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(html, model) for html in pages.to_pylist()], pa.string()
    )


def _log_odds_to_capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_PER_LOG_ODDS)


def _smoothness_edges(
    blocks: Sequence[Block], model: BlockModel
) -> Iterator[tuple[int, int, int]]:
    """Yield edges to each block from the previous one and the last with its parent or grandparent."""
    capacities = [
        _log_odds_to_capacity(cost) for cost in (model.sibling_edge, model.cousin_edge)
    ]
    adjacent_capacity = _log_odds_to_capacity(model.adjacent_edge)
    last_index_by_ancestor: dict[tuple[int, Element], int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, adjacent_capacity
        ancestor = block.element
        for level, capacity in enumerate(capacities):
            if not (ancestor := ancestor.parent):
                break
            if (
                previous_index := last_index_by_ancestor.get((level, ancestor))
            ) is not None:
                yield previous_index, index, capacity
            last_index_by_ancestor[level, ancestor] = index
