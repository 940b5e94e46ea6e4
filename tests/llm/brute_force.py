"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Row


def remove_repeated_spans(rows: Sequence[Row], window_size: int) -> list[tuple]:
    """Return the document ID, retained bytes and removed byte ranges for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        runs = groupby(range(len(text)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                retained_bytes,
                tuple((run[0], run[-1] + 1) for run in removed_runs),
            )
        )
    return results


def get_shingles(text: str | None, shingle_size: int) -> frozenset[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_near_duplicate_components(
    rows: Sequence[Row], shingle_size: int, threshold_pct: int = 80
) -> list[list[int]]:
    """Return the row indices of each connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        sizes = len(left), len(right)
        if (
            labels[i] != labels[j]
            and 100 * min(sizes) >= threshold_pct * max(sizes) > 0
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                sum(sizes) - intersection_size
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    components = defaultdict(list)
    for row_index, label in enumerate(labels):
        components[label].append(row_index)
    return list(components.values())


def assign_near_duplicate_groups(
    rows: Sequence[Row], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return each row's ID, shingle count, minimum ID in its component and whether it is kept."""
    results = []
    for component in find_near_duplicate_components(rows, shingle_size, threshold_pct):
        members = [rows[row_index] for row_index in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        for doc_id, text in members:
            results.append(
                (
                    doc_id,
                    len(get_shingles(text, shingle_size)),
                    min_doc_id,
                    doc_id == min_doc_id,
                )
            )
    return results
