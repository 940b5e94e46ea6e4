"""Deep-shallow string sorting, following Manzini and Ferragina (2004).

Multikey quicksort orders the strings by their leading bytes. Groups still tied at that shallow
depth have long common prefixes, and are sorted with a blind trie using one comparison per string.
"""

from __future__ import annotations

import numpy as np

from linkrank.llm.arrays import WORD_BYTES, concat_ranges

SHALLOW_BYTES = 64


def sort_strings(
    strings: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix.

    Returns the sorted row indices, and the longest common prefix (LCP) length of each row with its
    predecessor, which is -1 for the first. For suffixes, these are the suffix and LCP arrays.
    """
    num_rows, width = strings.shape
    depth = min(width, shallow_bytes)
    prefixes = np.pad(strings[:, :depth], ((0, 0), (0, -depth % WORD_BYTES)))
    order, tied_ranges = _multikey_quicksort(
        np.ascontiguousarray(prefixes).view(">u8").astype(np.uint64)
    )
    if depth < width:
        data, rows = strings.tobytes(), order.tolist()
        for start, stop in tied_ranges:
            rows[start:stop] = _blind_trie_order(data, width, rows[start:stop])
        order = np.array(rows, np.int64)
    sorted_strings = strings[order]
    mismatches = np.ones((num_rows, width + 1), bool)
    mismatches[1:, :width] = sorted_strings[1:] != sorted_strings[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[:1] = -1
    return order, lcp


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the sort order of the rows of ``keys``, and the ranges of equal rows in that order.

    Each iteration applies a three-way partition to all unsorted ranges at once, using a pivot from
    each range's current column. Only the partition equal to the pivot advances to the next column.
    """
    rng = np.random.default_rng(0)
    order, tied_ranges = np.arange(len(keys)), []
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    while True:
        is_tied = (sizes > 1) & (columns == keys.shape[1])
        tied_ranges += zip(starts[is_tied].tolist(), (starts + sizes)[is_tied].tolist())
        is_unsorted = (sizes > 1) & ~is_tied
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        columns = columns[is_unsorted]
        if not len(starts):
            return order, tied_ranges
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, np.repeat(columns, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], columns], sizes)
        sides = (values >= pivots).astype(np.int64) + (values > pivots)
        partition_ids = np.repeat(3 * np.arange(len(starts)), sizes) + sides
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        columns = (columns[:, None] + (0, 1, 0)).ravel()


def _blind_trie_order(data: bytes, width: int, rows: list[int]) -> list[int]:
    """Sort ``rows``, which index the strings of ``width`` bytes concatenated in ``data``.

    An internal node is a (depth, children) tuple, with children keyed by their byte at that depth;
    skipped bytes are not stored. A leaf is a list of rows with equal strings.
    """
    root: dict[int, tuple | list] = {0: rows[:1]}
    for row in rows[1:]:
        string = data[row * width : (row + 1) * width]
        node = root[0]
        while type(node) is tuple:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        # Blind search reaches a leaf that has the longest common prefix with this string.
        leaf_string = data[node[0] * width : (node[0] + 1) * width]
        if leaf_string == string:
            node.append(row)
            continue
        diff_bits = int.from_bytes(string, "big") ^ int.from_bytes(leaf_string, "big")
        lcp = width - (diff_bits.bit_length() + 7) // 8
        children, byte = root, 0
        while type(node := children[byte]) is tuple and node[0] < lcp:
            children, byte = node[1], string[node[0]]
        if type(node) is tuple and node[0] == lcp:
            node[1][string[lcp]] = [row]
        else:
            children[byte] = (lcp, {leaf_string[lcp]: node, string[lcp]: [row]})
    sorted_rows, stack = [], [root[0]]
    while stack:
        if type(node := stack.pop()) is list:
            sorted_rows += node
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return sorted_rows
