"""Test set intersection sizes and their bitmap upper bound against built-in Python sets."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from linkrank.llm.arrays import lengths_to_offsets
from linkrank.llm.minhash import MinHash
from linkrank.llm.overlaps import SetBatch


@given(
    st.lists(st.frozensets(st.integers(0, 300), max_size=200), min_size=1, max_size=6)
)
def test_bitmap_bound_never_underestimates_overlap(sets):
    elements = np.array([element for members in sets for element in members], np.int64)
    batch = SetBatch(
        elements, lengths_to_offsets(np.array([len(members) for members in sets]))
    )
    left, right = np.indices((len(sets), len(sets))).reshape(2, -1)
    expected = [len(left_set & right_set) for left_set in sets for right_set in sets]
    assert batch.overlaps(left, right).tolist() == expected
    assert (batch.overlap_bounds(left, right) >= expected).all()


def test_bitmap_bound_prunes_pairs_just_below_threshold():
    sets = [np.append(np.arange(150), 150 + 25 * n + np.arange(25)) for n in range(500)]
    batch = SetBatch(np.hstack(sets), 175 * np.arange(501))
    left = np.arange(499)
    bounds = batch.overlap_bounds(left, left + 1)
    assert MinHash().reaches_threshold(bounds, 350 - bounds).mean() < 0.01
