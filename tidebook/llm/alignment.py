"""Longest common subsequence (LCS) in linear space (Hirschberg, "A linear space algorithm for computing maximal
common subsequences", 1975), with each DP table row stored as an integer bit vector (Crochemore, Iliopoulos, Pinzon
and Reid, "A fast and practical bit-vector algorithm for the longest common subsequence problem", 2001).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import lru_cache
from itertools import compress
from os.path import commonprefix

import numpy as np


def compute_lcs_mask(left: Sequence[Hashable], right: Sequence[Hashable]) -> np.ndarray:
    """Return a boolean mask of the items in `left` that form a longest common subsequence with `right`."""
    common_items = set(left).intersection(right)
    mask = np.fromiter((item in common_items for item in left), bool, len(left))
    if common_items:
        mask[mask.copy()] = _align(
            list(compress(left, mask)), [item for item in right if item in common_items]
        )
    return mask


def _align(left: list, right: list) -> np.ndarray:
    """Match the common prefix and suffix, then divide the remainder at the optimal split and recurse."""
    mask = np.ones(len(left), bool)
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) > 1:
        mid = len(left) // 2
        split = np.argmax(
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        half_masks = [
            compute_lcs_mask(left[:mid], right[:split]),
            compute_lcs_mask(left[mid:], right[split:]),
        ]
        mask[prefix_len : prefix_len + len(left)] = np.concatenate(half_masks)
    elif left:
        mask[prefix_len] = left[0] in right
    return mask


def _compute_lcs_lengths(left: list, right: list) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    positions = defaultdict(list)
    for position, item in enumerate(right):
        positions[item].append(position)

    @lru_cache(maxsize=256)
    def get_match_mask(item: Hashable) -> int:
        return sum(1 << position for position in positions[item])

    # A 0 bit marks a position where the LCS length increases.
    row = all_ones = (1 << len(right)) - 1
    for item in left:
        if matched_bits := row & get_match_mask(item):
            row = (row + matched_bits | row - matched_bits) & all_ones
    increments = np.frombuffer(
        (row ^ all_ones).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.cumsum(
            np.unpackbits(increments, bitorder="little")[: len(right)], dtype=np.int64
        ),
    )
