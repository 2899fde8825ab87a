"""Longest common subsequence (LCS) of integer sequences in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left`, in ascending order, of a longest common subsequence of `left` and `right`."""
    common_values = set(left).intersection(right)
    left_indices = [index for index, value in enumerate(left) if value in common_values]
    if not left_indices:
        return []
    lcs_indices = _align(
        *(
            np.array([value for value in values if value in common_values])
            for values in (left, right)
        )
    )
    return [left_indices[index] for index in lcs_indices]


def _align(left: np.ndarray, right: np.ndarray) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left_mid = left[prefix_len : len(left) - suffix_len]
    right_mid = right[prefix_len : len(right) - suffix_len]
    if len(left_mid) <= 1 or not len(right_mid):
        mid_indices = [0] if len(left_mid) and left_mid[0] in right_mid else []
    else:
        half = len(left_mid) // 2
        split = np.argmax(
            _lcs_lengths(left_mid[:half], right_mid)
            + _lcs_lengths(left_mid[half:][::-1], right_mid[::-1])[::-1]
        )
        mid_indices = _align(left_mid[:half], right_mid[:split]) + [
            half + i for i in _align(left_mid[half:], right_mid[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in mid_indices),
        *range(len(left) - suffix_len, len(left)),
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_len] != right[:min_len])
    return int(mismatches[0]) if len(mismatches) else min_len


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value)), out=row[1:]
        )
    return row
