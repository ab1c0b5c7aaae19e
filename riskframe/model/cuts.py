"""Histogram-based split finding for tree nodes."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from riskframe.model.bins import Edges
from riskframe.model.histograms import Split


class Cut(NamedTuple):
    """A candidate split. ``left`` sums the row count, gradient and hessian through ``last_bin``."""

    gain: float
    feature: int
    last_bin: int
    left: np.ndarray


class SplitFinder:
    """Finds splits in count, gradient and hessian histograms concatenated across features."""

    def __init__(self, edges: Edges, min_leaf_rows: int):
        self.edges = edges
        self._min_leaf_rows = max(min_leaf_rows, 1)
        self.starts = list(accumulate(map(len, edges), initial=0))

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        """Return the node's total row count, gradient and hessian."""
        return histogram[:, : self.starts[1]].sum(axis=1)

    def best(self, histogram: np.ndarray, features: Sequence[int]) -> Cut | None:
        """Return the split that most reduces weighted squared error (first on ties), or None."""
        totals = self.totals(histogram)[:, None]
        left = histogram.copy()
        # Subtract the totals at each feature boundary to reset the cumulative sum.
        left[:, self.starts[1:-1]] -= totals
        np.cumsum(left, axis=1, out=left)
        min_child_rows = np.minimum(left[0], totals[0] - left[0])
        valid_bins = np.flatnonzero(
            (histogram[0] > 0) & (min_child_rows >= self._min_leaf_rows)
        )
        left_sums = left[1:].take(valid_bins, axis=1)
        right_sums = totals[1:] - left_sums
        gains = np.zeros(self.starts[-1])
        step_diff = left_sums[0] / left_sums[1] - right_sums[0] / right_sums[1]
        gains[valid_bins] = (
            step_diff * step_diff * (left_sums[1] * right_sums[1] / totals[2])
        )
        feature = features[
            np.maximum.reduceat(gains, self.starts[:-1])[features].argmax()
        ]
        start, end = self.starts[feature : feature + 2]
        last_bin = int(gains[start:end].argmax())
        gain = gains[start + last_bin]
        return (
            Cut(gain, feature, last_bin, left[:, start + last_bin].copy())
            if gain
            else None
        )

    def centred(self, split: Split, root: np.ndarray) -> Split:
        """Move the split to the midpoint of the empty bins that follow it in the root histogram."""
        edges = self.edges[split.feature]
        start = self.starts[split.feature]
        non_empty = np.flatnonzero(
            root[0, start + split.last_bin + 1 : start + len(edges)]
        )
        midpoint = (
            edges[split.last_bin] + edges[split.last_bin + 1 + non_empty[0]]
        ) / 2
        return split._replace(last_bin=bisect_right(edges, midpoint) - 1)
