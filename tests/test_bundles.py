"""Tests comparing bundled and unbundled feature bins on synthetic data."""

import pickle
from itertools import accumulate

import numpy as np
import pytest

from riskframe.model.histograms import Round, Split, blocks_of

ROWS = 20_000


def make_blocks(bins, sizes):
    offsets = list(accumulate(sizes, initial=0))
    rows = [(key, key % 3 == 0, 0.0, key) for key in range(bins.shape[1])]
    return list(blocks_of(rows, lambda keys: bins[:, keys], offsets)), offsets


def test_cached_binary_features_use_a_fraction_of_a_byte_per_value():
    bins = np.random.default_rng(0).integers(2, size=(400, ROWS), dtype=np.uint8)
    blocks, _ = make_blocks(bins, [2] * 400)
    assert len(pickle.dumps(blocks)) < bins.size / 3


@pytest.mark.parametrize("most_bins", [256, 300])
def test_bundled_histograms_match_per_feature_histograms(most_bins):
    sizes = [1, most_bins, 2, 3, 1, 16, 16, 255, 2, 128, 7, 2, 2]
    rng = np.random.default_rng(1)
    dtype = np.min_scalar_type(most_bins - 1)
    bins = np.array([rng.integers(size, size=ROWS) for size in sizes], dtype)
    [block], offsets = make_blocks(bins, sizes)
    assert all(
        np.array_equal(block.bins[feature], column)
        for feature, column in enumerate(bins)
    )

    splits = [Split(0, 5, 6, 1, 2), Split(2, 1, 99, 3, 4), Split(1, 4, 0, 5, 6)]
    leaf_ids = np.where(bins[5] <= 6, 5, np.where(bins[1] <= 99, 3, 4))
    nodes = [4, 6, 5]
    [level] = Round(offsets, [1, 1], 2 * ROWS, [], 1, 0, 0)._of_partition(
        splits, nodes, [block]
    )
    row_stats = np.ones(ROWS), block.labels - 0.5, np.full(ROWS, 0.25)
    for node, sums in zip(nodes, level.sums, strict=True):
        for actual, stat in zip(sums, row_stats, strict=True):
            weights = stat * (leaf_ids == node)
            expected = [
                np.bincount(column, weights, size)
                for column, size in zip(bins, sizes, strict=True)
            ]
            assert np.array_equal(actual, np.concatenate(expected))
