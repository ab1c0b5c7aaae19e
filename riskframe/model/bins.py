"""Feature binning: candidate split thresholds, computed once per model fit."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.model.matrix import MAX_FEATURE_VALUE, MISSING_SENTINEL, encode_matrix
from riskframe.operators.batches import (
    as_lists,
    to_transposed_matrix,
    map_batches,
    transpose_contiguous,
)
from riskframe.operators.sampling import sample_exact

Edges = list[list[float]]

_LAST_EDGE = 2 * MAX_FEATURE_VALUE


def _count_values(batch: pa.RecordBatch, raw: bool) -> dict:
    encoded = (
        encode_matrix(col) if raw else col
        for col in to_transposed_matrix(batch["values"])
    )
    rounded = (np.float32(np.rint(col * 1e9) / 1e9) for col in encoded)
    values, counts = zip(
        *(np.unique(col, return_counts=True) for col in rounded), strict=True
    )
    return {
        "feature": range(len(values)),
        "values": as_lists(values),
        "counts": as_lists(counts),
    }


def _compute_upper_edges(value_counts: pa.Table, max_bins: int) -> np.ndarray:
    batch_values, batch_counts = (
        value_counts[name].combine_chunks().flatten() for name in ("values", "counts")
    )
    values, inverse = np.unique(np.asarray(batch_values, float), return_inverse=True)
    edges = np.append((values[:-1] + values[1:]) / 2, _LAST_EDGE)
    if len(values) <= max_bins:
        return edges
    counts = np.bincount(inverse, batch_counts).astype(np.int64)
    quantiles = (np.cumsum(counts) - counts) * (max_bins - 1) // counts.sum()
    bins = np.where(values < MISSING_SENTINEL / 2, -1, quantiles)
    return edges[np.diff(bins, append=max_bins) > 0]


def fit_edges(
    rows: DataFrame,
    num_features: int,
    max_bins: int,
    sample_rows: int,
    seed: int,
    raw: bool = False,
) -> Edges:
    """Compute each feature's upper bin edges from rows with a ``key`` and encoded ``values``.

    Low-cardinality features get one bin per value; others get a missing-value bin plus bins at
    exact quantiles of a deterministic sample. Edges are midpoints between adjacent values, which
    are rounded first so that floating-point summation order cannot affect them.
    If ``raw`` is set, values are encoded here, which is cheaper than encoding them in SQL.
    """

    def compute_feature_edges(value_counts: pa.Table) -> pa.Table:
        edges = as_lists([_compute_upper_edges(value_counts, max_bins)])
        return pa.table({"feature": value_counts["feature"][:1], "edges": edges})

    sample_df = sample_exact(rows, "key", sample_rows, seed).select("values")
    schema = "feature int, values array<float>, counts array<bigint>"
    counts = map_batches(sample_df, partial(_count_values, raw=raw), schema).groupBy(
        "feature"
    )
    edges_by_feature = dict(
        counts.applyInArrow(
            compute_feature_edges, "feature int, edges array<double>"
        ).collect()
    )
    return [edges_by_feature[feature] for feature in range(num_features)]


def encode_bins(values: np.ndarray, edges: Edges) -> pa.Array:
    """Bin a feature-major matrix (NaN means missing) and pack each row's bin indices as bytes."""
    bins = np.empty(values.shape, np.min_scalar_type(max(map(len, edges)) - 1))
    for feature, bin_edges in enumerate(edges):
        encoded = encode_matrix(values[feature])
        bins[feature] = (
            np.searchsorted(bin_edges, encoded)
            if len(bin_edges) > 2
            else encoded > bin_edges[0]
        )
    row_type = pa.binary(len(bins) * bins.itemsize)
    rows = pa.Array.from_buffers(
        row_type, bins.shape[1], [None, pa.py_buffer(bins.T.copy())]
    )
    return rows.cast(pa.binary())


def merge_edges(edge_sets: Sequence[Edges]) -> Edges:
    """Union the edges per feature, so each merged bin lies within one bin of every input set."""
    return [
        sorted(set().union(*feature_edges))
        for feature_edges in zip(*edge_sets, strict=True)
    ]


class BinDecoder:
    """Decodes :func:`encode_bins` rows, mapping ``features`` from ``stored`` to coarser ``edges``."""

    def __init__(self, stored: Edges, edges: Edges, features: Sequence[int]):
        self._width = len(stored)
        self._features = list(features)
        self._number = np.min_scalar_type(
            max(len(edges[feature]) for feature in features) - 1
        )
        self._coarser = {
            feature: np.searchsorted(edges[feature], stored[feature]).astype(
                self._number
            )
            for feature in features
            if edges[feature] != stored[feature]
        }

    def __call__(self, rows: Sequence[bytes]) -> np.ndarray:
        """Return a matrix of bin indices with one row per feature."""
        flat = np.frombuffer(b"".join(rows), f"u{len(rows[0]) // self._width}")
        stored_bins = transpose_contiguous(flat.reshape(len(rows), self._width))
        bins = np.empty((len(self._features), len(rows)), self._number)
        for feature_bins, feature in zip(bins, self._features, strict=True):
            bin_map = self._coarser.get(feature)
            feature_bins[:] = (
                stored_bins[feature]
                if bin_map is None
                else bin_map.take(stored_bins[feature])
            )
        return bins
