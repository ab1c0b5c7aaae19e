"""Population stability index (PSI): per-feature distribution drift from baseline to new rows."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_null
from riskframe.functions.sql import aliased_columns
from riskframe.operators.batches import as_lists, to_transposed_matrix, map_batches
from riskframe.operators.ranking import RANGE_COL, sum_before
from riskframe.operators.sampling import SEED
from riskframe.sources.tables import small_table

BINS = 10
# Relative tolerance at bin edges, so that rounding error cannot move a value to another bin.
_TOLERANCE = 1e-9
_SMOOTHING = "0.5D"
# Range boundaries are sampled. They only narrow the search; the results are exact regardless.
_NUM_RANGES = 500
_SAMPLE_ROWS = 5_000


def _compute_range_boundaries(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Compute finite boundaries that split each feature into ranges of roughly equal count."""
    sample = rows.sample(min(_SAMPLE_ROWS / max(rows.count(), 1), 1.0), SEED)
    stride_filter = f"(value, at) -> at % {max(_SAMPLE_ROWS // _NUM_RANGES, 1)} = 0"
    boundaries_df = (
        sample.selectExpr("posexplode(values) AS (place, value)")
        .groupBy("place")
        .agg(
            *aliased_columns(
                sampled=f"sort_array(collect_list({finite_or_null('value')}))"
            )
        )
        .selectExpr("place", f"array_distinct(filter(sampled, {stride_filter}))")
    )
    boundaries = dict(boundaries_df.collect())
    return [
        np.unique(boundaries.get(feature_index, [])) for feature_index in range(width)
    ]


def _sort_into_ranges(
    values: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted finite values and the offsets that delimit each range."""
    sorted_values = np.sort(values[np.isfinite(values)])
    return sorted_values, np.concatenate(
        [[0], np.searchsorted(sorted_values, points), [len(sorted_values)]]
    )


def _range_sizes(batch: pa.RecordBatch, points: Sequence[np.ndarray]) -> dict:
    sizes = [
        np.diff(offsets)
        for _, offsets in map(
            _sort_into_ranges, to_transposed_matrix(batch["values"]), points
        )
    ]
    return {"place": range(len(sizes)), "sizes": as_lists(sizes)}


def _value_counts_in_ranges(
    batch: pa.RecordBatch, points: Sequence[np.ndarray], wanted: Sequence
) -> dict:
    """Return the value counts for each (feature index, range index) pair in ``wanted``."""
    feature_ranges = list(
        map(_sort_into_ranges, to_transposed_matrix(batch["values"]), points)
    )
    value_counts = []
    for feature_index, range_index in wanted:
        sorted_values, offsets = feature_ranges[feature_index]
        value_counts.append(
            np.unique(
                sorted_values[offsets[range_index] : offsets[range_index + 1]],
                return_counts=True,
            )
        )
    values, counts = map(as_lists, zip(*value_counts, strict=True))
    return {"search": range(len(wanted)), "value": values, "count": counts}


def exact_quantiles(rows: DataFrame, width: int, num_bins: int) -> list[list[float]]:
    """Compute the minimum and exact quantile cut points of each feature's finite ``values``.

    One scan counts the values in narrow ranges to locate the range containing each quantile.
    Only those ranges are then shuffled and ranked, with duplicates aggregated into counts. Each
    feature has at most ``num_bins`` distinct results.
    """
    rows = rows.select("values")
    points = _compute_range_boundaries(rows, width)
    rank_expr = f"greatest((part * total + {num_bins - 1}) div {num_bins}, 1) - before"
    ranks_expr = f"transform(sequence(0, {num_bins - 1}), part -> {rank_expr})"
    target_ranges = (
        map_batches(
            rows, partial(_range_sizes, points=points), "place int, sizes array<bigint>"
        )
        .selectExpr("place", f"posexplode(sizes) AS ({RANGE_COL}, size)")
        .groupBy("place", RANGE_COL)
        .agg(*aliased_columns(size="sum(size)"))
        .selectExpr(
            "*",
            f"{sum_before('size', RANGE_COL, ['place'])} AS before",
            "sum(size) OVER (PARTITION BY place) AS total",
        )
        .selectExpr(
            "place",
            RANGE_COL,
            f"filter({ranks_expr}, rank -> rank BETWEEN 1 AND size) AS ranks",
        )
        .filter("size(ranks) > 0")
        .collect()
    )
    if not target_ranges:
        return [[] for _ in range(width)]
    targets = [
        (search_id, row.place, row.ranks) for search_id, row in enumerate(target_ranges)
    ]
    targets_df = small_table(
        rows.sparkSession, targets, "search int, place int, ranks array<bigint>"
    )
    count_values = partial(
        _value_counts_in_ranges,
        points=points,
        wanted=[row[:2] for row in target_ranges],
    )
    quantiles_df = (
        map_batches(
            rows, count_values, "search int, value array<double>, count array<bigint>"
        )
        .selectExpr("search", "inline(arrays_zip(value, count))")
        .groupBy("search", "value")
        .agg(*aliased_columns(count="sum(count)"))
        .selectExpr("*", f"{sum_before('count', 'value', ['search'])} AS before")
        .join(F.broadcast(targets_df), "search")
        .filter("exists(ranks, rank -> rank - before BETWEEN 1 AND count)")
    )
    quantiles = dict(
        quantiles_df.groupBy("place")
        .agg(F.sort_array(F.collect_list("value")))
        .collect()
    )
    return [quantiles.get(feature_index, []) for feature_index in range(width)]


def _bin_sizes(batch: pa.RecordBatch, deciles: Sequence[Sequence[float]]) -> dict:
    """Count baseline and new rows in each non-empty bin; the last bin holds non-finite values."""
    is_base = batch["is_base"].to_numpy(zero_copy_only=False)
    counts = np.zeros((len(deciles), BINS + 2, 2), np.int64)
    for feature_counts, values, edges in zip(
        counts, to_transposed_matrix(batch["values"]), deciles, strict=True
    ):
        bins = np.zeros(len(values), np.uint8)
        for edge in edges:
            bins += values - edge > _TOLERANCE * (1 + abs(edge))
        bins[~np.isfinite(values)] = BINS + 1
        feature_counts.flat = np.bincount(
            2 * bins + is_base, minlength=feature_counts.size
        )
    feature_indices, bins = counts.any(axis=2).nonzero()
    new_counts, base_counts = counts[feature_indices, bins].T
    return {
        "place": feature_indices,
        "bin": bins,
        "base": base_counts,
        "new": new_counts,
    }


def stability_index(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the PSI of each named feature in ``values``; ``is_base`` marks the baseline rows.

    Bins are the baseline deciles, plus one for missing and infinite values. Non-empty bins are
    smoothed by adding 0.5 to both counts. A PSI below 0.1 is commonly considered stable, and above
    0.25 a significant shift. The PSI is null when either population is empty.
    """
    base_count, new_count = rows.selectExpr(
        "count_if(is_base)", "count_if(NOT is_base)"
    ).first()
    deciles = exact_quantiles(rows.filter("is_base"), len(names), BINS)
    flagged_df = rows.dropna(subset="is_base")
    schema = "place int, bin int, base bigint, new bigint"
    bins = (
        map_batches(flagged_df, partial(_bin_sizes, deciles=deciles), schema)
        .groupBy("place", "bin")
        .agg(*aliased_columns(base="sum(base)", new="sum(new)"))
        .selectExpr("*", "count(*) OVER (PARTITION BY place) AS used")
    )
    base_share = f"((base + {_SMOOTHING}) / ({base_count} + {_SMOOTHING} * used))"
    new_share = f"((new + {_SMOOTHING}) / ({new_count} + {_SMOOTHING} * used))"
    psi_sum = f"sum(({new_share} - {base_share}) * ln({new_share} / {base_share}))"
    psi_expr = psi_sum if base_count and new_count else "double(NULL)"
    psi_df = bins.groupBy("place").agg(
        *aliased_columns(bin_count="count(*)", stability_index=psi_expr)
    )
    features = small_table(
        rows.sparkSession, enumerate(names), "place int, source_name string"
    )
    return features.join(psi_df, "place", "left").selectExpr(
        "source_name",
        f"{base_count}L AS base_rows",
        f"{new_count}L AS new_rows",
        "int(coalesce(bin_count, 0)) AS bin_count",
        "stability_index",
    )
