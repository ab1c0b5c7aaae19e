"""Correlations between columns, and between categories and a binary label."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.numeric import finite_or_null, number, share
from riskframe.functions.sql import aliased_columns, quote_identifier, texts
from riskframe.operators.columns import append_null_row
from riskframe.operators.encoding import category_totals
from riskframe.operators.partitioning import coalesce_for_sketches

# Moments over pairwise-complete rows: count, means, and centred sums of squares and cross-products.
_MOMENTS = ("n", "x", "y", "xx", "yy", "xy")
# A centred-to-raw sum of squares ratio below this indicates catastrophic cancellation.
_MIN_RELATIVE_VARIANCE = 1e-5


def _pair_moments(values_df: DataFrame, pair_indices: np.ndarray) -> DataFrame:
    """Compute per-partition moments for each column ``pair`` in the 2 x N array ``pair_indices``.

    Four matrix products cover all pairs in a batch, and batches are merged following Chan, Golub
    and LeVeque (1979). The helpers are nested so that executors do not need this package.
    """
    left, right = [0, 1, 0], [0, 1, 1]

    def compute_moments(
        matrix: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_present = ~np.isnan(matrix)
        shift = np.nan_to_num(matrix[is_present.argmax(axis=0)].diagonal())
        shifted = np.where(is_present, matrix - shift, 0)
        mask = is_present.astype(float)
        n, cross_products = ((term.T @ term)[*indices] for term in (mask, shifted))
        sums, sum_squares = (
            (term.T @ mask)[indices, indices[::-1]] for term in (shifted, shifted**2)
        )
        means = sums / np.maximum(n, 1)
        centred = np.vstack([sum_squares, cross_products]) - sums[left] * means[right]
        is_accurate = (centred[:2] >= _MIN_RELATIVE_VARIANCE * sum_squares).all(axis=0)
        return np.vstack([n, shift[indices] + means, centred]), is_accurate

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        ).T
        moments, is_accurate = compute_moments(matrix, pair_indices)
        moments[:, moments[0] == 0] = 0
        for pair in np.flatnonzero(~is_accurate & (moments[0] > 0)):
            pair_values = matrix[:, pair_indices[:, pair]]
            complete_rows = pair_values[~np.isnan(pair_values).any(axis=1)]
            moments[:, [pair]], _ = compute_moments(complete_rows, np.array([[0], [1]]))
        return moments

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pooled = np.zeros((len(_MOMENTS), pair_indices.shape[1]))
        for moments in map(aggregate_batch, batches):
            delta = moments[1:3] - pooled[1:3]
            mean_update = delta * (moments[0] / np.maximum(pooled[0] + moments[0], 1))
            pooled[3:] += moments[3:] + pooled[0] * delta[left] * mean_update[right]
            pooled[1:3] += mean_update
            pooled[0] += moments[0]
        yield pa.record_batch(
            [np.arange(pair_indices.shape[1]), *pooled], ["pair", *_MOMENTS]
        )

    schema = ", ".join(["pair long", *(f"{name} double" for name in _MOMENTS)])
    return coalesce_for_sketches(values_df).mapInArrow(aggregate_partition, schema)


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in a single scan.

    Each pair uses the ``pair_count`` rows where both its values are finite. The correlation is
    null if either column is constant over those rows.
    """
    columns = sorted({column for pair in pairs for column in pair})
    pair_indices = np.array(
        [[columns.index(pair[side]) for pair in pairs] for side in (0, 1)], int
    )
    values_df = append_null_row(df).selectExpr(
        *(
            f"{finite_or_null(quote_identifier(column))} AS value_{index}"
            for index, column in enumerate(columns)
        )
    )
    window = "OVER (PARTITION BY pair)"
    mean_deltas = {
        f"d{v}": f"{v} - try_divide(sum(n * {v}) {window}, sum(n) {window})"
        for v in "xy"
    }
    denominator = " * ".join(f"sqrt(sum({v}{v} + n * d{v} * d{v}))" for v in "xy")
    both_nonconstant = " AND ".join(
        f"(max({v}{v}) > 0 OR min(if(n > 0, {v}, NULL)) < max(if(n > 0, {v}, NULL)))"
        for v in "xy"
    )
    pearson = number(share("sum(xy + n * dx * dy)", denominator))
    return (
        _pair_moments(values_df, pair_indices)
        .select("*", *aliased_columns(**mean_deltas))
        .groupBy("pair")
        .agg(
            *aliased_columns(
                feature_a=f"{texts(pair[0] for pair in pairs)}[pair]",
                feature_b=f"{texts(pair[1] for pair in pairs)}[pair]",
                pair_count="sum(bigint(n))",
                correlation=f"if({both_nonconstant}, {pearson}, NULL)",
            )
        )
        .drop("pair")
    )


def label_counts_by_category(df: DataFrame, label_col: str) -> DataFrame:
    """Count ``cases`` and ``positives`` per string column and category, with overall totals.

    Every column has a row for ``nan``, with zero cases if it has no nulls.
    """
    cases_df = df.selectExpr("*", "1L AS cases", f"bigint({label_col}) AS positives")
    totals_df = cases_df.selectExpr(
        "struct(sum(cases) AS all_cases, sum(positives) AS all_positives)"
    )
    counts_df = category_totals(cases_df, ["cases", "positives"])
    return counts_df.withColumn("totals", totals_df.scalar()).select(
        *counts_df.columns, "totals.*"
    )


def indicator_correlations(df: DataFrame, label_col: str) -> DataFrame:
    """Compute each one-hot indicator's correlation with the label, using only category counts."""
    numerator = "double(positives) * all_cases - double(cases) * all_positives"
    denominator = """sqrt(double(cases) * (all_cases - cases))
        * sqrt(double(all_positives) * (all_cases - all_positives))"""
    return label_counts_by_category(df, label_col).select(
        *aliased_columns(
            feature="concat(column_name, '_', category)",
            pair_count="coalesce(all_cases, 0)",
            correlation=share(numerator, denominator),
        )
    )
