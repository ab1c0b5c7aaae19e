"""Test approximate profiling metrics and edge cases of the exact metrics."""

import logging
from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType, IntegerType, LongType

from riskframe.jobs.profile import build_profile_report
from riskframe.operators import profile
from riskframe.operators.association import correlations
from riskframe.operators.narrowing import narrowed, narrowest_type, plan_downcasts
from riskframe.plans.profiling import approx_distinct_profile, approx_feature_quantiles
from tests.helpers import make_df, physical_plan


def source_column(data_dir, table, column):
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
        column
    ].to_pandas()


def test_approx_distinct_counts_are_within_tolerance(spark, small_dir):
    for table, column, count, estimate in approx_distinct_profile(
        spark, small_dir
    ).collect():
        values = source_column(small_dir, table, column).dropna()
        assert count == len(values)
        assert estimate == pytest.approx(values.nunique(), rel=0.03)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, small_dir):
    estimates = defaultdict(list)
    for table, column, *estimate in approx_feature_quantiles(
        spark, small_dir
    ).collect():
        estimates[table, column].append(estimate)
    for column_key, column_estimates in estimates.items():
        values = source_column(small_dir, *column_key).to_numpy(float)
        values = np.sort(values[np.isfinite(values)])
        assert sorted(percent for percent, *_ in column_estimates) == list(
            range(1, 100)
        )
        for percent, count, estimate in column_estimates:
            start, end = (
                np.searchsorted(values, estimate, side) for side in ("left", "right")
            )
            tolerance = count / 1000 + 1
            assert count == len(values) and start < end
            assert start + 1 - tolerance <= count * percent / 100 <= end + tolerance


def test_profiling_handles_empty_table(spark):
    empty_df = make_df(spark, "id bigint, amount double", [])
    assert sorted(profile.missing_values(empty_df).collect()) == [
        ("amount", 0, None, 1),
        ("id", 0, None, 2),
    ]
    assert profile.distinct_estimates(empty_df).collect() == [
        ("id", 0, 0),
        ("amount", 0, 0),
    ]
    assert profile.audit_grain(empty_df, "id", spark.range(3)).collect() == [
        (0, 0, 0, 0, None, None)
    ]
    percentiles = profile.percentile_estimates(empty_df, ["amount"]).collect()
    assert [(row.value_count, row.estimate) for row in percentiles] == [(0, None)] * 99


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "id", "0.1D AS flat", "-id AS mirror"
    )
    result_df = correlations(df, [("id", "flat"), ("id", "mirror")]).select(
        "feature_b", "correlation"
    )
    assert dict(result_df.collect()) == {"flat": None, "mirror": pytest.approx(-1)}


def test_pairwise_correlation_is_unaffected_by_outliers_in_excluded_rows(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, NULL, id) AS odd",
        "if(id % 2 = 0, 1e15D, 5 - id / 7) AS falling",
        "if(id % 2 = 0, id, 0.1D) AS flat",
        "double(id div 30000) AS steps",
        "if(id % 2 = 0, id * 1e200D, double('inf')) AS even",
    )
    result_df = correlations(df, [("odd", column) for column in df.columns[1:]])
    assert {row.feature_b: row[2:] for row in result_df.collect()} == {
        "falling": (45_000, pytest.approx(-1, abs=1e-12)),
        "flat": (45_000, None),
        "steps": (45_000, pytest.approx(8**0.5 / 3, abs=1e-9)),
        "even": (0, None),
    }
    assert "Generate" not in physical_plan(result_df)


def test_report_warns_and_continues_without_target_column(spark, caplog):
    with caplog.at_level(logging.WARNING):
        report = build_profile_report(make_df(spark, "amount double", [(nan,), (1.0,)]))
    assert "no target column" in caplog.text
    assert {row.section for row in report.collect()} == {"shape", "missing", "type"}


@pytest.mark.parametrize(
    ("source", "low", "high", "expected"),
    [
        (IntegerType(), -127, 126, "tinyint"),
        (IntegerType(), 0, 127, "smallint"),
        (IntegerType(), -128, 0, "smallint"),
        (LongType(), 0, 32_767, "int"),
        (LongType(), 0, 2**31 - 1, "bigint"),
        (IntegerType(), None, None, "int"),
        (DoubleType(), 0, 2_049, "float"),
        (DoubleType(), -1e39, 0, "double"),
        (DoubleType(), 0, inf, "double"),
    ],
)
def test_downcast_bounds_are_exclusive(source, low, high, expected):
    assert narrowest_type(source, low, high) == expected


def test_downcast_preserves_rows_nulls_and_non_numeric_columns(spark):
    rows = [(1, 0.5, "a", True), (300, None, None, None)]
    df = make_df(spark, "id bigint, amount double, kind string, flag boolean", rows)
    downcast_df = narrowed(df, plan_downcasts(df))
    assert downcast_df.columns == df.columns
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "smallint",
        "float",
        "string",
        "boolean",
    ]
    assert sorted(downcast_df.collect()) == rows
