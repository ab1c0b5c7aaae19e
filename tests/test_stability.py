"""Test that quantiles are exact even though only a small subset of values is shuffled."""

import math

import numpy as np
import pytest

from riskframe.operators import stability
from riskframe.sources.tables import small_table, write_parquet
from tests.helpers import physical_plan


def expected_deciles(values):
    sorted_values = sorted(
        value for value in values if value is not None and math.isfinite(value)
    )
    ranks = (
        max(math.ceil(decile * len(sorted_values) / 10), 1) for decile in range(10)
    )
    return sorted({sorted_values[rank - 1] for rank in ranks if sorted_values})


@pytest.mark.parametrize("sample_rows", [0, 30, 5_000])
def test_deciles_are_exact_regardless_of_sample_size(spark, monkeypatch, sample_rows):
    monkeypatch.setattr(stability, "_SAMPLE_ROWS", sample_rows)
    edge_cases = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1e300]
    samples = np.random.default_rng(3).normal(size=1_003).tolist()
    rows = [
        [value, float(value > 1), edge_cases[i % 7], None]
        for i, value in enumerate(samples)
    ]
    df = small_table(spark, zip(rows), "values array<double>").repartition(3)
    expected = [expected_deciles(values) for values in zip(*rows, strict=True)]
    assert stability.exact_quantiles(df, 4, 10) == expected


def test_bins_are_counted_without_exploding_values(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "id < 200 AS is_base", "array(double(id % 200)) AS values"
    )
    report = stability.stability_index(write_parquet(df, tmp_path / "rows"), ["x"])
    assert "posexplode" not in physical_plan(report)
    assert report.collect() == [("x", 200, 200, 11, 0.0)]
