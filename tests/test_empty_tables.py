"""Tests that fixed-size reports keep their row counts when the input tables are empty."""

import pyarrow.parquet as pq
import pytest

from riskframe.plans.catalog import all_queries
from riskframe.schema import REQUESTS, SOURCE_TABLES

EXPECTED_ROWS = {
    "approx_roc_auc": 4,
    "bureau_status_shares": 0,
    "category_vocabulary": 19,
    "feature_correlation_matrix": 171,
    "feature_table_profile": 298,
    "population_stability": 298,
    "request_feature_drift": 0,
    "roc_curve": 1,
    "single_feature_auc": 19,
    "stratified_split": 0,
    "target_correlation": 27,
}


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in (*SOURCE_TABLES, REQUESTS):
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_row_count_on_empty_tables(spark, empty_dir, name):
    assert len(all_queries()[name](spark, empty_dir).collect()) == EXPECTED_ROWS[name]
