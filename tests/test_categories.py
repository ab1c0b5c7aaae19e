"""Tests for the long-format category queries at low and high cardinality."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskframe.operators import categories
from riskframe.plans import history
from riskframe.plans.sql import load_sql
from tests.helpers import assert_same_rows, physical_plan, run_sql

STATUS_QUERIES = [history.credit_card_status_statistics, history.bureau_status_shares]


def write_status_tables(data_dir, cardinality):
    data_dir.mkdir()
    statuses = [None, *(f"status {row % cardinality}" for row in range(2999))]
    tables = {
        "credit_card_balance": {"sk_id_curr": [row**2 % 41 for row in range(3000)]},
        "bureau_balance": {
            "sk_id_bureau": [row % 97 for row in range(3000)],
            "status": statuses,
        },
        "bureau": {
            "sk_id_bureau": range(5, 125),
            "sk_id_curr": [row // 3 for row in range(120)],
        },
    }
    tables["credit_card_balance"]["name_contract_status"] = statuses
    tables["bureau_balance"]["months_balance"] = [0] * 3000
    tables["bureau"]["credit_active"] = ["Active"] * 120
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", STATUS_QUERIES)
def test_plan_size_does_not_grow_with_cardinality(spark, query, tmp_path, monkeypatch):
    low_dir, high_dir = (
        write_status_tables(tmp_path / f"{count:04d}", count) for count in (5, 1500)
    )
    low_plan, high_plan = (
        physical_plan(query(spark, path)) for path in (low_dir, high_dir)
    )
    assert low_plan.count("\n") == high_plan.count("\n") and len(high_plan) < 1.2 * len(
        low_plan
    )
    expected = run_sql(high_dir, load_sql(query.__name__))
    assert_same_rows(query(spark, high_dir), expected)
    monkeypatch.setattr(categories, "_MAX_BROADCAST_BYTES", 60_000)
    assert_same_rows(query(spark, high_dir), expected)
