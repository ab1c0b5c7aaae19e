"""Check the physical plan properties that scalability depends on."""

import re

import pytest

from riskframe.model.default_model import DefaultModel
from riskframe.model.scoring import answer_requests
from riskframe.operators.joins import Cohort
from riskframe.plans import applicants, feature_table, history, score_quality
from tests.helpers import physical_plan

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    spark.conf.set(BROADCAST_THRESHOLD, -1)
    yield
    spark.conf.unset(BROADCAST_THRESHOLD)


def shuffle_inputs(plan: str) -> list[str]:
    """Return the name of the child operator of each hash-partitioned shuffle."""
    return re.findall(r"Exchange hashpartitioning.*\n[ :+-]*(\w+)", plan)


def test_segments_share_one_scan_and_one_shuffle(spark, tiny_dir):
    plan = physical_plan(history.previous_features(spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert shuffle_inputs(plan) == ["HashAggregate"]


def scan_widths(plan: str, table: str) -> list[int]:
    """Return the number of columns read by each scan of the table, in ascending order."""
    scans = re.findall(rf"FileScan parquet \[(.*?)\].*/{table}.parquet", plan)
    return sorted(columns.count("#") for columns in scans)


def test_history_has_one_wide_scan_and_shuffles_partial_aggregates(spark, tiny_dir):
    plan = physical_plan(feature_table.feature_table(spark, tiny_dir))
    assert plan.count("FileScan") == 9
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)
    # The two non-aggregate shuffles partition applications and bureau loans by their unique IDs.
    input_operators = shuffle_inputs(plan)
    assert (input_operators.count("HashAggregate"), len(input_operators)) == (9, 11)


def test_columns_are_pruned_before_loan_join_and_distinct_count(spark, tiny_dir):
    plan = physical_plan(history.bureau_features(spark, tiny_dir))
    assert scan_widths(plan, "bureau") == [3, 13]
    plan = physical_plan(history.installment_features(spark, tiny_dir))
    assert scan_widths(plan, "installments_payments") == [2, 5]
    assert "merge_avg" not in plan


def test_large_cohort_uses_salted_join_with_single_scan(spark, tiny_dir):
    cohort = Cohort.of(
        spark.range(200_000).toDF("sk_id_curr"), "sk_id_curr", max_broadcast_keys=0
    )
    plan = physical_plan(
        cohort.restrict(spark.read.parquet(f"{tiny_dir}/bureau.parquet"))
    )
    assert plan.count("FileScan") == 1
    assert re.search(r"hashpartitioning\(sk_id_curr#\w+, _salt", plan)


def test_cohort_key_range_is_pushed_down_to_scan(spark, tiny_dir):
    cohort = Cohort.of(spark.range(5, 9).toDF("sk_id_curr"), "sk_id_curr")
    plan = physical_plan(
        cohort.restrict(spark.read.parquet(f"{tiny_dir}/bureau.parquet"))
    )
    assert "GreaterThanOrEqual(sk_id_curr,5)" in plan
    assert not shuffle_inputs(plan)


def test_sampling_needs_no_shuffle_sort_or_limit(spark, tiny_dir):
    plan = physical_plan(applicants.sample_applicants(spark, tiny_dir, size=10))
    assert not re.search("Exchange|Sort|TakeOrdered|Limit", plan)


def test_auc_reads_two_columns_and_sorts_within_ranges(spark, tiny_dir):
    plan = physical_plan(score_quality.roc_auc(spark, tiny_dir))
    assert "ReadSchema: struct<target:int,ext_risk_score:double>" in plan
    sorts_by_score = [
        line for line in plan.splitlines() if "Sort [" in line and "score#" in line
    ]
    assert sorts_by_score and all("value_range#" in line for line in sorts_by_score)


def test_requests_are_parsed_once_and_scored_in_jvm_without_shuffle(
    spark, tiny_dir, workspace
):
    requests = spark.read.parquet(f"{tiny_dir}/risk_requests.parquet")
    responses = answer_requests(requests, DefaultModel.load(spark, workspace.model))
    plan = physical_plan(responses.filter("error IS NULL"))
    assert not re.search("Exchange|Python", plan)
    # One from_json call parses the body and the other parses its data field.
    assert plan.count("from_json") == 2
