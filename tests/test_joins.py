"""Tests that skew-aware joins return the same rows as regular joins."""

import pytest

from riskframe.operators.joins import Cohort, find_hot_keys, join_skewed
from tests.helpers import assert_same_rows

HOT, HOT_ORPHAN = 6, 7


@pytest.fixture(scope="module")
def rows(spark):
    key = f"CASE id % 6 WHEN 0 THEN {HOT} WHEN 1 THEN {HOT_ORPHAN} WHEN 2 THEN NULL ELSE id END"
    return spark.range(12_000).selectExpr("id % 5 AS payload", f"{key} AS key")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS found")


def test_hot_keys_are_detected_and_count_is_bounded(rows):
    hot_keys = find_hot_keys(rows, "key", min_share=0.05)
    assert {HOT, HOT_ORPHAN} <= set(hot_keys)
    assert len(hot_keys) <= 20


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skewed_join_matches_regular_join(rows, lookup, how):
    assert_same_rows(
        join_skewed(rows, lookup, "key", how), rows.join(lookup, "key", how)
    )


def test_joins_handle_empty_input(rows, lookup):
    assert join_skewed(rows.filter("false"), lookup, "key", "left").isEmpty()
    assert Cohort.of(lookup.filter("false"), "key").restrict(rows).isEmpty()


@pytest.mark.parametrize("max_broadcast_keys", [10, 10_000])
def test_cohort_filter_is_independent_of_broadcast_threshold(
    rows, lookup, max_broadcast_keys
):
    cohort = Cohort.of(lookup, "key", max_broadcast_keys)
    assert_same_rows(cohort.restrict(rows), rows.filter("key % 2 = 0 AND key < 9000"))
