"""Test that samples, holdouts and folds have exact sizes and are independent of partitioning."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.operators import sampling
from riskframe.plans.applicants import sample_applicants, stratified_split
from tests.helpers import assert_same_rows


def lowest_hash_ids(df, size):
    return (
        df.selectExpr("id", "xxhash64(42, id) AS lot")
        .orderBy("lot")
        .limit(size)
        .select("id")
    )


@pytest.mark.parametrize("size", [0, 1, 10_000, 30_000, 40_000])
def test_sample_selects_rows_with_lowest_hashes(spark, size):
    df = spark.range(30_000)
    assert_same_rows(
        sampling.sample_exact(df.repartition(5), "id", size), lowest_hash_ids(df, size)
    )


@pytest.mark.parametrize("id_type", ["smallint", "int"])
def test_sampling_is_independent_of_id_type(spark, id_type):
    def assign_splits(id_type):
        df = spark.range(500).selectExpr(
            f"{id_type}(id) AS id", "int(id % 7 = 0) AS label"
        )
        return df.selectExpr(
            "bigint(id) AS id",
            f"{sampling.in_sample(df, 'id', 100)} AS sampled",
            f"{sampling.stratified_holdout(df, 'id', 'label').condition} AS held_out",
            f"{sampling.stratified_folds(df, 'id', 'label', 5)} AS fold",
        )

    assert_same_rows(assign_splits(id_type), assign_splits("bigint"))


def test_hash_cutoff_search_is_exact_with_small_collect_limit(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_MAX_LISTED_LOTS", 2)
    df = spark.range(200_000)
    assert_same_rows(sampling.sample_exact(df, "id", 777), lowest_hash_ids(df, 777))


def test_sample_is_uniform_across_id_ranges(spark):
    sampled_df = sampling.sample_exact(spark.range(50_000), "id", 10_000)
    decile_counts = Counter(row.id // 5_000 for row in sampled_df.collect())
    assert len(decile_counts) == 10
    assert all(900 < count < 1_100 for count in decile_counts.values())


def test_sampled_applications_are_unchanged(spark, hostile_dir):
    sampled_df = sample_applicants(spark, hostile_dir, size=100)
    applications = spark.read.parquet(f"{hostile_dir}/applications.parquet")
    assert sampled_df.count() == 100
    assert_same_rows(
        sampled_df, applications.join(sampled_df, "sk_id_curr", "left_semi")
    )


@given(st.integers(1, 10**12), st.integers(1, 10**12))
def test_quotas_sum_to_holdout_size_and_preserve_class_proportions(repaid, defaulted):
    total = repaid + defaulted
    quotas = sampling.allocate_class_quotas({0: repaid, 1: defaulted}, Fraction(1, 5))
    assert sum(quotas.values()) == -(-total // 5)
    assert abs(
        quotas[1] - Fraction(sum(quotas.values()) * defaulted, total)
    ) <= Fraction(1, 2)


def test_quota_remainder_tie_goes_to_class_zero():
    assert sampling.allocate_class_quotas({1: 2, 0: 2}, Fraction(1, 5)) == {0: 1, 1: 0}


def test_stratified_split_matches_class_quotas(spark, hostile_dir):
    rows = stratified_split(spark, hostile_dir).collect()
    holdout_counts = Counter(row.target for row in rows if row.split_name == "holdout")
    class_counts = Counter(row.target for row in rows)
    assert holdout_counts.total() == -(-len(rows) // 5)
    for row in rows:
        assert row.class_rows == class_counts[row.target]
        assert row.class_holdout_rows == holdout_counts[row.target]


@pytest.mark.parametrize("size", [1, 1_003])
def test_holdout_save_and_load_round_trip(spark, tmp_path, size):
    df = spark.range(size).selectExpr("id", "int(id % 11 = 0) AS label")
    holdout = sampling.stratified_holdout(df, "id", "label")
    holdout.save(spark, tmp_path / "holdout")
    assert sampling.Holdout.load(spark, tmp_path / "holdout") == holdout
    assert df.filter(holdout.condition).count() == -(-size // 5)


def test_folds_are_balanced_within_each_class(spark):
    df = spark.range(1_006).selectExpr("id", "int(id < 3) AS label")
    fold_expr = sampling.stratified_folds(df, "id", "label", 5)
    fold_sizes = Counter(map(tuple, df.selectExpr("label", fold_expr).collect()))
    assert sorted(fold_sizes[0, fold] for fold in range(5)) == [200, 200, 201, 201, 201]
    assert sorted(fold_sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


@pytest.mark.parametrize(
    ("share", "seed"), [(0.8, 2**62 + 5), (0.3, -(2**61)), (1, 2**40)]
)
def test_numpy_sample_mask_matches_sql_predicate(spark, share, seed):
    keys = np.arange(-500, 500)
    sql_rows = (
        spark.range(-500, 500)
        .filter(sampling.sample_predicate("id", share, seed))
        .collect()
    )
    assert keys[sampling.sample_mask(keys, share, seed)].tolist() == [
        row.id for row in sql_rows
    ]
