"""The queries that fit a model, run on one shared feature table with a very short schedule."""

import shutil
from dataclasses import replace
from urllib.parse import urlparse

import numpy as np
import pytest

from riskframe.features.store import read_feature_table
from riskframe.model.boosting import QUICK_TRAINING
from riskframe.model.default_model import DefaultModel
from riskframe.model.diagnostics import decision_rates
from riskframe.operators.columns import source_name
from riskframe.plans import decisions, feature_table, modelling
from riskframe.plans.sql import expand_includes, load_sql
from tests.helpers import (
    assert_same_rows,
    brute_force_auc,
    make_df,
    physical_plan,
    run_sql,
)

FEW_ROUNDS = replace(QUICK_TRAINING, max_rounds=3, learning_rate=0.5, max_bins=32)
EARLY_STOP = replace(FEW_ROUNDS, patience=2)


@pytest.fixture(autouse=True)
def prebuilt_features(monkeypatch, workspace):
    """Copy the feature table instead of rebuilding it, as the feature job is tested separately."""

    def copy_feature_table(spark, _data_dir, output):
        shutil.copytree(workspace.features, urlparse(output).path)
        return read_feature_table(spark, output)

    monkeypatch.setattr(modelling, "write_feature_table", copy_feature_table)
    monkeypatch.setattr(feature_table, "write_feature_table", copy_feature_table)


def test_training_selects_best_round_from_learning_curve(spark, small_dir):
    scores = modelling.train_default_model(spark, small_dir, EARLY_STOP).collect()
    [best] = (
        modelling.learning_curve(spark, small_dir, EARLY_STOP)
        .where("is_best")
        .collect()
    )
    holdout_samples = [
        (row.target, row.default_probability)
        for row in scores
        if row.split_name == "holdout"
    ]
    assert len(holdout_samples) == -(-len(scores) // 5)
    assert {row.best_round for row in scores} == {best.round_no}
    assert [scores[0].holdout_auc, best.holdout_auc] == pytest.approx(
        [brute_force_auc(holdout_samples)] * 2
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (modelling.evaluate_default_model, "auc"),
        (modelling.cross_validated_scores, "fold_auc"),
    ],
)
def test_models_have_high_out_of_sample_auc(spark, small_dir, query, column):
    assert (
        query(spark, small_dir, FEW_ROUNDS).selectExpr(f"min({column})").first()[0]
        > 0.8
    )


def test_compact_model_has_high_auc_and_is_saved(spark, small_dir, tmp_path):
    rows = sorted(
        modelling.retrain_on_top_features(
            spark, small_dir, FEW_ROUNDS, str(tmp_path)
        ).collect()
    )
    assert DefaultModel.load(spark, str(tmp_path)).manifest.features == [
        row.feature for row in rows
    ]
    assert rows[0].compact_auc > 0.8


def test_installment_features_are_used_and_ablating_them_lowers_auc(spark, small_dir):
    used_features = [
        row.feature
        for row in modelling.split_importance(spark, small_dir, FEW_ROUNDS).collect()
    ]
    ablation = modelling.history_block_ablation(spark, small_dir, FEW_ROUNDS)
    auc_changes = dict(ablation.select("variant", "auc_change").collect())
    assert any(feature.startswith("instal_") for feature in used_features)
    assert max(auc_changes["no_installments"], auc_changes["applications_only"]) < 0


def test_request_returns_either_error_or_decision(spark, small_dir):
    responses = decisions.evaluate_risk_batch(spark, small_dir, FEW_ROUNDS)
    rejected = run_sql(small_dir, load_sql("rejected_requests")).select(
        ["request_id", "error"]
    )
    assert_same_rows(
        responses.where("decision IS NULL").select("request_id", "error"), rejected
    )
    assert responses.where("decision IS NOT NULL AND error IS NOT NULL").isEmpty()


def test_tuned_thresholds_meet_constraints_on_holdout(spark, small_dir):
    baseline, tuned = decisions.tune_decision_thresholds(
        spark, small_dir, FEW_ROUNDS
    ).collect()
    assert tuned.meets_needs
    assert tuned.value_per_applicant > baseline.value_per_applicant

    rates = decisions.decision_rates_by_category(spark, small_dir, FEW_ROUNDS)
    totals = {
        total for _, total in rates.groupBy("column_name").sum("applicants").collect()
    }
    assert totals == {tuned.approved + tuned.reviewed + tuned.rejected}


def test_training_matrix_follows_manifest_order(spark, small_dir):
    manifest = feature_table.feature_manifest(spark, small_dir)
    position = manifest.where("feature = 'pos_count'").first().feature_index
    matrix = feature_table.training_matrix(spark, small_dir)
    counts = matrix.selectExpr(
        "sk_id_curr", f"bigint(greatest(features[{position}], 0)) AS months"
    )
    expected = """SELECT sk_id_curr, count(sk_id_prev) AS months FROM {{labelled_applicants}}
                  LEFT JOIN pos_cash_balance USING (sk_id_curr) GROUP BY sk_id_curr"""
    assert_same_rows(counts, run_sql(small_dir, expand_includes(expected)))


def test_save_and_load_preserves_scores(spark, small_dir):
    rows = modelling.model_roundtrip(spark, small_dir, FEW_ROUNDS).collect()
    assert any(row.target is None for row in rows)
    assert all(0 < row.probability_before == row.probability_after < 1 for row in rows)


def test_missing_sources_only_change_scores_of_affected_applicants(spark, small_dir):
    rows = decisions.score_applicants_absent_sources(
        spark, small_dir, FEW_ROUNDS
    ).collect()
    changed_rows = [
        row for row in rows if row.probability_full != row.probability_reduced
    ]
    assert changed_rows and all(row.lost_history for row in changed_rows)
    assert not all(row.lost_history for row in rows)


def test_class_weight_correction_recovers_observed_default_rate(spark, small_dir):
    bands = modelling.model_calibration(spark, small_dir, FEW_ROUNDS).collect()

    def compute_calibration_ratio(scale):
        scale_bands = [band for band in bands if band.scale == scale]
        predicted = sum(band.mean_score * band.row_count for band in scale_bands)
        return predicted / sum(band.defaults for band in scale_bands)

    assert compute_calibration_ratio("fitted") > 2
    assert compute_calibration_ratio("unweighted") == pytest.approx(1, abs=0.35)


def test_decision_rates_include_false_rejection_rate(spark):
    rows = [
        ("a", 0, 0.01),
        ("a", 0, 0.9),
        ("a", 1, 0.9),
        ("a", 1, 0.2),
        (None, 1, 0.9),
        ("b", None, 0),
    ]
    scored_df = make_df(
        spark, "kind string, target int, default_probability double", rows
    )
    assert sorted(decision_rates(scored_df).collect()) == [
        ("kind", "a", 4, 0.5, 0.25, 0.25, 0.5, 0.5),
        ("kind", "nan", 1, 1, 0, 0, 1, None),
    ]


def test_auc_ranking_evaluates_every_feature_on_finite_values(
    spark, small_dir, workspace
):
    ranking = {
        row.source_name: row
        for row in feature_table.feature_auc_ranking(spark, small_dir).collect()
    }
    labelled_df = read_feature_table(spark, workspace.features).where(
        "target IS NOT NULL"
    )
    pdf = labelled_df.toArrow().to_pandas()
    assert len(ranking) == len(labelled_df.columns) - 2
    for field in labelled_df.schema[2:]:
        finite_samples = pdf.loc[
            np.isfinite(pdf[field.name]), ["target", field.name]
        ].to_numpy()
        row = ranking[source_name(field)]
        assert row.positives + row.negatives == len(finite_samples)
        assert row.auc == pytest.approx(brute_force_auc(finite_samples))


def uses_broadcast(query, spark, data_dir):
    return "Broadcast" in physical_plan(
        query(spark, data_dir, replace(FEW_ROUNDS, max_rounds=1))
    )


def test_scoring_with_missing_sources_does_not_broadcast(spark, tiny_dir):
    assert not uses_broadcast(
        decisions.score_applicants_absent_sources, spark, tiny_dir
    )


def test_model_roundtrip_does_not_broadcast(spark, tiny_dir):
    assert not uses_broadcast(modelling.model_roundtrip, spark, tiny_dir)
