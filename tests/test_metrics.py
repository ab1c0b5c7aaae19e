"""Tests for classification metrics against hand-computed and brute-force results."""

import random
from math import inf, nan

import pytest
from riskframe.operators import metrics
from riskframe.plans.score_quality import approx_roc_auc
from tests.helpers import brute_force_auc, make_df, run_sql

SCHEMA = "label int, score double"
INVALID_ROWS = [(1, nan), (0, inf), (1, None), (None, 0.3), (2, 0.3)]


@pytest.fixture(scope="module")
def worked(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.8), (0, 0.9)]
    return make_df(spark, SCHEMA, rows + INVALID_ROWS)


def test_auc_counts_ties_as_half(worked):
    assert tuple(metrics.roc_auc(worked, "label", "score").first()) == (2, 4, 0.5625)


def test_roc_curve_marks_only_intermediate_collinear_points_as_dropped(spark):
    rows = [(label, -rank) for rank, label in enumerate([1, 1, 1, 0, 0, 0, 1])]
    points = sorted(
        metrics.roc_curve(make_df(spark, SCHEMA, rows), "label", "score").collect()
    )
    assert [point.threshold for point in points if not point.kept] == [-4, -3, -1]


def test_roc_curve_starts_at_the_origin(worked):
    points = sorted(metrics.roc_curve(worked, "label", "score").collect(), reverse=True)
    assert [(point.threshold, point.fpr, point.tpr) for point in points] == [
        (inf, 0, 0),
        (0.9, 0.25, 0),
        (0.8, 0.25, 0.5),
        (0.5, 0.5, 0.5),
        (0.4, 0.75, 1),
        (0.1, 1, 1),
    ]


def test_score_equal_to_threshold_predicts_negative_class(worked):
    summary = metrics.classification_summary(worked, "label", "score").first()
    assert (summary.tn, summary.fp, summary.fn, summary.tp) == (3, 1, 1, 1)
    assert (summary.f1_0, summary.f1_1, summary.macro_f1) == (0.75, 0.5, 0.625)
    assert summary.weighted_f1 == pytest.approx(2 / 3)


def test_metrics_without_valid_rows(spark):
    args = make_df(spark, SCHEMA, INVALID_ROWS), "label", "score"
    summary = metrics.classification_summary(*args)
    assert metrics.roc_auc(*args).collect() == [(0, 0, None)]
    assert metrics.roc_curve(*args).collect() == [(inf, 0, 0, None, None, True)]
    assert [cell.row_count for cell in metrics.confusion_matrix(summary).collect()] == [
        0
    ] * 4
    assert [
        row.f1_score for row in metrics.classification_report(summary).collect()
    ] == [0] * 5
    assert metrics.threshold_sweep(*args).count() == 101


def test_grouped_auc_matches_brute_force(spark):
    rng = random.Random(3)
    scorers = {
        "tied": lambda label: rng.choice([0.0, -0.0, 0.5, label]),
        "narrow": lambda label: 1 + (rng.random() + label / 3) * 1e-12,
        "wide": lambda label: rng.gauss(label, 1) * 1e200,
        "constant": lambda label: 7.0,
    }
    labels = [int(rng.random() < 0.3) for _ in range(1_500)]
    groups = {
        name: [(label, float(scorer(label))) for label in labels]
        for name, scorer in scorers.items()
    }
    groups["one class"] = [(0, 0.2), (0, 0.3)]
    rows = [(name, *sample) for name, samples in groups.items() for sample in samples]
    args = make_df(spark, f"name string, {SCHEMA}", rows), "label", "score", ["name"]

    expected = {name: brute_force_auc(samples) for name, samples in groups.items()}
    exact = dict(metrics.roc_auc(*args).select("name", "auc").collect())
    estimated = dict(
        metrics.approx_roc_auc(*args).select("name", "auc_estimate").collect()
    )
    assert exact == pytest.approx(expected, abs=1e-12)
    assert estimated == pytest.approx(expected, abs=0.003)


def test_external_ratings_are_negated_to_rank_by_risk(spark, hostile_dir):
    estimates = approx_roc_auc(spark, hostile_dir).collect()
    assert len(estimates) == 4
    for name, positives, negatives, estimate in estimates:
        risk = name if name == "ext_risk_score" else f"-{name}"
        table = run_sql(
            hostile_dir,
            f"SELECT target, {risk} FROM applications WHERE target IN (0, 1) AND isfinite({name})",
        )
        samples = [tuple(row.values()) for row in table.to_pylist()]
        assert (positives, positives + negatives) == (
            sum(label for label, _ in samples),
            len(samples),
        )
        assert estimate == pytest.approx(brute_force_auc(samples), abs=0.003)
