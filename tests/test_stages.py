"""The stored outputs of a whole run, and the jobs and commands that work from them."""

import json
import shutil
from dataclasses import replace
from unittest.mock import DEFAULT, patch

import pytest

from riskframe.cli import main
from riskframe.errors import MissingInputError, UnreadableInputError
from riskframe.features.store import read_feature_table
from riskframe.functions.sql import quote_identifier
from riskframe.jobs import run
from riskframe.jobs.score import score_requests
from riskframe.model.boosting import QUICK_TRAINING
from riskframe.model.default_model import DefaultModel
from riskframe.model.manifest import Manifest
from riskframe.model.scoring import answer_requests, answer_with_history
from tests.helpers import assert_same_rows, brute_force_auc, make_df

STAGES = ("write_feature_table", "train_model", "evaluate_model", "score_requests")


@pytest.fixture(scope="module")
def model(spark, workspace):
    return DefaultModel.load(spark, workspace.model)


@pytest.fixture(scope="module")
def features(spark, workspace):
    return read_feature_table(spark, workspace.features)


def test_the_summary_accounts_for_every_applicant_and_request(
    spark, small_dir, workspace
):
    summary = run.run_summary(spark, small_dir, workspace).first()
    assert summary.application_rows > summary.feature_rows > summary.labelled_rows
    assert summary.holdout_rows == -(-summary.labelled_rows // 5)
    assert summary.train_rows + summary.holdout_rows == summary.labelled_rows
    answers = (
        summary.error_rows,
        summary.approve_rows,
        summary.review_rows,
        summary.reject_rows,
    )
    assert all(answers)
    assert (
        sum(answers) == spark.read.parquet(f"{small_dir}/risk_requests.parquet").count()
    )
    assert summary.training_auc == summary.evaluation_auc > 0.8


def test_evaluation_repeats_the_holdout_scores_of_training(spark, workspace):
    trained = spark.read.parquet(f"{workspace.model}/training_scores")
    held_out = trained.filter("split_name = 'holdout'").drop("split_name")
    assert_same_rows(spark.read.parquet(f"{workspace.report}/holdout_scores"), held_out)


def test_the_report_tables_agree(spark, workspace):
    def table(name):
        return spark.read.parquet(f"{workspace.report}/{name}").collect()

    [summary] = table("summary")
    cases = [(row.target, row.default_probability) for row in table("holdout_scores")]
    assert summary.auc == pytest.approx(brute_force_auc(cases))
    assert summary.tp == sum(label == 1 and score > 0.5 for label, score in cases)
    cells = [cell.row_count for cell in sorted(table("confusion_matrix"))]
    assert cells == [summary.tn, summary.fp, summary.fn, summary.tp]
    assert len(table("classification_report")) == 5
    assert len(table("roc_curve")) == len({score for _, score in cases}) + 1

    ranking = [
        (-row.split_count, row.feature) for row in sorted(table("split_importance"))
    ]
    assert len(ranking) == 20 and ranking == sorted(ranking)
    assert {"ext", "instal"} <= {feature.partition("_")[0] for _, feature in ranking}


def test_absent_features_count_as_missing(model, features):
    absent = [name for name in features.columns if name.startswith("instal_")]
    reduced = features.drop(*absent)
    nulled = reduced.selectExpr(
        "*", *(f"double(NULL) AS {quote_identifier(name)}" for name in absent)
    )
    assert_same_rows(
        model.score(reduced, ["sk_id_curr"]), model.score(nulled, ["sk_id_curr"])
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_requests_and_stored_features_combine(
    spark, model, features, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "riskframe.model.scoring._MAX_BROADCAST_VALUES", broadcast_limit
    )
    all_finite = (
        "instal_payment_perc_var IS NOT NULL AND prev_app_credit_perc_var IS NOT NULL"
    )
    key, _, *values = features.filter(all_finite).first()
    pairs = zip(model.manifest.features, values, strict=True)
    known = {name: value for name, value in pairs if value is not None}
    [(stored_score,)] = model.score(
        features.filter(f"sk_id_curr = {key}"), []
    ).collect()
    risky = {"ext_source_2": 0.01}
    # Made-up requests about one stored applicant.
    sent = [
        (key, {}),
        (None, known),
        (key, risky),
        (-1, known | risky),
        (key, {"amt_credit": "n/a"}),
    ]
    requests = make_df(
        spark,
        "request_id bigint, sk_id_curr bigint, body string",
        [
            (number, who, json.dumps({"data": data}))
            for number, (who, data) in enumerate(sent)
        ],
    )

    alone = sorted(answer_requests(requests, model).collect())
    helped = sorted(answer_with_history(requests, features, model).collect())
    risky_score = alone[3].default_probability
    assert alone[1].default_probability == stored_score < risky_score
    assert [row[1:6] for row in helped] == [
        (True, None, 0, len(known), stored_score),
        (False, None, len(known), 0, stored_score),
        (True, None, 1, len(known) - 1, risky_score),
        (False, None, len(known), 0, risky_score),
        (True, "bad_value", None, None, None),
    ]
    assert alone[4] == (4, "bad_value", None, None, None)


def test_a_model_needs_its_own_feature_list(spark, workspace, model, tmp_path):
    shutil.copytree(f"{workspace.model}/trees", tmp_path / "trees")
    with pytest.raises(MissingInputError, match="feature list"):
        DefaultModel.load(spark, str(tmp_path))
    Manifest(model.manifest.source_names[::-1]).save(spark, tmp_path / "features")
    with pytest.raises(UnreadableInputError, match="not the model's own"):
        DefaultModel.load(spark, str(tmp_path))


def test_a_stopped_run_goes_on_from_the_last_finished_stage(spark, tmp_path):
    def calls_after(settings, resume):
        run.run_stages(
            spark, "data", run.Workspace(str(tmp_path)), settings, resume=resume
        )
        return [stages[name].call_count for name in STAGES]

    with patch.multiple(
        run, run_summary=DEFAULT, **dict.fromkeys(STAGES, DEFAULT)
    ) as stages:
        stages["evaluate_model"].side_effect = OSError
        with pytest.raises(OSError):
            calls_after(QUICK_TRAINING, resume=False)
        stages["evaluate_model"].side_effect = None
        assert calls_after(QUICK_TRAINING, resume=True) == [1, 1, 2, 1]
        assert calls_after(QUICK_TRAINING, resume=False) == [2, 2, 3, 2]
        assert calls_after(replace(QUICK_TRAINING, seed=1), resume=True) == [3, 3, 4, 3]


def test_the_command_line_reports_failures(spark, tmp_path, caplog):
    assert main(["profile", "--data", str(tmp_path)]) == 1
    assert "no applications table" in caplog.text


def test_the_command_line_runs_a_query_by_name(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "cells")
    assert (
        main(["query", "confusion_matrix", "--data", tiny_dir, "--output", output]) == 0
    )
    assert spark.read.parquet(output).count() == 4
