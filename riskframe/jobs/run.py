"""Resumable end-to-end pipeline, from raw tables to scored requests."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import (
    APPROVE,
    REJECT,
    REVIEW,
    STANDARD_POLICY,
    DecisionPolicy,
)
from riskframe.functions.sql import struct, text
from riskframe.jobs.evaluate import EVALUATION_SUMMARY, evaluate_model
from riskframe.jobs.features import read_feature_table, write_feature_table
from riskframe.jobs.score import score_requests
from riskframe.jobs.train import TRAINING_SUMMARY, train_model
from riskframe.model.boosting import FULL_TRAINING, BoostingSettings
from riskframe.operators.encoding import MAX_CATEGORIES
from riskframe.schema import APPLICATIONS, IS_LABELLED, REQUESTS
from riskframe.sources.files import join_path, list_names, make_folder
from riskframe.sources.tables import load_table, read_parquet, table_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """Output paths for the stages of a pipeline run."""

    root: str

    @property
    def features(self) -> str:
        """The feature table."""
        return join_path(self.root, "features")

    @property
    def model(self) -> str:
        """Path to the model, its feature list and its training metadata."""
        return join_path(self.root, "model")

    @property
    def report(self) -> str:
        """Path to the evaluation tables."""
        return join_path(self.root, "evaluation")

    @property
    def responses(self) -> str:
        """Path to the scoring responses."""
        return join_path(self.root, "responses")

    @property
    def nodes(self) -> str:
        """Path to the node table of the model's trees."""
        return join_path(self.root, "nodes")

    @property
    def explanations(self) -> str:
        """Path to the applicants' score explanations."""
        return join_path(self.root, "explanations")

    @property
    def progress(self) -> str:
        """Path to the stage completion markers, with one folder per run."""
        return join_path(self.root, "progress")


def _resolve_progress_folder(
    spark: SparkSession, workspace: Workspace, arguments: tuple, resume: bool
) -> str:
    """Return the latest progress folder if resuming with the same arguments, else create one."""
    digest = hashlib.sha256(repr(arguments).encode()).hexdigest()[:12]
    runs = list_names(spark, workspace.progress)
    if resume and runs and runs[-1].endswith(digest):
        return join_path(workspace.progress, runs[-1])
    progress_dir = join_path(workspace.progress, f"{len(runs):06d}-{digest}")
    make_folder(spark, progress_dir)
    return progress_dir


def run_stages(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    settings: BoostingSettings = FULL_TRAINING,
    policy: DecisionPolicy = STANDARD_POLICY,
    resume: bool = False,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Build features, train, evaluate and score requests; return the :func:`run_summary` result.

    Stages share state only through the workspace. With ``resume``, stages completed by the previous
    run are skipped.
    """
    features_path = workspace.features
    model_dir = workspace.model
    requests_path = table_path(data_dir, REQUESTS)
    stages = {
        "features": lambda: write_feature_table(
            spark, data_dir, features_path, max_categories=max_categories
        ),
        "training": lambda: train_model(spark, features_path, model_dir, settings),
        "evaluation": lambda: evaluate_model(
            spark, features_path, model_dir, workspace.report, policy
        ),
        "scoring": lambda: score_requests(
            spark, requests_path, model_dir, workspace.responses, policy
        ),
    }
    progress_dir = _resolve_progress_folder(
        spark, workspace, (str(data_dir), settings, policy), resume
    )
    completed_stages = list_names(spark, progress_dir)
    for name, run_stage in stages.items():
        if name in completed_stages:
            logger.info("Skipping the finished %s stage.", name)
            continue
        logger.info("Running the %s stage.", name)
        run_stage()
        make_folder(spark, join_path(progress_dir, name))
    return run_summary(spark, data_dir, workspace)


def run_summary(spark: SparkSession, data_dir: str, workspace: Workspace) -> DataFrame:
    """Return a one-row summary of a run's row counts, decisions and AUC from its saved outputs."""
    training = read_parquet(
        spark, join_path(workspace.model, TRAINING_SUMMARY), "training summary"
    )
    evaluation = read_parquet(
        spark, join_path(workspace.report, EVALUATION_SUMMARY), "evaluation"
    )
    feature_counts = struct(
        feature_rows="count(*)", labelled_rows=f"count_if({IS_LABELLED})"
    )
    response_counts = struct(
        request_rows="count(*)",
        error_rows="count(error)",
        approve_rows=f"count_if(decision = {text(APPROVE)})",
        review_rows=f"count_if(decision = {text(REVIEW)})",
        reject_rows=f"count_if(decision = {text(REJECT)})",
    )
    subqueries = {
        "features": read_feature_table(spark, workspace.features).selectExpr(
            feature_counts
        ),
        "training": training.selectExpr("struct(*)"),
        "responses": read_parquet(spark, workspace.responses).selectExpr(
            response_counts
        ),
        "evaluation_auc": evaluation.select("auc"),
    }
    return (
        load_table(spark, data_dir, APPLICATIONS)
        .selectExpr("count(*) AS application_rows")
        .withColumns({name: subquery.scalar() for name, subquery in subqueries.items()})
        .selectExpr(
            "application_rows",
            "features.*",
            "training.train_rows",
            "training.holdout_rows",
            "training.feature_count",
            "responses.*",
            "training.holdout_auc AS training_auc",
            "evaluation_auc",
        )
    )
