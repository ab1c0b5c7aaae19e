"""Training, evaluation and comparison of credit default models, starting from the raw tables.

The two training queries default to ``FULL_TRAINING``. Queries that publish training results use
``SHORT_TRAINING``, the same settings with fewer rounds. The rest only need a fitted model and use
``QUICK_TRAINING``. Pass ``settings`` to override these, and ``output_dir`` to keep the output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.audit import explain_feature_table, train_and_publish
from riskframe.jobs.evaluate import evaluate_model
from riskframe.jobs.features import write_feature_table
from riskframe.jobs.run import Workspace, run_stages
from riskframe.jobs.train import train_model
from riskframe.model import experiments
from riskframe.model.boosting import (
    FULL_TRAINING,
    QUICK_TRAINING,
    SHORT_TRAINING,
    BoostingSettings,
)
from riskframe.model.default_model import (
    PROBABILITY,
    DefaultModel,
    sample_holdout,
    fit_default_model,
)
from riskframe.model.diagnostics import calibration_by_scale
from riskframe.operators.sampling import Holdout
from riskframe.schema import APPLICANT_ID, LABEL
from riskframe.sources.files import materialize, scratch_folder


def workspace_with_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> tuple[Workspace, DataFrame]:
    """A workspace, by default in scratch space, with the data folder's feature table in it."""
    workspace = Workspace(root or scratch_folder(spark, "workspace"))
    return workspace, write_feature_table(spark, data_dir, workspace.features)


def workspace_with_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> Workspace:
    """A scratch workspace that holds the feature table and a model, ready for scoring."""
    workspace, features = workspace_with_features(spark, data_dir)
    fitted_model(features, settings).save(spark, workspace.model)
    return workspace


def fitted_model(features: DataFrame, settings: BoostingSettings) -> DefaultModel:
    """A model of a feature table's labelled rows; some are held out only for early stopping."""
    holdout_condition = (
        sample_holdout(features, settings.seed).condition
        if settings.patience
        else "false"
    )
    model, _ = fit_default_model(features, settings, holdout_condition)
    return model


def holdout_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> tuple[DataFrame, Holdout]:
    """Fit a model on the training split; return the holdout scores and the split definition."""
    _, features = workspace_with_features(spark, data_dir)
    holdout = sample_holdout(features, settings.seed)
    model, _ = fit_default_model(features, settings, holdout.condition)
    scores_df = model.score(features.filter(holdout.condition), [APPLICANT_ID, LABEL])
    return materialize(scores_df, "holdout-scores"), holdout


def train_default_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_TRAINING
) -> DataFrame:
    """Run the feature and training jobs; return each labelled applicant's split and score."""
    workspace, _ = workspace_with_features(spark, data_dir)
    return train_model(spark, workspace.features, workspace.model, settings)


def learning_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_TRAINING
) -> DataFrame:
    """Return the training and holdout AUC after each boosting round, until early stopping."""
    _, features = workspace_with_features(spark, data_dir)
    holdout = sample_holdout(features, settings.seed)
    _, curve = fit_default_model(
        features, replace(settings, train_auc_every=1), holdout.condition
    )
    return curve.table(spark)


def evaluate_default_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Run the feature, training and evaluation jobs; return the evaluation summary."""
    workspace, _ = workspace_with_features(spark, data_dir)
    train_model(spark, workspace.features, workspace.model, settings)
    return evaluate_model(spark, workspace.features, workspace.model, workspace.report)


def model_calibration(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Compare holdout probabilities to observed default rates, with and without class weights."""
    scores_df, holdout = holdout_scores(spark, data_dir, settings)
    return calibration_by_scale(scores_df, holdout.class_rows)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = SHORT_TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline from raw tables to request scoring; return the run summary."""
    workspace = Workspace(output_dir or scratch_folder(spark, "workspace"))
    return run_stages(spark, data_dir, workspace, settings)


def export_model_trees(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = SHORT_TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all tree nodes of the trained and reloaded model so that scores can be reproduced."""
    workspace, _ = workspace_with_features(spark, data_dir, output_dir)
    return train_and_publish(
        spark, workspace.features, workspace.model, workspace.nodes, settings
    )


def explain_applicant_scores(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = SHORT_TRAINING,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a model; return each applicant's score and the four features that raised it most."""
    workspace, _ = workspace_with_features(spark, data_dir, output_dir)
    train_model(spark, workspace.features, workspace.model, settings)
    return explain_feature_table(
        spark, workspace.features, workspace.model, workspace.explanations
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Score each applicant before and after saving and reloading the model."""
    workspace, features = workspace_with_features(spark, data_dir)
    model = fitted_model(features, settings)
    model.save(spark, workspace.model)
    before_df = model.score(features, [APPLICANT_ID, LABEL])
    after_df = DefaultModel.load(spark, workspace.model).score(features, [APPLICANT_ID])
    # Force a sort-merge join: Spark underestimates the size of narrow projections of wide
    # tables and would otherwise broadcast them.
    return before_df.withColumnRenamed(PROBABILITY, "probability_before").join(
        after_df.withColumnRenamed(PROBABILITY, "probability_after").hint("merge"),
        APPLICANT_ID,
    )


def split_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Fit a model and return its top 20 features by split count."""
    _, features = workspace_with_features(spark, data_dir)
    return fitted_model(features, settings).split_importance(spark)


def cross_validated_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Return each labelled applicant's out-of-fold score from five-fold cross-validation."""
    _, features = workspace_with_features(spark, data_dir)
    return experiments.cross_validate(features, settings)


def history_block_ablation(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Measure each history source's contribution to the holdout AUC by ablation."""
    _, features = workspace_with_features(spark, data_dir)
    return experiments.ablate_blocks(
        features, sample_holdout(features, settings.seed), settings
    )


def retrain_on_top_features(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = QUICK_TRAINING,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model on the top 20 features; list them with full and compact model AUCs."""
    workspace, features = workspace_with_features(spark, data_dir)
    holdout = sample_holdout(features, settings.seed)
    compact_model, comparison_df = experiments.train_compact_model(
        features, holdout, settings
    )
    compact_model.save(spark, model_dir or workspace.model)
    return comparison_df
