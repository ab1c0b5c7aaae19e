"""Experiments that fit several default models on one feature table, side by side."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Row

from riskframe.features.blocks import FEATURE_BLOCKS, FeatureBlock
from riskframe.functions.names import clean_name
from riskframe.functions.sql import double, aliased_columns
from riskframe.model.boosting import BoostingSettings
from riskframe.model.default_model import (
    PROBABILITY,
    TOP_FEATURES,
    DefaultModel,
    fit_default_model,
    fit_default_models,
    labelled_rows,
)
from riskframe.model.manifest import Manifest
from riskframe.operators.columns import union_all, union_labelled
from riskframe.operators.metrics import roc_auc
from riskframe.operators.sampling import Holdout, value_by_class, stratified_folds
from riskframe.schema import APPLICANT_ID, LABEL
from riskframe.session import run_concurrently
from riskframe.sources.files import materialize
from riskframe.sources.tables import small_table

ALL_FEATURES = "all"


def cross_validate(
    features: DataFrame, settings: BoostingSettings, folds: int = 5
) -> DataFrame:
    """Compute out-of-fold scores for all labelled applicants using stratified folds.

    Each model trains for ``max_rounds``, as early stopping on the scored fold would inflate its AUC.
    """
    labelled_df = labelled_rows(features)
    fold_expr = stratified_folds(labelled_df, APPLICANT_ID, LABEL, folds, settings.seed)
    specs = [(Manifest.of(labelled_df), fold) for fold in range(folds)]
    fitted = fit_default_models(
        labelled_df, replace(settings, patience=None), fold_expr, specs
    )

    def score_fold(fold: int) -> DataFrame:
        model, _ = fitted[fold]
        scored_df = model.score(
            labelled_df.filter(f"{fold_expr} = {fold}"), [APPLICANT_ID, LABEL]
        )
        return scored_df.selectExpr(APPLICANT_ID, LABEL, f"{fold} AS fold", PROBABILITY)

    fold_dfs = run_concurrently(features.sparkSession, score_fold, range(folds))
    scores_df = materialize(union_all(fold_dfs), "fold-scores")
    auc_rows = roc_auc(scores_df, LABEL, PROBABILITY, by=["fold"]).collect()
    fold_auc = value_by_class("fold", {row.fold: double(row.auc) for row in auc_rows})
    return scores_df.select("*", *aliased_columns(fold_auc=fold_auc))


def _evaluate_on_holdout(
    features: DataFrame, holdout: Holdout, models: Mapping[str, DefaultModel]
) -> dict[str, Row]:
    holdout_df = features.filter(holdout.condition)
    scores_by_model = {
        name: model.score(holdout_df, [LABEL]) for name, model in models.items()
    }
    scores_df = materialize(union_labelled(scores_by_model, "model"), "holdout-scores")
    metrics_df = roc_auc(scores_df, LABEL, PROBABILITY, by=["model"])
    rows = metrics_df.selectExpr(
        "model", "positives + negatives AS holdout_rows", "auc"
    ).collect()
    return {row.model: row for row in rows}


def ablate_blocks(
    features: DataFrame, holdout: Holdout, settings: BoostingSettings
) -> DataFrame:
    """Compare holdout AUC with all history blocks, with each one removed, and with none."""
    spark = features.sparkSession
    full_manifest = Manifest.of(features)

    def exclude_blocks(*blocks: FeatureBlock) -> Manifest:
        return full_manifest.keeping(
            lambda name: not any(block.owns(name) for block in blocks)
        )

    variants = {
        ALL_FEATURES: full_manifest,
        **{f"no_{block.name}": exclude_blocks(block) for block in FEATURE_BLOCKS},
        "applications_only": exclude_blocks(*FEATURE_BLOCKS),
    }
    specs = [(manifest, 1) for manifest in variants.values()]
    fitted = fit_default_models(features, settings, holdout.condition, specs)
    models = {name: model for name, (model, _) in zip(variants, fitted, strict=True)}
    metrics = _evaluate_on_holdout(features, holdout, models)
    rows = [
        (name, len(manifest), metrics[name].holdout_rows, metrics[name].auc)
        for name, manifest in variants.items()
    ]
    schema = (
        "variant string, feature_count int, holdout_rows bigint, holdout_auc double"
    )
    auc_change_expr = f"holdout_auc - {double(metrics[ALL_FEATURES].auc)} AS auc_change"
    return small_table(spark, rows, schema).selectExpr("*", auc_change_expr)


def train_compact_model(
    features: DataFrame,
    holdout: Holdout,
    settings: BoostingSettings,
    size: int = TOP_FEATURES,
) -> tuple[DefaultModel, DataFrame]:
    """Train a model on a full model's ``size`` most used features and compare their holdout AUC."""
    full, _ = fit_default_model(features, settings, holdout.condition)
    top_features = Manifest(tuple(name for name, _ in full.most_used()[:size]))
    compact = full
    if top_features:
        compact, _ = fit_default_model(
            features, settings, holdout.condition, top_features
        )
    metrics = _evaluate_on_holdout(
        features, holdout, {"full": full, "compact": compact}
    )
    comparison = (
        metrics["full"].holdout_rows,
        metrics["full"].auc,
        metrics["compact"].auc,
    )
    rows = [
        (rank, clean_name(name), *comparison)
        for rank, name in enumerate(top_features.source_names, start=1)
    ]
    schema = (
        "importance_rank int, feature string, holdout_rows bigint, full_auc double, "
        "compact_auc double"
    )
    return compact, small_table(features.sparkSession, rows, schema)
