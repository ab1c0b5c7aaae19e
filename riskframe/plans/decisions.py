"""Lending decision queries. Each first trains a model from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.table import build_features
from riskframe.functions.sql import aliased_columns
from riskframe.jobs.score import score_feature_table, score_requests
from riskframe.jobs.tune import compare_policies
from riskframe.model.boosting import QUICK_TRAINING, BoostingSettings
from riskframe.model.default_model import PROBABILITY
from riskframe.model.diagnostics import decision_rates
from riskframe.operators.thresholds import DEFAULT_REQUIREMENTS, BusinessRequirements
from riskframe.plans.applicants import all_applicants
from riskframe.plans.feature_table import HISTORY_DURING_OUTAGE
from riskframe.plans.modelling import (
    fitted_model,
    holdout_scores,
    workspace_with_features,
    workspace_with_model,
)
from riskframe.schema import APPLICANT_ID, BUREAU, CREDIT_CARD, LABEL, REQUESTS
from riskframe.sources.tables import load_sources, load_table, table_path


def score_applicants(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Return each eligible applicant's default probability, class, decision and risk level."""
    workspace = workspace_with_model(spark, data_dir, settings)
    return score_feature_table(
        spark, workspace.features, workspace.model, workspace.responses
    )


def evaluate_risk_batch(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Score each request, returning a probability, decision and risk level, or an error."""
    workspace = workspace_with_model(spark, data_dir, settings)
    requests_path = table_path(data_dir, REQUESTS)
    return score_requests(spark, requests_path, workspace.model, workspace.responses)


def score_applicants_absent_sources(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Simulate how an outage of the monthly bureau and card feeds changes each applicant's score.

    Only applicants flagged ``lost_history`` (those with a bureau loan or a card) can be affected.
    """
    _, features = workspace_with_features(spark, data_dir)
    model = fitted_model(features, settings)
    outage_features = build_features(
        load_sources(spark, data_dir, HISTORY_DURING_OUTAGE)
    )
    loans, cards = (load_table(spark, data_dir, name) for name in (BUREAU, CREDIT_CARD))
    affected_ids = (
        loans.select(APPLICANT_ID).union(cards.select(APPLICANT_ID)).distinct()
    )
    return (
        model.score(features, [APPLICANT_ID, LABEL])
        .withColumnRenamed(PROBABILITY, "probability_full")
        # Force sort-merge: Spark underestimates narrow projections of wide tables and would broadcast them.
        .join(model.score(outage_features, [APPLICANT_ID]).hint("merge"), APPLICANT_ID)
        .join(
            affected_ids.selectExpr("*", "true AS affected").hint("merge"),
            APPLICANT_ID,
            "left",
        )
        .select(
            APPLICANT_ID,
            LABEL,
            *aliased_columns(lost_history="affected IS NOT NULL"),
            "probability_full",
            *aliased_columns(probability_reduced=PROBABILITY),
        )
    )


def tune_decision_thresholds(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = QUICK_TRAINING,
    requirements: BusinessRequirements = DEFAULT_REQUIREMENTS,
) -> DataFrame:
    """Compare the standard cutoffs with those tuned to the business requirements on the holdout."""
    scores, _ = holdout_scores(spark, data_dir, settings)
    return compare_policies(scores, requirements)


def decision_rates_by_category(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = QUICK_TRAINING
) -> DataFrame:
    """Compute holdout decision rates by application category, as a fair-lending check."""
    scores, _ = holdout_scores(spark, data_dir, settings)
    return decision_rates(
        all_applicants(spark, data_dir).join(scores.drop(LABEL), APPLICANT_ID)
    )
