"""External risk score evaluation, using the same metrics and decision policy as model scores."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import STANDARD_POLICY, DecisionPolicy
from riskframe.functions.numeric import finite_or_null
from riskframe.functions.sql import aliased_columns
from riskframe.operators import metrics
from riskframe.operators.columns import melt, append_null_row
from riskframe.operators.encoding import melt_categories
from riskframe.plans.applicants import all_applicants
from riskframe.plans.exploration import DEFAULT_RATE_AGGREGATES
from riskframe.schema import APPLICANT_ID, IS_LABELLED, LABEL

RISK_SCORE = "ext_risk_score"

# External scores, negated where needed so that higher always means riskier.
_RISK_SIGNALS = {
    RISK_SCORE: RISK_SCORE,
    "ext_source_1": "-ext_source_1",
    "ext_source_2": "-ext_source_2",
    "ext_source_3": "-ext_source_3",
}


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the risk score against observed defaults."""
    return metrics.roc_auc(all_applicants(spark, data_dir), LABEL, RISK_SCORE)


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per application category to find where the score underperforms."""
    has_label_and_score = f"{IS_LABELLED} AND {finite_or_null(RISK_SCORE)} IS NOT NULL"
    segments_df = melt_categories(
        all_applicants(spark, data_dir).filter(has_label_and_score), [LABEL, RISK_SCORE]
    )
    return metrics.roc_auc(
        segments_df, LABEL, RISK_SCORE, by=["column_name", "category"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of each external score in a single pass, for frequent monitoring."""
    applicants_df = append_null_row(all_applicants(spark, data_dir))
    signals_df = melt(applicants_df, [LABEL], _RISK_SIGNALS, "score_name", "signal")
    return metrics.approx_roc_auc(signals_df, LABEL, "signal", by=["score_name"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score's ROC curve and flag the points needed to plot it."""
    return metrics.roc_curve(all_applicants(spark, data_dir), LABEL, RISK_SCORE)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk score to the observed default rate across ten bins."""
    return metrics.calibration_table(all_applicants(spark, data_dir), LABEL, RISK_SCORE)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants by true class and the class predicted by the risk score."""
    summary = metrics.classification_summary(
        all_applicants(spark, data_dir), LABEL, RISK_SCORE
    )
    return metrics.confusion_matrix(summary)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for the classes predicted by the risk score."""
    summary = metrics.classification_summary(
        all_applicants(spark, data_dir), LABEL, RISK_SCORE
    )
    return metrics.classification_report(summary)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approvals and rejections at each risk score threshold, in 1% steps."""
    sweep_df = metrics.threshold_sweep(
        all_applicants(spark, data_dir), LABEL, RISK_SCORE, steps=100
    )
    return sweep_df.withColumnRenamed("step", "cutoff_percent").drop(
        "all_cases", "all_defaults"
    )


def _apply_policy(applicants_df: DataFrame, policy: DecisionPolicy) -> DataFrame:
    decision_cols = aliased_columns(
        predicted_class=policy.predicted_class("score"), **policy.verdict("score")
    )
    return applicants_df.select(
        "*", *aliased_columns(score=finite_or_null(RISK_SCORE))
    ).select("*", *decision_cols)


def decision_bands(
    spark: SparkSession, data_dir: str, policy: DecisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each applicant's predicted class, decision and risk level; null without a score."""
    return _apply_policy(all_applicants(spark, data_dir), policy).select(
        APPLICANT_ID, "score", "predicted_class", "decision", "risk_level"
    )


def decision_outcomes(
    spark: SparkSession, data_dir: str, policy: DecisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Backtest a policy: volume, default rate and requested credit per decision and risk level."""
    credit_sum_expr = f"coalesce(sum({finite_or_null('amt_credit')}), 0D)"
    return (
        _apply_policy(all_applicants(spark, data_dir), policy)
        .filter("score IS NOT NULL")
        .groupBy("decision", "risk_level")
        .agg(
            *aliased_columns(
                applicants="count(*)",
                **DEFAULT_RATE_AGGREGATES,
                credit_sum=credit_sum_expr,
            )
        )
        .selectExpr(
            "decision",
            "risk_level",
            "applicants",
            # The unpartitioned window covers at most nine rows (3 decisions x 3 risk levels).
            "applicants / sum(applicants) OVER () AS applicant_share",
            *DEFAULT_RATE_AGGREGATES,
            "credit_sum",
        )
    )
