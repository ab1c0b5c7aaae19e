"""Calibration and fairness diagnostics for model scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskframe.functions.decisions import (
    APPROVE,
    REJECT,
    REVIEW,
    STANDARD_POLICY,
    DecisionPolicy,
)
from riskframe.functions.sql import double, aliased_columns, text
from riskframe.model.default_model import PROBABILITY
from riskframe.operators.columns import union_labelled
from riskframe.operators.encoding import melt_categories
from riskframe.operators.metrics import calibration_table
from riskframe.schema import IS_LABELLED, LABEL


def calibration_by_scale(
    scores_df: DataFrame, class_counts: Mapping[int, int]
) -> DataFrame:
    """Build calibration tables for the ``fitted`` and ``unweighted`` probabilities.

    Class balancing multiplies every applicant's odds by the ratio of repayers to defaulters in
    ``class_counts``. Dividing it out makes the probabilities comparable to observed default rates.
    """
    class_ratio = double(class_counts.get(0, 1) / class_counts.get(1, 1))
    scales = {
        "fitted": PROBABILITY,
        "unweighted": f"{PROBABILITY} / ({PROBABILITY} + (1 - {PROBABILITY}) * {class_ratio})",
    }
    scaled_df = scores_df.select(LABEL, *aliased_columns(**scales))
    return union_labelled(
        {name: calibration_table(scaled_df, LABEL, name) for name in scales}, "scale"
    )


def decision_rates(
    scored_df: DataFrame, policy: DecisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute decision rates for labelled, scored applicants by category of each string column.

    ``repayer_reject_rate`` is the fraction of repayers who would have been rejected. Unlike with
    ``reject_rate``, a disparity between groups is not explained by different default rates.
    """

    def build_rate_expr(decision: str) -> str:
        return f"avg(int({policy.decision(PROBABILITY)} = {text(decision)}))"

    return (
        melt_categories(scored_df.filter(IS_LABELLED), [LABEL, PROBABILITY])
        .groupBy("column_name", "category")
        .agg(
            *aliased_columns(
                applicants="count(*)",
                default_rate=f"avg({LABEL})",
                approve_rate=build_rate_expr(APPROVE),
                review_rate=build_rate_expr(REVIEW),
                reject_rate=build_rate_expr(REJECT),
                repayer_reject_rate=f"{build_rate_expr(REJECT)} FILTER (WHERE {LABEL} = 0)",
            )
        )
    )
