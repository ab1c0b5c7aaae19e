"""Tuning job: choose a model's approve and reject cut-offs from its holdout scores."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import TrainingDataError
from riskframe.functions.decisions import STANDARD_POLICY, DecisionPolicy
from riskframe.jobs.evaluate import HOLDOUT_SCORES
from riskframe.model.default_model import PROBABILITY
from riskframe.operators.sampling import SEED, sample_predicate
from riskframe.operators.thresholds import (
    DEFAULT_REQUIREMENTS,
    BusinessRequirements,
    CutoffTuner,
)
from riskframe.schema import APPLICANT_ID, LABEL
from riskframe.sources.files import join_path
from riskframe.sources.tables import read_parquet, small_table, write_parquet

CUTOFFS = "cutoffs"

_SCHEMA = (
    "policy string, approve_below double, reject_above double, approved bigint, reviewed bigint, "
    "rejected bigint, approved_default_rate double, rejected_default_rate double, "
    "value_per_applicant double, meets_needs boolean, unseen_value_per_applicant double"
)


def _cross_validate_cutoffs(
    scores: DataFrame, requirements: BusinessRequirements
) -> float | None:
    """Estimate the tuned cut-offs' value per applicant with two-fold cross-validation."""
    in_first_fold = sample_predicate(APPLICANT_ID, 0.5, SEED + 1)
    folds = scores.filter(in_first_fold), scores.filter(f"NOT {in_first_fold}")
    try:
        tuner_a, tuner_b = (
            CutoffTuner(fold, LABEL, PROBABILITY, requirements) for fold in folds
        )
    except TrainingDataError:
        return None
    outcomes = tuner_a.outcome_of(tuner_b.best().policy()), tuner_b.outcome_of(
        tuner_a.best().policy()
    )
    sizes = [
        outcome.approved + outcome.reviewed + outcome.rejected for outcome in outcomes
    ]
    values = (
        outcome.value_per_applicant * size
        for outcome, size in zip(outcomes, sizes, strict=True)
    )
    return sum(values) / sum(sizes)


def compare_policies(
    scores: DataFrame, requirements: BusinessRequirements = DEFAULT_REQUIREMENTS
) -> DataFrame:
    """Compare the outcomes of the ``standard`` and ``tuned`` cut-offs on the scored applicants.

    Class weighting inflates a model's probabilities, so cut-offs have to be tuned per model. Their
    in-sample value is optimistic; ``unseen_value_per_applicant`` is the out-of-sample estimate.
    """
    tuner = CutoffTuner(scores, LABEL, PROBABILITY, requirements)
    standard = tuner.outcome_of(STANDARD_POLICY)
    rows = [
        ("standard", *standard, standard.value_per_applicant),
        ("tuned", *tuner.best(), _cross_validate_cutoffs(scores, requirements)),
    ]
    return small_table(scores.sparkSession, rows, _SCHEMA)


def tune_thresholds(
    spark: SparkSession,
    report_dir: str,
    requirements: BusinessRequirements = DEFAULT_REQUIREMENTS,
) -> DataFrame:
    """Run :func:`compare_policies` on a report's holdout scores and write the result to it."""
    scores = read_parquet(
        spark, join_path(report_dir, HOLDOUT_SCORES), "table of holdout scores"
    )
    return write_parquet(
        compare_policies(scores, requirements), join_path(report_dir, CUTOFFS)
    )


def load_tuned_policy(spark: SparkSession, report_dir: str) -> DecisionPolicy:
    """Load a decision policy with the cut-offs saved by :func:`tune_thresholds`."""
    cutoffs = read_parquet(
        spark, join_path(report_dir, CUTOFFS), "table of tuned cut-offs"
    )
    tuned = (
        cutoffs.filter("policy = 'tuned'")
        .select("approve_below", "reject_above")
        .first()
    )
    return replace(STANDARD_POLICY, **tuned.asDict())
