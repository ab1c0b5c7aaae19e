"""Tune approval and rejection cutoffs from scored outcomes and business requirements."""

from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from riskframe.errors import TrainingDataError
from riskframe.functions.decisions import STANDARD_POLICY, DecisionPolicy
from riskframe.operators.metrics import threshold_sweep

_STEPS = 100


@dataclass(frozen=True)
class BusinessRequirements:
    """Lending economics and constraints. Amounts are fractions of a typical loan.

    Attributes:
        repaid_gain: The profit on a repaid loan.
        default_loss: The loss given default.
        review_cost: The cost of a manual review.
        review_accuracy: The probability that a manual review reaches the correct decision.
        max_review_share: The maximum fraction of applicants that the review team can handle.
        max_approved_default_rate: The maximum acceptable default rate among automatic approvals.
    """

    repaid_gain: float = 0.10
    default_loss: float = 0.60
    review_cost: float = 0.005
    review_accuracy: float = 0.80
    max_review_share: float = 0.15
    max_approved_default_rate: float = 0.02


DEFAULT_REQUIREMENTS = BusinessRequirements()


class PolicyOutcome(NamedTuple):
    """The simulated result of applying a pair of cutoffs to the scored applicants."""

    approve_below: float
    reject_above: float
    approved: int
    reviewed: int
    rejected: int
    approved_default_rate: float | None
    rejected_default_rate: float | None
    value_per_applicant: float
    meets_needs: bool

    def policy(self, base_policy: DecisionPolicy = STANDARD_POLICY) -> DecisionPolicy:
        """Return a copy of ``base_policy`` with these cutoffs, for use in scoring jobs."""
        return replace(
            base_policy,
            approve_below=self.approve_below,
            reject_above=self.reject_above,
        )


class CutoffTuner:
    """Grid-searches cutoffs in 1% steps, using counts computed by a single Spark job."""

    def __init__(
        self,
        scored_df: DataFrame,
        label: str,
        score: str,
        requirements: BusinessRequirements = DEFAULT_REQUIREMENTS,
    ):
        self._needs = requirements
        self._sweep = sorted(threshold_sweep(scored_df, label, score, _STEPS).collect())
        if not self._sweep[0].all_cases:
            raise TrainingDataError(
                "Tuning cut-offs needs scored rows with known outcomes."
            )

    def outcome_of(self, policy: DecisionPolicy) -> PolicyOutcome:
        """Evaluate a policy with its cutoffs rounded to the nearest 1%."""
        cutoffs = (policy.approve_below, policy.reject_above)
        return self._outcome(
            *(self._sweep[round(cutoff * _STEPS)] for cutoff in cutoffs)
        )

    def best(self) -> PolicyOutcome:
        """Return the highest-value outcome meeting the requirements; break ties by fewest reviews."""
        outcomes = (
            self._outcome(*pair)
            for pair in combinations_with_replacement(self._sweep, 2)
        )
        return max(
            outcomes,
            key=lambda outcome: (
                outcome.meets_needs,
                outcome.value_per_applicant,
                -outcome.reviewed,
            ),
        )

    def _outcome(self, low: Row, high: Row) -> PolicyOutcome:
        requirements = self._needs
        reviewed = low.all_cases - low.approved - high.rejected
        reviewed_defaults = (
            low.all_defaults - low.approved_defaults - high.rejected_defaults
        )
        repaid_loans = low.approved - low.approved_defaults
        repaid_loans += requirements.review_accuracy * (reviewed - reviewed_defaults)
        defaulted_loans = (
            low.approved_defaults
            + (1 - requirements.review_accuracy) * reviewed_defaults
        )
        net_value = (
            requirements.repaid_gain * repaid_loans
            - requirements.default_loss * defaulted_loans
            - requirements.review_cost * reviewed
        )
        return PolicyOutcome(
            approve_below=low.step / _STEPS,
            reject_above=high.step / _STEPS,
            approved=low.approved,
            reviewed=reviewed,
            rejected=high.rejected,
            approved_default_rate=low.approved_default_rate,
            rejected_default_rate=high.reject_precision,
            value_per_applicant=net_value / low.all_cases,
            meets_needs=reviewed <= requirements.max_review_share * low.all_cases
            and low.approved_defaults
            <= requirements.max_approved_default_rate * low.approved,
        )
