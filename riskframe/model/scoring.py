"""Scoring and lending decisions for stored applicants and incoming requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.decisions import STANDARD_POLICY, DecisionPolicy
from riskframe.functions.sql import array, aliased_columns, is_in, text
from riskframe.model.default_model import PROBABILITY, DefaultModel
from riskframe.operators.columns import with_columns_evaluated_once
from riskframe.operators.joins import Cohort, join_skewed
from riskframe.operators.requests import validate_requests, request_values
from riskframe.schema import APPLICANT_ID, LABEL

# About 32 MB of feature values.
_MAX_BROADCAST_VALUES = 4_000_000


def _null_on_error(value: str) -> str:
    return f"if(error IS NULL, {value}, NULL)"


def _build_responses(
    validated_df: DataFrame,
    values: str,
    model: DefaultModel,
    policy: DecisionPolicy,
    keep: list[str],
) -> DataFrame:
    return (
        model.score_values(validated_df, values, keep)
        .selectExpr(*keep, f"{_null_on_error(PROBABILITY)} AS {PROBABILITY}")
        .select("*", *aliased_columns(**policy.verdict(PROBABILITY)))
    )


def decide_applicants(
    features: DataFrame, model: DefaultModel, policy: DecisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Every applicant of a feature table with probability, class, decision and risk level."""
    keep = [name for name in (APPLICANT_ID, LABEL) if name in features.columns]
    return model.score(features, keep).select(
        "*",
        *aliased_columns(
            predicted_class=policy.predicted_class(PROBABILITY),
            **policy.verdict(PROBABILITY),
        ),
    )


def answer_requests(
    requests: DataFrame,
    model: DefaultModel,
    policy: DecisionPolicy = STANDARD_POLICY,
    keep: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Score batch or streaming requests without a shuffle, returning one response per row.

    Features omitted from a request are treated as missing. A request that cannot be scored gets
    an ``error`` and null outputs.
    """
    validated_df = validate_requests(
        requests, model.manifest.features, model.inputs.features
    )
    values = request_values(model.inputs.features)
    return _build_responses(validated_df, values, model, policy, [*keep, "error"])


def _join_stored_features(
    requests: DataFrame, features: DataFrame, model: DefaultModel
) -> DataFrame:
    """Left-join ``stored`` (model input values) and ``known`` (non-null flags for all features)."""
    cohort = Cohort.of(requests.select(APPLICANT_ID).dropna().distinct(), APPLICANT_ID)
    stored_df = cohort.restrict(features).select(
        APPLICANT_ID,
        *aliased_columns(
            stored=f"CAST({model.inputs.values_in(features)} AS array<double>)",
            known=f"transform({model.manifest.values_in(features)}, value -> value IS NOT NULL)",
        ),
    )
    if cohort.size * len(model.manifest) <= _MAX_BROADCAST_VALUES:
        return requests.join(F.broadcast(stored_df), APPLICANT_ID, "left")
    # Force a sort-merge join: Spark sizes arrays as one element and could auto-broadcast gigabytes.
    return join_skewed(requests, stored_df.hint("merge"), APPLICANT_ID, "left")


def _provided_feature_indices(names: Sequence[str]) -> str:
    """Build a SQL expression for the indices of features with a numeric value in the request.

    Requires the columns added by :func:`validate_requests`.
    """
    indices_by_name: dict[str, list[str]] = {}
    for index, name in enumerate(names):
        indices_by_name.setdefault(name, []).append(str(index))
    entries = ", ".join(
        f"{text(name)}, {array(indices)}" for name, indices in indices_by_name.items()
    )
    provided_keys = f"""filter(sent_keys, (key, place) -> sent_numbers[place] IS NOT NULL
        AND {is_in("key", names)} AND array_position(sent_keys, key) = place + 1)"""
    return f"flatten(transform({provided_keys}, key -> map({entries})[key]))"


def answer_with_history(
    requests: DataFrame,
    features: DataFrame,
    model: DefaultModel,
    policy: DecisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Like :func:`answer_requests`, but what a request leaves out comes from the feature table.

    ``from_request`` and ``from_store`` count the features filled each way. The feature table is
    first cut down to the applicants who asked, so a small batch never shuffles it.
    """
    names = model.manifest.features
    input_names = model.inputs.features
    validated_df = validate_requests(
        _join_stored_features(requests, features, model), names, input_names
    )
    override_count = "size(filter(positions, position -> known[position]))"
    from_store = (
        f"if(known IS NULL, 0, size(array_remove(known, false)) - {override_count})"
    )
    provided_values = request_values(input_names)
    enriched_df = with_columns_evaluated_once(
        validated_df, sent=provided_values, positions=_provided_feature_indices(names)
    ).select(
        "*",
        *aliased_columns(
            has_stored_features="stored IS NOT NULL",
            from_request=_null_on_error("size(positions)"),
            from_store=_null_on_error(from_store),
        ),
    )
    merged_values = (
        "coalesce(zip_with(sent, stored, (own, kept) -> coalesce(own, kept)), sent)"
    )
    keep = ["request_id", "has_stored_features", "error", "from_request", "from_store"]
    return _build_responses(enriched_df, merged_values, model, policy, keep)
