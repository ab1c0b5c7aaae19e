"""Exploratory analysis of how application features and history coverage relate to default."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.blocks import installment_block
from riskframe.functions.numeric import share
from riskframe.functions.sql import aliased_columns, quote_identifier
from riskframe.operators import association
from riskframe.operators.columns import melt, append_null_row
from riskframe.operators.metrics import roc_auc
from riskframe.operators.profile import describe
from riskframe.plans.applicants import (
    all_applicants,
    numeric_application_features,
    eligible_applicants,
    labelled_applicants,
)
from riskframe.schema import (
    APPLICANT_ID,
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD,
    INSTALLMENTS,
    IS_ELIGIBLE,
    IS_LABELLED,
    LABEL,
    BUREAU_LOAN_ID,
    POS_CASH,
    PREVIOUS,
    get_join_key,
)
from riskframe.sources.tables import load_table, load_tables

# Default rate aggregates for a group of applicants, which may include unlabelled rows.
DEFAULT_RATE_AGGREGATES = {
    "labelled": f"count_if({IS_LABELLED})",
    "defaults": f"count_if({LABEL} = 1)",
    "default_rate": share(f"count_if({LABEL} = 1)", f"count_if({IS_LABELLED})"),
}

_DIRECT_HISTORY_FLAGS = {
    "has_previous": PREVIOUS,
    "has_pos": POS_CASH,
    "has_installments": INSTALLMENTS,
    "has_card": CREDIT_CARD,
}


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric application feature and category indicator with the label."""
    labelled_df = labelled_applicants(spark, data_dir)
    pairs = [(feature, LABEL) for feature in numeric_application_features(labelled_df)]
    return (
        association.correlations(labelled_df, pairs)
        .selectExpr("feature_a AS feature", "pair_count", "correlation")
        .unionByName(association.indicator_correlations(labelled_df, LABEL))
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric application features to find redundant ones."""
    applicants_df = all_applicants(spark, data_dir)
    feature_cols = sorted(numeric_application_features(applicants_df))
    return association.correlations(applicants_df, list(combinations(feature_cols, 2)))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric application feature.

    An AUC below 0.5 means that higher values indicate lower risk.
    """
    labelled_df = labelled_applicants(spark, data_dir)
    feature_exprs = {
        name: f"double({quote_identifier(name)})"
        for name in numeric_application_features(labelled_df)
    }
    long_df = melt(
        append_null_row(labelled_df), [LABEL], feature_exprs, "feature", "value"
    )
    return roc_auc(long_df, LABEL, "value", by=["feature"])


def feature_statistics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric application feature by label group: defaulted, repaid or unlabelled."""
    applicants_df = all_applicants(spark, data_dir)
    group_expr = f"CASE {LABEL} WHEN 1 THEN 'defaulted' WHEN 0 THEN 'repaid' ELSE 'unlabelled' END"
    feature_exprs = {
        name: quote_identifier(name)
        for name in numeric_application_features(applicants_df)
    }
    with_group_df = applicants_df.select("*", *aliased_columns(label_group=group_expr))
    return describe(with_group_df, feature_exprs, by=["label_group"]).selectExpr(
        "label_group",
        "feature",
        "row_count",
        "null_count + infinite_count AS missing_count",
        "min_value",
        "max_value",
        "mean_value",
        "var_value",
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application category's size, default rate and lift over the overall rate."""
    counts_df = association.label_counts_by_category(
        labelled_applicants(spark, data_dir), LABEL
    )
    rate_cols = aliased_columns(
        applicants="cases",
        applicant_share="cases / all_cases",
        defaults="positives",
        default_rate="positives / cases",
        lift=share("positives / cases", "all_positives / all_cases"),
    )
    return counts_df.filter("cases > 0").select("column_name", "category", *rate_cols)


def default_rate_by_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant count and default rate for each combination of history sources."""
    tables = load_tables(spark, data_dir)

    def flag_distinct_keys(name: str, flag: str) -> DataFrame:
        return (
            tables[name]
            .select(get_join_key(name))
            .distinct()
            .selectExpr("*", f"true AS {flag}")
        )

    bureau_flags_df = (
        tables[BUREAU]
        .join(flag_distinct_keys(BUREAU_BALANCE, "reported"), BUREAU_LOAN_ID, "left")
        .groupBy(APPLICANT_ID)
        .agg(
            *aliased_columns(has_bureau="true", has_bureau_balance="bool_or(reported)")
        )
    )
    coverage_df = (
        tables[APPLICATIONS]
        .filter(IS_ELIGIBLE)
        .join(bureau_flags_df, APPLICANT_ID, "left")
    )
    for flag, name in _DIRECT_HISTORY_FLAGS.items():
        coverage_df = coverage_df.join(
            flag_distinct_keys(name, flag), APPLICANT_ID, "left"
        )
    flags = ["has_bureau", "has_bureau_balance", *_DIRECT_HISTORY_FLAGS]
    return (
        coverage_df.select(
            LABEL,
            *aliased_columns(**{flag: f"coalesce({flag}, false)" for flag in flags}),
        )
        .groupBy(*flags)
        .agg(*aliased_columns(applicants="count(*)", **DEFAULT_RATE_AGGREGATES))
    )


def applicant_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each eligible applicant's label to their payment timeliness and shortfall metrics."""
    payments_df = installment_block(load_table(spark, data_dir, INSTALLMENTS)).wide()
    behaviour_cols = aliased_columns(
        payments="instal_count",
        plan_versions="instal_num_instalment_version_nunique",
        max_days_late="instal_dpd_max",
        mean_days_late="instal_dpd_mean",
        mean_days_early="instal_dbd_mean",
        mean_paid_share="instal_payment_perc_mean",
        shortfall_sum="instal_payment_diff_sum",
    )
    applicants_df = eligible_applicants(spark, data_dir).select(APPLICANT_ID, LABEL)
    return applicants_df.join(
        payments_df.select(APPLICANT_ID, *behaviour_cols), APPLICANT_ID, "left"
    )
