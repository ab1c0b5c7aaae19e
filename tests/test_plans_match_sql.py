"""Compare every query expressible in SQL against DuckDB on the edge-case tables."""

import pytest

from riskframe.jobs.profile import profile_applications
from riskframe.plans import (
    applicants,
    cohorts,
    encoding,
    exploration,
    feature_table,
    history,
    profiling,
    requests,
    score_quality,
)
from riskframe.plans.sql import expand_includes, load_sql
from tests.helpers import assert_same_rows, run_sql

QUERIES = [
    profile_applications,
    profiling.source_summary,
    profiling.missing_profile,
    profiling.history_grain_audit,
    profiling.narrow_types,
    applicants.class_weights,
    exploration.target_correlation,
    exploration.feature_correlation_matrix,
    exploration.single_feature_auc,
    exploration.feature_statistics_by_label,
    exploration.default_rate_by_category,
    exploration.default_rate_by_history_coverage,
    exploration.applicant_payment_behaviour,
    encoding.category_vocabulary,
    encoding.one_hot_applications,
    encoding.one_hot_frozen_vocabulary,
    history.clean_previous_applications,
    history.installment_measures,
    history.bureau_loan_summary,
    history.bureau_features,
    history.bureau_status_shares,
    history.previous_features,
    history.pos_cash_features,
    history.installment_features,
    history.credit_card_features,
    history.credit_card_status_statistics,
    history.history_category_shares,
    cohorts.cohort_history_extract,
    cohorts.cohort_bureau_balance,
    feature_table.feature_table_profile,
    feature_table.population_stability,
    score_quality.roc_auc,
    score_quality.roc_auc_by_segment,
    score_quality.roc_curve,
    score_quality.calibration_table,
    score_quality.confusion_matrix,
    score_quality.classification_report,
    score_quality.threshold_sweep,
    score_quality.decision_bands,
    score_quality.decision_outcomes,
    requests.parse_requests,
    requests.clean_request_fields,
    requests.align_request_features,
    requests.rejected_requests,
    requests.request_key_coverage,
    requests.request_feature_drift,
]
STATEMENTS = {
    **{query.__name__: query for query in QUERIES},
    "feature_values": feature_table.build_feature_table,
    "feature_values_during_outage": feature_table.build_feature_table_absent_sources,
}


def test_oversized_sample_returns_full_feature_table(spark, hostile_dir):
    statement = """SELECT *, (SELECT count(*) FROM applications) AS sample_size
                   FROM {{feature_values}}"""
    sampled_df = feature_table.build_sampled_feature_table(spark, hostile_dir)
    assert_same_rows(sampled_df, run_sql(hostile_dir, expand_includes(statement)))
