"""Batch scoring jobs. Both require a saved model and its feature list."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.store import read_feature_table
from riskframe.functions.decisions import STANDARD_POLICY, DecisionPolicy
from riskframe.model.default_model import DefaultModel
from riskframe.model.scoring import answer_requests, decide_applicants
from riskframe.operators.partitioning import ensure_min_parallelism
from riskframe.sources.tables import read_parquet, require_columns, write_parquet


def score_requests(
    spark: SparkSession,
    requests_path: str,
    model_dir: str,
    output: str,
    policy: DecisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Score a table of JSON requests and write one response per row."""
    model = DefaultModel.load(spark, model_dir)
    requests = read_parquet(spark, requests_path, "request table")
    require_columns(requests, ("request_id", "body"), "request table")
    responses = answer_requests(
        ensure_min_parallelism(requests, "request_id"), model, policy
    )
    return write_parquet(responses, output)


def score_feature_table(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    output: str,
    policy: DecisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Decide on every applicant of a stored feature table and store the decisions."""
    model = DefaultModel.load(spark, model_dir)
    features = read_feature_table(spark, features_path)
    return write_parquet(decide_applicants(features, model, policy), output)
