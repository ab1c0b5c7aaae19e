"""Audit jobs: publish a saved model's trees and explain its scores."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.store import read_feature_table
from riskframe.jobs.train import HOLDOUT, train_model
from riskframe.model.audit import explain_scores, build_node_table
from riskframe.model.boosting import FULL_TRAINING, BoostingSettings
from riskframe.model.default_model import DefaultModel, labelled_rows
from riskframe.operators.sampling import Holdout
from riskframe.sources.files import join_path
from riskframe.sources.tables import write_parquet


def _load_audit_inputs(
    spark: SparkSession, features_path: str, model_dir: str
) -> tuple[DataFrame, DefaultModel, DataFrame]:
    """The feature table, the model, and its node table over the rows that it was fitted on."""
    model = DefaultModel.load(spark, model_dir)
    holdout = Holdout.load(spark, join_path(model_dir, HOLDOUT))
    features = read_feature_table(spark, features_path)
    train_rows = labelled_rows(features).filter(f"NOT {holdout.condition}")
    return features, model, build_node_table(model, train_rows)


def publish_trees(
    spark: SparkSession, features_path: str, model_dir: str, output: str
) -> DataFrame:
    """Write the node table of a saved model."""
    *_, nodes = _load_audit_inputs(spark, features_path, model_dir)
    return write_parquet(nodes, output)


def train_and_publish(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    output: str,
    settings: BoostingSettings = FULL_TRAINING,
) -> DataFrame:
    """Train and save a model, by default for up to 1,000 rounds, and publish its trees."""
    train_model(spark, features_path, model_dir, settings)
    return publish_trees(spark, features_path, model_dir, output)


def explain_feature_table(
    spark: SparkSession, features_path: str, model_dir: str, output: str
) -> DataFrame:
    """Write every applicant's score with its main reasons."""
    return write_parquet(
        explain_scores(*_load_audit_inputs(spark, features_path, model_dir)), output
    )
