"""Shared views of the application table, with deterministic samples and splits."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import aliased_columns
from riskframe.jobs.features import QUICK_SAMPLE_SIZE
from riskframe.operators.columns import numeric_columns
from riskframe.operators.sampling import (
    balancing_weight,
    count_by_class,
    value_by_class,
    sample_exact,
    stratified_holdout,
)
from riskframe.schema import APPLICANT_ID, APPLICATIONS, IS_ELIGIBLE, IS_LABELLED, LABEL
from riskframe.sources.tables import load_table


def all_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unfiltered application table."""
    return load_table(spark, data_dir, APPLICATIONS)


def eligible_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicants who get a row in the feature table."""
    return all_applicants(spark, data_dir).filter(IS_ELIGIBLE)


def labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible applicants with a known outcome, for model training."""
    return eligible_applicants(spark, data_dir).filter(IS_LABELLED)


def numeric_application_features(applications: DataFrame) -> list[str]:
    """Return the names of the application table's numeric feature columns."""
    return numeric_columns(applications, excluding=(APPLICANT_ID, LABEL))


def sample_applicants(
    spark: SparkSession, data_dir: str, size: int = QUICK_SAMPLE_SIZE
) -> DataFrame:
    """Deterministically sample exactly ``size`` applications, or all if there are fewer."""
    return sample_exact(all_applicants(spark, data_dir), APPLICANT_ID, size)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled applicants to an 80/20 split, with total and holdout counts per class."""
    labelled_df = labelled_applicants(spark, data_dir)
    holdout = stratified_holdout(labelled_df, APPLICANT_ID, LABEL)
    split_columns = aliased_columns(
        split_name=holdout.split_name,
        class_rows=f"bigint({value_by_class(LABEL, holdout.class_rows)})",
        class_holdout_rows=f"bigint({value_by_class(LABEL, holdout.quotas)})",
    )
    return labelled_df.select(APPLICANT_ID, LABEL, *split_columns)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight labelled applicants so that the default and non-default classes are balanced."""
    labelled_df = labelled_applicants(spark, data_dir)
    class_counts = count_by_class(labelled_df, LABEL)
    weight_columns = aliased_columns(
        class_rows=f"bigint({value_by_class(LABEL, class_counts)})",
        weight=balancing_weight(LABEL, class_counts),
    )
    return labelled_df.select(APPLICANT_ID, LABEL, *weight_columns)
