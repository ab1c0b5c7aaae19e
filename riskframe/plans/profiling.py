"""Source table profiling: size, missing values, types, grain and distributions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.narrow import narrow_tables
from riskframe.operators import profile
from riskframe.operators.columns import numeric_columns, union_labelled
from riskframe.schema import (
    HISTORY_TABLES,
    ID_COLUMNS,
    LABEL,
    get_join_key,
    get_parent_table,
)
from riskframe.sources.files import scratch_folder
from riskframe.sources.tables import load_tables


def _per_table(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    profiles = {
        name: profile_fn(name, df) for name, df in load_tables(spark, data_dir).items()
    }
    return union_labelled(profiles, "table_name")


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source table's rows, columns by type and distinct keys."""
    return _per_table(
        spark, data_dir, lambda name, df: profile.table_summary(df, get_join_key(name))
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each source column is null or NaN, ranked within its table."""
    return _per_table(spark, data_dir, lambda _, df: profile.missing_values(df))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate source column cardinalities to find categoricals with too many levels to encode."""
    return _per_table(spark, data_dir, lambda _, df: profile.distinct_estimates(df))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric source column, excluding IDs and the label."""

    def estimate_percentiles(_: str, df: DataFrame) -> DataFrame:
        return profile.percentile_estimates(
            df, numeric_columns(df, excluding=(*ID_COLUMNS, LABEL))
        )

    return _per_table(spark, data_dir, estimate_percentiles)


def history_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each history table for duplicate rows, orphan rows and key skew."""
    tables = load_tables(spark, data_dir)
    audits = {
        name: profile.audit_grain(
            tables[name], get_join_key(name), tables[get_parent_table(name)]
        )
        for name in HISTORY_TABLES
    }
    return union_labelled(audits, "table_name")


def narrow_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the source tables, downcast to the smallest numeric types that fit; list the types."""
    return narrow_tables(
        spark, data_dir, output_dir or scratch_folder(spark, "narrowed")
    )
