"""Vocabularies and one-hot encodings of the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.features.vocabularies import get_category_rows
from riskframe.functions.sql import aliased_columns
from riskframe.operators.categories import (
    CATEGORY_ORDER,
    lookup_indicators,
    vocabulary_table,
)
from riskframe.operators.columns import union_labelled
from riskframe.operators.encoding import (
    MAX_CATEGORIES,
    category_totals,
    fit_vocabulary,
    sparse_one_hot,
    one_hot,
)
from riskframe.operators.ranking import numbered
from riskframe.plans.applicants import eligible_applicants
from riskframe.schema import APPLICANT_ID, IS_LABELLED
from riskframe.sources.files import scratch_path
from riskframe.sources.tables import load_tables, write_parquet


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every category encoded as a feature column, with its index and row count.

    Only distinct categories are sorted. The sort is distributed; none are collected to the driver.
    """
    counts = {
        name: category_totals(df, ["row_count"])
        for name, df in get_category_rows(load_tables(spark, data_dir)).items()
    }
    join_keys = ["table_name", "column_name"]
    ranked_df = numbered(
        union_labelled(counts, "table_name"), [*join_keys, *CATEGORY_ORDER]
    )
    # One row per string column, so it is small enough to broadcast.
    offsets_df = ranked_df.groupBy(*join_keys).agg(
        *aliased_columns(first="min(position)")
    )
    return ranked_df.join(F.broadcast(offsets_df), join_keys).select(
        "table_name",
        "column_name",
        "category",
        *aliased_columns(indicator="concat(column_name, '_', category)"),
        *aliased_columns(category_index="int(position - first)"),
        "row_count",
    )


def one_hot_applications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Write the one-hot encoded eligible applications, and return their non-zero indicators."""
    applicants = eligible_applicants(spark, data_dir)
    vocabulary = fit_vocabulary(applicants, max_categories)
    write_parquet(
        one_hot(applicants, vocabulary), output or scratch_path(spark, "encoded")
    )
    return (
        sparse_one_hot(applicants, APPLICANT_ID, vocabulary)
        .drop("category")
        .selectExpr("*", f"{len(vocabulary.pairs)} AS indicator_count")
    )


def one_hot_frozen_vocabulary(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on labelled applicants, then reload it to encode unlabelled ones."""
    applicants = eligible_applicants(spark, data_dir)
    vocabulary_path = vocabulary_path or scratch_path(spark, "vocabulary")
    vocabulary_df = write_parquet(
        vocabulary_table(applicants.filter(IS_LABELLED)), vocabulary_path
    )
    unlabelled_df = applicants.filter(f"({IS_LABELLED}) IS NOT TRUE")
    return lookup_indicators(unlabelled_df, APPLICANT_ID, vocabulary_df)
