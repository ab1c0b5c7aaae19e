"""Extracts of the history tables, filtered to the applicants in the application table."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.joins import Cohort
from riskframe.plans.applicants import all_applicants
from riskframe.schema import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_LOAN_ID,
)
from riskframe.session import run_concurrently
from riskframe.sources.files import scratch_folder
from riskframe.sources.tables import load_table, small_table, table_path, write_parquet


def cohort_history_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each history table filtered to the cohort, and return kept and dropped row counts."""
    output_dir = output_dir or scratch_folder(spark, "extracts")
    cohort = Cohort.of(all_applicants(spark, data_dir), APPLICANT_ID)

    def extract_table(name: str) -> tuple:
        source_df = load_table(spark, data_dir, name)
        extract_df = write_parquet(
            cohort.restrict(source_df), table_path(output_dir, name)
        )
        kept_count, applicant_count = extract_df.selectExpr(
            "count(*)", f"count(DISTINCT {APPLICANT_ID})"
        ).first()
        input_count = source_df.count()
        return (
            name,
            input_count,
            kept_count,
            input_count - kept_count,
            applicant_count,
            cohort.size - applicant_count,
        )

    schema = (
        "table_name string, input_rows bigint, kept_rows bigint, dropped_rows bigint, "
        "kept_applicants bigint, applicants_without_rows bigint"
    )
    return small_table(
        spark, run_concurrently(spark, extract_table, APPLICANT_HISTORY_TABLES), schema
    )


def cohort_bureau_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly balance rows for the applicants' credit bureau loans."""
    applicants = Cohort.of(all_applicants(spark, data_dir), APPLICANT_ID)
    loans = applicants.through(load_table(spark, data_dir, BUREAU), BUREAU_LOAN_ID)
    return loans.restrict(load_table(spark, data_dir, BUREAU_BALANCE))
