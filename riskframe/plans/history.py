"""Cleaning and aggregation of each history table, covering all applicants in that table."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features import blocks
from riskframe.features.measures import (
    OPTIONAL_DATES,
    PAYMENT_MEASURES,
    clean_previous,
    with_payment_measures,
)
from riskframe.functions.sql import aliased_columns, text
from riskframe.operators.categories import indicator_statistics, mean_shares
from riskframe.operators.columns import union_labelled
from riskframe.operators.profile import category_shares
from riskframe.schema import (
    APPLICANT_ID,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD,
    PREVIOUS_LOAN_ID,
    INSTALLMENTS,
    BUREAU_LOAN_ID,
    POS_CASH,
    PREVIOUS,
)
from riskframe.sources.tables import load_table, load_tables

_SHARE_PREFIXES = {
    BUREAU: blocks.BUREAU_ROLLUP.prefix,
    PREVIOUS: blocks.PREVIOUS_ROLLUP.prefix,
    POS_CASH: blocks.POS_CASH_ROLLUP.prefix,
}


def _load_bureau_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    bureau_df, balances_df = load_tables(
        spark, data_dir, (BUREAU, BUREAU_BALANCE)
    ).values()
    return bureau_df, balances_df


def clean_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out date sentinels in previous applications and add the requested-to-granted ratio."""
    cleaned_df = clean_previous(load_table(spark, data_dir, PREVIOUS))
    return cleaned_df.select(
        PREVIOUS_LOAN_ID, APPLICANT_ID, *OPTIONAL_DATES, "app_credit_perc"
    )


def installment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction paid, shortfall and days late or early for each payment."""
    payments_df = with_payment_measures(load_table(spark, data_dir, INSTALLMENTS))
    return payments_df.select(
        PREVIOUS_LOAN_ID, APPLICANT_ID, "num_instalment_number", *PAYMENT_MEASURES
    )


def bureau_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau loan with its balance history's month range and size, null if absent."""
    return blocks.join_loan_balances(*_load_bureau_tables(spark, data_dir)).selectExpr(
        BUREAU_LOAN_ID,
        APPLICANT_ID,
        "credit_active",
        "int(months_balance_min) AS months_balance_min",
        "int(months_balance_max) AS months_balance_max",
        "months_balance_size",
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau loans to one row per applicant and segment (all, active, closed)."""
    return blocks.BUREAU_ROLLUP.by_segment(
        blocks.bureau_block(*_load_bureau_tables(spark, data_dir))
    )


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of months in each balance status, averaged over each applicant's loans."""
    bureau_df, balances_df = _load_bureau_tables(spark, data_dir)
    shares_df = mean_shares(
        balances_df, bureau_df, BUREAU_LOAN_ID, APPLICANT_ID, "status"
    )
    return shares_df.withColumnsRenamed(
        {"category": "status", "children": "loan_count"}
    )


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications per applicant and segment (all, approved, refused)."""
    previous_df = load_table(spark, data_dir, PREVIOUS)
    return blocks.PREVIOUS_ROLLUP.by_segment(blocks.previous_block(previous_df))


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the recency, history length and arrears of each applicant's POS and cash loans."""
    return blocks.pos_cash_block(load_table(spark, data_dir, POS_CASH)).wide()


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installment payment timeliness and shortfall metrics per applicant."""
    return blocks.installment_block(load_table(spark, data_dir, INSTALLMENTS)).wide()


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five statistics per applicant for each numeric credit card history column."""
    return blocks.credit_card_block(load_table(spark, data_dir, CREDIT_CARD)).wide()


def credit_card_status_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five statistics per applicant for each credit card status indicator."""
    cards_df = load_table(spark, data_dir, CREDIT_CARD)
    return indicator_statistics(
        cards_df, APPLICANT_ID, "name_contract_status", blocks.CARD_STATISTICS
    )


def history_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's nonzero shares of history rows by category, with feature names."""

    def compute_shares(name: str, df: DataFrame) -> DataFrame:
        name_expr = f"concat_ws('_', {text(_SHARE_PREFIXES[name])}, column_name, category, 'mean')"
        return category_shares(df, APPLICANT_ID).select(
            "column_name",
            APPLICANT_ID,
            "category",
            *aliased_columns(source_name=name_expr),
            "share",
        )

    tables = load_tables(spark, data_dir, list(_SHARE_PREFIXES))
    return union_labelled(
        {name: compute_shares(name, df) for name, df in tables.items()}, "table_name"
    )
