"""The five history blocks of the feature table and the statistics each one holds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskframe.features.measures import (
    OPTIONAL_DATES,
    clean_previous,
    with_payment_measures,
)
from riskframe.operators.columns import (
    DerivedColumn,
    numeric_columns,
    source_name,
    tags_of,
    unchanged,
)
from riskframe.operators.encoding import Vocabulary, is_category_column
from riskframe.operators.rollup import (
    EMPTY_VOCABULARY,
    Rollup,
    PackedSummary,
    join_summaries,
    statistic,
)
from riskframe.schema import (
    APPLICANT_ID,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD,
    ID_COLUMNS,
    INSTALLMENTS,
    BUREAU_LOAN_ID,
    POS_CASH,
    PREVIOUS,
)

LOAN_BALANCE_ROLLUP = Rollup(
    BUREAU_LOAN_ID, "", {"months_balance": ("min", "max", "size")}
)

# Aggregations over bureau loan columns and over each loan's monthly balance summary.
_LOAN_STATISTICS = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
}
_LOAN_BALANCE_STATISTICS = {
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}
BUREAU_ROLLUP = Rollup(
    APPLICANT_ID,
    "buro",
    _LOAN_STATISTICS | _LOAN_BALANCE_STATISTICS,
    segments={
        "active": "credit_active = 'Active'",
        "closed": "credit_active = 'Closed'",
    },
)

# Aggregations over previous applications with this lender.
PREVIOUS_ROLLUP = Rollup(
    APPLICANT_ID,
    "prev",
    {
        "amt_annuity": ("min", "max", "mean"),
        "amt_application": ("min", "max", "mean"),
        "amt_credit": ("min", "max", "mean"),
        "app_credit_perc": ("min", "max", "mean", "var"),
        "amt_down_payment": ("min", "max", "mean"),
        "amt_goods_price": ("min", "max", "mean"),
        "hour_appr_process_start": ("min", "max", "mean"),
        "rate_down_payment": ("min", "max", "mean"),
        "days_decision": ("min", "max", "mean"),
        "cnt_payment": ("mean", "sum"),
    },
    segments={
        "approved": "name_contract_status = 'Approved'",
        "refused": "name_contract_status = 'Refused'",
    },
)

# Aggregations over monthly snapshots of point-of-sale (POS) and cash loans.
POS_CASH_ROLLUP = Rollup(
    APPLICANT_ID,
    "pos",
    {
        "months_balance": ("max", "mean", "size"),
        "sk_dpd": ("max", "mean"),
        "sk_dpd_def": ("max", "mean"),
    },
    counted=True,
)

# Aggregations over installment payments.
INSTALLMENT_ROLLUP = Rollup(
    APPLICANT_ID,
    "instal",
    {
        "num_instalment_version": ("nunique",),
        "dpd": ("max", "mean", "sum"),
        "dbd": ("max", "mean", "sum"),
        "payment_perc": ("max", "mean", "sum", "var"),
        "payment_diff": ("max", "mean", "sum", "var"),
        "amt_instalment": ("max", "mean", "sum"),
        "amt_payment": ("min", "max", "mean", "sum"),
        "days_entry_payment": ("max", "mean", "sum"),
    },
    counted=True,
)

# Aggregations applied to every numeric column and category of the monthly credit card snapshots.
CARD_STATISTICS = ("min", "max", "mean", "sum", "var")


def join_loan_balances(
    bureau: DataFrame, balances: DataFrame, statuses: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Left-join each bureau loan to its monthly balance aggregates, null if it has no balances."""
    balance_summary = LOAN_BALANCE_ROLLUP.apply(balances, statuses)
    return join_summaries(bureau, unchanged(bureau.columns), [balance_summary])


def status_shares(loans_df: DataFrame) -> list[DerivedColumn]:
    """Build aggregates over :func:`join_loan_balances` for an applicant's share of each status.

    Each is the unweighted mean of the per-loan shares, so long and short loans count equally.
    """
    return [
        DerivedColumn(
            f"{BUREAU_ROLLUP.prefix}_{source_name(column)}_mean",
            statistic("mean", column.name),
            tags_of(column),
        )
        for column in loans_df.schema
        if is_category_column(column)
    ]


def bureau_block(
    bureau: DataFrame,
    balances: DataFrame,
    categories: Vocabulary = EMPTY_VOCABULARY,
    statuses: Vocabulary = EMPTY_VOCABULARY,
) -> PackedSummary:
    """Aggregate monthly balances by bureau loan, then loans by applicant.

    Joining on loan id shuffles an applicant's loans across partitions, so only the ids and
    ``credit_active`` go through the join. Loan-level columns are aggregated directly from the scan.
    """
    loan_status_df = bureau.select(APPLICANT_ID, BUREAU_LOAN_ID, "credit_active")
    loans_df = join_loan_balances(loan_status_df, balances, statuses)
    share_columns = status_shares(loans_df)
    loan_summary = replace(BUREAU_ROLLUP, statistics=_LOAN_STATISTICS).apply(
        bureau, categories
    )
    balance_rollup = replace(BUREAU_ROLLUP, statistics=_LOAN_BALANCE_STATISTICS)
    column_order = [
        output.name for output in BUREAU_ROLLUP.outputs(categories, share_columns)
    ]
    return loan_summary.beside(
        balance_rollup.apply(loans_df, extra=share_columns, slot="balances"),
        column_order,
    )


def previous_block(
    previous: DataFrame, categories: Vocabulary = EMPTY_VOCABULARY
) -> PackedSummary:
    """Aggregate each applicant's previous applications: overall, approved and refused."""
    return PREVIOUS_ROLLUP.apply(clean_previous(previous), categories)


def pos_cash_block(
    balances: DataFrame, categories: Vocabulary = EMPTY_VOCABULARY
) -> PackedSummary:
    """Aggregate the recency, duration and days past due of each applicant's POS and cash loans."""
    return POS_CASH_ROLLUP.apply(balances, categories)


def installment_block(
    payments: DataFrame, categories: Vocabulary = EMPTY_VOCABULARY
) -> PackedSummary:
    """Aggregate payment timeliness and completeness for each applicant."""
    return INSTALLMENT_ROLLUP.apply(with_payment_measures(payments), categories)


def credit_card_block(
    balances: DataFrame, categories: Vocabulary = EMPTY_VOCABULARY
) -> PackedSummary:
    """Aggregate each applicant's credit card history, taking the columns from the input schema."""
    statistics = dict.fromkeys(
        numeric_columns(balances, excluding=ID_COLUMNS), CARD_STATISTICS
    )
    rollup = Rollup(
        APPLICANT_ID,
        "cc",
        statistics,
        category_statistics=CARD_STATISTICS,
        counted=True,
    )
    return rollup.apply(balances, categories)


@dataclass(frozen=True)
class FeatureBlock:
    """A group of features that is included or skipped as a unit.

    Attributes:
        name: Block name used in reports.
        prefixes: Prefixes of the block's feature names.
        inputs: Mapping from input table name to its required columns.
        build: Function taking the input tables and then their vocabularies, in ``inputs`` order.
    """

    name: str
    prefixes: tuple[str, ...]
    inputs: Mapping[str, tuple[str, ...]]
    build: Callable[..., PackedSummary]

    def owns(self, feature_name: str) -> bool:
        """Return whether the named feature belongs to this block."""
        return feature_name.startswith(self.prefixes)


FEATURE_BLOCKS = (
    FeatureBlock(
        "bureau",
        ("buro_", "active_", "closed_"),
        {
            BUREAU: (APPLICANT_ID, BUREAU_LOAN_ID, "credit_active", *_LOAN_STATISTICS),
            BUREAU_BALANCE: (BUREAU_LOAN_ID, "months_balance"),
        },
        bureau_block,
    ),
    FeatureBlock(
        "previous",
        ("prev_", "approved_", "refused_"),
        {
            PREVIOUS: (
                APPLICANT_ID,
                "name_contract_status",
                *OPTIONAL_DATES,
                *(
                    name
                    for name in PREVIOUS_ROLLUP.statistics
                    if name != "app_credit_perc"
                ),
            )
        },
        previous_block,
    ),
    FeatureBlock(
        "pos",
        ("pos_",),
        {POS_CASH: (APPLICANT_ID, *POS_CASH_ROLLUP.statistics)},
        pos_cash_block,
    ),
    FeatureBlock(
        "installments",
        ("instal_",),
        {
            INSTALLMENTS: (
                APPLICANT_ID,
                "num_instalment_version",
                "days_instalment",
                "days_entry_payment",
                "amt_instalment",
                "amt_payment",
            )
        },
        installment_block,
    ),
    FeatureBlock("card", ("cc_",), {CREDIT_CARD: (APPLICANT_ID,)}, credit_card_block),
)
