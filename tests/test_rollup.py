"""Test aggregations and categorical encoding against hand-calculated results."""

from math import inf, nan

import pytest

from riskframe.errors import TooManyCategoriesError
from riskframe.features.blocks import (
    BUREAU_ROLLUP,
    PREVIOUS_ROLLUP,
    bureau_block,
    credit_card_block,
    installment_block,
    pos_cash_block,
    previous_block,
)
from riskframe.features.measures import OPTIONAL_DATES
from riskframe.functions.sql import aliased_columns
from riskframe.operators import encoding
from riskframe.operators.columns import source_name, unchanged, union_labelled
from riskframe.operators.encoding import Vocabulary, fit_vocabulary, one_hot
from riskframe.operators.rollup import Rollup, join_summaries
from riskframe.sources.tables import write_parquet
from tests.helpers import make_df


def to_column_dict(df, sort_key="sk_id_curr"):
    return df.toArrow().sort_by(sort_key).to_pydict()


def test_unpaid_and_zero_amount_installments(spark):
    payments = make_df(
        spark,
        "sk_id_curr bigint, num_instalment_version double, days_instalment double, "
        "days_entry_payment double, amt_instalment double, amt_payment double",
        [
            (1, 1, -30, -24, 100, 50),
            (1, 1, -60, -63, 100, 100),
            (1, 2, -90, None, 100, None),
            (2, None, -10, None, 80, None),
            (3, 1, -5, -5, 0, 20),
            (3, 1, -35, -35, 0, 0),
        ],
    )
    features = to_column_dict(installment_block(payments).wide())
    assert features["instal_count"] == [3, 1, 2]
    assert features["instal_num_instalment_version_nunique"] == [2, 0, 1]
    assert features["instal_dpd_mean"] == [2, 0, 0]
    assert features["instal_dbd_mean"] == [1, 0, 0]
    assert features["instal_amt_payment_sum"] == [150, 0, 20]
    assert features["instal_payment_perc_mean"] == [0.75, None, inf]
    assert features["instal_payment_perc_var"] == [0.125, None, None]
    assert features["instal_payment_diff_var"] == [1250, None, 200]


def test_monthly_balances_aggregate_by_loan_then_applicant(spark):
    loans = make_df(
        spark,
        "sk_id_curr bigint, sk_id_bureau bigint, credit_active string, amt_credit_sum_debt double",
        [
            (1, 10, "Active", None),
            (1, 11, "Closed", 40),
            (1, 12, "Closed", 60),
            (2, 20, "Closed", 5),
        ],
    )
    missing_columns = [
        name
        for name in BUREAU_ROLLUP.statistics
        if name not in loans.columns and not name.startswith("months_")
    ]
    loans = loans.select("*", *aliased_columns(**dict.fromkeys(missing_columns, "0D")))
    balances = make_df(
        spark,
        "sk_id_bureau bigint, months_balance int, status string",
        [(10, -1, "0"), (10, -2, "0"), (10, None, "0"), (10, 0, "C"), (11, 0, "C")],
    )
    summary = bureau_block(
        loans, balances, fit_vocabulary(loans), fit_vocabulary(balances)
    )
    applicants = spark.range(1, 4).toDF("sk_id_curr")

    features = to_column_dict(
        join_summaries(applicants, unchanged(["sk_id_curr"]), [summary])
    )
    assert features["buro_status_0_mean_mean"] == [0.375, None, None]
    assert features["buro_months_balance_size_mean"] == [2.5, None, None]
    assert features["buro_months_balance_size_sum"] == [5, 0, None]
    assert features["buro_credit_active_nan_mean"] == [0, 0, None]
    assert features["active_amt_credit_sum_debt_sum"] == [0, None, None]
    assert features["closed_amt_credit_sum_debt_sum"] == [100, 5, None]


def test_previous_applications_aggregate_by_contract_status(spark):
    df = make_df(
        spark,
        "sk_id_curr bigint, name_contract_status string, amt_application double, amt_credit double",
        [
            (1, "Approved", 100, 50),
            (1, "Approved", 90, 90),
            (1, "Refused", 0, 0),
            (2, "APPROVED", 5, 0),
        ],
    )
    missing_columns = {*PREVIOUS_ROLLUP.statistics, *OPTIONAL_DATES} - {
        *df.columns,
        "app_credit_perc",
    }
    df = df.select(
        "*", *aliased_columns(**dict.fromkeys(missing_columns, "double(NULL)"))
    )
    features = to_column_dict(previous_block(df).wide())
    assert features["prev_amt_application_min"] == [0, 5]
    assert features["prev_app_credit_perc_mean"] == [1.5, inf]
    assert features["approved_app_credit_perc_var"] == [0.5, None]
    assert features["approved_amt_credit_mean"] == [70, None]
    assert features["refused_app_credit_perc_max"] == [None, None]
    assert features["refused_cnt_payment_sum"] == [0, None]


def test_pos_cash_aggregates_include_duplicate_and_null_months(spark):
    rows = [
        (1, -1, 6, 0),
        (1, -1, 6, 0),
        (1, -4, 0, None),
        (1, None, 0, 3),
        (2, None, None, None),
    ]
    balances = make_df(
        spark, "sk_id_curr bigint, months_balance int, sk_dpd int, sk_dpd_def int", rows
    )
    assert sorted(pos_cash_block(balances).wide().collect()) == [
        (1, -1, -2, 4, 6, 3, 3, 1, 4),
        (2, None, None, 1, None, None, None, None, 1),
    ]


def test_credit_card_features_have_five_statistics_per_non_id_column(spark):
    rows = [
        (1, 7, -2, "Active"),
        (1, 7, 4, "Active"),
        (1, 8, nan, "Active"),
        (1, 8, 10, None),
    ]
    cards = make_df(
        spark, "sk_id_curr bigint, sk_id_prev bigint, owed double, state string", rows
    )
    [features] = credit_card_block(cards, fit_vocabulary(cards)).wide().collect()
    owed = (-2, 10, 4, 12, 36)
    active = (0, 1, 0.75, 3, 0.25)
    unknown = (0, 1, 0.25, 1, 0.25)
    assert tuple(features) == pytest.approx((1, *owed, 4, *active, *unknown))


def test_unsupported_statistic_raises(spark):
    with pytest.raises(ValueError, match="median"):
        Rollup("id", "", {"id": ["median"]}).apply(spark.range(1))


def test_colliding_category_names_stay_distinct_in_parquet(spark, tmp_path):
    rows = [(1, "Open"), (2, "open"), (3, "open "), (4, None), (5, "nan")]
    df = make_df(spark, "id int, state string", rows)
    write_parquet(one_hot(df, fit_vocabulary(df)), tmp_path / "encoded")

    stored_df = spark.read.parquet(str(tmp_path / "encoded"))
    values = dict(
        zip(
            map(source_name, stored_df.schema),
            to_column_dict(stored_df, "id").values(),
            strict=True,
        )
    )
    assert list(values.items()) == [
        ("id", [1, 2, 3, 4, 5]),
        ("state_Open", [1, 0, 0, 0, 0]),
        ("state_open", [0, 1, 0, 0, 0]),
        ("state_open ", [0, 0, 1, 0, 0]),
        ("state_nan", [0, 0, 0, 1, 1]),
    ]


def test_saved_vocabulary_encodes_unseen_values_as_zeros(spark, tmp_path):
    Vocabulary.of(["state", "area"], [("state", "open")]).save(
        spark, tmp_path / "vocabulary"
    )
    unseen_df = make_df(spark, "state string, area string", [("shut", None)])
    encoded_df = one_hot(unseen_df, Vocabulary.load(spark, tmp_path / "vocabulary"))
    assert encoded_df.columns == ["state_open", "state_nan", "area_nan"]
    assert list(encoded_df.first()) == [0, 0, 1]


def test_exceeding_max_categories_raises(spark):
    with pytest.raises(TooManyCategoriesError, match="serial"):
        fit_vocabulary(
            spark.range(50).selectExpr("string(id) AS serial"), max_categories=20
        )


def test_categories_are_deduplicated_before_union(spark, monkeypatch):
    union_input_counts = {}

    def union_spy(dfs, label):
        union_input_counts.update({name: df.count() for name, df in dfs.items()})
        return union_labelled(dfs, label)

    monkeypatch.setattr(encoding, "union_labelled", union_spy)
    loans = spark.range(100).selectExpr(
        "id", "if(id < 40, 'open', NULL) AS state", "'a' AS area"
    )
    dfs = {"loans": loans, "plain": spark.range(5)}
    categories = encoding.collect_categories(dfs, dict.fromkeys(dfs, "id"))
    assert union_input_counts == {"loans": 3, "plain": 0}
    assert sorted(
        (*row[:3], min(row.witnesses), max(row.witnesses)) for row in categories
    ) == [
        ("loans", "area", "a", 0, 99),
        ("loans", "state", "nan", 40, 99),
        ("loans", "state", "open", 0, 39),
    ]
