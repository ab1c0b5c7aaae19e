"""Fit the vocabularies that determine which categories become feature columns.

Categories come from eligible applications and from the history of all applicants.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskframe.errors import TooManyCategoriesError
from riskframe.functions.sql import array, aliased_columns, is_in
from riskframe.operators.columns import text_columns
from riskframe.operators.encoding import (
    MAX_CATEGORIES,
    ObservedCategory,
    Vocabulary,
    is_category,
    collect_categories,
)
from riskframe.operators.joins import join_skewed
from riskframe.schema import (
    APPLICANT_ID,
    APPLICATIONS,
    BUREAU,
    IS_ELIGIBLE,
    BUREAU_LOAN_ID,
    get_join_key,
)
from riskframe.sources.tables import Tables


def _count_applicant_categories(
    tables: Tables, table_name: str, df: DataFrame
) -> DataFrame:
    """Count history rows by join key and string columns, keeping only those of known applicants.

    Rows are aggregated before the join to limit skew from hot keys.
    """
    join_key = get_join_key(table_name)
    valid_keys_df = tables[APPLICATIONS].select(APPLICANT_ID)
    if join_key == BUREAU_LOAN_ID:
        valid_keys_df = join_skewed(
            tables[BUREAU], valid_keys_df, APPLICANT_ID, "left_semi"
        ).select(BUREAU_LOAN_ID)
    counts_df = df.groupBy(join_key, *text_columns(df)).agg(
        *aliased_columns(row_count="count(*)")
    )
    return counts_df.join(valid_keys_df, join_key, "left_semi")


def _select_categorical_history(tables: Tables) -> Tables:
    return {
        name: df
        for name, df in tables.items()
        if name != APPLICATIONS and text_columns(df)
    }


def get_category_rows(tables: Tables) -> Tables:
    """Return the rows that determine each categorical table's vocabulary, with a ``row_count``."""
    history_tables = _select_categorical_history(tables)
    return {
        APPLICATIONS: tables[APPLICATIONS]
        .filter(IS_ELIGIBLE)
        .selectExpr("*", "1L AS row_count"),
        **{
            name: _count_applicant_categories(tables, name, df)
            for name, df in history_tables.items()
        },
    }


def _filter_verified_categories(
    tables: Tables, observations: list[ObservedCategory]
) -> list[ObservedCategory]:
    """Return the categories with a sample key matching an applicant, looking up only those keys."""

    def get_sample_keys(join_key: str) -> set[int]:
        return {
            key
            for obs in observations
            if get_join_key(obs.table) == join_key
            for key in obs.witnesses
        }

    applicant_by_loan = {}
    if loan_ids := get_sample_keys(BUREAU_LOAN_ID):
        loans_df = tables[BUREAU].filter(is_in(BUREAU_LOAN_ID, loan_ids))
        applicant_by_loan = dict(
            loans_df.select(BUREAU_LOAN_ID, APPLICANT_ID).collect()
        )
    id_filter = is_in(
        APPLICANT_ID, {*get_sample_keys(APPLICANT_ID), *applicant_by_loan.values()}
    )
    matched_ids = {
        key
        for (key,) in tables[APPLICATIONS]
        .filter(id_filter)
        .select(APPLICANT_ID)
        .collect()
    }

    def get_applicant_ids(obs: ObservedCategory) -> Iterable[int | None]:
        is_keyed_by_loan = get_join_key(obs.table) == BUREAU_LOAN_ID
        return (
            map(applicant_by_loan.get, obs.witnesses)
            if is_keyed_by_loan
            else obs.witnesses
        )

    return [
        obs for obs in observations if matched_ids.intersection(get_applicant_ids(obs))
    ]


def _find_applicant_categories(
    tables: Tables, categorical_tables: Tables, max_categories: int
) -> list[ObservedCategory]:
    def scan_categories(input_tables: Tables) -> list[ObservedCategory]:
        return collect_categories(
            input_tables,
            {name: get_join_key(name) for name in input_tables},
            max_categories,
        )

    try:
        observations = scan_categories(categorical_tables)
    except TooManyCategoriesError:
        return scan_categories(get_category_rows(tables))
    verified = _filter_verified_categories(tables, observations)
    unverified = set(observations) - set(verified)
    tables_to_rescan = {}
    for name in {obs.table for obs in unverified}:
        predicates = (
            is_category(obs.column, obs.category)
            for obs in unverified
            if obs.table == name
        )
        unverified_df = tables[name].filter(
            f"array_contains({array(predicates)}, true)"
        )
        tables_to_rescan[name] = _count_applicant_categories(
            tables, name, unverified_df
        )
    return verified + (scan_categories(tables_to_rescan) if tables_to_rescan else [])


def fit_table_vocabularies(
    tables: Tables, max_categories: int = MAX_CATEGORIES
) -> dict[str, Vocabulary]:
    """Fit a vocabulary for the application table and each history table with string columns.

    Joining all history to the applicants just to list a few categories would cost as many
    shuffles as building the features. Instead, one scan collects every category with a few sample
    keys, and a category's rows are joined only if none of its sample keys matches an applicant.
    """
    categorical_tables = {
        APPLICATIONS: tables[APPLICATIONS].filter(IS_ELIGIBLE),
        **_select_categorical_history(tables),
    }
    observations = _find_applicant_categories(
        tables, categorical_tables, max_categories
    )
    return {
        name: Vocabulary.of(
            text_columns(df),
            ((obs.column, obs.category) for obs in observations if obs.table == name),
            name,
        )
        for name, df in categorical_tables.items()
    }
