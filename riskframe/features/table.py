"""Assembling the feature table and finding one's way around it."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

from riskframe.features.blocks import FEATURE_BLOCKS, FeatureBlock
from riskframe.features.vocabularies import fit_table_vocabularies
from riskframe.functions.numeric import number
from riskframe.functions.sql import quote_identifier
from riskframe.operators.columns import DerivedColumn, melt
from riskframe.operators.encoding import MAX_CATEGORIES, Vocabulary, is_category_column
from riskframe.operators.rollup import EMPTY_VOCABULARY, join_summaries
from riskframe.schema import APPLICANT_ID, APPLICATIONS, IS_ELIGIBLE, LABEL
from riskframe.sources.tables import Tables, require_columns

logger = logging.getLogger(__name__)


def _get_buildable_blocks(tables: Tables) -> list[FeatureBlock]:
    return [
        block
        for block in FEATURE_BLOCKS
        if all(name in tables for name in block.inputs)
    ]


def select_usable_tables(tables: Tables) -> Tables:
    """Validate the input tables and return those that features can be built from.

    A block is skipped with a warning if any of its input tables is missing. Otherwise, each of
    its tables must have the required columns.
    """
    require_columns(
        tables[APPLICATIONS], (APPLICANT_ID, "code_gender"), f"{APPLICATIONS} table"
    )
    usable_tables = {APPLICATIONS: tables[APPLICATIONS]}
    for block in FEATURE_BLOCKS:
        missing_tables = [name for name in block.inputs if name not in tables]
        for name in missing_tables:
            logger.warning(
                "Table %s is absent; leaving out the %s block.", name, block.name
            )
        if not missing_tables:
            for name, columns in block.inputs.items():
                require_columns(tables[name], columns, f"{name} table")
                usable_tables[name] = tables[name]
    return usable_tables


def _application_columns(
    applications_df: DataFrame, vocabulary: Vocabulary
) -> list[DerivedColumn]:
    def build_expr(column: StructField) -> str:
        may_be_nan = isinstance(column.dataType, FloatType | DoubleType)
        return (
            number(quote_identifier(column.name))
            if may_be_nan
            else quote_identifier(column.name)
        )

    passthrough_columns = [
        column
        for column in applications_df.schema
        if column.name not in vocabulary.categories
    ]
    return [
        *(
            DerivedColumn(column.name, build_expr(column))
            for column in passthrough_columns
        ),
        *vocabulary.indicators(),
    ]


def assemble_features(
    tables: Tables, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """The feature table as one lazy plan: encoded applications, then each history block.

    Each block is aggregated before it is joined. The left join is what drops the history of
    people who never applied, so no raw history row has to be shuffled by applicant.
    """
    eligible_df = tables[APPLICATIONS].filter(IS_ELIGIBLE)
    summaries = [
        block.build(
            *(tables[name] for name in block.inputs),
            *(vocabularies.get(name, EMPTY_VOCABULARY) for name in block.inputs),
        )
        for block in _get_buildable_blocks(tables)
    ]
    return join_summaries(
        eligible_df,
        _application_columns(eligible_df, vocabularies[APPLICATIONS]),
        summaries,
    )


def build_features(tables: Tables, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Build one wide row per eligible applicant from the available history tables."""
    tables = select_usable_tables(tables)
    return assemble_features(tables, fit_table_vocabularies(tables, max_categories))


def feature_columns(features_df: DataFrame) -> list[StructField]:
    """The columns of a feature table that a model learns from, in table order."""
    return [
        column
        for column in features_df.schema
        if isinstance(column.dataType, NumericType | BooleanType)
        and column.name not in (APPLICANT_ID, LABEL)
    ]


def unpivot_features(features_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot to one ``column_name``, ``column_value`` row per applicant and non-category column.

    Unlike the wide table, the output schema does not depend on the categories in the data.
    """
    feature_names = [
        column.name
        for column in feature_columns(features_df)
        if not is_category_column(column)
    ]
    label_names = [LABEL] if LABEL in features_df.columns else []
    value_exprs = {
        name: f"double({quote_identifier(name)})"
        for name in label_names + feature_names
        if name not in keep
    }
    return melt(
        features_df, (APPLICANT_ID, *keep), value_exprs, "column_name", "column_value"
    )
