"""Bringing a stored feature table up to date after a delivery of new rows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskframe.errors import TooManyCategoriesError
from riskframe.features.cohorts import filter_tables_to_cohort
from riskframe.features.table import assemble_features, select_usable_tables
from riskframe.features.vocabularies import fit_table_vocabularies
from riskframe.functions.sql import aliased_columns
from riskframe.operators.columns import tags_of, union_all
from riskframe.operators.encoding import MAX_CATEGORIES, Vocabulary
from riskframe.operators.joins import Cohort
from riskframe.schema import (
    APPLICANT_ID,
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_LOAN_ID,
)
from riskframe.sources.tables import Tables

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def find_changed_applicants(tables: Tables, batch_tables: Tables) -> DataFrame:
    """Return one row per applicant id affected by a batch, with its ``change_kind``.

    The kind is ``inserted`` if the batch contains the application, otherwise ``updated``.
    """

    def select_applicant_ids(name: str, df: DataFrame) -> DataFrame:
        if name == BUREAU_BALANCE:
            loan_ids_df = df.select(BUREAU_LOAN_ID).distinct()
            df = tables[BUREAU].join(loan_ids_df, BUREAU_LOAN_ID, "left_semi")
        return df.selectExpr(APPLICANT_ID, f"{name == APPLICATIONS} AS is_new")

    return (
        union_all(select_applicant_ids(name, df) for name, df in batch_tables.items())
        .groupBy(APPLICANT_ID)
        .agg(
            *aliased_columns(
                change_kind=f"if(bool_or(is_new), '{INSERTED}', '{UPDATED}')"
            )
        )
    )


def _extend_vocabulary(vocabulary: Vocabulary, stored_schema: StructType) -> Vocabulary:
    """Extend a vocabulary with its table's categories from the stored schema."""
    table_tags = (
        tags
        for tags in map(tags_of, stored_schema)
        if tags.get("table") == vocabulary.table
    )
    stored_pairs = [(tags["column"], tags["category"]) for tags in table_tags]
    merged_pairs = [
        pair
        for pair in [*stored_pairs, *vocabulary.pairs]
        if pair[0] in vocabulary.categories
    ]
    return Vocabulary.of(vocabulary.categories, merged_pairs, vocabulary.table)


def recompute_features(
    stored_schema: StructType,
    tables: Tables,
    changed_cohort: Cohort,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Recompute features for ``changed_cohort``, with the same values and columns as a full build.

    ``tables`` must contain all rows, old and new. New categories can only appear in the changed
    applicants' rows, so only those are inspected; existing categories come from ``stored_schema``.
    """
    cohort_tables = filter_tables_to_cohort(
        select_usable_tables(tables), changed_cohort
    )
    cohort_vocabularies = fit_table_vocabularies(cohort_tables, max_categories)
    vocabularies = {
        name: _extend_vocabulary(vocab, stored_schema)
        for name, vocab in cohort_vocabularies.items()
    }
    num_categories = sum(
        len(vocab.pairs) - len(vocab.categories) for vocab in vocabularies.values()
    )
    if num_categories > max_categories:
        raise TooManyCategoriesError(
            f"The delivery takes the categories past {max_categories}."
        )
    return assemble_features(cohort_tables, vocabularies)
