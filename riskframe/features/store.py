"""The stored feature table: a full build by id bucket, and the refreshes made since.

A refresh never touches the build. It adds the changed applicants to a keyed table inside the
folder, which readers lay over the build; the next full build replaces both.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from riskframe.errors import MissingColumnError
from riskframe.functions.sql import quote_identifier
from riskframe.operators.columns import (
    DerivedColumn,
    select_derived,
    source_name,
    tags_of,
)
from riskframe.operators.encoding import NULL_CATEGORY
from riskframe.operators.partitioning import shuffle_partitions
from riskframe.schema import APPLICANT_ID
from riskframe.sources.buckets import read_buckets, write_buckets
from riskframe.sources.files import join_path
from riskframe.sources.keyed_table import KeyedTable, overlay

_REFRESHES_FOLDER = "_refreshes"
# Avoid small files: with hundreds of columns, fewer rows do not justify the cost of opening one.
_MIN_BUCKET_ROWS = 1_000


def choose_bucket_count(spark: SparkSession, num_applicants: int) -> int:
    """Return the bucket count: one per shuffle partition, or fewer for a small table."""
    return max(
        min(shuffle_partitions(spark), math.ceil(num_applicants / _MIN_BUCKET_ROWS)), 1
    )


def _column_group_key(column: StructField) -> tuple:
    """Return the key that groups category columns by source table, column and statistic."""
    return tuple(tags_of(column).get(tag) for tag in ("table", "column", "statistic"))


def carried_over(stored: DataFrame, schema: StructType) -> DataFrame:
    """Conform stored rows to a schema that may add columns for new categories.

    An unchanged applicant has no rows in a new category, so each of its statistics is backfilled
    with zero where the same statistic of the ``nan`` category is non-null, and with null otherwise.
    """
    stored_exprs = {
        source_name(column): quote_identifier(column.name) for column in stored.schema
    }
    backfill_exprs = {
        _column_group_key(column): f"0D * {quote_identifier(column.name)}"
        for column in stored.schema
        if tags_of(column).get("category") == NULL_CATEGORY
    }
    columns = [
        DerivedColumn(
            name,
            stored_exprs.get(name) or backfill_exprs.get(_column_group_key(column)),
            tags_of(column),
        )
        for name, column in zip(map(source_name, schema), schema, strict=True)
    ]
    unmatched_names = {column.name for column in columns if column.sql is None}
    unmatched_names |= stored_exprs.keys() - {column.name for column in columns}
    if unmatched_names:
        raise MissingColumnError(
            f"The stored table and the sources disagree on column {min(unmatched_names)}; "
            "rebuild the feature table."
        )
    return select_derived(stored, columns)


def get_refreshes_table(path: str) -> KeyedTable:
    """The applicants that were recomputed since the feature table at ``path`` was built."""
    return KeyedTable(
        join_path(path, _REFRESHES_FOLDER),
        [APPLICANT_ID],
        max_folders=3,
        conform=carried_over,
    )


def read_feature_table(
    spark: SparkSession, path: str, applicants_df: DataFrame | None = None
) -> DataFrame:
    """The current feature table, or only the buckets that could hold some ``applicants``."""
    lookup_keys_df = (
        None if applicants_df is None else applicants_df.select(APPLICANT_ID).dropna()
    )
    base_df = read_buckets(spark, path, "feature table", lookup_keys_df)
    return overlay(
        [*get_refreshes_table(path).layers(spark, lookup_keys_df), base_df],
        [APPLICANT_ID],
        carried_over,
    )


def store_feature_table(
    features_df: DataFrame, path: str, buckets: int | None = None
) -> DataFrame:
    """Write a feature table, replacing any earlier one, and return it as stored.

    Keeping a dictionary for each of hundreds of columns would nearly double the time to write.
    """
    spark = features_df.sparkSession
    buckets = buckets or shuffle_partitions(spark)
    write_buckets(features_df, path, [APPLICANT_ID], buckets, dictionaries=False)
    return read_buckets(spark, path, "feature table")
