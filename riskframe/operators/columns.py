"""Helpers for selecting columns by type, defining derived columns and reshaping wide tables."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from riskframe.functions.names import deduplicate_column_names
from riskframe.functions.sql import (
    array,
    quote_identifier,
    explode_structs,
    struct,
    text,
    texts,
)

_NAME, _TAGS = "source_name", "tags"


def numeric_columns(df: DataFrame, excluding: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        column.name
        for column in df.schema
        if isinstance(column.dataType, NumericType) and column.name not in excluding
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]


@dataclass(frozen=True)
class DerivedColumn:
    """A named SQL expression. ``tags`` become column metadata, which Parquet preserves."""

    name: str
    sql: str
    tags: Mapping[str, str] = field(default_factory=dict)


def source_name(column: StructField) -> str:
    """Return a column's original name, without any deduplication suffix."""
    return unquote(column.metadata[_NAME]) if _NAME in column.metadata else column.name


def tags_of(column: StructField) -> dict[str, str]:
    """Return the tags stored in a column's metadata."""
    return {
        key: unquote(value) for key, value in column.metadata.get(_TAGS, {}).items()
    }


def unchanged(names: Iterable[str]) -> list[DerivedColumn]:
    """Return passthrough definitions for existing columns."""
    return [DerivedColumn(name, quote_identifier(name)) for name in names]


def _alias_with_metadata(column: DerivedColumn, name: str) -> Column:
    if name == column.name and not column.tags:
        return F.expr(f"{column.sql} AS {quote_identifier(name)}")
    # Percent-encode metadata because Hadoop expands any ${...} in the schema passed to a writer.
    tags = {key: quote(value) for key, value in column.tags.items()}
    return F.expr(column.sql).alias(
        name, metadata={_NAME: quote(column.name), _TAGS: tags}
    )


def select_derived(df: DataFrame, columns: Sequence[DerivedColumn]) -> DataFrame:
    """Select derived columns, deduplicating their names. Names may contain any character."""
    names = deduplicate_column_names(column.name for column in columns)
    return df.select(*map(_alias_with_metadata, columns, names))


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_exprs: Mapping[str, str],
    name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``value_exprs``, a label-to-SQL mapping."""
    packed_df = df.selectExpr(*id_cols, f"{array(value_exprs.values())} AS melted")
    return packed_df.selectExpr(
        *id_cols, "posexplode(melted) AS (place, melted_value)"
    ).selectExpr(
        *id_cols,
        f"{texts(value_exprs)}[place] AS {name}",
        f"melted_value AS {value_name}",
    )


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines a plain projection into later filters and lambda bodies, which would repeat
    an expensive parse for every use or array element. A generator acts as an optimization barrier.
    """
    return df.selectExpr("*", explode_structs([struct(**expressions)]))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column reports list every column even for empty input.

    Only safe for aggregates that ignore nulls.
    """
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row_df, allowMissingColumns=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{text(name)} AS {source_col}", "*") for name, df in dfs.items()
    )
