"""Column profiling. Each profile scans the data once and pre-aggregates before any shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from riskframe.functions.numeric import INFINITY, finite_or_null, number, share
from riskframe.functions.sql import (
    array,
    aliased_columns,
    quote_identifier,
    struct,
    text,
    texts,
)
from riskframe.operators.columns import text_columns
from riskframe.operators.encoding import melt_categories
from riskframe.operators.partitioning import coalesce_for_sketches

# Gives a standard error of 0.8% using 16 KB per column.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most about 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000


def is_present(df: DataFrame, column: str) -> str:
    """Return a SQL predicate that is true when the column is neither null nor NaN."""
    may_be_nan = isinstance(df.schema[column].dataType, FloatType | DoubleType)
    return f"{number(quote_identifier(column)) if may_be_nan else quote_identifier(column)} IS NOT NULL"


def aggregate_each(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and its aggregates, even for empty input."""
    entries = array(
        struct(column_name=text(column), **build_aggs(column)) for column in columns
    )
    return df.selectExpr(f"{entries} AS entries").selectExpr("inline(entries)")


def rank_by(total_col: str, name_col: str, partition_by: str | None = None) -> str:
    """Build a 1-based rank expression for small reports: total descending, ties broken by name."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return (
        f"row_number() OVER ({partition_clause} ORDER BY {total_col} DESC, {name_col})"
    )


def table_summary(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count, column counts by type and exact distinct key count."""
    num_columns = len(df.columns)
    num_text_columns = len(text_columns(df))
    return df.selectExpr(
        "count(*) AS row_count",
        f"{num_columns} AS column_count",
        f"{num_text_columns} AS text_columns",
        f"{num_columns - num_text_columns} AS numeric_columns",
        f"{text(key)} AS key_column",
        f"count(DISTINCT {quote_identifier(key)}) AS distinct_keys",
    )


def label_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return the ``total`` and ``share`` of each non-null class label."""
    return (
        df.filter(is_present(df, label_col))
        .groupBy(label_col)
        .agg(*aliased_columns(total="count(*)"))
        .selectExpr("*", "total / sum(total) OVER () AS share")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's count and share of null or NaN values, ranked by descending count."""

    def build_missing_aggs(column: str) -> dict[str, str]:
        missing_count = f"count_if(NOT ({is_present(df, column)}))"
        return {
            "missing_count": missing_count,
            "missing_share": share(missing_count, "count(*)"),
        }

    return aggregate_each(df, df.columns, build_missing_aggs).selectExpr(
        "*", f"{rank_by('missing_count', 'column_name')} AS missing_rank"
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and HyperLogLog distinct count estimate."""

    def build_distinct_aggs(column: str) -> dict[str, str]:
        has_value = is_present(df, column)
        hash_expr = f"if({has_value}, xxhash64({quote_identifier(column)}), NULL)"
        sketch = f"hll_sketch_agg({hash_expr}, {_DISTINCT_SKETCH_BITS})"
        return {
            "value_count": f"count_if({has_value})",
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
        }

    return aggregate_each(coalesce_for_sketches(df), df.columns, build_distinct_aggs)


def percentile_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate percentiles 1 to 99 of each column's finite values."""
    probabilities = array(f"{percent / 100}D" for percent in range(1, 100))

    def build_percentile_aggs(column: str) -> dict[str, str]:
        return {
            "value_count": f"count({quote_identifier(column)})",
            "estimates": f"percentile_approx({quote_identifier(column)}, {probabilities}, {_QUANTILE_ACCURACY})",
        }

    finite_df = df.select(
        *aliased_columns(
            **{column: finite_or_null(quote_identifier(column)) for column in columns}
        )
    )
    return (
        aggregate_each(coalesce_for_sketches(finite_df), columns, build_percentile_aggs)
        .selectExpr("*", "explode(sequence(1, 99)) AS percentile_no")
        .selectExpr(
            "column_name",
            "percentile_no",
            "value_count",
            "estimates[percentile_no - 1] AS estimate",
        )
    )


def describe(
    df: DataFrame, feature_exprs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics for named numeric expressions, per group and ``feature``.

    ``null_count`` includes NaN; min, max, mean and sample variance use only finite values. Values
    are unpivoted before aggregation, so the query plan stays small even for hundreds of features.
    """
    values_array = array(f"double({expr})" for expr in feature_exprs.values())
    return describe_array(
        df.selectExpr(*by, f"{values_array} AS doubles"),
        "doubles",
        [*feature_exprs],
        by,
    )


def describe_array(
    df: DataFrame, column: str, feature_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`describe` statistics for a double array column with one element per feature."""
    exploded_df = df.selectExpr(
        *by, f"posexplode({column}) AS (place, value)", "true AS is_cell"
    )
    if not by:
        # Add placeholder rows so every feature appears even if the input is empty.
        positions_df = df.sparkSession.range(len(feature_names), numPartitions=1)
        exploded_df = exploded_df.union(
            positions_df.selectExpr("int(id)", "double(NULL)", "false")
        )
    return (
        exploded_df.selectExpr("*", f"{finite_or_null('value')} AS usable")
        .groupBy(*by, "place")
        .agg(
            *aliased_columns(
                feature=f"{texts(feature_names)}[place]",
                row_count="count_if(is_cell)",
                null_count="count_if(is_cell AND (value IS NULL OR isnan(value)))",
                infinite_count=f"count_if(abs(value) = {INFINITY})",
                min_value="min(usable)",
                max_value="max(usable)",
                mean_value="avg(usable)",
                var_value="var_samp(usable)",
            )
        )
        .drop("place")
    )


def audit_grain(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Summarize duplicates, orphans and skew that could distort a roll-up by ``key``, in one row.

    Rows are aggregated per key before the join to ``parent_df``, which must have unique keys.
    """
    per_key_df = (
        df.groupBy(*df.columns)
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy(key)
        .agg(*aliased_columns(key_rows="sum(copies)", repeats="sum(copies - 1)"))
    )
    return per_key_df.join(
        parent_df.selectExpr(key, "true AS has_parent"), key, "left"
    ).selectExpr(
        "coalesce(sum(key_rows), 0) AS row_count",
        "coalesce(sum(repeats), 0) AS repeated_rows",
        "coalesce(sum(key_rows) FILTER (WHERE has_parent IS NULL), 0) AS orphan_rows",
        "count_if(has_parent IS NULL) AS orphan_keys",
        f"min(struct(-key_rows, {key})).{key} AS largest_key",
        "max(key_rows) AS largest_key_rows",
    )


def category_shares(df: DataFrame, key: str) -> DataFrame:
    """Compute each observed category's ``share`` of a key's rows, for every string column."""
    return (
        melt_categories(df, [key])
        .groupBy(key, "column_name", "category")
        .count()
        .selectExpr(
            key,
            "column_name",
            "category",
            f"count / sum(count) OVER (PARTITION BY {key}, column_name) AS share",
        )
    )
