"""Long-format categorical encoding and aggregation for columns of any cardinality.

Vocabularies are never collected to the driver, and query plans need no per-category expressions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import aliased_columns, text, texts
from riskframe.operators.columns import text_columns, union_all, append_null_row
from riskframe.operators.encoding import NULL_CATEGORY, category_of, melt_categories
from riskframe.operators.joins import join_skewed
from riskframe.operators.ranking import numbered
from riskframe.operators.rollup import INDICATOR_STATISTICS
from riskframe.sources.files import materialize

# Indicators are sorted by code point, with the null category last.
CATEGORY_ORDER = (f"category = {text(NULL_CATEGORY)}", "category")

_MAX_BROADCAST_BYTES = 8 << 20
# Estimate total size with a conservative per-row overhead on top of the category string.
_ROW_BYTES = "coalesce(sum(octet_length(category) + 100), 0)"


def _densify_categories(own: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Cross join ``own`` with every ``category`` in ``observed_df``, plus the null category.

    ``amount`` is looked up in the ``amounts`` map of ``own`` and defaults to 0. Categories are
    hashed into blocks that are small enough to broadcast.
    """
    distinct_df = (
        append_null_row(observed_df)
        .select(*aliased_columns(category=category_of("category")))
        .distinct()
    )
    categories_df = materialize(distinct_df, "categories")
    num_blocks = math.ceil(
        categories_df.selectExpr(_ROW_BYTES).first()[0] / _MAX_BROADCAST_BYTES
    )

    def cross_join_block(block_index: int) -> DataFrame:
        block_df = categories_df.filter(
            f"pmod(xxhash64(category), {num_blocks}) = {block_index}"
        )
        with_block_df = own.withColumn(
            "block", block_df.agg(F.collect_list("category")).scalar()
        )
        return with_block_df.selectExpr(*own.columns, "explode(block) AS category")

    dense_df = union_all(map(cross_join_block, range(num_blocks)))
    return dense_df.selectExpr(
        "*", "coalesce(try_element_at(amounts, category), 0) AS amount"
    )


def _category_map_expr(value_col: str) -> str:
    return f"map_from_entries(collect_list(struct(category, {value_col})))"


def indicator_statistics(
    df: DataFrame, key: str, column: str, names: Sequence[str]
) -> DataFrame:
    """Compute the named statistics of a string column's one-hot indicators per key and category."""
    counts_df = df.groupBy(key, *aliased_columns(category=category_of(column))).count()
    per_key_df = counts_df.groupBy(key).agg(
        *aliased_columns(amounts=_category_map_expr("count"), total="sum(count)")
    )
    statistic_exprs = {
        f"indicator_{name}": INDICATOR_STATISTICS[name].format(
            ones="amount", rows="total"
        )
        for name in names
    }
    dense_df = _densify_categories(
        per_key_df, df.select(F.col(column).alias("category"))
    )
    return dense_df.select(key, "category", *aliased_columns(**statistic_exprs))


def mean_shares(
    rows: DataFrame, parents: DataFrame, child_key: str, key: str, column: str
) -> DataFrame:
    """Average each category's share of a child's rows across the children of each ``key``.

    ``parents`` has one row per ``child_key``. Children without rows are excluded from both
    ``mean_share`` and the ``children`` count, and a key with only such children has null shares.
    Rows with no match in ``parents`` are ignored and contribute no categories.
    """
    counts_df = rows.groupBy(
        child_key, *aliased_columns(category=category_of(column))
    ).count()
    per_child_df = counts_df.groupBy(child_key).agg(
        *aliased_columns(counts=_category_map_expr("count"), total="sum(count)")
    )
    shares_df = (
        parents.select(child_key, key)
        .join(per_child_df, child_key, "left")
        .selectExpr(
            key, "total", "posexplode_outer(counts) AS (place, category, count)"
        )
        .groupBy(key, *aliased_columns(category=category_of("category")))
        .agg(
            *aliased_columns(
                shares="sum(count / total)", children="count_if(place = 0)"
            )
        )
    )
    shares_df = materialize(shares_df, "category-shares")
    per_key_df = shares_df.groupBy(key).agg(
        *aliased_columns(amounts=_category_map_expr("shares"), children="sum(children)")
    )
    return _densify_categories(per_key_df, shares_df).selectExpr(
        key, "category", "try_divide(amount, children) AS mean_share", "children"
    )


def vocabulary_table(df: DataFrame) -> DataFrame:
    """Index the categories of every string column, using the saved vocabulary schema."""
    categories_df = melt_categories(append_null_row(df)).distinct()
    column_position_expr = f"array_position({texts(text_columns(df))}, column_name)"
    indexed_df = numbered(categories_df, [column_position_expr, *CATEGORY_ORDER])
    return indexed_df.selectExpr(
        "int(position) AS indicator_index", "column_name", "category"
    )


def lookup_indicators(df: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Look up the indicator for each key and string column in a saved :func:`vocabulary_table`.

    Out-of-vocabulary categories get a null ``indicator`` and ``indicator_index``.
    """
    melted_df = melt_categories(df, [key])
    join_keys = ["column_name", "category"]
    if vocabulary.selectExpr(_ROW_BYTES).first()[0] <= _MAX_BROADCAST_BYTES:
        joined_df = melted_df.join(F.broadcast(vocabulary), join_keys, "left")
    else:
        hashed_dfs = (
            side_df.withColumn("hashed", F.xxhash64(*join_keys))
            for side_df in (melted_df, vocabulary)
        )
        joined_df = join_skewed(*hashed_dfs, "hashed", "left", also=join_keys)
    indicator_expr = (
        "if(indicator_index IS NULL, NULL, concat(column_name, '_', category))"
    )
    return joined_df.select(
        key, *join_keys, *aliased_columns(indicator=indicator_expr), "indicator_index"
    )
