"""Incremental updates of the payment features from a payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.features.blocks import INSTALLMENT_ROLLUP
from riskframe.features.measures import with_payment_measures
from riskframe.functions.sql import aliased_columns, quote_identifier, text
from riskframe.operators.rollup import Rollup, statistic
from riskframe.schema import APPLICANT_ID, PAYMENT_SCHEMA
from riskframe.sources.keyed_table import KeyedTable
from riskframe.streaming.distinct import deduplicate_stream
from riskframe.streaming.feed import Feed


def running_rollup(stream: DataFrame, rollup: Rollup) -> DataFrame:
    """Compute a rollup without segments or categories as a streaming aggregate.

    Streaming does not support distinct counts. For each column that needs one, the first
    occurrence of every (key, value) pair is unioned in as a marker row and the markers are counted.
    """
    prepared_df = rollup.prepare(stream)
    combined_df = prepared_df.selectExpr("*", "string(NULL) AS marker")
    row_count_expr = "count_if(marker IS NULL)"
    agg_exprs = {}
    for column, stat_names in rollup.statistics.items():
        overrides = {
            "size": row_count_expr,
            "nunique": f"count_if(marker = {text(column)})",
        }
        for name in stat_names:
            agg_exprs[f"{rollup.prefix}_{column}_{name}"] = overrides.get(
                name, statistic(name, column)
            )
        if "nunique" in stat_names:
            # Adding zero normalizes -0.0 to 0.0; the state store would treat them as distinct keys.
            values_df = prepared_df.selectExpr(
                rollup.key, f"{quote_identifier(column)} + 0D AS value"
            ).dropna()
            markers_df = deduplicate_stream(values_df).selectExpr(
                rollup.key, f"{text(column)} AS marker"
            )
            combined_df = combined_df.unionByName(markers_df, allowMissingColumns=True)
    if rollup.counted:
        agg_exprs[f"{rollup.prefix}_count"] = row_count_expr
    return combined_df.groupBy(rollup.key).agg(*aliased_columns(**agg_exprs))


def payment_feature_table(path: str) -> KeyedTable:
    """Return the table that :func:`start_payment_features` maintains."""
    return KeyedTable(path, [APPLICANT_ID])


def start_payment_features(
    spark: SparkSession, feed: Feed, output: str
) -> StreamingQuery:
    """Start a query that upserts features into the :func:`payment_feature_table` at ``output``.

    The result matches the batch installment block. Late and duplicate payments are all counted.
    """
    payments = with_payment_measures(feed.read(spark, PAYMENT_SCHEMA))
    return feed.upsert_into(
        payment_feature_table(output), running_rollup(payments, INSTALLMENT_ROLLUP)
    )
