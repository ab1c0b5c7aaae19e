"""Monitoring the scoring stream: request counts per hour and channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.numeric import share
from riskframe.functions.sql import aliased_columns
from riskframe.operators.encoding import category_of
from riskframe.operators.requests import IS_WELL_FORMED, with_shape
from riskframe.schema import ARRIVAL_SCHEMA, REQUEST_SCHEMA
from riskframe.sources.keyed_table import KeyedTable
from riskframe.streaming.feed import Feed

MAX_DELAY_HOURS = 72

_GROUP_BY_EXPRS = {
    # Built from the date and hour because date_trunc would convert through the session time zone.
    "hour_start": "CAST(date(sent_at) AS timestamp_ntz) + make_dt_interval(0, hour(sent_at))",
    "channel": category_of("channel"),
}


def traffic_table(path: str) -> KeyedTable:
    """Return the table of counts that either traffic job maintains."""
    return KeyedTable(path, list(_GROUP_BY_EXPRS))


def request_traffic(requests: DataFrame) -> DataFrame:
    """Count deliveries, distinct requests and malformed requests per hour and channel.

    Streaming does not support distinct counts, so the first occurrence of each request ID is
    counted alongside the deliveries. There is no watermark: late rows always count toward the hour
    they were sent, at the cost of keeping every request ID in state.
    """
    timestamped_df = requests.filter("sent_at IS NOT NULL")
    deliveries = timestamped_df.select(
        *aliased_columns(**_GROUP_BY_EXPRS, is_delivery="true", is_malformed="false")
    )
    validated_df = with_shape(timestamped_df).select(
        "request_id",
        *aliased_columns(**_GROUP_BY_EXPRS, is_malformed=f"NOT {IS_WELL_FORMED}"),
    )
    deduplicated_df = validated_df.dropDuplicates(["request_id"]).drop("request_id")
    return (
        deliveries.unionByName(deduplicated_df.selectExpr("*", "false AS is_delivery"))
        .groupBy(*_GROUP_BY_EXPRS)
        .agg(
            *aliased_columns(
                deliveries="count_if(is_delivery)",
                requests="count_if(NOT is_delivery)",
                malformed="count_if(is_malformed)",
            )
        )
        .select("*", *aliased_columns(malformed_share=share("malformed", "requests")))
    )


def start_request_traffic(
    spark: SparkSession, feed: Feed, output: str
) -> StreamingQuery:
    """Start a query that upserts request counts into the :func:`traffic_table` at ``output``."""
    counts = request_traffic(feed.read(spark, REQUEST_SCHEMA))
    return feed.upsert_into(traffic_table(output), counts)


def _is_on_time(max_delay_hours: int) -> str:
    bounds = f"INTERVAL 0 HOURS AND INTERVAL {max_delay_hours} HOURS"
    return f"(arrived_at - sent_at BETWEEN {bounds}) IS TRUE"


def bounded_traffic(
    arrivals: DataFrame, max_delay_hours: int = MAX_DELAY_HOURS
) -> DataFrame:
    """Count on-time rows as in :func:`request_traffic`, and the others as ``out_of_bound``.

    A row is on time if it arrives within ``max_delay_hours`` after it was sent. The on-time rows of
    one hour all arrive within ``max_delay_hours + 1`` hours, so request IDs are evicted from state
    after that long. The watermark uses arrival time, so client clock skew cannot advance it. Files
    must come roughly in arrival order: IDs older than the watermark are no longer counted.
    """
    timestamped_df = arrivals.filter("sent_at IS NOT NULL")
    on_time_expr = _is_on_time(max_delay_hours)
    deliveries = timestamped_df.select(
        *aliased_columns(
            **_GROUP_BY_EXPRS, tally=f"if({on_time_expr}, 'deliveries', 'out_of_bound')"
        )
    )
    epoch_seconds_expr = "bigint(arrived_at - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    metrics_expr = (
        f"if({IS_WELL_FORMED}, array('requests'), array('requests', 'malformed'))"
    )
    deduplicated_df = (
        with_shape(timestamped_df.filter(on_time_expr))
        .select(
            "request_id",
            *aliased_columns(
                **_GROUP_BY_EXPRS,
                clock=f"timestamp_seconds({epoch_seconds_expr})",
                own=metrics_expr,
            ),
        )
        .selectExpr("request_id", *_GROUP_BY_EXPRS, "clock", "explode(own) AS tally")
        .withWatermark("clock", f"{max_delay_hours + 1} hours")
        .dropDuplicatesWithinWatermark(["request_id", *_GROUP_BY_EXPRS, "tally"])
    )
    metric_names = ("deliveries", "requests", "malformed", "out_of_bound")
    return (
        deliveries.union(deduplicated_df.select(*deliveries.columns))
        .groupBy(*_GROUP_BY_EXPRS)
        .agg(
            *aliased_columns(
                **{name: f"count_if(tally = '{name}')" for name in metric_names}
            )
        )
        .select(
            *_GROUP_BY_EXPRS,
            *metric_names[:3],
            *aliased_columns(malformed_share=share("malformed", "requests")),
            metric_names[3],
        )
    )


def start_bounded_traffic(
    spark: SparkSession,
    feed: Feed,
    output: str,
    quarantine_path: str,
    max_delay_hours: int = MAX_DELAY_HOURS,
) -> list[StreamingQuery]:
    """Upsert :func:`bounded_traffic` into ``output`` and quarantine rows that are not on time."""
    arrivals = feed.read(spark, ARRIVAL_SCHEMA)
    quarantine_writer = arrivals.filter(
        f"NOT ({_is_on_time(max_delay_hours)})"
    ).writeStream
    counts = bounded_traffic(arrivals, max_delay_hours)
    return [
        feed.branch("counts").upsert_into(traffic_table(output), counts),
        feed.branch("set-aside").start(
            quarantine_writer.format("parquet").option("path", quarantine_path)
        ),
    ]
