"""Helpers for tuning DataFrame partitioning for downstream operations."""

from pyspark.sql import DataFrame, SparkSession

_SKETCH_PARTITIONS = 2_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a newly read table across all cores before expensive per-row operations.

    Only a table with too few partitions to use the cores is shuffled; others are left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, before an aggregation that builds large sketches.

    One task merges a group's partial sketches, so their number must not grow with the data.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, _SKETCH_PARTITIONS))
