"""Parquet tables hash-bucketed by key, so that lookups read only the matching buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.files import join_path, list_names
from riskframe.sources.tables import read_parquet

# Partition values such as "3-of-200" include the bucket count and are never inferred as numeric.
BUCKET_COL = "key_bucket"


def _bucket_expr(keys: Sequence[str | Column], num_buckets: int) -> Column:
    # concat_ws is non-nullable here, so Spark's writer does not copy each row to check it.
    return F.concat_ws(
        "-of-", F.pmod(F.hash(*keys), F.lit(num_buckets)), F.lit(num_buckets)
    )


def _list_bucket_folders(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in list_names(spark, path) if name.startswith(f"{BUCKET_COL}=")
    ]


def write_buckets(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    dictionaries: bool = True,
) -> None:
    """Write a table with one file per bucket, sorted by key, overwriting any existing table.

    Bucketing uses Spark's shuffle hash, so rows that a join or aggregation has already
    hash-partitioned by ``keys`` into ``num_buckets`` partitions are not shuffled again. The bucket
    column is added first so that it is computed with the other columns, avoiding an extra copy
    of every row.
    """
    bucketed_df = df.withColumn(
        BUCKET_COL, _bucket_expr(keys, num_buckets)
    ).repartition(num_buckets, *keys)
    writer = bucketed_df.sortWithinPartitions(BUCKET_COL, *keys).write.partitionBy(
        BUCKET_COL
    )
    writer = writer.option("partitionOverwriteMode", "static")
    writer.option("parquet.enable.dictionary", dictionaries).parquet(
        str(path), "overwrite"
    )
    if not _list_bucket_folders(df.sparkSession, path):
        df.limit(0).write.parquet(join_path(path, f"{BUCKET_COL}=0-of-{num_buckets}"))


def read_buckets(
    spark: SparkSession,
    path: str,
    description: str = "table",
    holding: DataFrame | None = None,
) -> DataFrame:
    """Read a table, pruned to the buckets that may contain the keys in ``holding``, if given.

    Unbucketed Parquet tables are also supported, but are always read in full.
    """
    bucket_dirs = _list_bucket_folders(spark, path) if holding is not None else []
    if not bucket_dirs:
        return read_parquet(spark, path, description).drop(BUCKET_COL)
    first_bucket_df = read_parquet(spark, join_path(path, bucket_dirs[0]), description)
    keys = [
        F.col(name).try_cast(first_bucket_df.schema[name].dataType)
        for name in holding.columns
    ]
    bucket = _bucket_expr(keys, int(bucket_dirs[0].rpartition("-")[2]))
    matching_dirs = {
        f"{BUCKET_COL}={name}"
        for (name,) in holding.select(bucket).distinct().collect()
    }
    paths = [join_path(path, name) for name in bucket_dirs if name in matching_dirs]
    return (
        spark.read.schema(first_bucket_df.schema).parquet(*paths)
        if paths
        else first_bucket_df.limit(0)
    )
