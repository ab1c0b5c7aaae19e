"""Join helpers that check row counts before broadcasting and salt skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.partitioning import shuffle_partitions

# As hash tables, these limits take about 40 MB (64-bit keys) and 20 MB (narrow lookup rows).
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_ROWS = 100_000


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, key: Column, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose ``key`` is in ``lookup`` (or, with ``left_anti``, is not).

    The join key is a 64-bit value that is nearly unique in ``rows``. ``lookup`` is read twice, so
    it should be materialized. A small lookup is broadcast to avoid shuffling the texts; a large one
    uses a shuffle hash join, which shuffles them once without sorting.
    """
    keys = lookup.select(key.alias("listed_key"))
    keys = keys.hint(
        "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    keyed_rows = rows.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed_rows.join(keys, F.col("key") == F.col("listed_key"), how).select(
        "row.*"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str,
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to a materialized, narrow ``lookup`` with one row per ``key``.

    A small lookup is broadcast; otherwise skewed keys are salted. The lookup's ``weight`` column is
    the row count per key. A key with more than half an average partition's rows is split into salt
    buckets of that size by hashing the ``spread`` column. The number of such keys is at most twice
    the partition count, so they are safe to broadcast.
    """
    num_keys, total_rows = lookup.agg(F.count("*"), F.sum(weight)).first()
    if num_keys <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    rows_per_salt = max(total_rows / (2 * shuffle_partitions(rows.sparkSession)), 1)
    num_salts = F.greatest(F.ceil(F.col(weight) / rows_per_salt), F.lit(1))
    hot_keys = lookup.select(key, num_salts.alias("salts")).filter("salts > 1")
    salted_rows = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread), F.coalesce("salts", F.lit(1)))
    )
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("salts").join(salted_lookup, [key, "salt"], how).drop("salt")
    )
