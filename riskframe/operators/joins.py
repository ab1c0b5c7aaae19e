"""Many-to-one joins that keep partitions balanced under key skew.

A shuffle join sends all rows with the same key to one task. To avoid this, hot keys are first
detected by scanning only the join key. Their rows are salted across all tasks, and only the
matching lookup rows are replicated, so the full set of columns is read just once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import is_in
from riskframe.operators.partitioning import coalesce_for_sketches, shuffle_partitions
from riskframe.sources.files import materialize

# Keys above this fraction of the rows are hot, so there are at most 1 / HOT_KEY_SHARE of them.
HOT_KEY_SHARE = 0.001
# About 16 MB of ids.
MAX_BROADCAST_KEYS = 2_000_000
# Up to this many keys are pushed down as an IN filter, enabling page skipping on sorted tables.
_MAX_LISTED_KEYS = 1_000


def find_hot_keys(
    df: DataFrame, key: str, min_share: float = HOT_KEY_SHARE
) -> list[int]:
    """Return all integer keys above ``min_share`` of the rows, possibly with false positives."""
    (hot_keys,) = (
        coalesce_for_sketches(df.select(key).dropna())
        .stat.freqItems([key], min_share)
        .first()
    )
    return sorted(hot_keys)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on an integer key and the ``also`` columns, salting hot keys.

    ``lookup_df`` must be unique on the join columns. ``how`` must be a join type that never emits
    unmatched lookup rows: inner, left, left_semi or left_anti. Null keys are also salted: they
    never match, but would otherwise all be shuffled to one task.
    """
    is_hot_key = is_in(join_key, find_hot_keys(df, join_key))
    num_salts = shuffle_partitions(df.sparkSession)
    salt_expr = f"if({join_key} IS NULL OR {is_hot_key}, pmod(hash(*), {num_salts}), 0) AS _salt"
    explode_salts_expr = (
        f"explode(sequence(0, if({is_hot_key}, {num_salts - 1}, 0))) AS _salt"
    )
    salted_df = df.selectExpr("*", salt_expr)
    replicated_lookup_df = lookup_df.selectExpr("*", explode_salts_expr)
    return salted_df.join(replicated_lookup_df, [join_key, *also, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Cohort:
    """A distributed set of integer keys with a known size and range."""

    keys: DataFrame
    key: str
    size: int
    in_range: str
    max_broadcast_keys: int = MAX_BROADCAST_KEYS

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> Self:
        """Build a cohort from a DataFrame that has one row per key and is cheap to recompute."""
        keys_df = df.select(key)
        size, min_key, max_key = keys_df.selectExpr(
            "count(*)", f"min({key})", f"max({key})"
        ).first()
        key_filter = f"{key} BETWEEN {min_key} AND {max_key}" if size else "false"
        if size <= _MAX_LISTED_KEYS:
            key_filter += (
                f" AND {is_in(key, [value for (value,) in keys_df.collect()])}"
            )
        return cls(keys_df, key, size, key_filter, max_broadcast_keys)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose key is in the cohort, preserving the schema and any duplicates.

        The range predicate is pushed down to the scan to skip row groups outside the key range.
        """
        in_range_df = df.filter(self.in_range)
        if self.size <= self.max_broadcast_keys:
            matched_df = in_range_df.join(F.broadcast(self.keys), self.key, "left_semi")
        else:
            matched_df = join_skewed(in_range_df, self.keys, self.key, "left_semi")
        return (
            matched_df if matched_df.columns == df.columns else matched_df.to(df.schema)
        )

    def through(self, parent_df: DataFrame, child_key: str) -> Self:
        """Build a cohort from the ``child_key`` values of the ``parent_df`` rows in this cohort."""
        child_keys_df = materialize(
            self.restrict(parent_df).select(child_key), "cohort"
        )
        return self.of(child_keys_df, child_key, self.max_broadcast_keys)
