"""Running totals over a global ordering, without a single-partition sort.

The sort column is range-partitioned at its approximate quantiles. Window functions run within
each range, and a second window over the range totals computes each range's offset. The boundaries
affect only load balancing; results are exact for any choice of boundaries.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import aliased_columns
from riskframe.operators.partitioning import shuffle_partitions
from riskframe.sources.files import materialize

RANGE_COL = "value_range"

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 20_000


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return boundaries that split finite doubles into a few balanced ranges per shuffle partition."""
    num_ranges = min(
        shuffle_partitions(df.sparkSession) * _RANGES_PER_PARTITION, _MAX_RANGES
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.5 / num_ranges)))


def with_range_id(df: DataFrame, column: str, points: Sequence[float]) -> DataFrame:
    """Bucketize ``column`` at ``points``, adding the ascending bucket index as ``value_range``."""
    splits = [-math.inf, *(points or [0.0]), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol=RANGE_COL).transform(df)


def sum_before(column: str, order_by: str, partition_by: Sequence[str] = ()) -> str:
    """Build a window expression that sums ``column`` over preceding rows in the same partition."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    window_spec = f"{partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return f"(sum({column}) OVER ({window_spec}) - {column})"


def running_totals(
    df: DataFrame, order_by: str, value_cols: Sequence[str], points: Sequence[float]
) -> DataFrame:
    """Compute running totals in ascending order of ``order_by``, whose values must be unique.

    For each value column, adds ``<column>_before`` (the sum over all preceding rows),
    ``<column>_next`` (the value in the next row) and ``<column>_total``.
    """
    bucketed_df = with_range_id(df, order_by, points)
    range_aggs = {}
    range_window_exprs = {}
    row_exprs = {}
    for column in value_cols:
        range_aggs[f"{column}_sum"] = f"sum({column})"
        range_aggs[f"{column}_first"] = f"min_by({column}, {order_by})"
        range_window_exprs[f"{column}_carried"] = sum_before(f"{column}_sum", RANGE_COL)
        range_window_exprs[f"{column}_beyond"] = (
            f"lead({column}_first) OVER (ORDER BY {RANGE_COL})"
        )
        range_window_exprs[f"{column}_overall"] = f"sum({column}_sum) OVER ()"
        next_in_range = (
            f"lead({column}) OVER (PARTITION BY {RANGE_COL} ORDER BY {order_by})"
        )
        row_exprs[f"{column}_before"] = (
            f"{column}_carried + {sum_before(column, order_by, [RANGE_COL])}"
        )
        row_exprs[f"{column}_next"] = f"coalesce({next_in_range}, {column}_beyond)"
        row_exprs[f"{column}_total"] = f"{column}_overall"
    # One row per range, so at most _MAX_RANGES rows pass through one task and are broadcast.
    offsets_df = (
        bucketed_df.groupBy(RANGE_COL)
        .agg(*aliased_columns(**range_aggs))
        .select(RANGE_COL, *aliased_columns(**range_window_exprs))
    )
    return bucketed_df.join(F.broadcast(offsets_df), RANGE_COL).select(
        *df.columns, *aliased_columns(**row_exprs)
    )


def numbered(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based row ``position``. Sort keys may be of any type but must have no ties."""
    sort_keys = [F.expr(key) for key in order_by]
    # The id stores the partition index in its upper bits and the row index in the lower 33.
    indexed_df = df.orderBy(*sort_keys).selectExpr(
        "*", "monotonically_increasing_id() AS serial"
    )
    indexed_df = materialize(indexed_df, "numbered").selectExpr(
        "*", f"shiftright(serial, 33) AS {RANGE_COL}"
    )
    # One row per shuffle partition.
    partition_sizes_df = indexed_df.groupBy(RANGE_COL).count()
    offsets_df = F.broadcast(
        partition_sizes_df.select(
            RANGE_COL, *aliased_columns(carried=sum_before("count", RANGE_COL))
        )
    )
    position_expr = f"carried + serial - shiftleft({RANGE_COL}, 33)"
    return indexed_df.join(offsets_df, RANGE_COL).select(
        *df.columns, *aliased_columns(position=position_expr)
    )
