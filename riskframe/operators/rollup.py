"""Declarative rollups that aggregate many rows per key into one wide row of statistics.

A rollup runs as a single aggregation regardless of the number of segments and categories: one scan
and one shuffle of partial aggregates, so skewed keys add no extra cost. Distinct counts need two
shuffles, so they run in a separate two-column branch of the plan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame

from riskframe.functions.numeric import number
from riskframe.functions.sql import (
    array,
    aliased_columns,
    quote_identifier,
    explode_structs,
    struct,
    text,
)
from riskframe.operators.columns import DerivedColumn, select_derived, unchanged
from riskframe.operators.encoding import Vocabulary, is_category

# Nulls are ignored. An empty sum is 0, and an undefined result is null.
_STATISTICS = {
    "min": "min({value}) {only}",
    "max": "max({value}) {only}",
    "mean": "nanvl(avg({value}) {only}, NULL)",
    "sum": "nanvl(coalesce(sum({value}) {only}, 0D), NULL)",
    "var": "nanvl(var_samp({value}) {only}, NULL)",
    "size": "count(*) {only}",
    "nunique": "count(DISTINCT {value}) {only}",
}
_COUNTS = {"size", "nunique", "count"}
_ZERO_WITHOUT_ROWS = {"sum", *_COUNTS}

# Every statistic of a 0/1 indicator can be derived from its count of ones and the row count.
INDICATOR_STATISTICS = {
    "min": "double({ones} = {rows})",
    "max": "double({ones} > 0)",
    "mean": "{ones} / {rows}",
    "sum": "double({ones})",
    "var": "try_divide({ones} / {rows} * ({rows} - {ones}), {rows} - 1)",
}

EMPTY_VOCABULARY = Vocabulary({})


def statistic(name: str, column: str, segment: str | None = None) -> str:
    """Build the SQL aggregate for a numeric column, optionally filtered to a segment.

    A key with no rows in the segment gets null, even for sums and counts.
    """
    if name not in _STATISTICS:
        raise ValueError(
            f"Unknown statistic {name!r}; choose from {', '.join(_STATISTICS)}."
        )
    filter_clause = f"FILTER (WHERE {segment})" if segment else ""
    sql = _STATISTICS[name].format(value=quote_identifier(column), only=filter_clause)
    if segment and name in _ZERO_WITHOUT_ROWS:
        return f"if(count(*) {filter_clause} > 0, {sql}, NULL)"
    return sql


def indicator_statistic(name: str, column: str, category: str) -> str:
    """Build the SQL aggregate for the 0/1 indicator of one category of a string column."""
    match_count = f"count(*) FILTER (WHERE {is_category(column, category)})"
    return INDICATOR_STATISTICS[name].format(ones=match_count, rows="count(*)")


@dataclass(frozen=True)
class PackedSummary:
    """One row per key, with all statistics packed into one or two array columns.

    Packing lets joins carry a single column instead of a hundred, which keeps them eligible for
    whole-stage code generation. ``columns`` holds the expressions that unpack the statistics.
    """

    key: str
    packed: DataFrame
    columns: Sequence[DerivedColumn]

    def wide(self) -> DataFrame:
        """Unpack to wide format: the key and one column per statistic."""
        return select_derived(self.packed, [*unchanged([self.key]), *self.columns])

    def beside(self, other: Self, column_order: Sequence[str]) -> Self:
        """Join with another summary of the same keys, ordering columns by ``column_order``."""
        packed = self.packed.join(other.packed.hint("merge"), self.key, "left")
        positions = {name: index for index, name in enumerate(column_order)}
        columns = sorted(
            [*self.columns, *other.columns], key=lambda column: positions[column.name]
        )
        return replace(self, packed=packed, columns=columns)


def join_summaries(
    base_df: DataFrame,
    columns: Sequence[DerivedColumn],
    summaries: Sequence[PackedSummary],
) -> DataFrame:
    """Left-join each summary to ``base_df`` and select ``columns`` followed by the statistics.

    Keys missing from a summary get nulls, never zeros. Aggregation leaves the summaries already
    partitioned by the join key, so the sort-merge joins shuffle only ``base_df``, and only once.
    """
    for summary in summaries:
        base_df = base_df.join(summary.packed.hint("merge"), summary.key, "left")
    return select_derived(
        base_df,
        [*columns, *(column for summary in summaries for column in summary.columns)],
    )


@dataclass(frozen=True)
class Rollup:
    """A per-key aggregation spec. Output columns are named ``prefix_column_statistic``.

    Attributes:
        key: The grouping column.
        prefix: The name prefix for aggregates over all rows; may be empty.
        statistics: The statistics to compute for each numeric column.
        segments: A mapping of additional prefixes to row predicates. ``statistics`` are also
            computed for each segment.
        category_statistics: The statistics to compute for each category indicator.
        counted: Whether to add the row count as ``prefix_count``.
    """

    key: str
    prefix: str
    statistics: Mapping[str, Sequence[str]]
    segments: Mapping[str, str] = field(default_factory=dict)
    category_statistics: Sequence[str] = ("mean",)
    counted: bool = False

    def numeric_outputs(self) -> list[DerivedColumn]:
        """Return the numeric aggregates over all rows of a key."""
        outputs = self._statistics_of(self.prefix, None)
        if self.counted:
            outputs.append(
                DerivedColumn(_prefixed_name(self.prefix, "count"), "count(*)")
            )
        return outputs

    def category_outputs(self, vocabulary: Vocabulary) -> list[DerivedColumn]:
        """Return the aggregates for each category indicator; the mean is its relative frequency."""
        return [
            DerivedColumn(
                _prefixed_name(self.prefix, f"{column}_{category}_{name}"),
                indicator_statistic(name, column, category),
                {**vocabulary.tags(column, category), "statistic": name},
            )
            for column, category in vocabulary.pairs
            for name in self.category_statistics
        ]

    def segment_outputs(self) -> list[DerivedColumn]:
        """Return the numeric aggregates for each segment."""
        return [
            output
            for prefix in self.segments
            for output in self._statistics_of(prefix, f"in_segment_{prefix}")
        ]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Cast numeric inputs to double, replace NaN with null, and add a flag per segment."""
        return df.selectExpr(
            *(
                quote_identifier(name)
                for name in df.columns
                if name not in self.statistics
            ),
            *(
                f"{number(quote_identifier(name))} AS {quote_identifier(name)}"
                for name in self.statistics
            ),
            *(
                f"{predicate} AS in_segment_{prefix}"
                for prefix, predicate in self.segments.items()
            ),
        )

    def outputs(
        self,
        vocabulary: Vocabulary = EMPTY_VOCABULARY,
        extra: Sequence[DerivedColumn] = (),
    ) -> list[DerivedColumn]:
        """Return all aggregates in column order, with ``extra`` before the segment aggregates."""
        categories = self.category_outputs(vocabulary)
        return [*self.numeric_outputs(), *categories, *extra, *self.segment_outputs()]

    def apply(
        self,
        df: DataFrame,
        vocabulary: Vocabulary = EMPTY_VOCABULARY,
        extra: Sequence[DerivedColumn] = (),
        slot: str = "statistics",
    ) -> PackedSummary:
        """Aggregate ``df`` by key. Summaries that share a prefix need different ``slot`` names."""
        prepared_df = self.prepare(df)
        outputs = self.outputs(vocabulary, extra)
        distinct_outputs = [
            output for output in outputs if output.name.endswith("_nunique")
        ]
        summary = self._summary(
            prepared_df,
            [output for output in outputs if output not in distinct_outputs],
            slot,
        )
        if distinct_outputs:
            distinct_summary = self._summary(
                prepared_df, distinct_outputs, f"distinct_{slot}"
            )
            summary = summary.beside(
                distinct_summary, [output.name for output in outputs]
            )
        return summary

    def _summary(
        self, df: DataFrame, outputs: Sequence[DerivedColumn], slot: str
    ) -> PackedSummary:
        slot = _prefixed_name(self.prefix, slot)
        array_expr = array(f"double({output.sql})" for output in outputs)
        unpacked = [
            _unpack_column(output, f"{slot}[{index}]")
            for index, output in enumerate(outputs)
        ]
        return PackedSummary(
            self.key,
            df.groupBy(self.key).agg(*aliased_columns(**{slot: array_expr})),
            unpacked,
        )

    def by_segment(self, summary: PackedSummary) -> DataFrame:
        """Unpivot the result of :meth:`apply` to one row per key and prefix."""
        sql_by_name = {column.name: column.sql for column in summary.columns}
        names = [output.name for output in self._statistics_of("", None)]
        structs = (
            struct(
                prefix=text(prefix),
                **{name: sql_by_name[_prefixed_name(prefix, name)] for name in names},
            )
            for prefix in (self.prefix, *self.segments)
        )
        return summary.packed.selectExpr(self.key, explode_structs(structs))

    def _statistics_of(self, prefix: str, segment: str | None) -> list[DerivedColumn]:
        return [
            DerivedColumn(
                _prefixed_name(prefix, f"{column}_{name}"),
                statistic(name, column, segment),
            )
            for column, names in self.statistics.items()
            for name in names
        ]


def _unpack_column(output: DerivedColumn, element: str) -> DerivedColumn:
    is_count = output.name.rpartition("_")[2] in _COUNTS
    return replace(output, sql=f"bigint({element})" if is_count else element)


def _prefixed_name(prefix: str, name: str) -> str:
    return f"{prefix}_{name}" if prefix else name
