"""Category vocabularies and one-hot encoding.

The schema of an encoded table depends on the data, so encoding has two steps: fit a vocabulary
with one small job, then build a static plan from it. Strings are matched exactly, and null maps
to the category ``nan``, which is included for every column.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from riskframe.errors import TooManyCategoriesError
from riskframe.functions.sql import (
    array,
    aliased_columns,
    quote_identifier,
    explode_structs,
    struct,
    text,
    texts,
)
from riskframe.operators.columns import (
    DerivedColumn,
    melt,
    select_derived,
    tags_of,
    text_columns,
    unchanged,
    union_labelled,
    append_null_row,
)
from riskframe.sources.tables import read_parquet, small_table, write_parquet

NULL_CATEGORY = "nan"
# Each category becomes a column in a wide table. Above this limit, fitting fails rather than
# dropping categories.
MAX_CATEGORIES = 20_000


def category_of(column: str) -> str:
    """Return a SQL expression for a string column's category, mapping null to ``nan``."""
    return f"coalesce({quote_identifier(column)}, {text(NULL_CATEGORY)})"


def is_category(column: str, category: str) -> str:
    """Return a null-safe SQL predicate that tests whether a string column equals the category."""
    return f"{category_of(column)} = {text(category)}"


def is_category_column(column: StructField) -> bool:
    """Return whether a column is a one-hot indicator or a statistic derived from one."""
    return "category" in tags_of(column)


def melt_categories(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the string columns not in ``keep`` into ``column_name``, ``category`` rows."""
    category_exprs = {
        column: category_of(column) for column in text_columns(df) if column not in keep
    }
    return melt(df, keep, category_exprs, "column_name", "category")


def category_totals(df: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Sum the count columns per string column and category, always including a ``nan`` row."""
    return (
        melt_categories(append_null_row(df), counts)
        .groupBy("column_name", "category")
        .agg(
            *aliased_columns(
                **{count_col: f"coalesce(sum({count_col}), 0)" for count_col in counts}
            )
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """The categories of each string column in a table, sorted by code point with ``nan`` last."""

    categories: Mapping[str, tuple[str, ...]]
    table: str = ""

    @classmethod
    def of(
        cls,
        columns: Iterable[str],
        observed_pairs: Iterable[tuple[str, str]],
        table: str = "",
    ) -> Self:
        """Build a vocabulary for ``columns`` from the observed (column, category) pairs."""
        categories_by_column: dict[str, set[str]] = {
            column: set() for column in columns
        }
        for column, category in observed_pairs:
            categories_by_column.setdefault(column, set()).add(category)
        sorted_categories = {
            column: (*sorted(values - {NULL_CATEGORY}), NULL_CATEGORY)
            for column, values in categories_by_column.items()
        }
        return cls(sorted_categories, table)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a vocabulary written by :meth:`save`."""
        vocabulary_df = read_parquet(spark, path, "vocabulary")
        rows = sorted(
            vocabulary_df.select("indicator_index", "column_name", "category").collect()
        )
        return cls.of((), ((row.column_name, row.category) for row in rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as a small Parquet table, overwriting any existing one."""
        rows = [(index, *pair) for index, pair in enumerate(self.pairs)]
        schema = "indicator_index int, column_name string, category string"
        write_parquet(small_table(spark, rows, schema), path)

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """All (column, category) pairs in indicator order."""
        return [
            (column, value)
            for column, values in self.categories.items()
            for value in values
        ]

    def tags(self, column: str, category: str) -> dict[str, str]:
        """Return column metadata identifying the source table, column and category."""
        return {"table": self.table, "column": column, "category": category}

    def indicators(self) -> list[DerivedColumn]:
        """Return one 0.0/1.0 indicator column per category, named ``<column>_<category>``."""
        return [
            DerivedColumn(
                f"{column}_{category}",
                f"double({is_category(column, category)})",
                self.tags(column, category),
            )
            for column, category in self.pairs
        ]


class ObservedCategory(NamedTuple):
    """A category observed in a table, with sample keys of matching rows in ``witnesses``."""

    table: str
    column: str
    category: str
    witnesses: frozenset[int]


def _categories_with_sample_keys(df: DataFrame, key: str) -> DataFrame:
    """Return sample keys per string column and category, resolving column names after grouping."""
    columns = text_columns(df)
    categories_expr = f"CAST({array(map(category_of, columns))} AS array<string>)"
    sample_key_aggs = "min(_key), max(_key), min_by(_key, _lot), max_by(_key, _lot)"
    return (
        df.select(
            *aliased_columns(
                _key=f"bigint({key})",
                _lot=f"xxhash64(bigint({key}))",
                cells=categories_expr,
            )
        )
        .selectExpr("_key", "_lot", "posexplode(cells) AS (place, category)")
        .groupBy("place", "category")
        .agg(*aliased_columns(witnesses=f"array({sample_key_aggs})"))
        .select(
            *aliased_columns(column_name=f"{texts(columns)}[place]"),
            "category",
            "witnesses",
        )
    )


def collect_categories(
    dfs: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    max_categories: int = MAX_CATEGORIES,
) -> list[ObservedCategory]:
    """Collect the distinct categories of several DataFrames in one job with minimal shuffling.

    ``keys`` gives each DataFrame's integer key. Sample keys are selected by both value and hash,
    so they do not all come from the extremes of the key range.
    """
    category_dfs = {
        name: _categories_with_sample_keys(df, keys[name]) for name, df in dfs.items()
    }
    rows = (
        union_labelled(category_dfs, "table_name").limit(max_categories + 1).collect()
    )
    if len(rows) > max_categories:
        [(highest_cardinality_col, _)] = Counter(
            row.column_name for row in rows
        ).most_common(1)
        raise TooManyCategoriesError(
            f"More than {max_categories} categories, most of them in {highest_cardinality_col}. "
            "Drop or group that column, or raise max_categories."
        )
    return [
        ObservedCategory(*category_fields, frozenset(sample_keys))
        for *category_fields, sample_keys in rows
    ]


def fit_vocabulary(df: DataFrame, max_categories: int = MAX_CATEGORIES) -> Vocabulary:
    """Fit a vocabulary on all string columns of a DataFrame."""
    observed = collect_categories({"": df}, {"": "0"}, max_categories)
    return Vocabulary.of(
        text_columns(df), ((entry.column, entry.category) for entry in observed)
    )


def one_hot(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the vocabulary's columns with indicators, placed after all other columns.

    Out-of-vocabulary values are encoded as all zeros, so new data never changes the schema.
    """
    passthrough_cols = [
        name for name in df.columns if name not in vocabulary.categories
    ]
    return select_derived(df, [*unchanged(passthrough_cols), *vocabulary.indicators()])


def sparse_one_hot(df: DataFrame, key: str, vocabulary: Vocabulary) -> DataFrame:
    """Return the sparse form of :func:`one_hot`: the active indicator per key and string column.

    ``indicator`` and ``indicator_index`` are null for out-of-vocabulary values.
    """
    entries, index_offset = [], 0
    for column, categories in vocabulary.categories.items():
        position = f"array_position({texts(categories)}, {category_of(column)})"
        entries.append(
            struct(
                column_name=text(column),
                category=category_of(column),
                indicator_index=f"int(nullif({position}, 0) - 1 + {index_offset})",
            )
        )
        index_offset += len(categories)
    return df.selectExpr(key, explode_structs(entries)).select(
        key,
        "column_name",
        "category",
        *aliased_columns(
            indicator="if(indicator_index IS NULL, NULL, concat(column_name, '_', category))"
        ),
        "indicator_index",
    )
