"""Ordered feature manifest that maps model inputs to table columns and request keys."""

import hashlib
import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.table import feature_columns
from riskframe.functions.names import clean_name
from riskframe.functions.sql import array, quote_identifier
from riskframe.operators.columns import source_name
from riskframe.sources.tables import read_parquet, small_table, write_parquet

_SCHEMA = "source_name string, feature string, clash boolean, feature_index int"


@dataclass(frozen=True)
class Manifest:
    """Feature table column names, in the order of the model's input vector."""

    source_names: tuple[str, ...]

    @classmethod
    def of(cls, features: DataFrame) -> Self:
        """All features of a feature table."""
        return cls(tuple(source_name(column) for column in feature_columns(features)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest written by :meth:`save`."""
        manifest_df = read_parquet(spark, path, "feature list")
        rows = sorted(manifest_df.select("feature_index", "source_name").collect())
        return cls(tuple(row.source_name for row in rows))

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the manifest to Parquet and return it as a DataFrame.

        ``clash`` flags features with the same cleaned name; one request key populates all of them.
        """
        name_counts = Counter(self.features)
        rows = [
            (name, feature, name_counts[feature] > 1, index)
            for index, (name, feature) in enumerate(
                zip(self.source_names, self.features, strict=True)
            )
        ]
        return write_parquet(small_table(spark, rows, _SCHEMA), path)

    def __len__(self) -> int:
        return len(self.source_names)

    @property
    def features(self) -> list[str]:
        """The cleaned feature names used in requests and reports."""
        return [clean_name(name) for name in self.source_names]

    @property
    def fingerprint(self) -> str:
        """A short hash of the source names and their order."""
        return hashlib.sha256(json.dumps(self.source_names).encode()).hexdigest()[:16]

    def keeping(self, wanted: Callable[[str], bool]) -> Self:
        """Return a manifest filtered by a predicate on the source name, preserving order."""
        return type(self)(tuple(filter(wanted, self.source_names)))

    def values_in(self, df: DataFrame) -> str:
        """Build a SQL array expression of the feature values of ``df`` in manifest order.

        Features missing from ``df`` are null, and columns not in the manifest are ignored.
        """
        identifiers = {
            source_name(column): quote_identifier(column.name) for column in df.schema
        }
        return array(
            f"CAST({identifiers.get(name, 'NULL')} AS double)"
            for name in self.source_names
        )
