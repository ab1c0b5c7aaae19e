"""Downcasting job: copy a data directory using the smallest numeric types that fit."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.narrowing import narrowed, plan_downcasts
from riskframe.schema import SOURCE_TABLES
from riskframe.session import run_concurrently
from riskframe.sources.tables import load_table, small_table, table_path, write_parquet

_SCHEMA = (
    "table_name string, column_name string, source_type string, min_value double, "
    "max_value double, narrow_type string"
)


def narrow_tables(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write downcast copies of the source tables and return each column's range and type.

    Every other job can use ``output_dir`` as its data directory.
    """

    def downcast_table(name: str) -> list[tuple]:
        df = load_table(spark, data_dir, name)
        plan = plan_downcasts(df)
        write_parquet(narrowed(df, plan), table_path(output_dir, name))
        return [(name, *entry) for entry in plan]

    plans = run_concurrently(spark, downcast_table, SOURCE_TABLES)
    return small_table(spark, [row for plan in plans for row in plan], _SCHEMA)
