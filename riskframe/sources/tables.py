"""Parquet table I/O: load required and optional inputs, and overwrite outputs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.errors import MissingColumnError, UnreadableInputError
from riskframe.schema import APPLICATIONS, HISTORY_TABLES, SOURCE_TABLES
from riskframe.session import run_concurrently
from riskframe.sources.files import exists, join_path, require_path

Tables = dict[str, DataFrame]


def read_parquet(
    spark: SparkSession, path: str, description: str = "table"
) -> DataFrame:
    """Read a Parquet file or directory, with distinct errors for missing and unreadable input."""
    try:
        return spark.read.parquet(str(path))
    except (PySparkException, Py4JJavaError) as error:
        require_path(spark, path, description)
        raise UnreadableInputError(
            f"The {description} at {path} cannot be read."
        ) from error


def write_parquet(df: DataFrame, path: str, dictionaries: bool = True) -> DataFrame:
    """Write a table in overwrite mode and return a DataFrame that reads it back."""
    df.write.option("parquet.enable.dictionary", dictionaries).parquet(
        str(path), "overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as a feature list."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a required table from ``data_dir`` and lowercase its column names."""
    df = read_parquet(spark, table_path(data_dir, name), f"{name} table")
    lowercase_columns = [column.lower() for column in df.columns]
    return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)


def load_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SOURCE_TABLES
) -> Tables:
    """Load tables from ``data_dir`` into a dict keyed by name. All of them must exist."""
    dfs = run_concurrently(spark, lambda name: load_table(spark, data_dir, name), names)
    return dict(zip(names, dfs, strict=True))


def list_available_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> list[str]:
    """Return the subset of ``names`` whose tables exist in ``data_dir``."""
    return [name for name in names if exists(spark, table_path(data_dir, name))]


def load_sources(
    spark: SparkSession, data_dir: str, history_tables: Iterable[str] = HISTORY_TABLES
) -> Tables:
    """Load the application table and any of the ``history_tables`` that exist.

    Missing history tables are skipped, but a table that exists and cannot be read is an error.
    """
    return load_tables(
        spark,
        data_dir,
        [APPLICATIONS, *list_available_tables(spark, data_dir, history_tables)],
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``MissingColumnError`` if the DataFrame lacks any of the columns."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnError(
            f"The {description} has no column {', '.join(missing)}."
        )
