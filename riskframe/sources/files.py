"""Hadoop file system utilities and scratch storage shared by all executors."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import MissingInputError, RiskframeError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def join_path(directory: str, *names: str) -> str:
    """Join path parts with forward slashes, leaving any URI scheme intact."""
    return "/".join([str(directory).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` if the file or directory does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"There is no {description} at {path}.") from None


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, which must not exist yet, and return its fully qualified path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(hadoop_path).toString()


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RiskframeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return context.getCheckpointDir()


class UniqueFolder:
    """A new directory with a unique name, so deleting it cannot affect existing data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.root = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._path = _get_fs_and_path(spark, self.root)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)


class ScratchSpace(UniqueFolder):
    """Temporary storage for intermediate tables in the session's shared checkpoint directory.

    It is deleted at the end of its ``with`` block, or otherwise when Spark exits.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, _scratch_root(spark), f"riskframe-{purpose}")
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()
        self._file_system.cancelDeleteOnExit(self._path)

    def path(self) -> str:
        """Return a new unique path inside the scratch directory."""
        return join_path(self.root, uuid.uuid4().hex)

    def table(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet so that the result survives executor loss."""
        path = self.path()
        df.write.parquet(path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a :class:`ScratchSpace` that is deleted when Spark exits and return its root path."""
    return ScratchSpace(spark, purpose).root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a path for one temporary table, which is deleted when Spark exits."""
    return ScratchSpace(spark, purpose).path()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame for later reuse. The files are deleted when Spark exits."""
    return ScratchSpace(df.sparkSession, purpose).table(df)
