"""A streaming file source that watches a directory for new Parquet files."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.session import default_settings
from riskframe.sources.files import join_path, require_path
from riskframe.sources.keyed_table import KeyedTable

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """The source, checkpoint and trigger settings of one streaming job.

    Attributes:
        inbox: The input directory to watch.
        checkpoint: The job's own directory for offsets and state, on storage all executors share.
        interval: The processing-time trigger interval, such as ``"10 seconds"``. If unset, the
            job processes the available files and stops.
        max_files_per_batch: The file limit per micro-batch, used to split up a backlog.
    """

    inbox: str
    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def branch(self, name: str) -> Self:
        """Return a copy with its own checkpoint subdirectory, for jobs that run several queries."""
        return replace(self, checkpoint=join_path(self.checkpoint, name))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the input directory as a stream with the given schema."""
        require_path(spark, self.inbox, "inbox")
        reader = spark.readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.inbox)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer with this feed's checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def upsert_into(
        self, table: KeyedTable, aggregated_df: DataFrame
    ) -> StreamingQuery:
        """Start a query that upserts the changed rows of a streaming aggregate into a table.

        State grows with the number of keys, so it is kept on disk in RocksDB unless the session
        configures its own state store provider.
        """
        with default_settings(aggregated_df.sparkSession, _ROCKSDB_STATE_CONF):
            return self.start(
                aggregated_df.writeStream.outputMode("update").foreachBatch(
                    table.upsert
                )
            )
