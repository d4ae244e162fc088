"""Common base for streaming jobs: a file source, a stateful aggregation and a table sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomtide.session import apply_defaults, new_work_dir
from roomtide.sources.keyed_table import KeyedTable
from roomtide.sources.schemas import get_schema_ddl
from roomtide.sources.tables import Sources

# Late data is always accepted (no watermark), so state is never evicted. Keep it on disk, not on the heap.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def commit_batch(
    table: KeyedTable, batch_df: DataFrame, batch_id: int, deleted: Column | None = None
) -> None:
    """Commit the output of a micro-batch exactly once.

    A batch replayed after a restart must still be evaluated, or its streaming state would not be saved.
    """
    if not table.commit(batch_df, batch_id, deleted):
        batch_df.write.format("noop").mode("append").save()


class LiveTable(ABC):
    """A persisted table maintained by a streaming query over one feed.

    ``folder`` holds the table and the query's checkpoint. Each micro-batch ID is used as the commit
    number, so restarting the query on the same folder neither loses nor duplicates rows.
    """

    feed: str
    keys: list[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", self.keys)

    @abstractmethod
    def aggregate(self, feed_df: DataFrame) -> DataFrame:
        """Build the stateful aggregation over the feed."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the aggregate rows updated by a micro-batch into the table."""
        commit_batch(self.table, batch_df, batch_id)

    def start(
        self, landing_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Stream Parquet files from ``landing_dir``, triggering every ``interval`` or, if unset, with ``availableNow``."""
        reader = self.spark.readStream.schema(get_schema_ddl(self.feed))
        feed_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            landing_dir
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.aggregate(feed_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # The query copies the session config on start, so these options can be unset afterwards.
        applied_keys = apply_defaults(self.spark, _STATE_STORE_OPTIONS)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                self.spark.conf.unset(key)

    def catch_up(self, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Ingest the files that have arrived since the last run and return the table."""
        self.start(landing_dir, files_per_batch).awaitTermination()
        return self.table.read()

    def replay(self, sources: Sources, batches: int = 3) -> DataFrame:
        """Backfill the table by splitting a stored feed into files and streaming them in about ``batches`` batches."""
        history_df = sources[self.feed]
        landing_dir = new_work_dir(self.spark, f"{self.feed}-replay")
        rows_per_batch = max(1, ceil(history_df.count() / batches))
        history_df.write.option("maxRecordsPerFile", rows_per_batch).parquet(
            landing_dir
        )
        file_count = len(
            self.spark.read.schema(history_df.schema).parquet(landing_dir).inputFiles()
        )
        return self.catch_up(landing_dir, max(1, round(file_count / batches)))
