"""Base classes for the streaming job lifecycle, and a sink that upserts into a keyed table."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.functions.parsing import DATE_FORMATS
from patronage.sources import files
from patronage.sources.schemas import TableSpec
from patronage.sources.tables import stream_table
from patronage.sources.versioned import Rollup, VersionedTable

_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass
class StreamJob(ABC):
    """Base class for streaming jobs that process files as they arrive at `source`.

    Attributes:
        max_files_per_batch: Maximum files per micro-batch, so that a backlog is processed in resumable steps.
        merge_every: Number of segments to compact into one. Each micro-batch writes a segment with only its changes.
    """

    spark: SparkSession
    source: str
    output: str
    _: KW_ONLY
    max_files_per_batch: int = 1_000
    merge_every: int = 24

    # Whether the state grows with the data and should be stored in RocksDB rather than on the heap.
    has_large_state = False

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink, leaving the trigger and checkpoint location unset."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes". If omitted, process available files and stop."""
        writer = self._writer().option(
            "checkpointLocation", files.join(self.output, "checkpoint")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _QUERY_START_LOCK, self._state_store():
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the main table."""
        self.start().awaitTermination()
        return self.read()

    def _stream(self, spec: TableSpec) -> DataFrame:
        return stream_table(self.spark, self.source, spec, self.max_files_per_batch)

    def _table(
        self,
        name: str,
        ddl: str,
        rollup: Rollup | None = None,
        sort_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark,
            files.join(self.output, name),
            ddl,
            rollup,
            self.merge_every,
            sort_by,
        )

    @contextmanager
    def _state_store(self) -> Iterator[None]:
        """Temporarily apply state store defaults for unset session configs. A query copies them when it starts."""
        defaults = _LARGE_STATE_SETTINGS if self.has_large_state else {}
        conf = self.spark.conf
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                conf.unset(key)


@dataclass
class LineStreamJob(StreamJob, ABC):
    """Base class for jobs that stream invoice lines and parse their dates using `date_formats`."""

    _: KW_ONLY
    date_formats: Sequence[str] = DATE_FORMATS


def build_update_sink(aggregated: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Build a sink that commits each micro-batch's updated groups to `table`, using the batch ID as the version."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(batch_id, batch_df):
            # This batch was committed before a restart. It must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()

    return aggregated.writeStream.outputMode("update").foreachBatch(commit_batch)
