"""Shared streaming infrastructure: a rate-limited file source, a checkpoint stored with the tables, and triggers.

No job sets a watermark, because rows can arrive years late and must still be processed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from courtledger.schemas import Table
from courtledger.session import session_settings
from courtledger.sources.commits import AppendTable, KeyedTable

DEFAULT_BATCH_BYTES = 8 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and reads a backlog in size-limited micro-batches."""
    return spark.readStream.options(
        recursiveFileLookup="true", maxBytesPerTrigger=str(batch_bytes)
    )


def read_landing_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a feed's Parquet files as a stream, using its declared schema."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(table.ddl)
        .parquet(input_dir)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for reuse across several writes. This also gives joins accurate size statistics."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in the ``store`` directory.

    On restart, Spark replays the unfinished batch with the same batch id. :meth:`store_batch` must be
    idempotent, even when the previous attempt only partially completed.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job, with a trigger interval such as ``'5 minutes'`` or, by default, ``availableNow``.

        ``partitions`` overrides the session's shuffle partition count, which cannot change after the first start.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        writer = self.prepare(*streams).writeStream.foreachBatch(self._store_and_tidy)
        with session_settings(self.spark, shuffle_settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.store}/checkpoint"
            )

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_batch(batch_df, batch_id)
        for table in vars(self).values():
            if isinstance(table, (AppendTable, KeyedTable)):
                table.vacuum()
