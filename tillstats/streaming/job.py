"""Base class for streaming jobs, with one folder for the checkpoint and tables, and replayable micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstats.storage.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that maintains tables under ``path`` and resumes when restarted with the same path.

    The tables are the only state. Spark replays an interrupted batch with the same batch ID, and the
    tables skip batch IDs they have already committed, so every row is applied exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch from the source to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or with ``availableNow`` if unset."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        return (
            source.writeStream.option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        query = self.start(source)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
