"""Base class for checkpointed streaming jobs with exactly-once table writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linkcast.sources.scratch import materialize, short_lived_scratch


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one shared ``folder``.

    On restart, Spark replays the last micro-batch with the same batch ID. Table writes are
    idempotent per batch ID, so a job resumes without losing or double-counting rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of :meth:`transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def receive(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. By default, pass it unchanged to :meth:`store`."""
        self.store(batch_df, batch_id)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Return the configured stream writer. The caller sets a trigger and starts it."""
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return :meth:`result`."""
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the micro-batch is fully computed, even on a replay.
        with short_lived_scratch(self.spark):
            self.receive(materialize(batch_df, reader=self.spark), batch_id)
