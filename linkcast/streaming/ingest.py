"""Ingestion of the link event feed into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from linkcast.functions.events import event_status, is_late
from linkcast.operators.frames import union_by_name
from linkcast.sources.tables import STREAM_SCHEMAS
from linkcast.stores.batch_table import BatchTable
from linkcast.streaming.deliveries import ExactlyOnceEventJob

_SCHEMA = f"{STREAM_SCHEMAS['link_events']}, status string, is_late boolean"


class EventIngest(ExactlyOnceEventJob):
    """Writes each event once: to ``accepted`` (partitioned by day) if valid, else to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = BatchTable(
            spark,
            f"{folder}/accepted",
            f"{_SCHEMA}, event_day date",
            partition_by=["event_day"],
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", _SCHEMA)

    def select(self, events: DataFrame) -> DataFrame:
        return events.withColumns({"status": event_status(), "is_late": is_late()})

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("status = 'accepted'").withColumn(
            "event_day", to_date("event_time")
        )
        # Rebalancing writes a small day partition as one file and splits a large one across tasks.
        self.accepted.append(valid_df.hint("rebalance", "event_day"), batch_id)
        self.quarantine.append(
            batch_df.filter("status != 'accepted'").hint("rebalance"), batch_id
        )

    def result(self) -> DataFrame:
        ingested_df = union_by_name(self.accepted.read(), self.quarantine.read())
        return ingested_df.select(
            "event_id", "src", "dst", "event_time", "status", "is_late"
        )
