"""Archive of stream events, each kept once however often the broker delivers it.

Deliveries of one micro-batch are reduced to the first of each event. The ids
of all events so far are held in Spark's state store, split by id over its
partitions, which drops those that came in earlier micro-batches. So a
micro-batch costs as much after a year as on the first day, and never reads the
archive. The state is kept by RocksDB on the executors' disks and backed up in
the checkpoint.

Every micro-batch writes its new events to a folder of its own, partitioned by
event date, and its undecodable messages beside them. A repeated micro-batch
rewrites the same folders, so a restart neither loses nor repeats events.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.timefmt import utc_date
from keelson.session import path_exists, settings
from keelson.sources.messages import EVENT_COLUMNS, classify_messages

ARCHIVE_SCHEMA = ("msg_offset BIGINT, event_id STRING, user_id STRING, session_id STRING, event_type STRING, "
                  "event_time TIMESTAMP, batch_id BIGINT, event_date DATE")


STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first delivery of each event in one partition of a micro-batch, which holds all of its deliveries."""
    held = [batch for batch in batches if batch.num_rows]
    if held:
        rows = pa.Table.from_batches(held).sort_by([("arrived_at", "ascending"), ("msg_offset", "ascending")])
        places = pa.table({"event": rows["event"], "place": pa.array(np.arange(len(rows)))}).group_by("event").aggregate([("place", "min")])
        yield from rows.take(places["place_min"]).to_batches()


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The stream ``messages`` decoded, without those that deliver an event again.

    An event is told by its id. Messages without one, and those that cannot be
    decoded, are told by their offset.
    """
    decoded = classify_messages(messages)
    event = F.coalesce(F.concat(F.lit("id "), F.when(F.col("_reason").isNull(), F.col("event_id"))), F.concat(F.lit("at "), "msg_offset"))
    rows = decoded.select("arrived_at", "msg_offset", *EVENT_COLUMNS, F.when(F.col("_reason").isNotNull(), F.col("payload")).alias("payload"),
                          F.col("_reason").alias("reason"), event.alias("event"))
    return rows.repartition("event").mapInArrow(_first_of_each, rows.schema).dropDuplicates(["event"])


@dataclass
class EventArchive:
    """Events below ``folder/events``, rejected messages below ``folder/quarantine``."""

    spark: SparkSession
    folder: str

    def _stored(self) -> DataFrame:
        path = f"{self.folder}/events"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(path)

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        try:
            (rows.where("reason IS NOT NULL").select("arrived_at", "msg_offset", "payload", "reason")
             .write.mode("overwrite").parquet(f"{self.folder}/quarantine/batch_id={batch_id}"))
            (rows.where("reason IS NULL").select("msg_offset", *EVENT_COLUMNS, utc_date("event_time").alias("event_date"))
             .write.mode("overwrite").partitionBy("event_date").parquet(f"{self.folder}/events/batch_id={batch_id}"))
        finally:
            rows.unpersist()

    def take_available(self, messages: DataFrame) -> None:
        """Archive what the stream ``messages`` holds now beyond the last run, then stop."""
        with settings(self.spark, STATE_STORE):
            query = (first_deliveries(messages).writeStream.foreachBatch(self._on_batch).trigger(availableNow=True)
                     .option("checkpointLocation", f"{self.folder}/_checkpoint").start())
        query.awaitTermination()

    def read(self) -> DataFrame:
        return self._stored().select("msg_offset", *EVENT_COLUMNS, "event_date")
