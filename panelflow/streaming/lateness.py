"""How many records a stream drops as late, by its own count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelflow.functions.codec import COORDINATES
from panelflow.functions.timefmt import event_time
from panelflow.streaming.ingest import parse_stream

TIMED_RECORD = "topic string, partition int, offset bigint, arrived timestamp, user_id string, event_ts timestamp"


def timed_records(messages: DataFrame) -> DataFrame:
    """Where each record lies, when it arrived, and its user and event time: all that :func:`count_late_drops` needs."""
    events = parse_stream(messages.withColumn("arrived", F.col("timestamp")), [*COORDINATES, "arrived"])
    return events.select(*COORDINATES, "arrived", "user_id", event_time("timestamp").alias("event_ts"))


def count_late_drops(records: DataFrame, delay: str, checkpoint: str) -> StreamingQuery:
    """Start a stream that removes repeated records under a watermark, and writes nothing.

    Takes a stream of :func:`timed_records`; those without a user or event time don't
    count.  Each late record is dropped on its own, as nothing is summed up before.
    """
    timed = records.where("user_id is not null and event_ts is not null").withWatermark("event_ts", delay)
    once = timed.select(*COORDINATES, "event_ts").dropDuplicates([*COORDINATES, "event_ts"])
    return once.writeStream.format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def late_drops(query: StreamingQuery) -> list[tuple[int, int, str, int]]:
    """(batch, records, watermark, dropped) of the micro-batches in the query's recent progress, once it has ended.

    Spark keeps the last ``spark.sql.streaming.numRecentProgressUpdates`` of them.
    """
    query.awaitTermination()
    return [
        (p.batchId, p.numInputRows, p.eventTime.get("watermark"), sum(o.numRowsDroppedByWatermark for o in p.stateOperators))
        for p in query.recentProgress if p.numInputRows
    ]
