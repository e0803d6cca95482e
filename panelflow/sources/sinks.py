"""Batch sinks: JDBC append, Parquet tables, date-partitioned archives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions.codec import to_messages
from panelflow.schema import MESSAGE_SCHEMA
from panelflow.sources.tables import move, read_or_empty, table_exists


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_partitions: int | None = None) -> None:
    """Append all rows to a JDBC table, which Spark creates if missing.

    Errors propagate.  ``num_partitions`` caps concurrent connections.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    df.write.jdbc(url=url, table=table, mode="append", properties=properties or {})


def parquet_batch_writer(path: str, batch_column: str = "ingest_batch"):
    """A micro-batch writer that is idempotent per batch id.

    Each batch lands in its own partition folder, written with dynamic
    partition overwrite, so a retried batch replaces its own rows instead of
    adding them again.
    """

    def write(batch_df: DataFrame, batch_id: int) -> None:
        (
            batch_df.withColumn(batch_column, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(batch_column)
            .parquet(path)
        )

    return write


def publish_to_kafka(events: DataFrame, topic: str, options: dict) -> None:
    """Publish each event as one record of a Kafka topic."""
    to_messages(events, topic).select("key", "value", "topic").write.format("kafka").options(**options).save()


def publish_to_folder(events: DataFrame, topic: str, path: str) -> None:
    """Append each event as one record to a folder that the ingest job can read as a topic.

    One job at a time may publish to a folder, as offsets continue after its last one.
    """
    last = read_or_empty(events.sparkSession, path, MESSAGE_SCHEMA).agg(F.max("offset")).first()[0]
    to_messages(events, topic, 0 if last is None else last + 1).write.mode("append").parquet(path)


def folder_publisher(topic: str, path: str):
    """A micro-batch writer that publishes each event once to a folder, which the ingest job can read as a topic.

    A batch becomes visible as a whole, under its number.  When it is retried after
    a crash, the number shows whether it was published.  Offsets continue after those
    of the batch before.
    """

    def publish(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        if table_exists(spark, f"{path}/batch={batch_id}"):
            return
        last = read_or_empty(spark, f"{path}/batch={batch_id - 1}", MESSAGE_SCHEMA).agg(F.max("offset")).first()[0]
        # Names with an underscore are hidden from readers.
        unseen = f"{path}/_batch-{uuid.uuid4().hex}"
        to_messages(events, topic, 0 if last is None else last + 1).write.parquet(unseen)
        move(spark, unseen, f"{path}/batch={batch_id}")

    return publish


def write_partitioned(df: DataFrame, path: str, column: str, replace_present_only: bool = True) -> None:
    """Write a Parquet folder partitioned by ``column``.

    With ``replace_present_only`` a rewrite replaces only the partitions
    present in ``df`` (dynamic overwrite); other partitions stay.
    """
    w = df.write.mode("overwrite").partitionBy(column)
    if replace_present_only:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_in_order(df: DataFrame, time_column: str, path: str, slices: int, files: int) -> None:
    """Write ``slices`` spans of time one after the other, each as ``files`` files, for a file stream to read in that order."""
    at = F.unix_micros(time_column)
    first, last = df.agg(F.min(at), F.max(at)).first()
    if first is None:
        df.limit(0).write.parquet(path)
        return
    width = (last - first) // slices + 1
    for n in range(slices):
        low = F.timestamp_micros(F.lit(first + n * width))
        part = df.where((F.col(time_column) >= low) & (F.col(time_column) < F.timestamp_micros(F.lit(first + (n + 1) * width))))
        part.repartition(files).write.mode("append").parquet(path)
