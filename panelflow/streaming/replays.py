"""Recognition of records that a topic delivers again.

What was processed is kept as ranges of offsets.  A topic without gaps needs one
range for each partition, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.codec import COORDINATES
from panelflow.sources.sinks import parquet_batch_writer
from panelflow.sources.tables import read_or_empty

RANGES = "topic string, partition int, low bigint, high bigint"


def joined_ranges(ranges: DataFrame, stretch: int = 100_000) -> DataFrame:
    """The same offsets as ``ranges`` (topic, partition, low, high), in as few ranges as possible.

    Joins them within stretches of offsets first, so that no task sorts all records of a partition.
    """
    parts = _joined(ranges.withColumn("stretch", F.floor(F.col("low") / stretch)), ["topic", "partition", "stretch"])
    return _joined(parts.drop("stretch"), ["topic", "partition"])


def _joined(ranges: DataFrame, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("low")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("low") <= before + 1, 0).otherwise(1)
    numbered = ranges.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "number").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("number")


def processed(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The ranges of all batches before ``batch_id``."""
    return read_or_empty(batch.sparkSession, f"{path}/after-{batch_id - 1}", RANGES)


def first_deliveries(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The distinct records of a micro-batch that no batch before it had."""
    known = processed(batch, batch_id, path).select(F.col("topic").alias("t"), F.col("partition").alias("p"), "low", "high")
    same = (F.col("topic") == F.col("t")) & (F.col("partition") == F.col("p")) & F.col("offset").between(F.col("low"), F.col("high"))
    return batch.dropDuplicates(COORDINATES).join(known, same, "left_anti")


def remember(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add the batch's offsets to the ranges; a retried batch replaces its own."""
    offset = F.col("offset")
    new = batch.select("topic", "partition", offset.alias("low"), offset.alias("high"))
    joined_ranges(processed(batch, batch_id, path).unionByName(new)).coalesce(1).write.mode("overwrite").parquet(f"{path}/after-{batch_id}")


def record_writer(rows_path: str, ranges_path: str):
    """A micro-batch writer that keeps every record once, however often and late it is delivered again."""
    write = parquet_batch_writer(rows_path)

    def write_first(batch: DataFrame, batch_id: int) -> None:
        write(first_deliveries(batch, batch_id, ranges_path), batch_id)
        remember(batch, batch_id, ranges_path)

    return write_first
