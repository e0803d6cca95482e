"""Stored tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.schema import MESSAGE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder or file is there; a store that can't be reached raises."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder; fails if that is not possible."""
    places = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, to)]
    if not places[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(*places):
        raise OSError(f"{path} could not be renamed to {to}")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet folder at ``path`` with a fixed schema, or no rows if nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def stream_path(path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a one-name glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(path.rstrip("/"))
        return f"{folder}/{{{name}}}"
    return path


def after_positions(positions: dict[str, dict[int, int]]) -> Column:
    """Whether a record lies at or after its partition's position; partitions without one count from the start.

    Only literals are compared, so the file reader skips blocks of earlier records.
    """
    later, known = F.lit(False), F.lit(False)
    for topic, offsets in positions.items():
        known |= (F.col("topic") == topic) & F.col("partition").isin(list(offsets))
        for partition, offset in offsets.items():
            later |= (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= offset)
    return later | ~known


def read_messages(spark: SparkSession, format: str = "kafka", options: dict | None = None,
                  schema=MESSAGE_SCHEMA, positions: dict[str, dict[int, int]] | None = None) -> DataFrame:
    """Open an unbounded stream of topic records with the source's seven columns.

    ``format="kafka"`` takes the usual Kafka options (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``, ``maxOffsetsPerTrigger``); any file
    format reads a folder of records with the same columns (``path`` option).

    ``positions`` holds the offset to start from for each topic and partition.
    Records before them are not read.  Kafka wants one for every partition of the
    topic; -2 stands for its first record.
    """
    options = dict(options or {})
    if positions and format == "kafka":
        options["startingOffsets"] = json.dumps(positions)
    reader = spark.readStream.format(format)
    if format != "kafka":
        reader = reader.schema(schema)
        if "path" in options:
            options["path"] = stream_path(options["path"])
    records = reader.options(**options).load()
    return records.where(after_positions(positions)) if positions and format != "kafka" else records
