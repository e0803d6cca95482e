"""Message payload codec: binary value <-> JSON text <-> the 18 event fields.

Parsing is permissive, as the ingest job has always been: a payload that is
not one JSON object gives an all-null row, a field of the wrong JSON type is
nulled alone, unknown keys are ignored and keys match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.schema import EVENT_FIELDS, EVENT_SCHEMA

#: Spark's reader also takes single quotes and quoted NaN or Infinity unless told not to.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

COORDINATES = ["topic", "partition", "offset"]


def decode_payload(messages: DataFrame, keep=COORDINATES) -> DataFrame:
    """Binary ``value`` -> UTF-8 text ``json_str``; bad bytes become U+FFFD."""
    cols = [c for c in keep if c in messages.columns]
    return messages.select(*cols, F.make_valid_utf8(F.col("value").cast("string")).alias("json_str"))


def parse_event_json(df: DataFrame, column: str = "json_str", schema=EVENT_SCHEMA) -> DataFrame:
    """Parse the text into the struct ``data`` by the fixed schema."""
    return df.withColumn("data", F.from_json(F.col(column), schema, STRICT_JSON))


def flatten_event(df: DataFrame, keep=()) -> DataFrame:
    """Lift ``data`` to the 18 event columns, in schema order."""
    return df.select(*keep, *[F.col("data")[f].alias(f) for f in EVENT_FIELDS])


def parse_messages(messages: DataFrame, keep=COORDINATES) -> DataFrame:
    """decode -> parse -> flatten, keeping the given record columns."""
    cols = [c for c in keep if c in messages.columns]
    decoded = messages.select(*cols, F.make_valid_utf8(F.col("value").cast("string")).alias("json_str"))
    return flatten_event(parse_event_json(decoded), keep=cols)


def event_json(fields=EVENT_FIELDS):
    """JSON object text of the given fields, nulls written out as null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def encode_event_json(events: DataFrame, keep=()) -> DataFrame:
    """Each event row -> JSON text ``value`` with all 18 keys."""
    return events.select(*keep, event_json().alias("value"))


def to_messages(events: DataFrame, topic: str, first_offset: int = 0) -> DataFrame:
    """Events -> records with the source's seven columns and a null key.

    A broker assigns partitions and offsets anew.  For a folder, each task is a
    partition whose offsets count up from ``first_offset``.
    """
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        event_json().cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + first_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
