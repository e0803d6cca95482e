"""Jobs over pending reads (``draft_reads``): outcome, events, time text, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions.codec import decode_payload, parse_event_json
from panelflow.functions.timefmt import format_time
from panelflow.operators.events import classify_outcome as classify, expand_reads as expand
from panelflow.plans.common import table
from panelflow.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from panelflow.session import work_dir
from panelflow.sources.sinks import publish_to_folder

DRAFT_KEY = ["session_id", "episode_index_in_session"]


def drafts(spark, tables_dir) -> DataFrame:
    """Pending reads, one per (session_id, episode_index_in_session)."""
    return table(spark, tables_dir, "draft_reads").dropDuplicates(DRAFT_KEY)


def classify_outcome(spark, tables_dir) -> DataFrame:
    return classify(drafts(spark, tables_dir)).select(*DRAFT_KEY, "scroll_ratio", "outcome", "dropoff_position")


def expand_reads(spark, tables_dir) -> DataFrame:
    return expand(drafts(spark, tables_dir)).select(
        *DRAFT_KEY, "event_type", "event_ts", "scroll_ratio", "duration", "dropoff_position"
    )


def format_event_time(spark, tables_dir) -> DataFrame:
    d = drafts(spark, tables_dir)
    return d.select(
        *DRAFT_KEY, format_time("enter_ts").alias("enter_text"), format_time("scroll_ts").alias("scroll_text"),
        format_time("end_ts").alias("end_text"),
    )


def draft_events(spark, tables_dir) -> DataFrame:
    """Pending reads as rows of the event table, with producer time text."""
    ev = expand(drafts(spark, tables_dir)).withColumn("timestamp", format_time("event_ts"))
    return ev.select(*EVENT_FIELDS)


def publish_reads_as_messages(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Publish each pending read's three events to a folder; returns all records found there."""
    target = (target or work_dir(spark, "published")) + "/records"
    publish_to_folder(draft_events(spark, tables_dir), "reader-events", target)
    records = parse_event_json(decode_payload(spark.read.schema(MESSAGE_SCHEMA).parquet(target)))
    return records.select(*[f"data.{c}" for c in (*DRAFT_KEY, "event_type", "timestamp")], F.col("json_str").alias("value"))
