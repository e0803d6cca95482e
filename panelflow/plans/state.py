"""Stored tables that jobs keep up to date: merges, upserts and rebuilds.

Every update may be repeated, after a crash too, and then changes nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.functions.timefmt import event_time
from panelflow.operators.events import READ_COLUMNS, finished_reads, merged_minima, read_minima, usable_events
from panelflow.operators.sessions import attribute_periods
from panelflow.operators.upkeep import erase_readers, events_of_readers, merge_events
from panelflow.schema import EVENT_FIELDS, EVENT_KEY, EVENT_SCHEMA, READ_KEY
from panelflow.session import written_once
from panelflow.sources.buckets import DEALT_BY, bucket_count, bucket_of, read_buckets, upsert, write_buckets
from panelflow.sources.sinks import write_partitioned
from panelflow.sources.stored import read_current, replace_table
from panelflow.sources.tables import read_or_empty

EVENT_TABLE = T.StructType([*EVENT_SCHEMA.fields, T.StructField("source", T.StringType())])
COUNTED_EVENTS = (
    "session_id string, episode_index_in_session int, event_type string, webtoon_id string, event_date date"
)
TITLE_STATS = "webtoon_id string, reads bigint, completions bigint, event_date date"


def event_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored event table: 18 fields and their ``source``."""
    return read_buckets(spark, path, EVENT_TABLE)


def merge_into_event_table(spark: SparkSession, path: str, events: DataFrame, buckets: int = 64) -> DataFrame:
    """Upsert events (18 fields and ``source``) so that the table holds each event once."""
    upsert(events.select(*EVENT_TABLE.names), path, EVENT_KEY, partial(merge_events, dealt_by=DEALT_BY), buckets, keeps_deal=True)
    return event_table(spark, path)


def erase_from_event_table(spark: SparkSession, path: str, user_ids: list[str]) -> DataFrame:
    """Erase readers from the stored table, rewriting only the buckets that hold rows of theirs."""
    buckets, stored = bucket_count(spark, path), event_table(spark, path)
    if buckets:
        at = bucket_of(EVENT_KEY, buckets)
        touched = [r[0] for r in events_of_readers(stored, user_ids).select(at).distinct().collect()]
        if touched:
            write_buckets(erase_readers(stored, user_ids).where(at.isin(touched)), path, EVENT_KEY, touched, buckets)
    return event_table(spark, path)


def refresh_read_table(spark: SparkSession, path: str, events: DataFrame, buckets: int = 64) -> DataFrame:
    """Bring events into the stored table of reads; returns all reads.

    The table holds the minima of each read's events, so the reads that ``events``
    touch are made anew without their earlier events.
    """
    fresh = read_minima(usable_events(events))
    upsert(fresh, path, READ_KEY, partial(merged_minima, dealt_by=DEALT_BY), buckets, keeps_deal=True)
    return finished_reads(read_buckets(spark, path, fresh.schema)).select(*READ_COLUMNS)


def update_daily_title_stats(spark: SparkSession, folder: str, events: DataFrame) -> DataFrame:
    """Count new events per date and title, rewriting only the dates they touch.

    ``folder`` holds the counted events by date and the counts made from them.  All
    dates of ``events`` are counted again from the stored events, so a run that
    stopped between the two writes is made good by repeating it.
    """
    counted, stats = f"{folder}/events", f"{folder}/stats"
    dated = written_once(merge_events(events.where(F.col("webtoon_id").isNotNull() & event_time("timestamp").isNotNull())).select(
        *EVENT_KEY, "webtoon_id", F.to_date(event_time("timestamp")).alias("event_date")), "dated_events")
    # Spark sends the keys of a small update to the stored ones, which are then scanned but not shuffled.
    seen = read_or_empty(spark, counted, COUNTED_EVENTS).select(*EVENT_KEY).join(dated, EVENT_KEY, "left_semi")
    dated.join(seen, EVENT_KEY, "left_anti").write.mode("append").partitionBy("event_date").parquet(counted)
    touched = dated.select("event_date").distinct()
    now = read_or_empty(spark, counted, COUNTED_EVENTS).join(touched, "event_date", "left_semi")
    counts = now.groupBy("event_date", "webtoon_id").agg(
        F.count_if(F.col("event_type") == "enter").alias("reads"),
        F.count_if(F.col("event_type") == "complete").alias("completions"),
    )
    write_partitioned(counts, stats, "event_date")
    return read_or_empty(spark, stats, TITLE_STATS).select("event_date", "webtoon_id", "reads", "completions")


def update_attribute_history(spark: SparkSession, path: str, sessions: DataFrame) -> DataFrame:
    """Replace the stored periods of every user in ``sessions``; others keep theirs.

    ``sessions`` holds all sessions so far of the users with news, because a late
    session may split an old period.
    """
    fresh = attribute_periods(sessions)
    kept = read_current(spark, path, fresh.schema).join(sessions.select("user_id").distinct(), "user_id", "left_anti")
    return replace_table(kept.unionByName(fresh), path)


def archive_events(events: DataFrame, path: str) -> DataFrame:
    """Write events unchanged into a folder partitioned by event date; returns rows per date.

    Rows without a real event time go to the null-date partition.  A rewrite
    replaces only the dates present in ``events``.
    """
    dated = events.select(*EVENT_FIELDS, F.to_date(event_time("timestamp")).alias("event_date"))
    write_partitioned(dated, path, "event_date")
    stored = read_or_empty(events.sparkSession, path, dated.schema)
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
