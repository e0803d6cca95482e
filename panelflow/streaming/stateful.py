"""Stateful event streams: windowed counts, dedupe, running counts, alerts.

Inputs are parsed event streams (see :func:`panelflow.streaming.ingest.parse_stream`).
Event-time operators drop records with no user or no real event time, keep
their state in the checkpoint and expire it with the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions.codec import event_json
from panelflow.functions.timefmt import event_time
from panelflow.schema import EVENT_FIELDS, EVENT_KEY


def timed_events(events: DataFrame, watermark: str) -> DataFrame:
    """Events with a user and a real event time, watermarked on ``event_ts``."""
    ev = events.withColumn("event_ts", event_time("timestamp")).where(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    return ev.withWatermark("event_ts", watermark)


def stream_windowed_event_counts(events: DataFrame, watermark: str = "30 days", width: str = "10 minutes"):
    """Events and distinct users per fixed event-time window and event type.

    Counts per user first, so that no state row holds more than a few numbers.
    """
    ev = timed_events(events, watermark)
    per_user = ev.groupBy(F.window("event_ts", width).alias("w"), "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    g = per_user.groupBy(F.window("w", width).alias("all"), "event_type").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("users")
    )
    return g.select(F.col("all.start").alias("window_start"), "event_type", "events", "users")


def stream_title_readers(events: DataFrame, watermark: str = "30 days", width: str = "1 hour", step: str = "10 minutes") -> DataFrame:
    """Distinct readers who opened a title, per sliding window, once the window has closed.

    Counts each reader first, so that no state row holds more than a few numbers.
    """
    opened = timed_events(events, watermark).where((F.col("event_type") == "enter") & F.col("webtoon_id").isNotNull())
    once = opened.groupBy(F.window("event_ts", width, step).alias("w"), "webtoon_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return once.groupBy("w", "webtoon_id").agg(F.count(F.lit(1)).alias("readers")).select(
        F.col("w.start").alias("window_start"), "webtoon_id", "readers")


def stream_distinct_events(events: DataFrame, watermark: str = "30 days") -> DataFrame:
    """Each event once, however often and in whatever JSON spelling it is sent.

    State holds a time and a digest for each event until the watermark passes it.
    """
    digest = F.unhex(F.md5(event_json().cast("binary")))
    return timed_events(events, watermark).withColumn("digest", digest).dropDuplicates(["event_ts", "digest"]).select(*EVENT_FIELDS)


def stream_new_countries(events: DataFrame, history: DataFrame) -> DataFrame:
    """Sessions of known readers from a country that is new to the reader.

    ``history`` holds earlier events.  Countries compare without surrounding spaces
    and case.  Each session and country is given once; state holds an entry for each
    that was given, so no batch reads the earlier alerts again.
    """
    country = F.translate(F.trim("country"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("country")
    used = history.select("user_id", country).where("user_id is not null and country is not null").distinct()
    known = used.groupBy("user_id").agg(F.count(F.lit(1)).alias("known_countries"))
    seen = events.select("user_id", "session_id", country).where("session_id is not null and country is not null")
    marked = used.select("user_id", "country", F.lit(True).alias("used"))
    return seen.join(known, "user_id").join(marked, ["user_id", "country"], "left").where("used is null").select(
        "user_id", "session_id", "country", "known_countries").dropDuplicates(["user_id", "session_id", "country"])


def stream_dedupe_events(events: DataFrame, watermark: str = "30 days") -> DataFrame:
    """One record per event key; the key's state expires with the watermark."""
    ev = timed_events(events, watermark)
    for k in EVENT_KEY:
        ev = ev.where(F.col(k).isNotNull())
    return ev.dropDuplicatesWithinWatermark(EVENT_KEY).select(*EVENT_KEY, "user_id", "timestamp")


def stream_title_completion(events: DataFrame) -> DataFrame:
    """Running enter and complete counts per title (complete or update mode)."""
    g = events.where(F.col("webtoon_id").isNotNull()).groupBy("webtoon_id").agg(
        F.count_if(F.col("event_type") == "enter").alias("enters"),
        F.count_if(F.col("event_type") == "complete").alias("completes"),
    )
    return g.withColumn(
        "completion_rate", F.try_divide(F.col("completes").cast("double"), F.col("enters").cast("double"))
    )
