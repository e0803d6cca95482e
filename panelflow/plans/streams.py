"""Streaming jobs run over a stored export of the topic.

Each job reads the ``messages`` records as a file stream, runs the streaming
operator with an ``availableNow`` trigger into a Parquet sink under the
session's checkpoint folder, and returns the sink's rows.  Event-time jobs
need the watermark to pass every open window at the end of a finite export,
so a second run adds one flush record dated far after all data: it closes
every window and session and is itself never emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.functions.codec import parse_messages
from panelflow.operators.quality import broken_rules
from panelflow.operators.topic import pending_records, start_positions
from panelflow.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from panelflow.session import use_utc, work_dir, written_once
from panelflow.sources.sinks import folder_publisher, parquet_batch_writer, write_in_order
from panelflow.sources.stored import read_current, replace_table
from panelflow.sources.tables import read_messages, read_or_empty, read_table, table_path
from panelflow.streaming import keyed, stateful
from panelflow.streaming.ingest import (
    ingest_pipeline, ingest_with_quarantine as quarantine_job, microbatch_append, parse_stream,
    reprocess_quarantine as repair_job,
)
from panelflow.streaming.lateness import TIMED_RECORD, count_late_drops, late_drops, timed_records
from panelflow.streaming.replays import record_writer

QUARANTINE = "topic string, partition int, offset bigint, payload string, ingest_batch bigint"
FLUSH_USER = "__flush__"
FLUSH_TIME = "2200-01-01T00:00:00"


def _sources(spark: SparkSession, tables_dir: str, run: str) -> tuple[DataFrame, str]:
    use_utc(spark)
    flush_dir = f"{run}/flush"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("overwrite").parquet(flush_dir)
    topic = read_messages(spark, "parquet", {"path": table_path(tables_dir, "messages")})
    flush = read_messages(spark, "parquet", {"path": flush_dir})
    return topic.unionByName(flush), flush_dir


def _write_flush(spark: SparkSession, flush_dir: str) -> None:
    payload = F.to_json(
        F.struct(
            F.lit(FLUSH_USER).alias("user_id"), F.lit(FLUSH_USER).alias("session_id"), F.lit(0).alias("episode_index_in_session"),
            F.lit("enter").alias("event_type"), F.lit(FLUSH_USER).alias("webtoon_id"), F.lit(FLUSH_TIME).alias("timestamp")),
    )
    row = spark.range(1).select(
        F.lit(None).cast("binary").alias("key"), payload.cast("binary").alias("value"),
        F.lit("__flush__").alias("topic"), F.lit(-1).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.to_timestamp(F.lit(FLUSH_TIME)).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    row.write.mode("append").parquet(flush_dir)


def _run_to_sink(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    q = (
        stream.writeStream.format("parquet").outputMode(mode).option("path", sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def _run_closing(spark, tables_dir, name, build, each_batch=None) -> DataFrame:
    """Run a stream until all has closed; ``each_batch`` changes the rows that a micro-batch gives."""
    run = work_dir(spark, name)
    source, flush_dir = _sources(spark, tables_dir, run)
    out = build(parse_stream(source))
    write = parquet_batch_writer(f"{run}/out")
    for flush in (False, True):
        if flush:
            _write_flush(spark, flush_dir)
        if each_batch:
            microbatch_append(out, lambda rows, n: write(each_batch(rows), n), f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
        else:
            _run_to_sink(out, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_sessions(spark, tables_dir) -> DataFrame:
    """Sessions of the topic's readers, each once it has closed."""
    return _run_closing(spark, tables_dir, "stream_sessions", keyed.stream_sessions).where(F.col("user_id") != FLUSH_USER)


def stream_unclosed_reads(spark, tables_dir) -> DataFrame:
    """Reads of the topic whose closing event never came, neither there nor in the stored events."""
    stored = read_table(spark, tables_dir, "event_log")
    return _run_closing(spark, tables_dir, "unclosed_reads", lambda events: keyed.stream_unclosed_reads(events, stored)).where(
        F.col("session_id") != FLUSH_USER)


def stream_windowed_event_counts(spark, tables_dir) -> DataFrame:
    return _run_closing(spark, tables_dir, "stream_windowed_event_counts", stateful.stream_windowed_event_counts)


def stream_dedupe_events(spark, tables_dir) -> DataFrame:
    return _run_closing(spark, tables_dir, "stream_dedupe_events", stateful.stream_dedupe_events).where(
        F.col("user_id") != FLUSH_USER
    )


def stream_read_assembly(spark, tables_dir) -> DataFrame:
    return _run_closing(spark, tables_dir, "stream_read_assembly", keyed.stream_read_assembly)


def stream_title_completion(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Running per-title counts, rewritten as a whole after each micro-batch."""
    run = target or work_dir(spark, "stream_title_completion")
    use_utc(spark)
    topic = read_messages(spark, "parquet", {"path": table_path(tables_dir, "messages")})
    counts = stateful.stream_title_completion(parse_stream(topic))
    result = f"{run}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, result)

    q = (
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return read_current(spark, result, counts.schema)


def stream_new_country_alerts(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Warn of sessions from a country that their reader has never used."""
    use_utc(spark)
    keyed.use_keyed_state(spark)
    topic = read_messages(spark, "parquet", {"path": table_path(tables_dir, "messages")})
    alerts = stateful.stream_new_countries(parse_stream(topic), read_table(spark, tables_dir, "event_log"))
    run = target or work_dir(spark, "country_alerts")
    microbatch_append(alerts, parquet_batch_writer(f"{run}/rows"), f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_or_empty(spark, f"{run}/rows", alerts.schema).select(*alerts.columns)


def restart_pending_messages(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Resume the topic at the offsets committed before a stop; returns the records processed, each once."""
    use_utc(spark)
    run, checkpoints = target or work_dir(spark, "resumed"), read_table(spark, tables_dir, "checkpoint_offsets")
    topic = read_messages(spark, "parquet", {"path": table_path(tables_dir, "messages")}, positions=start_positions(checkpoints))
    pending = pending_records(topic, checkpoints)
    microbatch_append(pending, record_writer(f"{run}/rows", f"{run}/processed"), f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_or_empty(spark, f"{run}/rows", pending.schema).select(*pending.columns)


def stream_clean_topic(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Publish the topic's valid events to a second topic, each once; returns the events that it holds."""
    use_utc(spark)
    run = target or work_dir(spark, "clean_topic")
    topic = read_messages(spark, "parquet", {"path": table_path(tables_dir, "messages")})
    publish = folder_publisher("clean-reader-events", f"{run}/topic")

    def publish_valid(events: DataFrame, batch_id: int) -> None:
        # Here the fields are parsed already; a filter on the stream would parse each payload again for every rule.
        publish(events.where(F.size(broken_rules()) == 0), batch_id)

    events = stateful.stream_distinct_events(parse_stream(topic))
    microbatch_append(events, publish_valid, f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
    return parse_messages(read_or_empty(spark, f"{run}/topic", MESSAGE_SCHEMA), keep=[])


def stream_trending_titles(spark, tables_dir, top: int = 10) -> DataFrame:
    """The titles that most readers opened in an hour, every ten minutes."""
    order = Window.partitionBy("window_start").orderBy(F.desc("readers"), "webtoon_id")

    def ranked(rows: DataFrame) -> DataFrame:
        # A window's titles arrive together, when it closes.
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    charts = _run_closing(spark, tables_dir, "trending_titles", stateful.stream_title_readers, ranked)
    return charts.select("window_start", "rank", "webtoon_id", "readers")


def ingest_stream_to_table(spark, tables_dir) -> DataFrame:
    """The ingest job over the export, appending to a Parquet event table."""
    run = work_dir(spark, "ingest")
    use_utc(spark)
    topic = read_messages(spark, "parquet", {"path": table_path(tables_dir, "messages")})
    q = ingest_pipeline(topic, parquet_batch_writer(f"{run}/events"), f"{run}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return spark.read.parquet(f"{run}/events").select(*EVENT_FIELDS)


def _quarantined(spark, tables_dir, run: str) -> None:
    use_utc(spark)
    topic = read_messages(spark, "parquet", {"path": table_path(tables_dir, "messages")})
    q = quarantine_job(
        topic, parquet_batch_writer(f"{run}/events"), parquet_batch_writer(f"{run}/quarantine"),
        f"{run}/written", f"{run}/checkpoint", {"availableNow": True},
    )
    q.awaitTermination()


def reprocess_quarantine(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Return rejected records to the event table where only their form was wrong; gives all of them with the outcome."""
    run = target or work_dir(spark, "reprocessed")
    _quarantined(spark, tables_dir, run)
    rejected = read_or_empty(spark, f"{run}/quarantine", QUARANTINE)
    return repair_job(rejected, f"{run}/events", f"{run}/unrepaired")


def ingest_with_quarantine(spark, tables_dir) -> DataFrame:
    """Quarantining ingest; returns every distinct record with its verdict."""
    run = work_dir(spark, "quarantine")
    _quarantined(spark, tables_dir, run)
    parsed = "topic string, partition int, offset bigint, session_id string, event_type string, timestamp string"
    accepted = read_or_empty(spark, f"{run}/events", parsed).select(
        "topic", "partition", "offset", F.lit(True).alias("accepted"),
        F.array().cast("array<string>").alias("rules"), "session_id", "event_type", "timestamp",
    )
    rejected = read_or_empty(spark, f"{run}/quarantine", parsed + ", rules array<string>").select(
        "topic", "partition", "offset", F.lit(False).alias("accepted"), "rules", "session_id", "event_type",
        "timestamp",
    )
    return accepted.unionByName(rejected)


def stream_late_drop_count(spark, tables_dir, delays=("10 minutes", "1 hour", "6 hours", "1 day", "3 days"), slices: int = 12,
                           files: int = 4) -> DataFrame:
    """Records that a stream drops as late, per watermark delay and micro-batch.

    The export is replayed in order of arrival, one span of time per micro-batch;
    ``files`` sets how many files a span is written as and read from.  Payloads are
    parsed once, before the replay, and not by the stream of every delay.
    """
    run = work_dir(spark, "late_drops")
    use_utc(spark)
    records = written_once(timed_records(read_table(spark, tables_dir, "messages")), "timed_records")
    write_in_order(records, "arrived", f"{run}/replay", slices, files)
    started = []
    for n, delay in enumerate(delays):
        replay = read_messages(spark, "parquet", {"path": f"{run}/replay", "maxFilesPerTrigger": str(files)}, TIMED_RECORD)
        started.append((delay, count_late_drops(replay, delay, f"{run}/checkpoint-{n}")))
    rows = [(delay, *row) for delay, query in started for row in late_drops(query)]
    return spark.createDataFrame(rows, "delay string, batch_id long, records long, watermark string, dropped long").withColumn(
        "watermark", F.to_timestamp("watermark"))


# Reference SQL (DuckDB, tables registered as views by name).
RESTART_PENDING_MESSAGES_SQL = """
WITH resume AS (SELECT topic, "partition", coalesce(max(end_offset) FILTER (WHERE committed), 0) AS resume_offset
                FROM checkpoint_offsets GROUP BY 1, 2),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages)
SELECT r.topic, r."partition", r."offset", r."timestamp", coalesce(resume.resume_offset, 0) AS resume_offset
FROM r LEFT JOIN resume USING (topic, "partition")
WHERE r."offset" >= coalesce(resume.resume_offset, 0)
"""
