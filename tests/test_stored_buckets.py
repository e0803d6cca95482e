"""Stored tables in buckets, published batches and replayed offsets, on small made-up rows."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelflow.functions.timefmt import event_time
from panelflow.operators.events import collapse_reads
from panelflow.operators.quality import broken_rules
from panelflow.plans import state, streams
from panelflow.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from panelflow.sources import sinks
from panelflow.sources.buckets import read_buckets, unused_folders, upsert
from panelflow.sources.tables import read_messages
from panelflow.streaming.ingest import parse_stream
from panelflow.streaming.replays import first_deliveries, joined_ranges, processed, remember
from tests.helpers import BASE, event, events_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def largest(df):
    return df.groupBy("k").agg(F.max("v").alias("v"))


def test_an_upsert_leaves_other_buckets_alone(spark, scratch):
    def table():
        return read_buckets(spark, scratch, "k long, v long")

    upsert(spark.range(1000).select(F.col("id").alias("k"), F.col("id").alias("v")), scratch, ["k"], largest, 16)
    before, used = files(scratch + "/rows"), set(table().inputFiles())
    new = spark.createDataFrame([(3, 9), (None, 1), (3, 1), (2000, 5)], "k long, v long")
    for _ in range(2):
        upsert(new, scratch, ["k"], largest, 99)
        assert rows(table()) == sorted([(k, 9 if k == 3 else k) for k in range(1000)] + [(None, 1), (2000, 5)], key=repr)
    assert before <= files(scratch + "/rows") and len(used & set(table().inputFiles())) >= 13
    assert len(unused_folders(spark, scratch)) == 1


def test_a_broken_upsert_changes_nothing(spark, scratch):
    upsert(spark.createDataFrame([(1, 1)], "k long, v long"), scratch, ["k"], largest, 4)
    fail = F.udf(lambda v: 1 // 0, "long")
    with pytest.raises(Exception):
        upsert(spark.createDataFrame([(1, 2)], "k long, v long"), scratch, ["k"], lambda df: df.withColumn("v", fail("v")))
    assert rows(read_buckets(spark, scratch, "k long, v long")) == [(1, 1)]


def test_new_events_touch_only_their_reads(spark, scratch):
    def at(second, **more):
        return event(timestamp=f"2026-02-01T10:00:{second:02}", scroll_ratio=0.5, duration=30, **more)

    state.refresh_read_table(spark, scratch, events_df(spark, [at(1, session_id=str(i), event_type="enter") for i in range(50)]), 16)
    before = set(read_buckets(spark, scratch, "user_id string").inputFiles())
    found = state.refresh_read_table(spark, scratch, events_df(spark, [at(40, session_id="7", event_type="exit"), at(0, session_id="7", event_type="enter")]))
    assert len(before - set(read_buckets(spark, scratch, "user_id string").inputFiles())) == 1
    r = found.where("session_id = '7'").first()
    assert (found.count(), r.outcome, r.enter_ts.second, r.end_ts.second) == (50, "exit", 0, 40)


def test_offsets_are_kept_as_ranges(spark, scratch):
    def batch(*offsets, partition=0):
        return spark.createDataFrame([("t", partition, o, "x") for o in offsets], "topic string, partition int, offset long, value string")

    remember(batch(0, 1, 2, 5), 0, scratch)
    replay = batch(2, 2, 3, 4, 5, 6).unionByName(batch(2, partition=1))
    for _ in range(2):
        fresh = first_deliveries(replay, 1, scratch)
        assert rows(fresh.select("partition", "offset")) == [(0, 3), (0, 4), (0, 6), (1, 2)]
        remember(fresh, 1, scratch)
    assert rows(processed(replay, 2, scratch)) == [("t", 0, 0, 6), ("t", 1, 2, 2)]
    assert rows(joined_ranges(processed(replay, 1, scratch))) == [("t", 0, 0, 2), ("t", 0, 5, 5)]


def test_a_retried_batch_is_published_once(spark, scratch, monkeypatch):
    publish, first = sinks.folder_publisher("t", scratch), events_df(spark, [event(), event(user_id="b")])
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "move", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(first, 0)
    for batch in (0, 0, 1, 1):
        publish(first, batch)
    topic = read_messages(spark, "parquet", {"path": scratch})
    parse_stream(topic, keep=["partition", "offset"]).writeStream.format("memory").queryName("published").trigger(
        availableNow=True).start().awaitTermination()
    found = spark.table("published")
    assert found.count() == 4 == found.select("partition", "offset").distinct().count()


def test_the_clean_topic_holds_each_valid_event_once(spark, data_dir, scratch):
    events = parse_stream(spark.read.parquet(f"{data_dir}/sf0.001/messages.parquet")).withColumn("rules", broken_rules())
    expected = sorted({tuple(r)[:18] for r in events.collect() if not r.rules}, key=repr)
    for _ in range(2):
        assert rows(streams.stream_clean_topic(spark, f"{data_dir}/sf0.001", scratch)) == expected


def test_trending_titles(spark, data_dir):
    events = parse_stream(spark.read.parquet(f"{data_dir}/sf0.001/messages.parquet")).withColumn("t", event_time("timestamp"))
    readers = defaultdict(lambda: defaultdict(set))
    for e in events.where("event_type = 'enter' and user_id is not null and webtoon_id is not null and t is not null").collect():
        last = e.t.replace(minute=e.t.minute // 10 * 10, second=0, microsecond=0)
        for n in range(6):
            readers[last - dt.timedelta(minutes=10 * n)][e.webtoon_id].add(e.user_id)
    expected = [(start, n, title, -count) for start, titles in readers.items()
                for n, (count, title) in enumerate(sorted((-len(u), t) for t, u in titles.items())[:2], 1)]
    assert expected and rows(streams.stream_trending_titles(spark, f"{data_dir}/sf0.001", top=2)) == sorted(expected, key=repr)


def test_records_before_the_start_position_are_not_read(spark, scratch):
    made = [(None, bytearray(json.dumps(BASE).encode()), t, p, o, dt.datetime(2026, 2, 1), 0) for t in "ab" for p in (0, 1) for o in range(4)]
    spark.createDataFrame(made, MESSAGE_SCHEMA).write.parquet(scratch + "/in")
    stream = read_messages(spark, "parquet", {"path": scratch + "/in"}, positions={"a": {0: 3, 1: 9}})
    stream.writeStream.format("memory").queryName("late_start").trigger(availableNow=True).start().awaitTermination()
    found = spark.table("late_start").select("topic", "partition", "offset")
    assert rows(found) == [("a", 0, 3), *[("b", p, o) for p in (0, 1) for o in range(4)]]
