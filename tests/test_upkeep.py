"""Stored tables after updates, repeats and broken runs, on small made-up events."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from panelflow.functions.codec import parse_messages
from panelflow.operators.upkeep import erase_readers, lost_events
from panelflow.plans import state, streams
from panelflow.plans.drafts import publish_reads_as_messages
from panelflow.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from panelflow.sources.sinks import publish_to_folder
from panelflow.sources.stored import read_current, replace_table
from panelflow.sources.tables import read_messages
from panelflow.streaming.ingest import ingest_pipeline
from panelflow.sources.sinks import parquet_batch_writer
from tests.helpers import BASE, event, events_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sourced(spark, source, *events):
    return events_df(spark, list(events)).withColumn("source", F.lit(source))


def test_a_broken_write_leaves_the_table_as_it_was(spark, scratch):
    path = scratch + "/t"
    replace_table(spark.range(3), path)
    fail = F.udf(lambda i: 1 // (i - 1), "long")
    with pytest.raises(Exception):
        replace_table(spark.range(3).select(fail("id").alias("id")), path)
    assert rows(read_current(spark, path, "id long")) == [(0,), (1,), (2,)]
    assert rows(replace_table(read_current(spark, path, "id long").where("id > 0"), path)) == [(1,), (2,)]


def test_merging_keeps_stored_events_and_their_source(spark, scratch):
    path = scratch + "/t"
    log = sourced(spark, "log", event(event_type="enter", country="US"), event(event_type=None))
    new = sourced(spark, "messages", event(event_type="enter", country="DE"), event(event_type="exit", country="KR"),
                  event(event_type="exit", country="JP"), event(event_type="exit", country=None))
    state.merge_into_event_table(spark, path, log)
    first = rows(state.merge_into_event_table(spark, path, new).select("event_type", "country", "source"))
    again = rows(state.merge_into_event_table(spark, path, new).select("event_type", "country", "source"))
    assert first == again == [("enter", "US", "log"), ("exit", "JP", "messages")]


def test_title_stats_count_late_and_repeated_events_once(spark, scratch):
    def read(session, day, *types):
        return [event(session_id=session, event_type=t, timestamp=f"2026-02-0{day}T10:00:00") for t in types]

    def apply(*events):
        return rows(state.update_daily_title_stats(spark, scratch, sourced(spark, "log", *events)))

    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    apply(*read("a", 1, "enter", "complete"), *read("b", 2, "enter"), *read("b", 2, "enter"))
    late = read("a", 1, "complete") + read("c", 1, "enter") + [event(event_type="enter", timestamp="soon")]
    expected = [(d1, "webtoon_1", 2, 1), (d2, "webtoon_1", 1, 0)]
    assert apply(*late) == apply(*late) == expected


def test_title_stats_recover_when_only_the_events_were_saved(spark, scratch, monkeypatch):
    events = sourced(spark, "log", event(event_type="enter", timestamp="2026-02-01T10:00:00"))
    with monkeypatch.context() as broken:
        broken.setattr(state, "write_partitioned", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            state.update_daily_title_stats(spark, scratch, events)
    assert rows(state.update_daily_title_stats(spark, scratch, events)) == [(dt.date(2026, 2, 1), "webtoon_1", 1, 0)]


def test_history_closes_the_current_period_when_a_change_arrives(spark, scratch):
    def sessions(*found):
        return spark.createDataFrame(
            [(u, f"s{d}", dt.datetime(2026, 2, d), device, None) for u, d, device in found],
            "user_id string, session_id string, start_ts timestamp, device_type string, country string")

    old = [("u", 1, "iOS"), ("u", 2, "iOS")]
    state.update_attribute_history(spark, scratch, sessions(*old, ("v", 1, "Tablet")))
    for _ in range(2):
        got = state.update_attribute_history(spark, scratch, sessions(*old, ("u", 5, "Android")))
        assert rows(got.select("user_id", F.day("valid_from"), "device_type", F.day("valid_to"), "sessions", "is_current")) == [
            ("u", 1, "iOS", 5, 2, False), ("u", 5, "Android", None, 1, True), ("v", 1, "Tablet", None, 1, True)]


def test_archiving_replaces_only_the_dates_present(spark, scratch):
    one, two = event(timestamp="2026-02-01T10:00:00"), event(timestamp="2026-02-02T10:00:00")
    state.archive_events(events_df(spark, [one, one, two, event(timestamp="2026-02-30T10:00:00")]), scratch)
    for _ in range(2):
        got = rows(state.archive_events(events_df(spark, [two, two, two]), scratch))
        assert got == sorted([(dt.date(2026, 2, 1), 2), (dt.date(2026, 2, 2), 3), (None, 1)], key=repr)


def test_erasing_a_reader(spark):
    gone = [event(), event(user_id=None)]
    left = [event(user_id="user_1 "), event(user_id="other"), event(user_id=None, session_id="b"),
            event(user_id=None, session_id=None), event(user_id=None, session_id=None)]
    once = erase_readers(events_df(spark, gone + left), ["user_1"])
    assert rows(once.select(*EVENT_FIELDS)) == sorted(left, key=repr)
    assert rows(erase_readers(once, ["user_1"]).select(*EVENT_FIELDS)) == sorted(left, key=repr)


def test_lost_events_follow_from_the_other_event(spark):
    def at(session, kind, second, ratio=0.5, **more):
        return event(session_id=session, event_type=kind, timestamp=f"2026-02-01T10:00:{second:02}", scroll_ratio=ratio,
                     duration=30, **more)

    log = sourced(
        spark, "log", at("exits", "scroll", 0), at("completes", "scroll", 0, 0.9), at("scrolls", "exit", 40, dropoff_position=0.5),
        at("whole", "scroll", 0), at("whole", "exit", 30), at("two ends", "exit", 30), at("two ends", "complete", 30),
        at("no ratio", "scroll", 0, None), at("vague", "scroll", 0), at("vague", None, 30))
    got = lost_events(log).select("session_id", "event_type", "timestamp", "dropoff_position")
    assert rows(got) == [("completes", "complete", "2026-02-01T10:00:30", None), ("exits", "exit", "2026-02-01T10:00:30", 0.5),
                         ("scrolls", "scroll", "2026-02-01T10:00:10", None)]


def test_published_events_are_ingested_unchanged(spark, scratch):
    events = [event(event_type="enter", timestamp="2026-02-01T10:00:00"), event(event_type=None, user_id='"ü"\n')]
    for _ in range(2):
        publish_to_folder(events_df(spark, events), "t", scratch + "/topic")
    records = spark.read.parquet(scratch + "/topic")
    assert records.columns == MESSAGE_SCHEMA.names
    assert records.select("topic", "partition", "offset").distinct().count() == 4
    stream = read_messages(spark, "parquet", {"path": scratch + "/topic"})
    ingest_pipeline(stream, parquet_batch_writer(scratch + "/out"), scratch + "/c", {"availableNow": True}).awaitTermination()
    assert rows(spark.read.parquet(scratch + "/out").select(*EVENT_FIELDS)) == sorted(events * 2, key=repr)


def test_pending_reads_are_published(spark, data_dir, scratch):
    got = publish_reads_as_messages(spark, data_dir + "/sf0.001", scratch)
    reads = spark.read.parquet(data_dir + "/sf0.001/draft_reads.parquet").distinct().where("scroll_ratio is not null")
    assert got.count() == 3 * reads.count()
    value = got.first()
    assert set(json.loads(value.value)) == set(EVENT_FIELDS)


def records(spark, path, *found):
    made = [(None, bytearray(json.dumps(BASE | kw).encode()), "t", p, o, dt.datetime(2026, 2, 1), 0) for p, o, kw in found]
    spark.createDataFrame(made, MESSAGE_SCHEMA).write.mode("append").parquet(path)


def test_a_restart_resumes_after_the_committed_offsets(spark, scratch):
    topic = scratch + "/messages.parquet"
    records(spark, topic, (0, 4, {}), (0, 5, {}), (0, 5, {}), (0, 6, {}), (1, 0, {}))
    spark.createDataFrame([("t", 0, 3, True), ("t", 0, 5, True), ("t", 0, 9, False)],
                          "topic string, partition int, end_offset long, committed boolean").write.parquet(
        scratch + "/checkpoint_offsets.parquet")
    for _ in range(2):
        got = streams.restart_pending_messages(spark, scratch, scratch + "/out").select("partition", "offset", "resume_offset")
        assert rows(got) == [(0, 5, 5), (0, 6, 5), (1, 0, 0)]
    records(spark, topic, (0, 6, {}), (0, 7, {}))
    assert streams.restart_pending_messages(spark, scratch, scratch + "/out").count() == 4


def test_new_countries_of_known_readers_are_reported_once(spark, scratch):
    topic = scratch + "/messages.parquet"
    log = [event(country=c) for c in ("KR", " kr", "US", None)] + [event(user_id="new", country=None)]
    events_df(spark, log).write.parquet(scratch + "/event_log.parquet")
    records(spark, topic, (0, 0, {"country": "us "}), (0, 1, {"country": "de"}), (0, 2, {"country": "DE"}),
            (0, 3, {"country": None}), (0, 4, {"user_id": "new"}))
    for _ in range(2):
        assert rows(streams.stream_new_country_alerts(spark, scratch, scratch + "/out")) == [("user_1", "a", "DE", 2)]
        records(spark, topic, (0, 1, {"country": "de"}))


def test_windows_count_records_and_users(spark, scratch):
    topic = scratch + "/messages.parquet"
    records(spark, topic, *[(0, i, {"user_id": u, "event_type": t, "timestamp": f"2026-02-01T10:{m}:00"}) for i, (u, t, m) in enumerate(
        [("a", "enter", "00"), ("a", "enter", "09"), ("b", "enter", "05"), ("b", None, "05"), ("a", "enter", "10")])])
    got = streams.stream_windowed_event_counts(spark, scratch).select(F.minute("window_start"), "event_type", "events", "users")
    assert rows(got) == sorted([(0, "enter", 3, 2), (0, None, 1, 1), (10, "enter", 1, 1)], key=repr)


def test_parsing_gives_back_what_was_published(spark, scratch):
    publish_to_folder(events_df(spark, [event(scroll_ratio=0.1)]), "t", scratch + "/topic")
    assert rows(parse_messages(spark.read.parquet(scratch + "/topic"), keep=[])) == [event(scroll_ratio=0.1)]
