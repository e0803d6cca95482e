"""Repair of rejected records and counts of late ones; all payloads are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from panelflow.functions.repair import repaired_event
from panelflow.plans import streams
from panelflow.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from tests.helpers import BASE

GOOD = dict(BASE, event_type="enter", timestamp="2026-02-01T00:00:00")


def write_topic(spark, folder, payloads, arrived=None):
    arrived = arrived or [dt.datetime(2026, 2, 1)] * len(payloads)
    rows = [(None, None if p is None else bytearray(p.encode()), "t", 0, i, at, 0) for i, (p, at) in enumerate(zip(payloads, arrived))]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/messages.parquet")


def repaired(spark, payload):
    return spark.createDataFrame([(payload,)], "p string").select(repaired_event(F.col("p")).alias("e")).select("e.*").first().asDict()


def test_only_the_form_is_repaired(spark):
    got = repaired(spark, '{"USER_ID":"a","User_Id":"b","session_id":"s","SESSION_ID":"t","duration":"45","scroll_ratio":"0.5",'
                          '"episode_index_in_session":"1.5","dropoff_position":" 0.5","is_returning_episode":"true",'
                          '"thumbnail_clicked":"True","country":" kr ","device_type":"IOS","referrer":"Search ?q=a?b",'
                          '"app_version":"9","webtoon_id":5,"event_type":"enter\\n","last_date":null,"LAST_DATE":"x"}')
    expected = dict.fromkeys(EVENT_FIELDS) | dict(
        user_id="b", session_id="s", duration=45, scroll_ratio=0.5, is_returning_episode=True, country="KR", device_type="iOS",
        referrer="search", app_version="9", webtoon_id="5", event_type="enter\n")
    assert got == expected
    assert repaired(spark, '{"user_id":"a","user_id":"b","referrer":"other?q"} tail')["user_id"] == "b"
    assert repaired(spark, '{"referrer":"other?q"}')["referrer"] == "other?q"
    for payload in (None, "", "no json", "[1]", '{"user_id":"a"', '"text"', "{}"):
        assert set(repaired(spark, payload).values()) == {None}, payload


def test_repaired_records_reach_the_event_table_once(spark, scratch):
    bad = [dict(GOOD, country="kr"), dict(GOOD, duration="0"), dict(GOOD, country="XX"), dict(GOOD, user_id=None)]
    write_topic(spark, scratch, [json.dumps(GOOD), *map(json.dumps, bad), None])
    for _ in range(2):
        out = streams.reprocess_quarantine(spark, scratch, f"{scratch}/tables")
        got = {r.offset: (r.repaired, r.rules, r.country) for r in out.collect()}
        assert out.count() == 5 and got == {
            1: (True, [], "KR"), 2: (True, [], "KR"), 3: (False, ["bad_enum"], "XX"), 4: (False, ["missing_required"], "KR"),
            5: (False, ["missing_required"], None)}
        assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/tables/events").collect()) == [0, 1, 2]


def test_late_drops_are_those_behind_the_watermark(spark, scratch):
    # Spark compares a record with the watermark that the batch before it had.
    day = [dt.datetime(2026, 2, d) for d in (1, 4, 7, 10)]
    times = ["2026-02-01T00:00:00", "2026-02-05T00:00:00", "2026-02-05T00:00:00", "2026-02-04T22:00:00"]
    write_topic(spark, scratch, [json.dumps(dict(GOOD, timestamp=t)) for t in times], day)
    out = streams.stream_late_drop_count(spark, scratch, ("1 hour", "1 day"), slices=4, files=1)
    assert {r.delay: r.n for r in out.groupBy("delay").agg(F.sum("dropped").alias("n")).collect()} == {"1 hour": 1, "1 day": 0}
    assert out.agg(F.sum("records")).first()[0] == 8
    out = streams.stream_late_drop_count(spark, scratch, slices=4, files=1)
    assert {r.delay: r.n for r in out.groupBy("delay").agg(F.sum("dropped").alias("n")).collect()} == {
        "10 minutes": 1, "1 hour": 1, "6 hours": 0, "1 day": 0, "3 days": 0}


def test_payloads_are_not_parsed_again_for_every_delay(spark, scratch, monkeypatch):
    plans, count = [], streams.count_late_drops

    def noted(records, *rest):
        plans.append(records._jdf.queryExecution().analyzed().toString())
        return count(records, *rest)

    monkeypatch.setattr(streams, "count_late_drops", noted)
    write_topic(spark, scratch, [json.dumps(GOOD), json.dumps(dict(GOOD, user_id=None)), None])
    out = streams.stream_late_drop_count(spark, scratch, ("1 hour", "1 day"), slices=1, files=1)
    assert out.agg(F.sum("records")).first()[0] == 6
    assert len(plans) == 2 and not any("from_json" in p for p in plans)
