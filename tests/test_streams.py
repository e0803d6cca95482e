import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panelflow.operators.sessions import sessionize
from panelflow.operators.events import usable_events
from panelflow.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from panelflow.sources.sinks import parquet_batch_writer
from panelflow.sources.tables import read_messages
from panelflow.streaming import keyed, stateful
from panelflow.streaming.ingest import ingest_pipeline, parse_stream
from tests.helpers import BASE


def _write_records(spark, folder, payloads, start=0, ts=None):
    ts = ts or dt.datetime(2026, 2, 23)
    rows = [(None, None if p is None else bytearray(p.encode()), "t", 0, start + i, ts, 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def _payload(**kw):
    d = dict(BASE)
    d.update(kw)
    return json.dumps(d)


def test_ingest_restart_adds_no_rows(spark, scratch):
    src, table, ckpt = f"{scratch}/in", f"{scratch}/events", f"{scratch}/ckpt"
    _write_records(spark, src, [_payload(timestamp="2026-02-01T00:00:00"), "not json", None])
    for _ in range(2):
        q = ingest_pipeline(read_messages(spark, "parquet", {"path": src}), parquet_batch_writer(table), ckpt,
                            {"availableNow": True})
        q.awaitTermination()
    out = spark.read.parquet(table)
    assert out.count() == 3
    assert out.select(*EVENT_FIELDS).columns == EVENT_FIELDS
    _write_records(spark, src, [_payload(timestamp="2026-02-01T00:01:00")], start=3)
    q = ingest_pipeline(read_messages(spark, "parquet", {"path": src}), parquet_batch_writer(table), ckpt,
                        {"availableNow": True})
    q.awaitTermination()
    assert spark.read.parquet(table).count() == 4


def test_writer_failure_stops_the_stream(spark, scratch):
    src = f"{scratch}/in"
    _write_records(spark, src, [_payload(timestamp="2026-02-01T00:00:00")])

    def failing(batch, batch_id):
        raise RuntimeError("sink unavailable")

    q = ingest_pipeline(read_messages(spark, "parquet", {"path": src}), failing, f"{scratch}/ckpt",
                        {"availableNow": True})
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()


def _run(spark, stream, sink, ckpt):
    q = (stream.writeStream.format("parquet").outputMode("append").option("path", sink)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()


def test_stream_sessions_close_once_and_match_batch_sessions(spark, scratch):
    src = f"{scratch}/in"
    times = ["2026-02-01T00:00:00", "2026-02-01T00:30:00", "2026-02-01T01:00:01", "2026-02-01T01:05:00"]
    payloads = [_payload(timestamp=t, event_type="enter", episode_index_in_session=i + 1) for i, t in enumerate(times)]
    payloads.append(payloads[0])  # a redelivered record counts as an event
    _write_records(spark, src, payloads)
    out = keyed.stream_sessions(parse_stream(read_messages(spark, "parquet", {"path": src})), "1 hour")
    _run(spark, out, f"{scratch}/out", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/out").count() == 0
    _write_records(spark, src, [_payload(user_id="z", timestamp="2026-02-11T00:00:00")], start=10)
    _run(spark, out, f"{scratch}/out", f"{scratch}/ckpt")
    _run(spark, out, f"{scratch}/out", f"{scratch}/ckpt")
    got = sorted((r.session_start, r.events, r.reads) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(dt.datetime(2026, 2, 1, 0, 0), 3, 2), (dt.datetime(2026, 2, 1, 1, 0, 1), 2, 2)]
    batch = sessionize(usable_events(spark.read.parquet(src).transform(
        lambda m: parse_stream(m))).where(F.col("user_id") == "user_1"))
    assert batch.select(F.max("session_no")).first()[0] == 2


def test_dedupe_stream_keeps_one_record_per_event_key(spark, scratch):
    src = f"{scratch}/in"
    p = _payload(timestamp="2026-02-01T00:00:00", event_type="enter")
    _write_records(spark, src, [p, p, _payload(timestamp="2026-02-01T00:00:05", event_type="enter"),
                                _payload(session_id=None, timestamp="2026-02-01T00:00:00")])
    out = stateful.stream_dedupe_events(parse_stream(read_messages(spark, "parquet", {"path": src})), "1 day")
    _run(spark, out, f"{scratch}/out", f"{scratch}/ckpt")
    _run(spark, out, f"{scratch}/out", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/out").count() == 1


def test_read_assembly_emits_each_closed_read_once(spark, scratch):
    src = f"{scratch}/in"
    _write_records(spark, src, [
        _payload(timestamp="2026-02-01T00:00:00", event_type="enter"),
        _payload(timestamp="2026-02-01T00:00:10", event_type="scroll", scroll_ratio=0.5, duration=30),
    ])
    out = keyed.stream_read_assembly(parse_stream(read_messages(spark, "parquet", {"path": src})), "1 day")
    _run(spark, out, f"{scratch}/out", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/out").count() == 0
    close = _payload(timestamp="2026-02-01T00:00:40", event_type="exit", scroll_ratio=0.5, duration=30,
                     dropoff_position=0.5)
    _write_records(spark, src, [close], start=2)
    _run(spark, out, f"{scratch}/out", f"{scratch}/ckpt")
    _write_records(spark, src, [close], start=3)
    _run(spark, out, f"{scratch}/out", f"{scratch}/ckpt")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.enter_ts, r.scroll_ts, r.end_ts, r.outcome) == (
        dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 1, 0, 0, 10), dt.datetime(2026, 2, 1, 0, 0, 40), "exit")
