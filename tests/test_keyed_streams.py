import datetime as dt
import json
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelflow.functions.timefmt import event_time
from panelflow.plans import streams
from panelflow.schema import EVENT_SCHEMA, MESSAGE_SCHEMA
from panelflow.sources.tables import read_messages
from panelflow.streaming import keyed
from panelflow.streaming.ingest import parse_stream
from tests.helpers import BASE

NIGHT = dt.datetime(2026, 2, 1)


def write(spark, folder, events, first=0):
    rows = [(None, bytearray(json.dumps(BASE | e).encode()), "t", 0, first + i, NIGHT, 0) for i, e in enumerate(events)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def at(minutes):
    return (NIGHT + dt.timedelta(minutes=minutes)).isoformat()


def run(spark, stream, scratch):
    """Run the stream to the end of its input; returns all rows it has given so far."""
    stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{scratch}/out").collect()


def timed(spark, tables):
    events = parse_stream(spark.read.parquet(f"{tables}/messages.parquet"))
    return events.withColumn("t", event_time("timestamp")).where("t is not null").collect()


def plain_sessions(events, gap):
    """Sessions by walking through each user's events in order."""
    users = defaultdict(list)
    for e in events:
        if e.user_id is not None:
            users[e.user_id].append(e)
    for user, rows in users.items():
        rows.sort(key=lambda e: e.t)
        starts = [0, *[i for i in range(1, len(rows)) if rows[i].t - rows[i - 1].t > gap], len(rows)]
        for lo, hi in zip(starts, starts[1:]):
            reads = [{(e.session_id, e.episode_index_in_session) for e in rows[lo:hi]
                      if e.event_type == kind and None not in (e.session_id, e.episode_index_in_session)} for kind in ("enter", "complete")]
            yield user, rows[lo].t, rows[hi - 1].t, hi - lo, len(reads[0]), len(reads[1])


def test_sessions_of_a_dirty_topic(spark, data_dir):
    found = sorted(map(tuple, streams.stream_sessions(spark, f"{data_dir}/odd").collect()))
    assert found == sorted(plain_sessions(timed(spark, f"{data_dir}/odd"), dt.timedelta(minutes=30)))


def test_open_sessions_survive_restarts_and_join_late_events(spark, scratch):
    source = f"{scratch}/in"
    write(spark, source, [dict(timestamp=at(m), event_type="enter", episode_index_in_session=m) for m in (0, 50, 200)])
    stream = keyed.stream_sessions(parse_stream(read_messages(spark, "parquet", {"path": source})), "5 hours")
    assert run(spark, stream, scratch) == []
    # The event between the first two makes their sessions one.
    write(spark, source, [dict(timestamp=at(25), event_type="complete", episode_index_in_session=0)], 3)
    assert run(spark, stream, scratch) == []
    write(spark, source, [dict(user_id="other", timestamp=at(390))], 4)
    run(spark, stream, scratch)
    write(spark, source, [dict(user_id="other", timestamp=at(391))], 5)
    found = run(spark, stream, scratch)
    assert [(r.user_id, r.session_start, r.events, r.reads, r.completions) for r in found] == [("user_1", NIGHT, 3, 2, 1)]


def test_unclosed_reads_of_a_dirty_topic(spark, data_dir):
    tables = f"{data_dir}/odd"
    events = timed(spark, tables)
    ends = ("complete", "exit")
    stored = spark.read.parquet(f"{tables}/event_log.parquet").where(F.col("event_type").isin(*ends)).collect()
    closed = {(e.session_id, e.episode_index_in_session) for e in [*stored, *events] if e.event_type in ends}
    begun = defaultdict(list)
    for e in events:
        key = (e.session_id, e.episode_index_in_session)
        if None not in key and e.event_type in ("enter", "scroll") and key not in closed:
            begun[key].append((e.t, e.event_type))
    expected = [(*key, min(rows)[0], max(kind for _, kind in rows)) for key, rows in begun.items()]
    assert expected and sorted(map(tuple, streams.stream_unclosed_reads(spark, tables).collect())) == sorted(expected)


def test_a_read_is_reported_once_and_not_if_its_close_comes_in_time(spark, scratch):
    source = f"{scratch}/in"
    write(spark, source, [dict(session_id=s, timestamp=at(m), event_type=kind) for s, m, kind in (
        ("lost", 5, "scroll"), ("lost", 0, "enter"), ("late", 0, "enter"), ("stored", 0, "enter"))])
    stored = spark.createDataFrame([tuple((BASE | dict(session_id="stored", event_type="exit"))[f] for f in EVENT_SCHEMA.names)], EVENT_SCHEMA)
    stream = keyed.stream_unclosed_reads(parse_stream(read_messages(spark, "parquet", {"path": source})), stored, "2 hours")
    write(spark, source, [dict(session_id="new", timestamp=at(26 * 60 - 1), event_type="exit")], 4)
    assert run(spark, stream, scratch) == []
    write(spark, source, [dict(session_id="late", timestamp=at(24 * 60), event_type="exit")], 5)
    assert run(spark, stream, scratch) == []
    for i in range(2):
        write(spark, source, [dict(session_id="new", timestamp=at(27 * 60 + i), event_type="exit")], 6 + i)
        found = run(spark, stream, scratch)
    assert [tuple(r) for r in found] == [("lost", 1, NIGHT, "scroll")]


class Kept:
    """State and timers of one group in memory, with a count of the calls."""

    def __init__(self):
        self.rows, self.timers, self.calls = [], [], 0

    def getListState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return iter(self.rows)

    def put(self, rows):
        self.calls, self.rows = self.calls + 1, list(rows)

    def appendList(self, rows):
        self.put(self.rows + list(rows))

    def clear(self):
        self.put([])

    def registerTimer(self, at):
        self.calls += 1
        self.timers.append(at)

    def getCurrentWatermarkInMs(self):
        return self.timers[-1]


@pytest.mark.parametrize("kind", ["finished", "open"])
def test_many_reads_take_few_calls_to_state(kind):
    processor, kept, reads = keyed.FinishedReads() if kind == "finished" else keyed.OpenReads(keyed.DAY), Kept(), 2000
    processor.init(kept)

    def arrive(stage, minute, sessions):
        rows = [("u", f"s{i}", 1, stage, False, 0.5, True, 0, minute * keyed.MINUTE) for i in sessions]
        frame = pd.DataFrame(rows, columns=["user_id", "session_id", "episode_index_in_session", "event_type", "no_ratio", "ratio",
                                            "no_duration", "seconds", "at"])
        return [r for given in processor.handleInputRows((1,), iter([frame]), kept) for r in given.itertuples(index=False)]

    assert arrive("enter", 1, range(reads)) == []
    closed = arrive("exit", 2, range(1, reads)) + arrive("exit", 3, range(1, reads))
    left = [tuple(r) for given in processor.handleExpiredTimer((1,), kept, None) for r in given.itertuples(index=False)]
    if kind == "finished":
        assert len(closed) == reads - 1
        assert tuple(closed[0]) == ("u", "s1", 1, keyed.MINUTE, None, 2 * keyed.MINUTE, "exit", 0.5, None)
    else:
        assert left == [("s0", 1, keyed.MINUTE, "enter")]
    assert kept.rows == [] and kept.calls <= 10
