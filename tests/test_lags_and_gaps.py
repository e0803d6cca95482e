"""Delay percentiles and inactivity gaps compared with plain versions on made-up times."""

import datetime as dt
import json
import math
import random

from panelflow.operators import sessions
from panelflow.operators.sessions import session_gap_sensitivity
from panelflow.operators.topic import ingest_lag_profile
from panelflow.schema import MESSAGE_SCHEMA
from panelflow.session import written_once

START = dt.datetime(2026, 2, 1)


def test_lag_percentiles_are_exact(spark):
    draw = random.Random(1)
    made, lags = [], {}
    for offset in range(300):
        arrived = START + dt.timedelta(seconds=draw.randrange(3 * 3600))
        lag = draw.choice([-5, 0.25, 3, draw.randrange(90_000)])
        payload = json.dumps({"timestamp": (arrived - dt.timedelta(seconds=lag)).isoformat()}).encode()
        made += [(None, bytearray(payload), "t", 0, offset, arrived, 0)] * draw.choice([1, 2])
        lags.setdefault(arrived.replace(minute=0, second=0), []).append(lag)
    made.append((None, bytearray(b"{}"), "t", 0, 300, START, 0))
    expected = set()
    for hour, found in lags.items():
        found.sort()
        rank = [found[math.ceil(len(found) * p / 100) - 1] for p in (50, 99)]
        expected.add((hour, len(found), *rank, found[-1]))
    assert set(map(tuple, ingest_lag_profile(spark.createDataFrame(made, MESSAGE_SCHEMA)).collect())) == expected


USABLE = "user_id string, session_id string, event_ts timestamp"


def sessions_by_gap(events, gaps):
    """Sessions per gap by walking through all events in order."""
    expected = []
    for gap in gaps:
        number, last = {}, None
        for user, time in sorted({(u, t) for u, _, t in events}):
            new = last is None or last[0] != user or time - last[1] > dt.timedelta(minutes=gap)
            number[user, time] = (max(number.values()) if number else 0) + new
            last = user, time
        parts = {}
        for user, session, time in events:
            parts.setdefault((user, session), set()).add(number[user, time])
        expected.append((gap, max(number.values()), len(parts), sum(len(p) > 1 for p in parts.values())))
    return expected


def test_sessions_found_with_several_gaps(spark):
    draw = random.Random(2)
    events = [(u, f"{u}{draw.randrange(9)}", START + dt.timedelta(minutes=draw.randrange(900))) for u in "abc" for _ in range(60)]
    got = session_gap_sensitivity(spark.createDataFrame(events * 2, USABLE))
    assert sorted(map(tuple, got.collect())) == sessions_by_gap(events, (5, 10, 20, 30, 45, 60))


def test_gaps_that_do_not_divide_an_hour(spark):
    draw = random.Random(3)
    events = [(u, f"{draw.randrange(40)}", START + dt.timedelta(seconds=draw.randrange(40_000))) for u in "abc" for _ in range(150)]
    got = session_gap_sensitivity(spark.createDataFrame(events * 2, USABLE), (7, 8, 11))
    assert sorted(map(tuple, got.collect())) == sessions_by_gap(events, (7, 8, 11))
    assert session_gap_sensitivity(spark.createDataFrame([], USABLE), (7,)).collect() == [(7, None, 0, 0)]


def test_gap_counts_keep_one_row_for_each_session_and_slice_of_time(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(sessions, "written_once", lambda rows, name: kept.append(rows.count()) or written_once(rows, name))
    events = [("a", "s", START + dt.timedelta(seconds=n)) for n in range(600)]
    assert session_gap_sensitivity(spark.createDataFrame(events, USABLE), (5, 10)).collect() == [(5, 1, 1, 0), (10, 1, 1, 0)]
    assert kept == [2, 2]
