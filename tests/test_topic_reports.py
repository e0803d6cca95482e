"""Reports on topic records compared with plain versions over the stored records."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from panelflow.plans import reading, topic

TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", re.ASCII)
HOUR = dt.timedelta(hours=1)


def utc(value):
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value is not None and value.tzinfo else value


def stored(tables_dir, table):
    return [{k: utc(v) if isinstance(v, dt.datetime) else v for k, v in r.items()}
            for r in pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()]


def records(tables_dir, distinct=True):
    found = stored(tables_dir, "messages")
    return list({(r["topic"], r["partition"], r["offset"]): r for r in found}.values()) if distinct else found


def payload(value):
    try:
        found = json.JSONDecoder().raw_decode((value or b"").decode().lstrip())[0]
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def event_time(text):
    try:
        return dt.datetime.fromisoformat(text) if isinstance(text, str) and TIME.fullmatch(text) else None
    except ValueError:
        return None


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_late_arrivals(spark, tables_dir):
    want = Counter()
    for r in records(tables_dir):
        at = event_time(payload(r["value"]).get("timestamp"))
        if at:
            late = r["timestamp"] - at
            bands = [("on_time", HOUR), ("1h_6h", 6 * HOUR), ("6h_1d", 24 * HOUR), ("1d_3d", 72 * HOUR)]
            want[r["timestamp"].date(), next((b for b, limit in bands if late < limit), "3d_plus")] += 1
    assert {(r.arrival_date, r.band): r.records for r in topic.late_arrival_report(spark, tables_dir).collect()} == want


def test_payloads_sent_more_than_once(spark, tables_dir):
    seen = defaultdict(list)
    for r in records(tables_dir):
        if r["value"]:
            seen[r["value"]].append(r["timestamp"])
    want = Counter((len(t), min(t), max(t)) for t in seen.values() if len(t) > 1)
    found = topic.duplicate_message_report(spark, tables_dir).collect()
    assert Counter((r.copies, utc(r.first_seen), utc(r.last_seen)) for r in found) == want


def test_progress_of_each_micro_batch(spark, tables_dir):
    batches = defaultdict(list)
    for c in stored(tables_dir, "checkpoint_offsets"):
        batches[c["batch_id"]].append(c)
    want, kept = {}, records(tables_dir)
    for batch, rows in batches.items():
        times = [r["timestamp"] for r in kept if any(
            (c["topic"], c["partition"]) == (r["topic"], r["partition"]) and c["start_offset"] <= r["offset"] < c["end_offset"] for c in rows)]
        planned, last = max(c["planned_at"] for c in rows), max(times, default=None)
        want[batch] = (all(c["committed"] for c in rows), len(times), last, planned, last and (planned - last).total_seconds())
    found = topic.checkpoint_progress(spark, tables_dir).collect()
    assert {r.batch_id: (r.committed, r.records, utc(r.last_record_ts), utc(r.planned_at), r.delay_seconds) for r in found} == want


def test_events_in_the_log_and_in_the_topic(spark, tables_dir):
    def text(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    keys = defaultdict(lambda: (set(), set()))
    sent = [("topic", payload(r["value"])) for r in records(tables_dir)]
    for source, e in [("log", e) for e in stored(tables_dir, "event_log")] + sent:
        index = e.get("episode_index_in_session")
        key = text(e.get("session_id")), index if type(index) is int and abs(index) < 2**31 else None, text(e.get("event_type"))
        if None not in key:
            keys[key][0].add(source)
            keys[key][1].add(event_time(e.get("timestamp")))
    want = defaultdict(Counter)
    for sources, times in keys.values():
        first = min(times - {None}, default=None)
        want[first and first.date()][" ".join(sorted(sources))] += 1
    found = topic.reconcile_messages_with_log(spark, tables_dir).collect()
    assert {r.event_date: (r.both, r.log_only, r.messages_only) for r in found} == {
        day: (n["log topic"], n["log"], n["topic"]) for day, n in want.items()}


def test_rule_counts_add_up_the_rows_that_break_them(spark, tables_dir):
    want = Counter()
    for e in reading.validate_events(spark, tables_dir).collect():
        at = event_time(e.timestamp)
        for rule in [*e.rules, "total", *(["any"] if e.rules else [])]:
            want[at and at.date(), rule] += 1
    assert {(r.event_date, r.rule): r["rows"] for r in reading.event_rule_counts(spark, tables_dir).collect()} == want
