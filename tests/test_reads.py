import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.operators import quality
from panelflow.operators.events import classify_outcome, collapse_reads, expand_reads, read_facts, usable_events
from panelflow.operators.sessions import previous_visit_date, reads_with_attributes, session_summary
from tests.helpers import event, events_df, golden


def _reads(spark, rows):
    return collapse_reads(usable_events(events_df(spark, rows)))


def test_golden_history_reads_and_sessions(spark):
    ev = usable_events(events_df(spark, golden(spark)))
    reads = read_facts(ev)
    s = {r.session_id: r for r in session_summary(reads_with_attributes(ev)).collect()}
    assert s["a"].reads == 1 and s["a"].completions == 1
    assert s["b"].completions == 0
    assert s["a"].reading_seconds + s["b"].reading_seconds == 210
    assert s["a"].elapsed_seconds == 200.0 and s["b"].elapsed_seconds == 40.0
    r = {x.session_id: x for x in reads.collect()}
    assert r["a"].outcome == "complete" and r["b"].outcome == "exit" and r["b"].dropoff_position == 0.89


def test_previous_visit_date_both_rules(spark):
    ev = usable_events(events_df(spark, golden(spark)))
    got = {r.session_id: r for r in previous_visit_date(ev).collect()}
    assert got["a"].previous_end_date is None and got["a"].idle_rule_date is None
    assert got["b"].previous_end_date == dt.date(2024, 1, 5)
    assert got["b"].idle_rule_date == dt.date(2024, 1, 6)
    assert got["b"].stored_last_date == "2024-01-06"


def test_collapse_takes_earliest_stage_and_survives_repeats_and_missing_stages(spark):
    rows = golden(spark)
    rows = rows + [rows[0], rows[2]]  # repeated rows
    rows = [r for r in rows if not (r[3] == "b" and r[5] == "scroll")]  # lost scroll event
    rows.append(event(session_id="c", timestamp="2024-01-07T10:00:00", event_type="scroll", scroll_ratio=0.3,
                      duration=40))
    rows.append(event(session_id=None, timestamp="2024-01-07T10:00:00", event_type="enter"))
    rows.append(event(session_id="c", timestamp="bad", event_type="enter"))
    got = {r.session_id: r for r in _reads(spark, rows).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["b"].scroll_ts is None and got["b"].outcome == "exit"
    assert got["c"].enter_ts is None and got["c"].outcome is None and got["c"].scroll_ratio == 0.3


def test_classify_outcome_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(0.9,), (0.899,), (None,), (1.0,)], "scroll_ratio double")
    got = [(r.outcome, r.dropoff_position) for r in classify_outcome(df).collect()]
    assert got == [("complete", None), ("exit", 0.899), (None, None), ("complete", None)]


def test_expand_then_collapse_round_trips(spark):
    ev = usable_events(events_df(spark, golden(spark)))
    reads = collapse_reads(ev)
    drafts = read_facts(ev).select(
        "user_id", "session_id", "episode_index_in_session", "webtoon_id", "episode_id", "enter_ts", "scroll_ts",
        "end_ts", "scroll_ratio", "duration", "is_returning_episode", "thumbnail_clicked", "signup_date",
    )
    events = expand_reads(drafts).withColumn("timestamp", F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss"))
    back = collapse_reads(events.drop("event_ts").withColumn("event_ts", F.col("timestamp").cast("timestamp")))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, reads.collect()))


FAULTS = [
    ("missing_required", 0, dict(user_id=None)),
    ("bad_enum", 0, dict(country="XX")),
    ("bad_enum", 0, dict(country="kr")),
    ("bad_time", 0, dict(timestamp="2024")),
    ("bad_time", 0, dict(signup_date="2024-01-09")),
    ("bad_key", 0, dict(episode_id="webtoon_2_ep_1")),
    ("bad_range", 1, dict(scroll_ratio=1.5)),
    ("bad_range", 0, dict(duration=3)),
    ("bad_outcome", 2, dict(scroll_ratio=0.89, duration=180)),
    ("bad_dropoff", 5, dict(dropoff_position=None)),
    ("bad_dropoff", 1, dict(dropoff_position=0.9)),
]


def test_clean_rows_break_no_row_rule(spark):
    got = quality.validate_events(events_df(spark, golden(spark))).collect()
    assert all(r.rules == [] for r in got)


@pytest.mark.parametrize("rule,index,change", FAULTS)
def test_each_planted_fault_fires_its_row_rule(spark, rule, index, change):
    from panelflow.schema import EVENT_FIELDS

    rows = golden(spark)
    row = dict(zip(EVENT_FIELDS, rows[index]))
    row.update(change)
    rows[index] = tuple(row[f] for f in EVENT_FIELDS)
    got = quality.validate_events(events_df(spark, rows)).collect()
    assert rule in got[index].rules
    assert all(r.rules == [] for i, r in enumerate(got) if i != index)


def _audit(spark, rows):
    return {(r.session_id, r.rule) for r in quality.audit_sequences(usable_events(events_df(spark, rows))).collect()}


def test_clean_history_passes_the_sequence_audit(spark):
    assert _audit(spark, golden(spark)) == set()


def test_sequence_faults(spark):
    g = golden(spark)
    assert ("b", "missing_stage") in _audit(spark, [r for i, r in enumerate(g) if i != 4])
    assert ("a", "duplicate_stage") in _audit(spark, g + [g[0]])
    moved = list(g)
    moved[3] = event(session_id="b", timestamp="2024-01-06T00:37:40", event_type="enter", last_date="2024-01-06")
    assert ("b", "out_of_order") in _audit(spark, moved)
    late = list(g)
    late[5] = event(session_id="b", timestamp="2024-01-06T00:38:01", event_type="exit", scroll_ratio=0.89,
                    duration=30, dropoff_position=0.89, last_date="2024-01-06")
    assert _audit(spark, late) == {("b", "duration_mismatch")}
    shifted = [
        event(**{**dict(zip(__import__("panelflow.schema", fromlist=["EVENT_FIELDS"]).EVENT_FIELDS, r)),
                 "episode_index_in_session": 2}) if r[3] == "b" else r
        for r in g
    ]
    assert _audit(spark, shifted) == {("b", "index_gap")}
