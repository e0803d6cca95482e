"""Reports on stored events compared with plain versions over the same rows."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from panelflow.plans import reading, streams
from panelflow.schema import EVENT_FIELDS
from tests.test_topic_reports import event_time, payload, records

STAGES = {"enter": 0, "scroll": 1, "complete": 2, "exit": 2}
ATTRIBUTES = ["referrer", "device_type", "app_version", "country"]
DAY = dt.timedelta(days=1)


def last_if_null(value):
    return value is None, value


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture()
def events(tables_dir):
    """Distinct rows with a user, a session and a real time ``at``, in order of time."""
    rows = pq.read_table(f"{tables_dir}/event_log.parquet", columns=EVENT_FIELDS).to_pylist()
    distinct = {tuple(r.items()): r for r in rows if None not in (r["user_id"], r["session_id"], event_time(r["timestamp"]))}
    return sorted(({**r, "at": event_time(r["timestamp"])} for r in distinct.values()), key=lambda r: r["at"])


@pytest.fixture()
def sessions(events):
    """Per session, the earliest value of each attribute."""
    earliest = defaultdict(dict)
    for r in events:
        for a in ATTRIBUTES:
            if r[a] is not None:
                earliest[r["session_id"]].setdefault(a, []).append((r["at"], r[a]))
    return {s: {a: min(found)[1] for a, found in values.items()} for s, values in earliest.items()}


@pytest.fixture()
def reads(events):
    """Per read: title, episode, start, outcome, measures and flags."""
    grouped = defaultdict(list)
    for r in events:
        if r["event_type"] in STAGES and r["episode_index_in_session"] is not None:
            grouped[r["user_id"], r["session_id"], r["episode_index_in_session"]].append(r)
    out = []
    for (user, session, index), rows in grouped.items():
        rows.sort(key=lambda r: (r["at"], *[last_if_null(r[c]) for c in ("scroll_ratio", "duration", "webtoon_id", "episode_id")]))
        closing = [r for r in rows if r["event_type"] in ("complete", "exit")]
        measured = (closing or [r for r in rows if r["event_type"] == "scroll"] or [{}])[0]
        read = {"user_id": user, "session_id": session, "index": index, "webtoon_id": rows[0]["webtoon_id"], "episode_id": rows[0]["episode_id"],
                "start": min((r["at"] for r in rows if r["event_type"] == "enter"), default=None),
                "outcome": closing[0]["event_type"] if closing else None,
                "scroll_ratio": measured.get("scroll_ratio"), "duration": measured.get("duration")}
        for flag in ("is_returning_episode", "thumbnail_clicked"):
            read[flag] = min(((r["at"], r[flag]) for r in rows if r[flag] is not None), default=(None, None))[1]
        out.append(read)
    return out


def episode_no(read):
    """The number in an episode id that continues its title's id."""
    number = (read["episode_id"] or "").removeprefix(f"{read['webtoon_id']}_ep_")
    plain = number.isascii() and number.isdigit() and number == str(int(number))
    return int(number) if plain and read["episode_id"] != number else None


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def test_engagement(spark, tables_dir, reads, sessions):
    groups = defaultdict(list)
    for r in reads:
        groups["all", None].append(r)
        groups["webtoon_id", r["webtoon_id"]].append(r)
        for a in ATTRIBUTES:
            groups[a, sessions.get(r["session_id"], {}).get(a)].append(r)
    got = {(r.dimension, r.value): r[2:] for r in reading.engagement_by(spark, tables_dir).select(
        "dimension", "value", "reads", "avg_scroll_ratio", "avg_duration", "completion_rate", "returning_rate", "thumbnail_rate").collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        completed = mean([r["outcome"] and float(r["outcome"] == "complete") for r in rows])
        expected = [len(rows), mean([r["scroll_ratio"] for r in rows]), mean([r["duration"] for r in rows]), completed,
                    mean([r["is_returning_episode"] for r in rows]), mean([r["thumbnail_clicked"] for r in rows])]
        assert list(got[key]) == pytest.approx(expected), key


def test_active_readers(spark, tables_dir, events, sessions):
    users, visits = defaultdict(set), defaultdict(set)
    for r in events:
        key = r["at"].date(), sessions.get(r["session_id"], {}).get("country")
        users[key].add(r["user_id"])
        visits[key].add(r["session_id"])
    got = {(r.event_date, r.country): (r.active_users, r.sessions) for r in reading.daily_active_readers(spark, tables_dir).collect()}
    assert got == {k: (len(users[k]), len(visits[k])) for k in users}


def test_title_trend(spark, tables_dir, reads):
    daily = Counter((r["webtoon_id"], r["start"].date()) for r in reads if r["start"] and r["webtoon_id"] is not None)
    expected = {}
    for title in {t for t, _ in daily}:
        days = [d for t, d in daily if t == title]
        for n in range((max(days) - min(days)).days + 1):
            day = min(days) + n * DAY
            expected[title, day] = daily[title, day], sum(daily[title, day - k * DAY] for k in range(7))
    rows = reading.title_popularity_trend(spark, tables_dir).collect()
    assert {(r.webtoon_id, r.read_date): (r.reads, r.reads_7d) for r in rows} == expected and len(rows) == len(expected)


def test_positions_in_a_session(spark, tables_dir, events):
    found = defaultdict(set)
    for r in events:
        found[r["session_id"]].add((r["at"], STAGES.get(r["event_type"], 3), r["event_type"]))
    expected = {(s, kind, at): sum(other[1] == 0 and other[:2] <= (at, stage) for other in rows)
                for s, rows in found.items() for at, stage, kind in rows}
    rows = reading.episode_index(spark, tables_dir).collect()
    assert {(r.session_id, r.event_type, r.event_ts): r.recovered_index for r in rows} == expected and len(rows) == len(expected)


def test_gaps_between_events(spark, tables_dir, events):
    found = defaultdict(set)
    for r in events:
        found[r["user_id"]].add((r["at"], r["session_id"], STAGES.get(r["event_type"], 3), r["event_type"]))
    rows = reading.event_gaps(spark, tables_dir).collect()
    got = {(r.user_id, r.session_id, r.event_type, r.event_ts): (r.prev_event_type, r.gap_seconds) for r in rows}
    assert len(rows) == len(got) == sum(map(len, found.values()))
    for user, steps in found.items():
        # The order of two unknown or closing types at the same moment is open.
        ranked = sorted(steps, key=lambda s: s[:3])
        places = [s[:3] for s in ranked]
        for n, (at, session, stage, kind) in enumerate(ranked):
            before, gap = got[user, session, kind, at]
            tied = bisect_right(places, places[n]) - bisect_left(places, places[n]) > 1
            if n == 0 and not tied:
                assert (before, gap) == (None, None)
            elif not tied and places.count(places[n - 1]) == 1:
                assert (before, gap) == (ranked[n - 1][3], pytest.approx((at - ranked[n - 1][0]).total_seconds()))


def test_estimated_readers(spark, tables_dir, events):
    exact = defaultdict(set)
    for r in events:
        if r["webtoon_id"] is not None:
            exact[r["webtoon_id"], r["at"].date()].add(r["user_id"])
    got = {(r.webtoon_id, r.event_date): r.readers_estimate for r in reading.approx_distinct_readers(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(u)) <= (0.05 * len(u) if len(u) >= 100 else 1e-6) for k, u in exact.items())


def test_estimated_depths(spark, tables_dir, reads):
    depths = defaultdict(list)
    for r in reads:
        if r["webtoon_id"] is not None and r["scroll_ratio"] is not None:
            depths[r["webtoon_id"]].append(r["scroll_ratio"])
    got = {r.webtoon_id: r for r in reading.approx_scroll_quantiles(spark, tables_dir).collect()}
    assert {t: r.reads for t, r in got.items()} == {t: len(d) for t, d in depths.items()}
    for title, values in depths.items():
        values.sort()
        for p in (25, 50, 75, 90):
            rank, estimate = math.ceil(p * len(values) / 100), got[title][f"p{p}"]
            low, high = bisect_left(values, estimate) + 1, bisect_right(values, estimate)
            assert low <= high and low - 0.01 * len(values) <= rank <= high + 0.01 * len(values)


def test_heavy_episodes(spark, tables_dir, reads):
    counts = Counter(r["episode_id"] for r in reads if r["episode_id"] is not None)
    total = sum(counts.values())
    got = {r.episode_id: r.reads_estimate for r in reading.approx_heavy_episodes(spark, tables_dir).collect()}
    assert {e for e, n in counts.items() if n >= 0.005 * total} <= got.keys()
    assert all(counts[e] >= 0.004 * total and abs(n - counts[e]) <= 0.001 * total for e, n in got.items())


def test_reads_assembled_from_the_stream(spark, tables_dir):
    stages = defaultdict(lambda: defaultdict(list))
    for record in records(tables_dir):
        r = payload(record["value"])
        key, at = (r.get("user_id"), r.get("session_id"), r.get("episode_index_in_session")), event_time(r.get("timestamp"))
        if at and None not in key and isinstance(key[2], int) and r.get("event_type") in STAGES:
            kind = "end" if STAGES[r["event_type"]] == 2 else r["event_type"]
            stages[key][kind].append((at, last_if_null(r.get("scroll_ratio")), r["event_type"]))
    expected = {key: (*[min(s[k])[0] if s[k] else None for k in ("enter", "scroll")], min(s["end"])[0], min(s["end"])[2], min(s["end"])[1][1])
                for key, s in stages.items() if s["end"]}
    rows = streams.stream_read_assembly(spark, tables_dir).collect()
    got = {(r.user_id, r.session_id, r.episode_index_in_session): (r.enter_ts, r.scroll_ts, r.end_ts, r.outcome, r.scroll_ratio) for r in rows}
    assert len(rows) == len(got) and got == expected


def test_readers_left_at_each_episode(spark, tables_dir, reads):
    opened = defaultdict(lambda: defaultdict(set))
    for r in reads:
        if r["webtoon_id"] is not None and episode_no(r) is not None:
            opened[r["webtoon_id"]][r["user_id"]].add(episode_no(r))
    expected = {}
    for title, readers in opened.items():
        for n in set().union(*readers.values()):
            reached = sum(max(e) >= n for e in readers.values())
            stopped = sum(max(e) == n for e in readers.values())
            expected[title, n] = [sum(n in e for e in readers.values()), reached, stopped, reached / len(readers), stopped / reached]
    got = {(r.webtoon_id, r.episode_no): list(r[2:]) for r in reading.title_reader_survival(spark, tables_dir).collect()}
    assert expected and got.keys() == expected.keys() and all(got[k] == pytest.approx(v) for k, v in expected.items())


def test_continued_episodes(spark, tables_dir, reads):
    at = {(r["user_id"], r["session_id"], r["index"]): r for r in reads}
    expected = defaultdict(lambda: [0, 0, 0])
    for (user, session, index), r in at.items():
        after = at.get((user, session, index + 1))
        if r["webtoon_id"] is not None:
            done = r["outcome"] == "complete"
            goes_on = done and after and after["webtoon_id"] == r["webtoon_id"] and None not in (episode_no(r), episode_no(after)) \
                and episode_no(after) == episode_no(r) + 1
            expected[r["webtoon_id"]] = [a + b for a, b in zip(expected[r["webtoon_id"]], (1, done, bool(goes_on)))]
    rows = reading.next_episode_continuation(spark, tables_dir).collect()
    assert {r.webtoon_id: [r.reads, r.completed, r.continued] for r in rows} == expected
    assert all(r.continuation_rate == (pytest.approx(r.continued / r.completed) if r.completed else None) for r in rows)


def test_binges(spark, tables_dir, reads):
    visits = defaultdict(list)
    for r in sorted(reads, key=lambda r: r["index"]):
        visits[r["user_id"], r["session_id"]].append(r)
    expected = {}
    for key, found in visits.items():
        numbers = [episode_no(r) for r in found]
        if len(found) >= 3 and len({r["webtoon_id"] for r in found}) == 1 and found[0]["webtoon_id"] is not None:
            consecutive = None not in numbers and all(b == a + 1 for a, b in zip(numbers, numbers[1:]))
            expected[key] = found[0]["webtoon_id"], len(found), sum(r["outcome"] == "complete" for r in found), consecutive
    rows = reading.binge_sessions(spark, tables_dir).collect()
    assert {(r.user_id, r.session_id): (r.webtoon_id, r.reads, r.completions, r.consecutive) for r in rows} == expected


def test_weekly_retention(spark, tables_dir, reads):
    weeks = defaultdict(set)
    for r in reads:
        if r["start"]:
            weeks[r["user_id"]].add(r["start"].date() - r["start"].weekday() * DAY)
    users = Counter((min(w), (week - min(w)).days // 7) for w in weeks.values() for week in w)
    rows = reading.weekly_retention_cohorts(spark, tables_dir).collect()
    assert {(r.cohort_week, r.week_offset): (r.users, r.cohort_size) for r in rows} == {k: (n, users[k[0], 0]) for k, n in users.items()}


def test_running_title_counts_continue_after_a_restart(spark, tables_dir, scratch):
    counts = defaultdict(Counter)
    for record in records(tables_dir, distinct=False):
        r = payload(record["value"])
        if isinstance(r.get("webtoon_id"), str):
            counts[r["webtoon_id"]][r.get("event_type")] += 1
    expected = {t: (c["enter"], c["complete"], c["complete"] / c["enter"] if c["enter"] else None) for t, c in counts.items()}
    for _ in range(2):
        rows = streams.stream_title_completion(spark, tables_dir, scratch + "/counts").collect()
        assert {r.webtoon_id: (r.enters, r.completes, r.completion_rate) for r in rows} == expected
