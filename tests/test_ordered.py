import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelflow.operators.metrics import concurrent_readers_peak
from panelflow.operators.ordered import previous_in_order, running_sums, time_bucket
from panelflow.operators.sessions import overlapping_histories, sessionize
from panelflow.operators.topic import nearest_rank_percentiles

T0 = dt.datetime(2026, 2, 1)


def _times(seed=1, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 12)}"
        rows.append((user, T0 + dt.timedelta(seconds=rnd.choice([0, 30 * 60, 30 * 60 + 1]) + rnd.randint(0, 20000))))
    rows += [("edge", T0), ("edge", T0 + dt.timedelta(minutes=30)), ("edge", T0 + dt.timedelta(minutes=60, seconds=1))]
    return rows


def test_bucketed_scans_equal_one_global_window(spark):
    df = spark.createDataFrame(_times(), "user_id string, event_ts timestamp").distinct().withColumn("one", F.lit(1))
    got = running_sums(
        previous_in_order(df, ["user_id"], ["event_ts"], ["event_ts"], time_bucket("event_ts", 60)),
        ["user_id"], ["event_ts"], {"n": "one"}, time_bucket("event_ts", 60),
    )
    w = Window.partitionBy("user_id").orderBy("event_ts")
    want = df.select("user_id", "event_ts", F.lag("event_ts").over(w).alias("p"), F.row_number().over(w).alias("n"))
    a = {(r.user_id, r.event_ts): (r.prev_event_ts, r.n) for r in got.collect()}
    b = {(r.user_id, r.event_ts): (r.p, r.n) for r in want.collect()}
    assert a == b


def test_sessionize_matches_brute_force(spark):
    rows = _times(seed=3)
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp")
    got = {(r.user_id, r.event_ts): r.session_no for r in sessionize(df).collect()}
    want = {}
    for user in {u for u, _ in rows}:
        ts = sorted({t for u, t in rows if u == user})
        n = 0
        for i, t in enumerate(ts):
            if i == 0 or (t - ts[i - 1]) > dt.timedelta(minutes=30):
                n += 1
            want[(user, t)] = n
    assert got == want
    assert [got[("edge", t)] for _, t in rows[-3:]] == [1, 1, 2]


def test_concurrent_peak_matches_brute_force(spark):
    rnd = random.Random(5)
    reads = []
    for i in range(300):
        s = T0 + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        reads.append((s, s + dt.timedelta(seconds=rnd.randint(1, 2400))))
    reads.append((T0 + dt.timedelta(hours=9, minutes=50), T0 + dt.timedelta(hours=11, minutes=5)))
    df = spark.createDataFrame(reads, "enter_ts timestamp, end_ts timestamp")
    got = {r.hour: r.peak_reads for r in concurrent_readers_peak(df).collect()}
    want = {}
    points = sorted({t for p in reads for t in p})
    for s, e in reads:
        h = s.replace(minute=0, second=0, microsecond=0)
        while h < e:
            cands = [h] + [t for t in points if h <= t < h + dt.timedelta(hours=1)]
            want[h] = max(sum(1 for a, b in reads if a <= t < b) for t in cands)
            h += dt.timedelta(hours=1)
    assert got == want


def test_overlaps_match_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(80):
        user = rnd.choice(["shared", "x", "y"])
        s = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
        rows.append((user, f"s{i}", s, s + dt.timedelta(minutes=rnd.randint(0, 40))))
    rows.append(("z", "z1", T0, T0 + dt.timedelta(minutes=5)))
    rows.append(("z", "z2", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=9)))
    df = spark.createDataFrame(rows, "user_id string, session_id string, start_ts timestamp, end_ts timestamp")
    got = {r.user_id: (r.sessions, r.overlapping_pairs, r.max_concurrent) for r in overlapping_histories(df).collect()}
    want = {}
    for user in {r[0] for r in rows}:
        ss = [r for r in rows if r[0] == user]
        pairs = sum(1 for i in range(len(ss)) for j in range(i + 1, len(ss))
                    if ss[i][2] <= ss[j][3] and ss[j][2] <= ss[i][3])
        conc = max(sum(1 for o in ss if o[2] <= r[2] <= o[3]) for r in ss)
        if pairs:
            want[user] = (len(ss), pairs, conc)
    assert got == want
    assert got["z"] == (2, 1, 2)


def test_nearest_rank_percentiles_are_exact(spark):
    rnd = np.random.default_rng(2)
    vals = [("h1", float(v)) for v in rnd.exponential(500, 3000)] + [("h2", 5.0)] * 7 + [("h3", -3.5)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: (r.p50, r.p99) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}, 60.0).collect()}
    for g in ["h1", "h2", "h3"]:
        xs = sorted(v for k, v in vals if k == g)
        want = tuple(xs[max(int(np.ceil(p * len(xs))), 1) - 1] for p in (0.5, 0.99))
        assert got[g] == want


def test_title_ranks_do_not_depend_on_checkpoints(spark):
    from panelflow.operators.graph import title_transition_rank

    rnd = random.Random(4)
    rows = []
    for s in range(120):
        for i in range(rnd.randint(1, 4)):
            rows.append(("u", f"s{s}", i + 1, f"t{rnd.choice([1, 1, 2, 3, 4, 5, 6])}"))
    rows.append(("u", "lone", 1, "t9"))
    reads = spark.createDataFrame(rows, "user_id string, session_id string, episode_index_in_session int, webtoon_id string")
    often = {r.webtoon_id: r.score for r in title_transition_rank(reads).collect()}
    spread = {r.webtoon_id: r.score for r in title_transition_rank(reads, unroll=25).collect()}
    assert set(often) == set(spread) and abs(sum(often.values()) - 1) < 1e-9
    assert all(abs(often[t] - spread[t]) < 1e-8 for t in often)
