"""Expected values for ingest, payloads, ids and graph jobs on small made-up rows."""

import datetime as dt
import json
from itertools import combinations

import pytest

from panelflow.functions.codec import parse_messages
from panelflow.functions.keys import split_keys
from panelflow.functions.payload import inspect_one
from panelflow.operators.graph import identity_components, title_coreading_similarity
from panelflow.schema import MESSAGE_SCHEMA
from panelflow.sources.sinks import parquet_batch_writer
from panelflow.sources.tables import read_messages
from panelflow.streaming.ingest import ingest_with_quarantine
from tests.helpers import BASE


def record(payload, offset=0, day=23):
    return (None, bytearray(payload.encode()), "t", 0, offset, dt.datetime(2026, 2, day), 0)


def test_only_strict_json_is_parsed(spark):
    payloads = ["{'user_id':'u'}", '{"user_id":"u","scroll_ratio":"NaN"}', '{"user_id":"u","scroll_ratio":"Infinity"}', '{"user_id":"u","scroll_ratio":0.5}']
    df = spark.createDataFrame([record(p, i) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)
    assert [(r.user_id, r.scroll_ratio) for r in parse_messages(df).orderBy("offset").collect()] == [
        (None, None), ("u", None), ("u", None), ("u", 0.5)]


def test_a_key_that_is_no_text_is_reported():
    assert inspect_one('{"\\ud800": 1}') == ("ok", ["�"])


def test_ids_that_end_in_a_newline_are_malformed(spark):
    rows = [("user_1", "webtoon_2", "webtoon_2_ep_3"), ("user_1\n", "webtoon_2", "webtoon_2_ep_3"), ("user_1", "webtoon_2", "webtoon_2_ep_3\n")]
    df = split_keys(spark.createDataFrame(rows, "user_id string, webtoon_id string, episode_id string"))
    assert [r.well_formed for r in df.collect()] == [True, False, False]


def test_quarantine_ingest_keeps_late_records_and_skips_replays(spark, scratch):
    src, out = scratch + "/in", scratch + "/out"
    good = json.dumps(BASE | {"timestamp": "2026-02-20T00:00:00", "event_type": "enter", "session_id": "9f1b4f5e-3c1d-4a57-8a55-0123456789ab"})
    for n, day in enumerate((23, 25, 21, 23, 21)):
        offset = 2 * (n % 4) if n < 4 else 4
        spark.createDataFrame([record(good, offset, day), record("broken" if n != 1 else good, offset + 1, day)], MESSAGE_SCHEMA).write.mode("append").parquet(src)
        ingest_with_quarantine(read_messages(spark, "parquet", {"path": src}), parquet_batch_writer(out + "/events"), parquet_batch_writer(out + "/rest"),
                               out + "/written", out + "/checkpoint", {"availableNow": True}).awaitTermination()
    accepted = [r.offset for r in spark.read.parquet(out + "/events").collect()]
    rejected = [r.offset for r in spark.read.parquet(out + "/rest").collect()]
    assert sorted(accepted + rejected) == list(range(8))
    assert set(rejected) == {1, 5, 7}


def test_a_chain_of_users_is_one_identity(spark):
    rows = [(f"user_{i:03}", f"s{i + k}") for i in range(200) for k in (0, 1)] + [("zoe", "alone")]
    found = {r.user_id: (r.identity, r.component_size) for r in identity_components(spark.createDataFrame(rows, "user_id string, session_id string")).collect()}
    assert found == {f"user_{i:03}": ("user_000", 200) for i in range(200)} | {"zoe": ("zoe", 1)}


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_coreading_counts_each_pair_once(spark, parts):
    reads = [(f"u{u}", f"t{(u * 7 + k * k) % 12}") for u in range(40) for k in range(u % 5 + 1)]
    df = spark.createDataFrame(reads, "user_id string, webtoon_id string")
    readers = {}
    for u, t in reads:
        readers.setdefault(t, set()).add(u)
    expected = {}
    for a, b in combinations(sorted(readers), 2):
        if shared := len(readers[a] & readers[b]):
            expected[a, b] = expected[b, a] = (shared, shared / len(readers[a] | readers[b]))
    rows = title_coreading_similarity(df.repartition(parts), k=20).collect()
    assert {(r.webtoon_id, r.other_title): (r.shared_readers, r.similarity) for r in rows} == expected and len(rows) == len(expected)
