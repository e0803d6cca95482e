import datetime as dt

from pyspark.sql import functions as F

from panelflow.functions.codec import parse_messages
from panelflow.functions.keys import split_keys
from panelflow.functions.payload import inspect_one
from panelflow.functions.timefmt import event_time, format_time, iso_date
from panelflow.schema import EVENT_FIELDS


def test_event_time_accepts_only_the_producer_shape(spark):
    texts = ["2026-02-02T00:29:40.983991", "2026-02-02T00:29:40", "2026-02-02T00:29:40.1", "2024",
             "2026-02-30T00:00:00", "2026-02-02 00:29:40", "2026-02-02T00:29:40.1234567", "2026-02-02T24:00:00",
             " 2026-02-02T00:29:40", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(event_time("t").alias("ts")).collect()
    got = [r.ts for r in rows]
    assert got[0] == dt.datetime(2026, 2, 2, 0, 29, 40, 983991)
    assert got[1] == dt.datetime(2026, 2, 2, 0, 29, 40)
    assert got[2] == dt.datetime(2026, 2, 2, 0, 29, 40, 100000)
    assert got[3:] == [None] * 7


def test_iso_date_rejects_non_dates(spark):
    rows = spark.createDataFrame([("2024-01-01",), ("2024-02-30",), ("2024-1-1",), (None,)], "d string")
    got = [r.x for r in rows.select(iso_date("d").alias("x")).collect()]
    assert got == [dt.date(2024, 1, 1), None, None, None]


def test_format_time_drops_zero_fraction_and_round_trips(spark):
    ts = [dt.datetime(2024, 1, 5, 23, 54, 0), dt.datetime(2024, 1, 5, 23, 54, 0, 120), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp").select("t", format_time("t").alias("s"))
    rows = df.select("t", "s", event_time("s").alias("back")).collect()
    assert [r.s for r in rows] == ["2024-01-05T23:54:00", "2024-01-05T23:54:00.000120", None]
    assert all(r.back == r.t for r in rows)


def test_split_keys_flags_malformed_ids(spark):
    rows = [
        ("user_12", "webtoon_3", "webtoon_3_ep_7"),
        ("user_012", "webtoon_3", "webtoon_3_ep_7"),
        ("user_1", "webtoon_3", "webtoon_4_ep_7"),
        ("user_1", " webtoon_3", " webtoon_3_ep_7"),
        ("user_99999999999999999999", "webtoon_0", "webtoon_0_ep_0"),
        ("USER_1", "webtoon_3", "webtoon_3_ep_-1"),
    ]
    got = split_keys(spark.createDataFrame(rows, "user_id string, webtoon_id string, episode_id string")).collect()
    assert (got[0].user_no, got[0].title_no, got[0].episode_no, got[0].well_formed) == (12, 3, 7, True)
    assert got[1].user_no is None and not got[1].well_formed
    assert got[2].episode_no is None
    assert got[3].title_no is None and got[3].episode_no == 7 and not got[3].well_formed
    assert got[4].user_no is None and got[4].title_no == 0 and got[4].episode_no == 0
    assert got[5].user_no is None and got[5].episode_no is None


PAYLOADS = [
    ('{"user_id":"u","last_date":null}', {"user_id": "u"}),
    ('{"user_id":"u","browser":"x"}', {"user_id": "u"}),
    ('{"USER_ID":"u","duration":1}', {"duration": 1}),
    ('{"user_id":"u","duration":"7"}', {"user_id": "u"}),
    ('{"duration":1.5,"scroll_ratio":1}', {"scroll_ratio": 1.0}),
    ('{"user_id":12,"duration":3000000000}', {"user_id": "12"}),
    ('{"thumbnail_clicked":"true"}', {}),
    ('{"user_id":"a","user_id":"b"}', {"user_id": "b"}),
    ('{"user_id":"a"}{"user_id":"b"}', {"user_id": "a"}),
    ('{"user_id":"u","duration":1,', {}),
    ('[{"user_id":"u"}]', {}),
    ("not json", {}),
    ("", {}),
    (None, {}),
]


def test_permissive_parse_keeps_one_row_per_record(spark):
    rows = [(None, None if p is None else bytearray(p.encode()), "t", 0, i, None, 0) for i, (p, _) in enumerate(PAYLOADS)]
    msgs = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
    out = parse_messages(msgs).orderBy("offset").collect()
    assert len(out) == len(PAYLOADS)
    for row, (_, expected) in zip(out, PAYLOADS):
        present = {f: row[f] for f in EVENT_FIELDS if row[f] is not None}
        assert present == expected


def test_strict_payload_classes():
    assert inspect_one(None)[0] == "missing"
    assert inspect_one("")[0] == "missing"
    assert inspect_one('{"a":1}{"b":2}')[0] == "unparseable"
    assert inspect_one("[1]")[0] == "unparseable"
    assert inspect_one('{"a":1')[0] == "unparseable"
    assert inspect_one('{"duration": 1.0}')[0] == "mistyped"
    assert inspect_one('{"duration": "1"}')[0] == "mistyped"
    assert inspect_one('{"scroll_ratio": 1}')[0] == "ok"
    assert inspect_one('{"thumbnail_clicked": 1}')[0] == "mistyped"
    assert inspect_one('{"user_id": null, "x": 1}') == ("ok", ["user_id", "x"])
    assert inspect_one('{"scroll_ratio": NaN}')[0] == "unparseable"


def test_make_valid_utf8_replaces_bad_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ab\xffc"),)], "v binary")
    assert df.select(F.make_valid_utf8(F.col("v").cast("string"))).first()[0] == "ab�c"
