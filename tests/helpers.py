"""Builders for small event tables used across tests."""

from pyspark.sql import Row

from panelflow.schema import EVENT_FIELDS, EVENT_SCHEMA

BASE = dict(
    user_id="user_1", signup_date="2024-01-01", last_date=None, session_id="a", timestamp=None,
    event_type=None, referrer="search", device_type="iOS", app_version="1.2.3", country="KR",
    webtoon_id="webtoon_1", episode_id="webtoon_1_ep_1", episode_index_in_session=1, scroll_ratio=0.0,
    duration=0, dropoff_position=None, is_returning_episode=False, thumbnail_clicked=True,
)


def event(**kw):
    d = dict(BASE)
    d.update(kw)
    return tuple(d[f] for f in EVENT_FIELDS)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def golden(spark):
    """One user, two sessions of one read each, across midnight."""
    rows = [
        event(session_id="a", timestamp="2024-01-05T23:54:00", event_type="enter"),
        event(session_id="a", timestamp="2024-01-05T23:54:20", event_type="scroll", scroll_ratio=0.9, duration=180),
        event(session_id="a", timestamp="2024-01-05T23:57:20", event_type="complete", scroll_ratio=0.9, duration=180),
        event(session_id="b", timestamp="2024-01-06T00:37:20", event_type="enter", last_date="2024-01-06"),
        event(session_id="b", timestamp="2024-01-06T00:37:30", event_type="scroll", scroll_ratio=0.89, duration=30,
              last_date="2024-01-06"),
        event(session_id="b", timestamp="2024-01-06T00:38:00", event_type="exit", scroll_ratio=0.89, duration=30,
              dropoff_position=0.89, last_date="2024-01-06"),
    ]
    return rows


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


__all__ = ["Row", "event", "events_df", "golden", "as_dicts"]
