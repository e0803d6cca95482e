"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from panelflow.plans import reading, reading_sql, streams, topic

TABLES = ["event_log", "messages", "delivery_receipts", "checkpoint_offsets", "draft_reads"]

CASES = [
    ("delivery_counts", topic.delivery_counts, topic.DELIVERY_COUNTS_SQL),
    ("delivery_failure_summary", topic.delivery_failure_summary, topic.DELIVERY_FAILURE_SUMMARY_SQL),
    ("receipt_reconciliation", topic.receipt_reconciliation, topic.RECEIPT_RECONCILIATION_SQL),
    ("restart_pending_messages", streams.restart_pending_messages, streams.RESTART_PENDING_MESSAGES_SQL),
    ("offset_gap_report", topic.offset_gap_report, topic.OFFSET_GAP_REPORT_SQL),
    ("sink_duplicate_rows", reading.sink_duplicate_rows, reading.SINK_DUPLICATE_ROWS_SQL),
    ("hourly_event_volume", reading.hourly_event_volume, reading.HOURLY_EVENT_VOLUME_SQL),
    ("split_compose_keys", reading.split_compose_keys, reading.SPLIT_COMPOSE_KEYS_SQL),
    ("collapse_reads", reading.collapse_reads, reading.COLLAPSE_READS_SQL),
    ("session_attributes", reading.session_attributes, reading.SESSION_ATTRIBUTES_SQL),
    ("title_episode_engagement", reading.title_episode_engagement, reading_sql.TITLE_EPISODE_ENGAGEMENT_SQL),
    ("episode_rank_within_title", reading.episode_rank_within_title, reading_sql.EPISODE_RANK_WITHIN_TITLE_SQL),
    ("top_episodes_by_completion", reading.top_episodes_by_completion, reading_sql.TOP_EPISODES_BY_COMPLETION_SQL),
    ("top_titles_per_country", reading.top_titles_per_country, reading_sql.TOP_TITLES_PER_COUNTRY_SQL),
    ("reading_time_per_user_day", reading.reading_time_per_user_day, reading_sql.READING_TIME_PER_USER_DAY_SQL),
    ("device_version_cube", reading.device_version_cube, reading_sql.DEVICE_VERSION_CUBE_SQL),
    ("country_day_rollup", reading.country_day_rollup, reading_sql.COUNTRY_DAY_ROLLUP_SQL),
    ("app_version_adoption", reading.app_version_adoption, reading_sql.APP_VERSION_ADOPTION_SQL),
    ("thumbnail_click_effect", reading.thumbnail_click_effect, reading_sql.THUMBNAIL_CLICK_EFFECT_SQL),
    ("completion_by_position", reading.completion_by_position, reading_sql.COMPLETION_BY_POSITION_SQL),
    ("episode_sequence_transitions", reading.episode_sequence_transitions, reading_sql.EPISODE_SEQUENCE_TRANSITIONS_SQL),
    ("dropoff_distribution", reading.dropoff_distribution, reading_sql.DROPOFF_DISTRIBUTION_SQL),
    ("user_summary", reading.user_summary, reading_sql.USER_SUMMARY_SQL),
    ("concurrent_readers_peak", reading.concurrent_readers_peak, reading_sql.CONCURRENT_READERS_PEAK_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    tables_dir = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    df = job(spark, tables_dir)
    want_rel = con.sql(sql)
    cols = want_rel.columns
    want = sorted((tuple(_norm(v) for v in r) for r in want_rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    assert got == want
