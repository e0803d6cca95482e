"""Reporting jobs over the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.keys import split_keys
from panelflow.functions.timefmt import parse_event_time as add_time_columns
from panelflow.operators import metrics, quality
from panelflow.operators import sessions as sess
from panelflow.operators.events import READ_COLUMNS
from panelflow.plans.common import attributed_reads, attributes, event_log, reads, sessions, usable


def collapse_reads(spark, tables_dir) -> DataFrame:
    return reads(spark, tables_dir).select(*READ_COLUMNS)


def session_attributes(spark, tables_dir) -> DataFrame:
    return attributes(spark, tables_dir)


def session_summary(spark, tables_dir) -> DataFrame:
    return sessions(spark, tables_dir)


def user_summary(spark, tables_dir) -> DataFrame:
    return metrics.user_summary(reads(spark, tables_dir))


def episode_index(spark, tables_dir) -> DataFrame:
    return sess.episode_index(usable(spark, tables_dir))


def event_gaps(spark, tables_dir) -> DataFrame:
    return sess.event_gaps(usable(spark, tables_dir))


def sessionize(spark, tables_dir) -> DataFrame:
    return sess.sessionize(usable(spark, tables_dir))


def session_gap_sensitivity(spark, tables_dir) -> DataFrame:
    return sess.session_gap_sensitivity(usable(spark, tables_dir))


def previous_visit_date(spark, tables_dir) -> DataFrame:
    return sess.previous_visit_date(usable(spark, tables_dir))


def overlapping_histories(spark, tables_dir) -> DataFrame:
    return sess.overlapping_histories(sessions(spark, tables_dir))


def engagement_by(spark, tables_dir) -> DataFrame:
    return metrics.engagement_by(attributed_reads(spark, tables_dir))


def dropoff_distribution(spark, tables_dir) -> DataFrame:
    return metrics.dropoff_distribution(reads(spark, tables_dir))


def daily_active_readers(spark, tables_dir) -> DataFrame:
    return metrics.daily_active_readers(usable(spark, tables_dir), attributes(spark, tables_dir))


def title_episode_engagement(spark, tables_dir) -> DataFrame:
    return metrics.title_episode_engagement(reads(spark, tables_dir)).drop("decided")


def episode_rank_within_title(spark, tables_dir) -> DataFrame:
    return metrics.episode_rank_within_title(metrics.title_episode_engagement(reads(spark, tables_dir)))


def top_titles_per_country(spark, tables_dir) -> DataFrame:
    return metrics.top_titles_per_country(attributed_reads(spark, tables_dir))


def top_episodes_by_completion(spark, tables_dir) -> DataFrame:
    return metrics.top_episodes_by_completion(metrics.title_episode_engagement(reads(spark, tables_dir)))


def reading_time_per_user_day(spark, tables_dir) -> DataFrame:
    return metrics.reading_time_per_user_day(reads(spark, tables_dir))


def device_version_cube(spark, tables_dir) -> DataFrame:
    return metrics.device_version_cube(attributed_reads(spark, tables_dir))


def country_day_rollup(spark, tables_dir) -> DataFrame:
    return metrics.country_day_rollup(sessions(spark, tables_dir))


def weekly_retention_cohorts(spark, tables_dir) -> DataFrame:
    return metrics.weekly_retention_cohorts(reads(spark, tables_dir))


def thumbnail_click_effect(spark, tables_dir) -> DataFrame:
    return metrics.thumbnail_click_effect(reads(spark, tables_dir))


def completion_by_position(spark, tables_dir) -> DataFrame:
    return metrics.completion_by_position(reads(spark, tables_dir))


def first_touch_referrer(spark, tables_dir) -> DataFrame:
    return metrics.first_touch_referrer(sessions(spark, tables_dir))


def app_version_adoption(spark, tables_dir) -> DataFrame:
    return metrics.app_version_adoption(sessions(spark, tables_dir))


def hourly_event_volume(spark, tables_dir) -> DataFrame:
    return metrics.hourly_event_volume(event_log(spark, tables_dir))


def episode_sequence_transitions(spark, tables_dir) -> DataFrame:
    return metrics.episode_sequence_transitions(reads(spark, tables_dir))


def next_episode_continuation(spark, tables_dir) -> DataFrame:
    return metrics.next_episode_continuation(reads(spark, tables_dir))


def title_reader_survival(spark, tables_dir) -> DataFrame:
    return metrics.title_reader_survival(reads(spark, tables_dir))


def binge_sessions(spark, tables_dir) -> DataFrame:
    return metrics.binge_sessions(reads(spark, tables_dir))


def title_popularity_trend(spark, tables_dir) -> DataFrame:
    return metrics.title_popularity_trend(reads(spark, tables_dir))


def concurrent_readers_peak(spark, tables_dir) -> DataFrame:
    return metrics.concurrent_readers_peak(reads(spark, tables_dir))


def validate_events(spark, tables_dir) -> DataFrame:
    return quality.validate_events(event_log(spark, tables_dir))


def event_rule_counts(spark, tables_dir) -> DataFrame:
    return quality.event_rule_counts(event_log(spark, tables_dir))


def audit_sequences(spark, tables_dir) -> DataFrame:
    return quality.audit_sequences(usable(spark, tables_dir))


def sink_duplicate_rows(spark, tables_dir) -> DataFrame:
    return quality.sink_duplicate_rows(event_log(spark, tables_dir))


def parse_event_time(spark, tables_dir) -> DataFrame:
    return add_time_columns(event_log(spark, tables_dir).select("timestamp", "signup_date", "last_date"))


def split_compose_keys(spark, tables_dir) -> DataFrame:
    ids = (
        event_log(spark, tables_dir)
        .select("user_id", "webtoon_id", "episode_id")
        .where(F.col("user_id").isNotNull() & F.col("webtoon_id").isNotNull() & F.col("episode_id").isNotNull())
        .distinct()
    )
    return split_keys(ids)


def encode_events_json(spark, tables_dir) -> DataFrame:
    from panelflow.functions.codec import encode_event_json

    return encode_event_json(event_log(spark, tables_dir))


def sampled_sessions_by_country(spark, tables_dir, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of sessions, decided per session by a seeded hash.

    The decision depends only on the session key and the seed, so the same
    seed gives the same sample whatever the partitioning.
    """
    s = sessions(spark, tables_dir).select("user_id", "session_id", "country")
    u = (F.abs(F.xxhash64("user_id", "session_id", F.lit(seed))) % F.lit(1 << 40)) / F.lit(float(1 << 40))
    return s.where(u < fraction)


def approx_distinct_readers(spark, tables_dir, lg_k: int = 14) -> DataFrame:
    """Distinct readers per title and day from mergeable HLL sketches.

    The sketch is exact while it holds few values and has about 0.8% relative
    error at lg_k 14; daily sketches can be merged for any longer range.
    """
    ev = usable(spark, tables_dir).where(F.col("webtoon_id").isNotNull())
    g = ev.groupBy("webtoon_id", F.to_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )
    return g.select("webtoon_id", "event_date", F.hll_sketch_estimate("sketch").cast("double").alias("readers_estimate"))


def approx_scroll_quantiles(spark, tables_dir, accuracy: int = 10000) -> DataFrame:
    r = reads(spark, tables_dir).where(F.col("webtoon_id").isNotNull() & F.col("scroll_ratio").isNotNull())
    q = F.percentile_approx("scroll_ratio", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = r.groupBy("webtoon_id").agg(F.count(F.lit(1)).alias("reads"), q.alias("q"))
    return g.select("webtoon_id", "reads", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_heavy_episodes(spark, tables_dir, share: float = 0.005) -> DataFrame:
    """Episodes holding at least ``share`` of all reads.

    Reads are counted per episode with map-side combining, and the total
    comes from those counts, so no read row reaches a single task.
    """
    r = reads(spark, tables_dir).where(F.col("episode_id").isNotNull())
    per = r.groupBy("episode_id").agg(F.count(F.lit(1)).alias("n"))
    # One row per episode of the catalogue reaches this window, not one per read.
    j = per.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return j.where(F.col("n") >= F.col("total") * share).select(
        "episode_id", F.col("n").cast("double").alias("reads_estimate")
    )


# Reference SQL (DuckDB, tables registered as views by name) for some of the jobs above.
SINK_DUPLICATE_ROWS_SQL = """
SELECT user_id, signup_date, last_date, session_id, "timestamp", event_type, referrer, device_type, app_version,
       country, webtoon_id, episode_id, episode_index_in_session, scroll_ratio, duration, dropoff_position,
       is_returning_episode, thumbnail_clicked, count(*) AS copies
FROM event_log GROUP BY ALL HAVING count(*) > 1
"""

HOURLY_EVENT_VOLUME_SQL = """
WITH e AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                 THEN try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts
  FROM event_log)
SELECT date_trunc('hour', ts) AS window_start, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM e GROUP BY 1, 2
"""

SPLIT_COMPOSE_KEYS_SQL = """
WITH k AS (SELECT DISTINCT user_id, webtoon_id, episode_id FROM event_log
           WHERE user_id IS NOT NULL AND webtoon_id IS NOT NULL AND episode_id IS NOT NULL),
n AS (
  SELECT *,
    CASE WHEN regexp_full_match(user_id, 'user_(0|[1-9][0-9]*)') THEN try_cast(substr(user_id, 6) AS BIGINT) END AS user_no,
    CASE WHEN regexp_full_match(webtoon_id, 'webtoon_(0|[1-9][0-9]*)') THEN try_cast(substr(webtoon_id, 9) AS BIGINT) END AS title_no,
    CASE WHEN starts_with(episode_id, webtoon_id || '_ep_')
              AND regexp_full_match(substr(episode_id, length(webtoon_id) + 5), '0|[1-9][0-9]*')
         THEN try_cast(substr(episode_id, length(webtoon_id) + 5) AS BIGINT) END AS episode_no
  FROM k)
SELECT *, user_no IS NOT NULL AND title_no IS NOT NULL AND episode_no IS NOT NULL AS well_formed FROM n
"""

COLLAPSE_READS_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM event_log
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL
    AND regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
    AND try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL),
e AS (
  SELECT *, try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts FROM u
  WHERE event_type IN ('enter', 'scroll', 'complete', 'exit') AND episode_index_in_session IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id, episode_index_in_session, event_type IN ('complete', 'exit')
             ORDER BY ts, scroll_ratio NULLS LAST, duration NULLS LAST, webtoon_id NULLS LAST, episode_id NULLS LAST,
                      event_type, dropoff_position NULLS LAST) AS rc,
            row_number() OVER (PARTITION BY user_id, session_id, episode_index_in_session, event_type
             ORDER BY ts, scroll_ratio NULLS LAST, duration NULLS LAST, webtoon_id NULLS LAST, episode_id NULLS LAST,
                      dropoff_position NULLS LAST) AS rs,
            row_number() OVER (PARTITION BY user_id, session_id, episode_index_in_session
             ORDER BY ts, scroll_ratio NULLS LAST, duration NULLS LAST, webtoon_id NULLS LAST, episode_id NULLS LAST,
                      event_type, dropoff_position NULLS LAST) AS rf
  FROM e)
SELECT user_id, session_id, episode_index_in_session,
       max(webtoon_id) FILTER (WHERE rf = 1) AS webtoon_id,
       max(episode_id) FILTER (WHERE rf = 1) AS episode_id,
       min(ts) FILTER (WHERE event_type = 'enter') AS enter_ts,
       min(ts) FILTER (WHERE event_type = 'scroll') AS scroll_ts,
       max(ts) FILTER (WHERE event_type IN ('complete', 'exit') AND rc = 1) AS end_ts,
       max(event_type) FILTER (WHERE event_type IN ('complete', 'exit') AND rc = 1) AS outcome,
       CASE WHEN count(*) FILTER (WHERE event_type IN ('complete', 'exit')) > 0
            THEN max(scroll_ratio) FILTER (WHERE event_type IN ('complete', 'exit') AND rc = 1)
            ELSE max(scroll_ratio) FILTER (WHERE event_type = 'scroll' AND rs = 1) END AS scroll_ratio,
       CASE WHEN count(*) FILTER (WHERE event_type IN ('complete', 'exit')) > 0
            THEN max(duration) FILTER (WHERE event_type IN ('complete', 'exit') AND rc = 1)
            ELSE max(duration) FILTER (WHERE event_type = 'scroll' AND rs = 1) END AS duration,
       CASE WHEN count(*) FILTER (WHERE event_type IN ('complete', 'exit')) > 0
            THEN max(dropoff_position) FILTER (WHERE event_type IN ('complete', 'exit') AND rc = 1)
            ELSE max(dropoff_position) FILTER (WHERE event_type = 'scroll' AND rs = 1) END AS dropoff_position
FROM o GROUP BY 1, 2, 3
"""


def read_stage_funnel(spark, tables_dir) -> DataFrame:
    return metrics.read_stage_funnel(attributed_reads(spark, tables_dir))

SESSION_ATTRIBUTES_SQL = """
WITH u AS (
  SELECT *, try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts FROM event_log
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL
    AND regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?'))
SELECT session_id,
       arg_min(referrer, (ts, referrer)) FILTER (WHERE referrer IS NOT NULL) AS referrer,
       arg_min(device_type, (ts, device_type)) FILTER (WHERE device_type IS NOT NULL) AS device_type,
       arg_min(app_version, (ts, app_version)) FILTER (WHERE app_version IS NOT NULL) AS app_version,
       arg_min(country, (ts, country)) FILTER (WHERE country IS NOT NULL) AS country
FROM u WHERE ts IS NOT NULL GROUP BY session_id
"""
