"""Reference SQL (DuckDB, tables registered as views by name) for reports on reads and sessions.

Each statement states a report's result over the whole event table; the jobs themselves
are in :mod:`panelflow.plans.reading`.
"""

from panelflow.plans.reading import COLLAPSE_READS_SQL, SESSION_ATTRIBUTES_SQL

#: Reads with their session's attributes and their own flags, and sessions made from them.
READS = f"""
WITH stages AS (
  SELECT *, try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts FROM event_log
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND episode_index_in_session IS NOT NULL
    AND event_type IN ('enter', 'scroll', 'complete', 'exit')
    AND regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')),
flags AS (
  SELECT user_id, session_id, episode_index_in_session, min(signup_date) AS signup_date,
         arg_min(is_returning_episode, (ts, is_returning_episode)) FILTER (WHERE is_returning_episode IS NOT NULL) AS is_returning_episode,
         arg_min(thumbnail_clicked, (ts, thumbnail_clicked)) FILTER (WHERE thumbnail_clicked IS NOT NULL) AS thumbnail_clicked
  FROM stages WHERE ts IS NOT NULL GROUP BY ALL),
reads AS (
  SELECT * FROM ({COLLAPSE_READS_SQL}) LEFT JOIN ({SESSION_ATTRIBUTES_SQL}) USING (session_id)
  LEFT JOIN flags USING (user_id, session_id, episode_index_in_session)),
sessions AS (
  SELECT user_id, session_id, country, app_version, referrer, least(min(enter_ts), min(end_ts)) AS start_ts,
         coalesce(sum(duration), 0) AS reading_seconds
  FROM reads GROUP BY ALL),
episodes AS (
  SELECT webtoon_id, episode_id, count(*) AS reads, count(DISTINCT user_id) AS readers, count(outcome) AS decided,
         count(*) FILTER (WHERE outcome = 'complete') AS completions, completions / nullif(decided, 0) AS completion_rate,
         avg(scroll_ratio) AS avg_scroll_ratio
  FROM reads WHERE webtoon_id IS NOT NULL AND episode_id IS NOT NULL GROUP BY ALL)
"""

#: Share of complete reads among those with an outcome.
COMPLETION_RATE = "count(*) FILTER (WHERE outcome = 'complete') / nullif(count(outcome), 0) AS completion_rate"

TITLE_EPISODE_ENGAGEMENT_SQL = READS + "SELECT * EXCLUDE (decided) FROM episodes"

EPISODE_RANK_WITHIN_TITLE_SQL = READS + """
SELECT webtoon_id, episode_id, readers, dense_rank() OVER (PARTITION BY webtoon_id ORDER BY readers DESC) AS rank FROM episodes
"""

TOP_EPISODES_BY_COMPLETION_SQL = READS + """
SELECT webtoon_id, row_number() OVER (PARTITION BY webtoon_id ORDER BY completion_rate DESC, reads DESC, episode_id) AS rank,
       episode_id, reads, completion_rate
FROM episodes WHERE decided >= 20 QUALIFY rank <= 5
"""

TOP_TITLES_PER_COUNTRY_SQL = READS + """
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, webtoon_id) AS rank, webtoon_id, count(*) AS reads
FROM reads WHERE country IS NOT NULL AND webtoon_id IS NOT NULL GROUP BY country, webtoon_id QUALIFY rank <= 10
"""

READING_TIME_PER_USER_DAY_SQL = READS + """
SELECT user_id, coalesce(enter_ts, end_ts)::DATE AS read_date, count(*) AS reads, coalesce(sum(duration), 0)::BIGINT AS reading_seconds
FROM reads WHERE coalesce(enter_ts, end_ts) IS NOT NULL GROUP BY 1, 2
"""

DEVICE_VERSION_CUBE_SQL = READS + """
SELECT device_type, app_version, grouping(device_type) = 1 AS all_devices, grouping(app_version) = 1 AS all_versions,
       count(*) AS reads, count(*) FILTER (WHERE outcome = 'complete') AS completions
FROM reads GROUP BY CUBE (device_type, app_version)
"""

COUNTRY_DAY_ROLLUP_SQL = READS + """,
days AS (SELECT *, start_ts::DATE AS start_date FROM sessions WHERE start_ts IS NOT NULL)
SELECT country, start_date, grouping(country) + grouping(start_date) AS level, count(*) AS sessions,
       sum(reading_seconds)::BIGINT AS reading_seconds
FROM days GROUP BY ROLLUP (country, start_date)
"""

APP_VERSION_ADOPTION_SQL = READS + """
SELECT start_ts::DATE AS start_date, app_version, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY start_ts::DATE) AS share
FROM sessions WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""

THUMBNAIL_CLICK_EFFECT_SQL = READS + f"""
SELECT webtoon_id, thumbnail_clicked, count(*) AS reads, {COMPLETION_RATE}, avg(scroll_ratio) AS avg_scroll_ratio
FROM reads GROUP BY 1, 2
"""

COMPLETION_BY_POSITION_SQL = READS + f"""
SELECT episode_index_in_session, is_returning_episode, count(*) AS reads, {COMPLETION_RATE},
       avg(scroll_ratio) AS avg_scroll_ratio, avg(duration) AS avg_duration
FROM reads GROUP BY 1, 2
"""

EPISODE_SEQUENCE_TRANSITIONS_SQL = READS + """
SELECT a.webtoon_id AS from_title, b.webtoon_id AS to_title, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.webtoon_id) AS probability
FROM reads a JOIN reads b ON a.user_id = b.user_id AND a.session_id = b.session_id
  AND b.episode_index_in_session = a.episode_index_in_session + 1
WHERE a.webtoon_id IS NOT NULL AND b.webtoon_id IS NOT NULL GROUP BY 1, 2
"""

DROPOFF_DISTRIBUTION_SQL = READS + """
SELECT webtoon_id, (floor(floor(dropoff_position * 100 + 0.5) / 10) * 10)::INT AS bucket_pct, count(*) AS exits,
       count(*) / sum(count(*)) OVER (PARTITION BY webtoon_id) AS share
FROM reads WHERE outcome = 'exit' AND dropoff_position IS NOT NULL GROUP BY 1, 2
"""

USER_SUMMARY_SQL = READS + """
SELECT user_id, signup_date, count(DISTINCT session_id) AS sessions, count(*) AS reads, min(enter_ts) AS first_ts,
       max(end_ts) AS last_ts,
       date_diff('day', CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(signup_date AS DATE) END,
                 min(enter_ts)::DATE) AS days_to_first_read
FROM reads WHERE signup_date IS NOT NULL GROUP BY user_id, signup_date
"""

CONCURRENT_READERS_PEAK_SQL = READS + """,
spans AS (SELECT enter_ts, end_ts FROM reads WHERE enter_ts < end_ts),
changes AS (SELECT enter_ts AS t, 1 AS d FROM spans UNION ALL SELECT end_ts, -1 FROM spans),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', enter_ts), end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
          FROM spans),
points AS (SELECT t, sum(d) AS d FROM (FROM changes UNION ALL SELECT hour, 0 FROM hours) GROUP BY t),
levels AS (SELECT t, sum(d) OVER (ORDER BY t) AS open FROM points)
SELECT hour, max(open)::BIGINT AS peak_reads FROM levels JOIN hours ON hour = date_trunc('hour', t) GROUP BY hour
"""
