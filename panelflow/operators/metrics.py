"""Engagement metrics over reads and sessions.

Every metric aggregates reads (one row per episode view), never raw events,
because scroll and closing events both carry a read's measures.  Windows run
only over aggregated rows (titles, dates, versions), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.keys import episode_no
from panelflow.operators.ordered import running_sums, time_bucket

DIMENSIONS = ["referrer", "device_type", "app_version", "country", "webtoon_id"]


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def completion_rate() -> Column:
    return ratio(F.count_if(F.col("outcome") == "complete"), F.count("outcome"))


def engagement_by(reads: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Reads, mean ratio and duration, completion, returning and thumbnail rates
    for each dimension on its own and overall (grouping sets)."""
    sets = [[d] for d in dims] + [[]]
    g = reads.groupingSets(sets, *dims).agg(
        *[F.grouping(d).alias("g_" + d) for d in dims],
        F.count(F.lit(1)).alias("reads"),
        F.avg("scroll_ratio").alias("avg_scroll_ratio"),
        F.avg("duration").alias("avg_duration"),
        completion_rate().alias("completion_rate"),
        ratio(F.count_if("is_returning_episode"), F.count("is_returning_episode")).alias("returning_rate"),
        ratio(F.count_if("thumbnail_clicked"), F.count("thumbnail_clicked")).alias("thumbnail_rate"),
    )
    dimension = F.lit("all")
    value = F.lit(None).cast("string")
    for d in reversed(dims):
        dimension = F.when(F.col("g_" + d) == 0, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("g_" + d) == 0, F.col(d).cast("string")).otherwise(value)
    return g.select(
        dimension.alias("dimension"), value.alias("value"), "reads", "avg_scroll_ratio", "avg_duration",
        "completion_rate", "returning_rate", "thumbnail_rate",
    )


def dropoff_distribution(reads: DataFrame, by: str = "webtoon_id", width_pct: int = 10) -> DataFrame:
    """Exits per scroll-depth bucket, with each bucket's share of its group's exits."""
    exits = reads.where((F.col("outcome") == "exit") & F.col("dropoff_position").isNotNull())
    depth = F.floor(F.col("dropoff_position") * 100 + F.lit(0.5))
    b = exits.withColumn("bucket_pct", (F.floor(depth / width_pct) * width_pct).cast("int"))
    g = b.groupBy(by, "bucket_pct").agg(F.count(F.lit(1)).alias("exits"))
    total = F.sum("exits").over(Window.partitionBy(by))
    return g.select(by, "bucket_pct", "exits", (F.col("exits") / total).alias("share"))


def daily_active_readers(usable: DataFrame, attributes: DataFrame) -> DataFrame:
    """Distinct readers and sessions per UTC event date and session country."""
    d = usable.select(F.to_date("event_ts").alias("event_date"), "user_id", "session_id").distinct()
    d = d.join(attributes.select("session_id", "country"), "session_id", "left")
    return d.groupBy("event_date", "country").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
    )


def title_episode_engagement(reads: DataFrame) -> DataFrame:
    r = reads.where(F.col("webtoon_id").isNotNull() & F.col("episode_id").isNotNull())
    return r.groupBy("webtoon_id", "episode_id").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_distinct("user_id").alias("readers"),
        F.count_if(F.col("outcome") == "complete").alias("completions"),
        completion_rate().alias("completion_rate"),
        F.avg("scroll_ratio").alias("avg_scroll_ratio"),
        F.count("outcome").alias("decided"),
    )


def top_titles_per_country(reads: DataFrame, k: int = 10) -> DataFrame:
    r = reads.where(F.col("country").isNotNull() & F.col("webtoon_id").isNotNull())
    g = r.groupBy("country", "webtoon_id").agg(F.count(F.lit(1)).alias("reads"))
    w = Window.partitionBy("country").orderBy(F.col("reads").desc(), F.col("webtoon_id").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int"), "webtoon_id", "reads")
    )


def top_episodes_by_completion(episodes: DataFrame, min_reads: int = 20, k: int = 5) -> DataFrame:
    q = episodes.where(F.col("decided") >= min_reads)
    w = Window.partitionBy("webtoon_id").orderBy(
        F.col("completion_rate").desc(), F.col("reads").desc(), F.col("episode_id").asc()
    )
    return (
        q.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("webtoon_id", F.col("rank").cast("int"), "episode_id", "reads", "completion_rate")
    )


def episode_rank_within_title(episodes: DataFrame) -> DataFrame:
    w = Window.partitionBy("webtoon_id").orderBy(F.col("readers").desc())
    return episodes.select(
        "webtoon_id", "episode_id", "readers", F.dense_rank().over(w).cast("int").alias("rank")
    )


def reading_time_per_user_day(reads: DataFrame) -> DataFrame:
    r = reads.withColumn("read_date", F.to_date(F.coalesce("enter_ts", "end_ts"))).where(
        F.col("read_date").isNotNull()
    )
    return r.groupBy("user_id", "read_date").agg(
        F.count(F.lit(1)).alias("reads"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("reading_seconds"),
    )


def device_version_cube(reads: DataFrame) -> DataFrame:
    g = reads.cube("device_type", "app_version").agg(
        F.grouping("device_type").alias("gd"),
        F.grouping("app_version").alias("gv"),
        F.count(F.lit(1)).alias("reads"),
        F.count_if(F.col("outcome") == "complete").alias("completions"),
    )
    return g.select(
        "device_type", "app_version", (F.col("gd") == 1).alias("all_devices"),
        (F.col("gv") == 1).alias("all_versions"), "reads", "completions",
    )


def country_day_rollup(sessions: DataFrame) -> DataFrame:
    s = sessions.where(F.col("start_ts").isNotNull()).withColumn("start_date", F.to_date("start_ts"))
    g = s.rollup("country", "start_date").agg(
        (F.grouping("country") + F.grouping("start_date")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("reading_seconds").cast("bigint").alias("reading_seconds"),
    )
    return g.select("country", "start_date", "level", "sessions", "reading_seconds")


def weekly_retention_cohorts(reads: DataFrame) -> DataFrame:
    weeks = (
        reads.where(F.col("enter_ts").isNotNull())
        .select("user_id", F.to_date(F.date_trunc("week", "enter_ts")).alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    w = weeks.join(cohorts, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    g = w.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return g.select("cohort_week", "week_offset", "users", size.alias("cohort_size"))


def thumbnail_click_effect(reads: DataFrame) -> DataFrame:
    return reads.groupBy("webtoon_id", "thumbnail_clicked").agg(
        F.count(F.lit(1)).alias("reads"),
        completion_rate().alias("completion_rate"),
        F.avg("scroll_ratio").alias("avg_scroll_ratio"),
    )


def completion_by_position(reads: DataFrame) -> DataFrame:
    return reads.groupBy("episode_index_in_session", "is_returning_episode").agg(
        F.count(F.lit(1)).alias("reads"),
        completion_rate().alias("completion_rate"),
        F.avg("scroll_ratio").alias("avg_scroll_ratio"),
        F.avg("duration").alias("avg_duration"),
    )


def first_touch_referrer(sessions: DataFrame) -> DataFrame:
    per_user = sessions.groupBy("user_id").agg(
        F.min(F.struct(F.col("start_ts").isNull().alias("n"), "start_ts", "session_id", "referrer"))[
            "referrer"
        ].alias("first_referrer"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("reads").alias("reads"),
        F.sum("completions").alias("completions"),
    )
    return per_user.groupBy("first_referrer").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("reads").cast("bigint").alias("reads"),
        F.sum("completions").cast("bigint").alias("completions"),
    )


def app_version_adoption(sessions: DataFrame) -> DataFrame:
    s = sessions.where(F.col("start_ts").isNotNull()).withColumn("start_date", F.to_date("start_ts"))
    g = s.groupBy("start_date", "app_version").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy("start_date"))
    return g.select("start_date", "app_version", "sessions", (F.col("sessions") / total).alias("share"))


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Every row counts; the window is the event hour (null when the time is bad)."""
    from panelflow.functions.timefmt import event_time

    e = events.withColumn("window_start", F.date_trunc("hour", event_time("timestamp")))
    return e.groupBy("window_start", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def _next_read(reads: DataFrame, cols) -> DataFrame:
    return reads.select(
        "user_id", "session_id", (F.col("episode_index_in_session") - 1).alias("episode_index_in_session"),
        *[F.col(c).alias("next_" + c) for c in cols],
    )


def episode_sequence_transitions(reads: DataFrame) -> DataFrame:
    r = reads.where(F.col("webtoon_id").isNotNull()).select(
        "user_id", "session_id", "episode_index_in_session", "webtoon_id"
    )
    pairs = r.join(_next_read(r, ["webtoon_id"]), ["user_id", "session_id", "episode_index_in_session"])
    g = pairs.groupBy(F.col("webtoon_id").alias("from_title"), F.col("next_webtoon_id").alias("to_title")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    total = F.sum("transitions").over(Window.partitionBy("from_title"))
    return g.select("from_title", "to_title", "transitions", (F.col("transitions") / total).alias("probability"))


def next_episode_continuation(reads: DataFrame) -> DataFrame:
    r = reads.where(F.col("webtoon_id").isNotNull()).withColumn("ep_no", episode_no("episode_id", "webtoon_id"))
    base = r.select("user_id", "session_id", "episode_index_in_session", "webtoon_id", "ep_no", "outcome")
    nxt = _next_read(base, ["webtoon_id", "ep_no"])
    j = base.join(nxt, ["user_id", "session_id", "episode_index_in_session"], "left")
    continued = (
        (F.col("outcome") == "complete")
        & (F.col("next_webtoon_id") == F.col("webtoon_id"))
        & (F.col("next_ep_no") == F.col("ep_no") + 1)
    )
    g = j.groupBy("webtoon_id").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if(F.col("outcome") == "complete").alias("completed"),
        F.count_if(F.coalesce(continued, F.lit(False))).alias("continued"),
    )
    return g.withColumn("continuation_rate", ratio(F.col("continued"), F.col("completed")))


def binge_sessions(reads: DataFrame, min_reads: int = 3) -> DataFrame:
    r = reads.withColumn("ep_no", episode_no("episode_id", "webtoon_id"))
    w = Window.partitionBy("user_id", "session_id").orderBy("episode_index_in_session")
    r = r.withColumn("step", F.col("ep_no") - F.lag("ep_no").over(w)).withColumn(
        "first", F.row_number().over(w) == 1
    )
    g = r.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count("webtoon_id").alias("titled"),
        F.min("webtoon_id").alias("webtoon_id"),
        F.max("webtoon_id").alias("max_title"),
        F.count_if(F.col("outcome") == "complete").alias("completions"),
        F.bool_and(F.col("first") | F.coalesce(F.col("step") == 1, F.lit(False))).alias("consecutive"),
    )
    return g.where(
        (F.col("reads") >= min_reads) & (F.col("titled") == F.col("reads")) & (F.col("webtoon_id") == F.col("max_title"))
    ).select("user_id", "session_id", "webtoon_id", "reads", "completions", "consecutive")


def user_summary(reads: DataFrame) -> DataFrame:
    from panelflow.functions.timefmt import iso_date

    r = reads.where(F.col("signup_date").isNotNull())
    g = r.groupBy("user_id", "signup_date").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("reads"),
        F.min("enter_ts").alias("first_ts"),
        F.max("end_ts").alias("last_ts"),
    )
    return g.withColumn("days_to_first_read", F.datediff(F.to_date("first_ts"), iso_date("signup_date")))


def title_popularity_trend(reads: DataFrame) -> DataFrame:
    r = reads.where(F.col("enter_ts").isNotNull() & F.col("webtoon_id").isNotNull())
    daily = r.groupBy("webtoon_id", F.to_date("enter_ts").alias("read_date")).agg(F.count(F.lit(1)).alias("reads"))
    span = daily.groupBy("webtoon_id").agg(F.min("read_date").alias("lo"), F.max("read_date").alias("hi"))
    days = span.select("webtoon_id", F.explode(F.sequence("lo", "hi")).alias("read_date"))
    full = days.join(daily, ["webtoon_id", "read_date"], "left").withColumn(
        "reads", F.coalesce("reads", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("webtoon_id").orderBy("read_date").rowsBetween(-6, 0)
    return full.select("webtoon_id", "read_date", "reads", F.sum("reads").over(w).cast("bigint").alias("reads_7d"))


def concurrent_readers_peak(reads: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Peak number of reads in progress at one instant, per UTC hour.

    Reads are in progress on [enter_ts, end_ts).  Changes are summed per
    instant, and the open count at each instant is a running sum over time,
    computed per time bucket and stitched across buckets.  Each touched hour
    gets a probe at its start so that reads carried over from the previous
    hour count even when nothing happens inside the hour.
    """
    r = reads.where(
        F.col("enter_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("enter_ts") < F.col("end_ts"))
    )
    touched = r.select(
        F.explode(
            F.sequence(
                F.date_trunc("hour", "enter_ts"),
                F.date_trunc("hour", F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour")
    ).distinct()
    changes = r.select(F.inline(F.array(
        F.struct(F.col("enter_ts").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("end_ts").alias("t"), F.lit(-1).alias("delta")),
    )))
    probes = touched.select(F.col("hour").alias("t"), F.lit(0).alias("delta"))
    points = changes.unionByName(probes).groupBy("t").agg(F.sum("delta").alias("delta"))
    swept = running_sums(points, [], ["t"], {"open": "delta"}, time_bucket("t", bucket_seconds))
    per_hour = swept.groupBy(F.date_trunc("hour", "t").alias("hour")).agg(F.max("open").alias("peak_reads"))
    return per_hour.join(touched, "hour", "left_semi").select(
        "hour", F.col("peak_reads").cast("bigint").alias("peak_reads")
    )


def read_stage_funnel(reads: DataFrame, by: str = "device_type") -> DataFrame:
    """How many reads reach each stage, per group: entered, scrolled, closed, completed.

    Lost events leave reads without a stage; the shares show where the
    producer or the pipeline loses them, and how often readers finish.
    """
    g = reads.groupBy(by).agg(
        F.count(F.lit(1)).alias("reads"),
        F.count("enter_ts").alias("entered"),
        F.count("scroll_ts").alias("scrolled"),
        F.count("end_ts").alias("closed"),
        F.count_if(F.col("outcome") == "complete").alias("completed"),
    )
    return g.select(
        by, "reads", "entered", "scrolled", "closed", "completed",
        ratio(F.col("scrolled"), F.col("reads")).alias("scroll_share"),
        ratio(F.col("closed"), F.col("reads")).alias("close_share"),
        ratio(F.col("completed"), F.col("closed")).alias("completion_rate"),
    )


def title_reader_survival(reads: DataFrame) -> DataFrame:
    """How far readers get in each title: per episode that was read, who got there and who went no further.

    A reader reaches every episode up to the furthest one that they opened, skipped
    ones too.  ``survival`` is the share of the title's readers who reach an episode
    and ``stop_rate`` the share of those who have opened none after it.  At a title's
    newest episode these readers may only be waiting for the next.
    """
    opened = reads.where(F.col("webtoon_id").isNotNull()).withColumn("episode_no", episode_no("episode_id", "webtoon_id"))
    # One row per reader and episode, so a reader has no more rows here than the title has episodes.
    once = opened.where(F.col("episode_no").isNotNull()).select("webtoon_id", "user_id", "episode_no").distinct()
    furthest = F.max("episode_no").over(Window.partitionBy("webtoon_id", "user_id"))
    per = once.withColumn("last", F.col("episode_no") == furthest).groupBy("webtoon_id", "episode_no").agg(
        F.count(F.lit(1)).alias("readers"), F.count_if("last").alias("stopped"))
    title = Window.partitionBy("webtoon_id")
    reached = F.sum("stopped").over(title.orderBy(F.desc("episode_no")))
    return per.withColumn("reached", reached).select(
        "webtoon_id", "episode_no", "readers", "reached", "stopped",
        ratio(F.col("reached"), F.sum("stopped").over(title)).alias("survival"), ratio(F.col("stopped"), F.col("reached")).alias("stop_rate"))
