"""Sessions and user histories: attributes, summaries, gaps and sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.timefmt import seconds_between
from panelflow.operators.events import read_facts, stage_rank
from panelflow.operators.ordered import previous_in_order, running_sums, time_bucket
from panelflow.session import written_once

SESSION_ATTRIBUTES = ["referrer", "device_type", "app_version", "country"]


def session_attributes(usable: DataFrame, key: str = "session_id") -> DataFrame:
    """Each session's first non-null referrer, device, version and country.

    The value of the earliest row where the field is set; ties in time take
    the smallest value.  Stored text is kept as it is.
    """
    return usable.groupBy(key).agg(*[_first_set(a)["v"].alias(a) for a in SESSION_ATTRIBUTES])


def _first_set(column: str) -> Column:
    return F.min(F.when(F.col(column).isNotNull(), F.struct("event_ts", F.col(column).alias("v"))))


def reads_with_attributes(usable: DataFrame) -> DataFrame:
    """Every read with the attributes of its session, as :func:`session_attributes` gives them.

    Both are aggregations that combine rows before their shuffle, so a session that
    holds much of the log is no single task's work.
    """
    return read_facts(usable).join(session_attributes(usable), "session_id")


def session_summary(attributed: DataFrame) -> DataFrame:
    """Per (user_id, session_id): attributes, span, reads, completions, titles, times.

    ``attributed`` comes from :func:`reads_with_attributes`.
    """
    s = attributed.groupBy("user_id", "session_id", *SESSION_ATTRIBUTES).agg(
        F.least(F.min("enter_ts"), F.min("end_ts")).alias("start_ts"),
        F.greatest(F.max("enter_ts"), F.max("end_ts")).alias("end_ts"),
        F.count(F.lit(1)).alias("reads"),
        F.count_if(F.col("outcome") == "complete").alias("completions"),
        F.count_distinct("webtoon_id").alias("titles"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("reading_seconds"),
    )
    return s.select(
        "user_id", "session_id", *SESSION_ATTRIBUTES, "start_ts", "end_ts", "reads", "completions", "titles",
        "reading_seconds", seconds_between("end_ts", "start_ts").alias("elapsed_seconds"),
    )


def episode_index(usable: DataFrame) -> DataFrame:
    """Recover each event's read position as the running count of enter events.

    One row per distinct (session_id, event_type, event_ts), ordered within
    the session by time, then stage.
    """
    d = usable.select("session_id", "event_type", "event_ts").distinct().withColumn("stage", stage_rank())
    w = Window.partitionBy("session_id").orderBy("event_ts", "stage", "event_type").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return d.select(
        "session_id", "event_type", "event_ts",
        F.count_if(F.col("event_type") == "enter").over(w).cast("int").alias("recovered_index"),
    )


def event_gaps(usable: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Each event's previous event type for its user, and the seconds since it."""
    d = (
        usable.select("user_id", "session_id", "event_type", "event_ts")
        .distinct()
        .withColumn("stage", stage_rank())
        .withColumn("event_type_sort", F.coalesce(F.col("event_type"), F.lit("")))
    )
    d = previous_in_order(
        d,
        keys=["user_id"],
        order=["event_ts", "session_id", "stage", "event_type_sort"],
        carry=["event_type", "event_ts"],
        bucket=time_bucket("event_ts", bucket_seconds),
    )
    return d.select(
        "user_id", "session_id", "event_type", "event_ts",
        F.col("prev_event_type").alias("prev_event_type"),
        seconds_between("event_ts", "prev_event_ts").alias("gap_seconds"),
    )


def _gap_flags(
    times: DataFrame, gaps_seconds: dict[str, int], bucket: Column, order: tuple[str, ...] = ("event_ts",), begin: str = "event_ts",
) -> DataFrame:
    d = previous_in_order(times, keys=["user_id"], order=list(order), carry=["event_ts"], bucket=bucket)
    gap = seconds_between(begin, "prev_event_ts")
    for name, limit in gaps_seconds.items():
        d = d.withColumn(name, F.when(F.col("prev_event_ts").isNull() | (gap > limit), 1).otherwise(0))
    return d


def sessionize(usable: DataFrame, gap_seconds: int = 30 * 60, bucket_seconds: int = 60) -> DataFrame:
    """Number each user's sessions from 1; a gap strictly over the limit starts a new one."""
    times = usable.select("user_id", "event_ts").distinct()
    d = _gap_flags(times, {"__new": gap_seconds}, time_bucket("event_ts", bucket_seconds))
    d = running_sums(d, ["user_id"], ["event_ts"], {"session_no": "__new"}, time_bucket("event_ts", bucket_seconds))
    return d.select("user_id", "event_ts", F.col("session_no").cast("int").alias("session_no"))


def session_gap_sensitivity(usable: DataFrame, gaps_minutes=(5, 10, 20, 30, 45, 60), bucket_seconds: int = 3600):
    """Inferred session counts per inactivity gap, against the stored session ids.

    Time is cut into slices as long as the smallest gap.  No session ends inside a slice,
    so what a stored session has in a slice is one row with its first and last time.
    """
    width = min(gaps_minutes) * 60
    parts = usable.groupBy("user_id", "session_id", time_bucket("event_ts", width).alias("slice")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("event_ts"))
    parts = written_once(parts, "times").withColumn("bucket", F.floor(F.col("slice") * width / bucket_seconds))
    # The search for gaps uses this one shuffle.  Keys are never null; as its join adds this filter on one side,
    # it has to stand here for Spark to see that both sides are the same.
    parts = parts.where("user_id is not null and bucket is not null").repartition("user_id", "bucket")
    parts = parts.withColumn("begin_ts", F.min("first_ts").over(Window.partitionBy("user_id", "bucket", "slice")))
    order = ("begin_ts", "event_ts", "session_id")
    flags = {f"__new_{g}": g * 60 for g in gaps_minutes}
    d = _gap_flags(parts, flags, F.col("bucket"), order, "begin_ts")
    d = written_once(d.select("user_id", "session_id", "bucket", *order[:2], *flags), "gaps")
    d = running_sums(d, ["user_id"], list(order), {f"__no_{g}": f"__new_{g}" for g in gaps_minutes}, F.col("bucket"))
    stored = d.groupBy("user_id", "session_id").agg(
        *[F.sum(f"__new_{g}").alias(f"i{g}") for g in gaps_minutes],
        *[(F.min(f"__no_{g}") != F.max(f"__no_{g}")).alias(f"s{g}") for g in gaps_minutes])
    one = stored.agg(
        F.count(F.lit(1)).alias("stored"), *[F.sum(f"i{g}").alias(f"i{g}") for g in gaps_minutes],
        *[F.count_if(f"s{g}").alias(f"s{g}") for g in gaps_minutes])
    rows = [
        F.struct(
            F.lit(g).alias("gap_minutes"),
            F.col(f"i{g}").cast("bigint").alias("inferred_sessions"),
            F.col("stored").alias("stored_sessions"),
            F.col(f"s{g}").alias("split_sessions"),
        )
        for g in gaps_minutes
    ]
    return one.select(F.inline(F.array(*rows)))


def session_spans(usable: DataFrame) -> DataFrame:
    """Per (user_id, session_id): first and last event time and smallest last_date text."""
    return usable.groupBy("user_id", "session_id").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.min("last_date").alias("stored_last_date"),
    )


def previous_visit_date(usable: DataFrame, idle_minutes: int = 35, bucket_seconds: int = 3600) -> DataFrame:
    """Each session's previous-visit date: the previous session's end date and the idle rule."""
    s = session_spans(usable)
    s = previous_in_order(
        s, keys=["user_id"], order=["start_ts", "session_id"], carry=["end_ts"],
        bucket=time_bucket("start_ts", bucket_seconds),
    )
    has_prev = F.col("prev_end_ts").isNotNull()
    return s.select(
        "user_id", "session_id", "start_ts",
        F.to_date("prev_end_ts").alias("previous_end_date"),
        F.when(has_prev, F.to_date(F.col("start_ts") - F.expr(f"INTERVAL {idle_minutes} MINUTES"))).alias(
            "idle_rule_date"
        ),
        "stored_last_date",
    )


def overlapping_histories(sessions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """User ids whose sessions overlap in time, with pair counts and peak concurrency.

    A sweep over session starts (+1) and ends (-1) per user, starts before ends
    at equal times because intervals are closed.  At each start, the running
    count minus one is the number of earlier sessions still open, so the sum
    of those is the number of overlapping pairs.
    """
    s = sessions.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).select(
        "user_id", "session_id", "start_ts", "end_ts"
    )
    points = s.select(
        "user_id", "session_id",
        F.inline(F.array(
            F.struct(F.col("start_ts").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("delta")),
            F.struct(F.col("end_ts").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("delta")),
        )),
    )
    swept = running_sums(
        points, ["user_id"], ["t", "kind", "session_id"], {"open": "delta"}, time_bucket("t", bucket_seconds)
    )
    starts = swept.where(F.col("kind") == 0)
    per_user = starts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("open") - 1).cast("bigint").alias("overlapping_pairs"),
        F.max("open").cast("int").alias("max_concurrent"),
    )
    return per_user.where(F.col("overlapping_pairs") > 0)


def attribute_periods(sessions: DataFrame, attrs=("device_type", "country"), bucket_seconds: int = 3600):
    """Periods of consecutive sessions with equal attributes, per user (SCD type 2)."""
    s = sessions.where(F.col("start_ts").isNotNull()).select("user_id", "session_id", "start_ts", *attrs)
    s = previous_in_order(
        s, keys=["user_id"], order=["start_ts", "session_id"], carry=list(attrs) + ["session_id"],
        bucket=time_bucket("start_ts", bucket_seconds),
    )
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col("prev_" + a))
    s = s.withColumn("__change", F.when(F.col("prev_session_id").isNull() | ~same, 1).otherwise(0))
    s = running_sums(
        s, ["user_id"], ["start_ts", "session_id"], {"period_no": "__change"}, time_bucket("start_ts", bucket_seconds)
    )
    periods = s.groupBy("user_id", "period_no").agg(
        F.min(F.struct("start_ts", "session_id", *attrs)).alias("first"),
        F.count(F.lit(1)).alias("sessions"),
    )
    nxt = periods.select(
        "user_id", (F.col("period_no") - 1).alias("period_no"), F.col("first.start_ts").alias("valid_to")
    )
    out = periods.join(nxt, ["user_id", "period_no"], "left")
    return out.select(
        "user_id",
        F.col("first.start_ts").alias("valid_from"),
        *[F.col("first." + a).alias(a) for a in attrs],
        "valid_to",
        "sessions",
        F.col("valid_to").isNull().alias("is_current"),
    )
