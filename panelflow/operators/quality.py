"""Data-quality rules on stored events and reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.timefmt import event_time, iso_date, seconds_between
from panelflow.schema import (
    COMPLETE_THRESHOLD,
    DOMAINS,
    DURATION_BOUNDS,
    EVENT_FIELDS,
    EVENT_TYPES,
    RATIO_BOUNDS,
    READ_KEY,
    REQUIRED_FIELDS,
)

ROW_RULES = ["missing_required", "bad_enum", "bad_time", "bad_key", "bad_range", "bad_outcome", "bad_dropoff"]


def row_rule_checks(domains=DOMAINS, ratio_bounds=RATIO_BOUNDS, duration_bounds=DURATION_BOUNDS,
                    threshold=COMPLETE_THRESHOLD) -> dict[str, Column]:
    """Each row rule as a boolean column; a rule does not fire on null inputs."""
    c = F.col
    ts = event_time("timestamp")
    event_day = F.to_date(ts)
    signup = iso_date("signup_date")
    last = iso_date("last_date")
    et, ratio, dur, drop = c("event_type"), c("scroll_ratio"), c("duration"), c("dropoff_position")
    lo, hi = ratio_bounds
    dlo, dhi = duration_bounds
    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing = missing | c(f).isNull()
    bad_enum = F.lit(False)
    for f, values in domains.items():
        bad_enum = bad_enum | F.coalesce(~c(f).isin(values), F.lit(False))
    bad_time = (
        (c("timestamp").isNotNull() & ts.isNull())
        | (c("signup_date").isNotNull() & signup.isNull())
        | (c("last_date").isNotNull() & last.isNull())
        | F.coalesce(signup > event_day, F.lit(False))
        | F.coalesce(last > event_day, F.lit(False))
    )
    bad_key = ~c("episode_id").startswith(F.concat(c("webtoon_id"), F.lit("_ep_")))
    bad_range = (
        (c("episode_index_in_session") < 1)
        | ((et == "enter") & ((ratio != 0) | (dur != 0)))
        | ((et != "enter") & ((ratio < lo) | (ratio > hi) | (dur < dlo) | (dur > dhi)))
    )
    bad_outcome = ((et == "complete") & (ratio < threshold)) | ((et == "exit") & (ratio >= threshold))
    bad_dropoff = ((et == "exit") & (drop.isNull() | (drop != ratio))) | ((et != "exit") & drop.isNotNull())
    checks = {
        "missing_required": missing,
        "bad_enum": bad_enum,
        "bad_time": bad_time,
        "bad_key": bad_key,
        "bad_range": bad_range,
        "bad_outcome": bad_outcome,
        "bad_dropoff": bad_dropoff,
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}


def broken_rules(**kwargs) -> Column:
    """Array of the row rules an event breaks, in rule order (empty when valid)."""
    checks = row_rule_checks(**kwargs)
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in ROW_RULES]))


def validate_events(events: DataFrame, keep=None, **kwargs) -> DataFrame:
    keep = keep or ["user_id", "session_id", "timestamp", "event_type", "episode_index_in_session"]
    return events.select(*keep, broken_rules(**kwargs).alias("rules"))


def event_rule_counts(events: DataFrame) -> DataFrame:
    """Rows breaking each rule per event date, plus 'any' and 'total'."""
    v = events.select(F.to_date(event_time("timestamp")).alias("event_date"), broken_rules().alias("rules"))
    tagged = v.select(
        "event_date",
        F.explode(
            F.concat(
                F.col("rules"),
                F.when(F.size("rules") > 0, F.array(F.lit("any"))).otherwise(F.array().cast("array<string>")),
                F.array(F.lit("total")),
            )
        ).alias("rule"),
    )
    return tagged.groupBy("event_date", "rule").agg(F.count(F.lit(1)).alias("rows"))


def sink_duplicate_rows(events: DataFrame) -> DataFrame:
    """Whole rows stored more than once (nulls equal), with their copy counts."""
    g = events.groupBy(*EVENT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


SEQUENCE_RULES = ["missing_stage", "duplicate_stage", "out_of_order", "duration_mismatch", "index_gap"]


def audit_sequences(usable: DataFrame) -> DataFrame:
    """One row per read and broken cross-event rule. Repeated rows each count."""
    ev = usable.where(
        F.col("episode_index_in_session").isNotNull() & F.col("event_type").isin(EVENT_TYPES)
    )
    et = F.col("event_type")
    closing = et.isin("complete", "exit")
    close_row = F.struct(
        F.col("event_ts"), F.col("scroll_ratio").isNull(), F.col("scroll_ratio"), F.col("duration").isNull(),
        F.col("duration").alias("duration"),
    )
    r = ev.groupBy(*READ_KEY).agg(
        F.count_if(et == "enter").alias("n_enter"),
        F.count_if(et == "scroll").alias("n_scroll"),
        F.count_if(closing).alias("n_close"),
        F.min(F.when(et == "enter", F.col("event_ts"))).alias("t_enter"),
        F.min(F.when(et == "scroll", F.col("event_ts"))).alias("t_scroll"),
        F.min(F.when(closing, close_row)).alias("close"),
    )
    w = Window.partitionBy("user_id", "session_id").orderBy("episode_index_in_session")
    prev_idx = F.lag("episode_index_in_session").over(w)
    r = r.withColumn("prev_idx", prev_idx)
    t_close = F.col("close.event_ts")
    times = F.array_compact(F.array(F.col("t_enter"), F.col("t_scroll"), t_close))
    increasing = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(times) - 1, F.lit(1))),
        lambda i: F.when(F.size(times) < 2, F.lit(True)).otherwise(
            F.element_at(times, i) < F.element_at(times, i + 1)
        ),
    )
    mismatch = (
        t_close.isNotNull()
        & F.col("t_scroll").isNotNull()
        & F.col("close.duration").isNotNull()
        & (seconds_between(t_close, "t_scroll") != F.col("close.duration").cast("double"))
    )
    gap = F.when(F.col("prev_idx").isNull(), F.col("episode_index_in_session") != 1).otherwise(
        F.col("episode_index_in_session") != F.col("prev_idx") + 1
    )
    checks = {
        "missing_stage": (F.col("n_enter") == 0) | (F.col("n_scroll") == 0) | (F.col("n_close") == 0),
        "duplicate_stage": (F.col("n_enter") > 1) | (F.col("n_scroll") > 1) | (F.col("n_close") > 1),
        "out_of_order": ~increasing,
        "duration_mismatch": mismatch,
        "index_gap": gap,
    }
    rules = F.array_compact(F.array(*[F.when(F.coalesce(checks[k], F.lit(False)), F.lit(k)) for k in SEQUENCE_RULES]))
    return r.select(*READ_KEY, F.explode(rules).alias("rule"))
