"""Events <-> reads: usable events, outcome rule, read expansion and collapse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.timefmt import event_time
from panelflow.schema import COMPLETE_THRESHOLD, EVENT_FIELDS, EVENT_TYPES, READ_KEY


def stage_rank(col: str = "event_type") -> Column:
    """enter 0, scroll 1, complete or exit 2, anything else 3."""
    c = F.col(col)
    return (
        F.when(c == "enter", 0).when(c == "scroll", 1).when(c.isin("complete", "exit"), 2).otherwise(3)
    )


def usable_events(event_log: DataFrame, distinct: bool = False) -> DataFrame:
    """Rows with a user, a session and a real event time, plus ``event_ts``.

    With ``distinct`` repeated rows are dropped; aggregations built only from
    minima and maxima do not need it and skip that shuffle.
    """
    ev = (
        event_log.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .withColumn("event_ts", event_time("timestamp"))
        .where(F.col("event_ts").isNotNull())
    )
    return ev.dropDuplicates(EVENT_FIELDS) if distinct else ev


def classify_outcome(reads: DataFrame, threshold: float = COMPLETE_THRESHOLD) -> DataFrame:
    """``outcome`` complete at or above the threshold, else exit; drop-off on exits."""
    r = F.col("scroll_ratio")
    return reads.withColumn(
        "outcome", F.when(r.isNull(), F.lit(None).cast("string")).when(r >= threshold, "complete").otherwise("exit")
    ).withColumn("dropoff_position", F.when(F.col("outcome") == "exit", r))


def expand_reads(reads: DataFrame, threshold: float = COMPLETE_THRESHOLD) -> DataFrame:
    """One read -> its enter, scroll and closing events (``event_ts`` per stage).

    Reads need ``scroll_ratio``, ``duration`` and the three stage times; all
    other columns are copied to each event.
    """
    others = [c for c in reads.columns if c not in ("enter_ts", "scroll_ts", "end_ts", "scroll_ratio", "duration",
                                                     "outcome", "dropoff_position")]
    r = F.col("scroll_ratio")
    closing = F.when(r >= threshold, F.lit("complete")).otherwise(F.lit("exit"))
    stages = F.array(
        F.struct(F.lit("enter").alias("event_type"), F.col("enter_ts").alias("event_ts"),
                 F.lit(0.0).alias("scroll_ratio"), F.lit(0).alias("duration"),
                 F.lit(None).cast("double").alias("dropoff_position")),
        F.struct(F.lit("scroll").alias("event_type"), F.col("scroll_ts").alias("event_ts"),
                 r.alias("scroll_ratio"), F.col("duration").alias("duration"),
                 F.lit(None).cast("double").alias("dropoff_position")),
        F.struct(closing.alias("event_type"), F.col("end_ts").alias("event_ts"),
                 r.alias("scroll_ratio"), F.col("duration").alias("duration"),
                 F.when(r < threshold, r).alias("dropoff_position")),
    )
    return reads.where(r.isNotNull()).select(*others, F.inline(stages))


def _row(*fields: str) -> Column:
    """Struct ordering rows by time, then the tie-break fields with nulls last."""
    parts = [F.col("event_ts").alias("event_ts")]
    for f in fields:
        parts += [F.col(f).isNull().alias(f + "_null"), F.col(f).alias(f)]
    return F.struct(*parts)


_TIE = ("scroll_ratio", "duration", "webtoon_id", "episode_id", "event_type", "dropoff_position")


def _earliest_non_null(col: str) -> Column:
    return F.min(F.when(F.col(col).isNotNull(), F.struct(F.col("event_ts"), F.col(col).alias("v"))))


def read_minima(usable: DataFrame) -> DataFrame:
    """What :func:`finished_reads` needs of each read's events: nothing but minima.

    So repeated rows need no de-duplication, and the minima of some events and of
    later ones give those of all (:func:`merged_minima`).
    """
    typed = usable.where(F.col("event_type").isin(EVENT_TYPES) & F.col("episode_index_in_session").isNotNull())
    row = _row(*_TIE)
    et = F.col("event_type")
    return typed.groupBy(*READ_KEY).agg(
        F.min(F.when(et == "enter", F.col("event_ts"))).alias("enter_ts"),
        F.min(F.when(et == "scroll", F.col("event_ts"))).alias("scroll_ts"),
        F.min(F.when(et.isin("complete", "exit"), row)).alias("close"),
        F.min(F.when(et == "scroll", row)).alias("scroll_row"),
        F.min(row).alias("first"),
        _earliest_non_null("is_returning_episode").alias("is_returning_episode"),
        _earliest_non_null("thumbnail_clicked").alias("thumbnail_clicked"),
        F.min("signup_date").alias("signup_date"),
    )


def merged_minima(minima: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per read from rows of :func:`read_minima` over any parts of its events.

    ``dealt_by`` names columns that follow from the key and by which the rows are
    dealt out already; they are kept.
    """
    keys = [*READ_KEY, *dealt_by]
    return minima.groupBy(*keys).agg(*[F.min(c).alias(c) for c in minima.columns if c not in keys])


def finished_reads(minima: DataFrame) -> DataFrame:
    """Reads from the minima of their events.

    The measures come from the closing row or, without one, from the earliest scroll
    row.
    """
    measure = F.when(F.col("close").isNotNull(), F.col("close")).otherwise(F.col("scroll_row"))
    return minima.select(
        *READ_KEY,
        F.col("first.webtoon_id").alias("webtoon_id"),
        F.col("first.episode_id").alias("episode_id"),
        "enter_ts",
        "scroll_ts",
        F.col("close.event_ts").alias("end_ts"),
        F.col("close.event_type").alias("outcome"),
        measure["scroll_ratio"].alias("scroll_ratio"),
        measure["duration"].alias("duration"),
        measure["dropoff_position"].alias("dropoff_position"),
        F.col("is_returning_episode.v").alias("is_returning_episode"),
        F.col("thumbnail_clicked.v").alias("thumbnail_clicked"),
        "signup_date",
    )


def read_facts(usable: DataFrame) -> DataFrame:
    """One row per read (user_id, session_id, episode_index_in_session).

    Stage times are the earliest of each stage; the closing row is the earliest
    complete or exit row.  Ties in time go to the smallest ratio, then duration, then
    ids.  Besides the read columns it carries the read's earliest non-null returning
    and thumbnail flags and its smallest signup date.
    """
    return finished_reads(read_minima(usable))


READ_COLUMNS = [
    "user_id", "session_id", "episode_index_in_session", "webtoon_id", "episode_id", "enter_ts", "scroll_ts",
    "end_ts", "outcome", "scroll_ratio", "duration", "dropoff_position",
]


def collapse_reads(usable: DataFrame) -> DataFrame:
    """Events -> reads with stage times, outcome and measures."""
    return read_facts(usable).select(*READ_COLUMNS)
