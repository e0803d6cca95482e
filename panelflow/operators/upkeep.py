"""Upkeep of the event table: merging sources, erasing readers, restoring lost events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.repair import listed_spelling
from panelflow.functions.timefmt import event_time, format_time, iso_date
from panelflow.operators.events import classify_outcome
from panelflow.operators.quality import broken_rules
from panelflow.schema import DOMAINS, EVENT_FIELDS, EVENT_KEY


def keyed_events(events: DataFrame) -> DataFrame:
    """The events with a full event key."""
    return events.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in EVENT_KEY]))


def _precedence(fields: list[str]) -> Column:
    """Of rows that tell of the same event, the one with the smallest of these structs counts."""
    parts = [F.when(F.col("source") == "log", 0).when(F.col("source") == "messages", 1).otherwise(2).alias("__rank")]
    for f in fields:
        parts += [F.col(f).isNull().alias("__n_" + f), F.col(f).alias(f)]
    return F.struct(*parts, F.col("source").alias("source"))


def merge_events(events: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per event key: rows of source ``log`` win over ``messages``, and both over others.

    Among equals the smallest row wins: rows compare in schema order with nulls last; text compares by code points.
    Rows without a full key are left out.  Merging the result with the same rows
    again gives the same result.  ``dealt_by`` names columns that follow from the key
    and by which the rows are dealt out already; they are kept.
    """
    others = [f for f in EVENT_FIELDS if f not in EVENT_KEY]
    best = keyed_events(events).groupBy(*EVENT_KEY, *dealt_by).agg(F.min(_precedence(others)).alias("row"))
    return best.select(*dealt_by, *[F.col(f if f in EVENT_KEY else "row." + f).alias(f) for f in EVENT_FIELDS], F.col("row.source").alias("source"))


def _of_readers(events: DataFrame, user_ids: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows with one of the users, other rows but those without a user, rows with a session alone)."""
    named = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    nameless = F.col("user_id").isNull() & F.col("session_id").isNotNull()
    return events.where(named), events.where(~named & ~nameless), events.where(nameless)


def events_of_readers(events: DataFrame, user_ids: list[str]) -> DataFrame:
    """The rows of some readers; a row without a user is theirs when its session occurs with one of them."""
    named, _, nameless = _of_readers(events, user_ids)
    return named.unionByName(nameless.join(named.select("session_id").distinct(), "session_id", "left_semi"))


def erase_readers(events: DataFrame, user_ids: list[str]) -> DataFrame:
    """All other rows than :func:`events_of_readers`, repeated rows as often as before.  Only rows without a user are shuffled."""
    named, others, nameless = _of_readers(events, user_ids)
    return others.unionByName(nameless.join(named.select("session_id").distinct(), "session_id", "left_anti"))


def clean_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid events with typed times, all other rows as stored with the rules they break).

    Before the check, listed values get their listed spelling.  Copies that differ
    only in that, or in how they write the same instant, become one.
    """
    fixed = {f: listed_spelling(f, F.col(f)) if f in DOMAINS else F.col(f) for f in EVENT_FIELDS}
    # As output of a generator, repaired fields and rules are computed once for each row, not again in every use.
    repaired = events.select(F.struct(*EVENT_FIELDS).alias("stored"), F.inline(F.array(F.struct(*[c.alias(f) for f, c in fixed.items()]))))
    checked = repaired.select("*", F.explode(F.array(broken_rules())).alias("rules"))
    typed = {"signup_date": iso_date("signup_date").alias("signup_day"), "last_date": iso_date("last_date").alias("last_day"),
             "timestamp": event_time("timestamp").alias("event_ts")}
    clean = checked.where(F.size("rules") == 0).select(*[typed.get(f, F.col(f)) for f in EVENT_FIELDS]).distinct()
    return clean, checked.where(F.size("rules") > 0).select("stored.*", "rules")


def reader_export(events: DataFrame, records: DataFrame, user_ids: list[str]) -> DataFrame:
    """All rows of ``events`` and ``records`` that belong to some readers.

    Both have the event fields and ``source``, topic, partition, offset and payload.
    A row without a user belongs to them when its session does, or when its payload
    holds one of the ids in quotes, as a truncated one may.
    """
    rows = events.unionByName(records)
    named = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    quoted = F.lit(False)
    for user_id in user_ids:
        quoted |= F.coalesce(F.contains("payload", F.lit(f'"{user_id}"')), F.lit(False))
    sessions = rows.where(named & F.col("session_id").isNotNull()).select("session_id").distinct()
    nameless = rows.where(F.col("user_id").isNull())
    return rows.where(named).unionByName(nameless.where(quoted)).unionByName(
        nameless.where(~quoted).join(sessions, "session_id", "left_semi").select(*rows.columns))


def lost_events(events: DataFrame) -> DataFrame:
    """Scroll and closing events that got lost and follow from the read's other event.

    ``events`` holds all rows with their ``source``.  A scroll without a closing
    event gives the closing one ``duration`` seconds later, a single closing event
    without a scroll gives the scroll.  An event is not lost if a row with its session
    and time could be it, its index or type being null.
    """
    read = ["session_id", "episode_index_in_session"]
    staged = keyed_events(events).where("event_type in ('scroll', 'complete', 'exit')")
    # The types alone show which reads lack an event; only their rows are merged.
    has = {kind: F.max((F.col("event_type") == kind).cast("int")) for kind in ("scroll", "complete", "exit")}
    reads = staged.groupBy(*read).agg(has["scroll"].alias("scrolls"), (has["complete"] + has["exit"]).alias("closings")).where(
        "scrolls + closings = 1").select(*read)
    copied = merge_events(staged.join(reads, read, "left_semi")).withColumn(
        "scrolls", (F.col("event_type") == "scroll").cast("int")).withColumn("event_ts", event_time("timestamp")).where(
        "event_ts is not null and scroll_ratio is not null and duration is not null")
    shift = F.make_dt_interval(secs=F.when(F.col("scrolls") == 1, F.col("duration")).otherwise(-F.col("duration")))
    scroll = F.col("scrolls") == 0
    made = classify_outcome(copied.withColumn("event_ts", F.col("event_ts") + shift)).withColumn(
        "event_type", F.when(scroll, "scroll").otherwise(F.col("outcome"))
    ).withColumn("dropoff_position", F.when(~scroll, F.col("dropoff_position")))
    vague = events.where("session_id is not null and (episode_index_in_session is null or event_type is null)").select(
        F.col("session_id").alias("s"), event_time("timestamp").alias("t"),
        F.col("episode_index_in_session").alias("i"), F.col("event_type").alias("e"))
    same = (
        (F.col("session_id") == F.col("s")) & (F.col("event_ts") == F.col("t"))
        & F.coalesce(F.col("i") == F.col("episode_index_in_session"), F.lit(True))
        & F.coalesce(F.col("e") == F.col("event_type"), F.lit(True))
    )
    return made.join(vague, same, "left_anti").withColumn("timestamp", format_time("event_ts")).select(*EVENT_FIELDS)
