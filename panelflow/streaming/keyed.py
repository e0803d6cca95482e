"""Event streams with keyed state and timers: sessions, finished reads, and reads that never close.

State is kept in entries of bounded size, so a busy key adds entries instead
of growing one of them.  Timers fire when the watermark passes them, which closes
what is due.  Spark keeps state and timers in the checkpoint; keyed state needs
the RocksDB state store, which :func:`use_keyed_state` sets.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from panelflow.functions.timefmt import event_time
from panelflow.schema import READ_KEY
from panelflow.streaming.stateful import timed_events

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def use_keyed_state(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def due(micros: int) -> int:
    """The first full millisecond after a time: timers count in milliseconds."""
    return micros // 1000 + 1


def joined(spans: list[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Spans (first, last, events) with those at most ``gap`` apart made one, in order of time."""
    out: list[tuple[int, int, int]] = []
    for first, last, events in sorted(spans):
        if out and first - out[-1][1] <= gap:
            out[-1] = (out[-1][0], max(out[-1][1], last), out[-1][2] + events)
        else:
            out.append((first, last, events))
    return out


class OpenSessions(StatefulProcessor):
    """Per user: one entry for each open session and one for each time at which a read was opened or completed."""

    def __init__(self, gap: int, batch: int = 10_000):
        self.gap, self.batch = gap, batch

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getMapState("spans", "first long", "last long, events long")
        self.reads = handle.getMapState("reads", "completed boolean, session_id string, position int, at long", "seen boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = {first: (last, events) for (first,), (last, events) in self.spans.iterator()}
        spans, fresh, noted = [(first, *rest) for first, rest in before.items()], [], set()
        for row in rows:
            fresh.append((row.at, row.at, 1))
            if row.event_type in ("enter", "complete") and row.session_id is not None and row.episode_index_in_session is not None:
                noted.add((row.event_type == "complete", row.session_id, row.episode_index_in_session, row.at))
            if len(fresh) == self.batch:
                spans, fresh = joined(spans + fresh, self.gap), []
        after = {first: (last, events) for first, last, events in joined(spans + fresh, self.gap)}
        for first in before.keys() - after.keys():
            self.spans.removeKey((first,))
        for first, rest in after.items():
            if before.get(first) != rest:
                self.spans.updateValue((first,), rest)
        for read in noted:
            self.reads.updateValue(read, (True,))
        self.handle.registerTimer(due(min(last for last, _ in after.values()) + self.gap))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        spans = sorted((first, last, events) for (first,), (last, events) in self.spans.iterator())
        closed = [s for s in spans if due(s[1] + self.gap) <= now]
        if closed:
            starts = [s[0] for s in closed]
            counted: list[tuple[set, set]] = [(set(), set()) for _ in closed]
            for read in list(self.reads.keys()):
                completed, session_id, position, at = read
                n = bisect_right(starts, at) - 1
                if n >= 0 and at <= closed[n][1]:
                    counted[n][completed].add((session_id, position))
                    self.reads.removeKey(read)
            for (first, last, events), (opened, completed) in zip(closed, counted):
                self.spans.removeKey((first,))
                yield Row(user_id=key[0], first=first, last=last, events=events, reads=len(opened), completions=len(completed))
        left = [last for _, last, _ in spans if due(last + self.gap) > now]
        if left:
            self.handle.registerTimer(due(min(left) + self.gap))


def stream_sessions(events: DataFrame, watermark: str = "30 days", gap_minutes: int = 30) -> DataFrame:
    """Closed sessions per user: a run of events at most ``gap_minutes`` apart.

    Counts events (every record), and reads and completions as distinct
    (session_id, index) among enter and complete records.  A session is given once,
    when the watermark shows that nothing can be added to it.
    """
    use_keyed_state(events.sparkSession)
    timed = timed_events(events, watermark).select(
        "user_id", "session_id", "episode_index_in_session", "event_type", "event_ts", F.unix_micros("event_ts").alias("at"))
    closed = timed.groupBy("user_id").transformWithState(
        OpenSessions(gap_minutes * MINUTE), "user_id string, first long, last long, events long, reads long, completions long",
        "append", "eventTime")
    return closed.select("user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
                         "events", "reads", "completions")


def least(*times: int | None) -> int | None:
    return min((t for t in times if t is not None), default=None)


def frame_rows(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from frame.itertuples(index=False)


def given(rows: list[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows as one frame, or none; integers stay exact beside nulls."""
    if rows:
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def next_hour(micros: int) -> int:
    """The first full hour after a time, in milliseconds."""
    return (micros // HOUR + 1) * (HOUR // 1000)


class GroupedReads(StatefulProcessor):
    """State of the reads in one group, as a list of entries with some hundred reads each.

    Asking for state, setting it and setting a timer cost far more than the records of
    a read, so this is done for many reads at a time.  A micro-batch appends what it
    tells of each read; states of the same read are joined when they are looked at.
    Timers fire on full hours, so a group is looked through once an hour at most.
    """

    def joined(self, a: tuple, b: tuple) -> tuple:
        """Two states of a read as one."""
        raise NotImplementedError

    def ends(self, state: tuple) -> int:
        """The time after which the read's state is no longer needed."""
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.entries = handle.getListState("reads", "reads string")

    def note(self, reads: dict[tuple, tuple], read: tuple, state: tuple) -> None:
        reads[read] = self.joined(reads[read], state) if read in reads else state

    def stored(self) -> dict[tuple, tuple]:
        reads: dict[tuple, tuple] = {}
        for (entry,) in self.entries.get():
            for read, state in json.loads(entry):
                self.note(reads, tuple(read), tuple(state))
        return reads

    def wake(self, reads: dict[tuple, tuple]) -> None:
        self.handle.registerTimer(next_hour(min(map(self.ends, reads.values()))))

    def packed(self, reads: dict[tuple, tuple], size: int = 500) -> list[tuple[str]]:
        rows = list(reads.items())
        return [(json.dumps(rows[i:i + size]),) for i in range(0, len(rows), size)]

    def append(self, reads: dict[tuple, tuple]) -> None:
        self.entries.appendList(self.packed(reads))
        self.wake(reads)

    def take_ended(self, now: int) -> dict[tuple, tuple]:
        """Remove the reads that have ended by ``now`` from the state and return them."""
        reads = self.stored()
        ended = {read: state for read, state in reads.items() if due(self.ends(state)) <= now}
        left = {read: state for read, state in reads.items() if read not in ended}
        if left:
            self.entries.put(self.packed(left))
            self.wake(left)
        else:
            self.entries.clear()
        return ended


def in_groups(events: DataFrame, key: list[str], groups: int = 10_000) -> GroupedData:
    """Events grouped so that all of a read come together; a running stream must keep its number of groups."""
    return events.withColumn("read_group", F.pmod(F.xxhash64(*key), F.lit(groups))).groupBy("read_group")


class FinishedReads(GroupedReads):
    """Per read: its earliest enter and scroll, its latest event, and whether it was given."""

    def joined(self, a: tuple, b: tuple) -> tuple:
        return least(a[0], b[0]), least(a[1], b[1]), max(a[2], b[2]), a[3] or b[3]

    def ends(self, state: tuple) -> int:
        return state[2]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fresh: dict[tuple, tuple] = {}
        closes: dict[tuple, tuple] = {}
        for row in frame_rows(rows):
            read, kind = (row.user_id, row.session_id, row.episode_index_in_session), row.event_type
            self.note(fresh, read, (row.at if kind == "enter" else None, row.at if kind == "scroll" else None, row.at, False))
            if kind not in ("enter", "scroll"):
                close = (row.at, row.no_ratio, row.ratio, kind, row.no_duration, row.seconds)
                closes[read] = min(closes.get(read, close), close)
        known, finished = self.stored() if closes else {}, []
        for read, (at, no_ratio, ratio, outcome, no_duration, seconds) in closes.items():
            enter, scroll, latest, done = self.joined(known[read], fresh[read]) if read in known else fresh[read]
            if not done:
                fresh[read] = (enter, scroll, latest, True)
                finished.append((*read, enter, scroll, at, outcome, None if no_ratio else ratio, None if no_duration else seconds))
        self.append(fresh)
        return given(finished, [*READ_KEY, "enter", "scroll", "end", "outcome", "scroll_ratio", "duration"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.take_ended(timerValues.getCurrentWatermarkInMs())
        return iter(())


def stream_read_assembly(events: DataFrame, watermark: str = "30 days") -> DataFrame:
    """Each read once, when its first closing record arrives: stage times, outcome and measures.

    Of closing records that arrive together the earliest counts, then the one with the
    least scroll ratio.  A read's state is dropped within an hour after the watermark passes it.
    """
    use_keyed_state(events.sparkSession)
    timed = timed_events(events, watermark).where(F.col("event_type").isin("enter", "scroll", "complete", "exit")).dropna(subset=READ_KEY)
    # Nulls come last, each behind a flag.
    measures = [F.col("scroll_ratio").isNull().alias("no_ratio"), F.coalesce("scroll_ratio", F.lit(0.0)).alias("ratio"),
                F.col("duration").isNull().alias("no_duration"), F.coalesce("duration", F.lit(0)).alias("seconds")]
    rows = timed.select(*READ_KEY, "event_type", *measures, "event_ts", F.unix_micros("event_ts").alias("at"))
    finished = in_groups(rows, READ_KEY).transformWithStateInPandas(
        FinishedReads(), "user_id string, session_id string, episode_index_in_session int, enter long, scroll long, end long, "
        "outcome string, scroll_ratio double, duration int", "append", "eventTime")
    return finished.select(*READ_KEY, *[F.timestamp_micros(c).alias(c + "_ts") for c in ("enter", "scroll", "end")],
                           "outcome", "scroll_ratio", "duration")


class OpenReads(GroupedReads):
    """Per read: its earliest event, when it began, whether it was scrolled and whether it was closed."""

    def __init__(self, patience: int):
        self.patience = patience

    def joined(self, a: tuple, b: tuple) -> tuple:
        return min(a[0], b[0]), least(a[1], b[1]), a[2] or b[2], a[3] or b[3]

    def ends(self, state: tuple) -> int:
        return state[0] + self.patience

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fresh: dict[tuple, tuple] = {}
        for row in frame_rows(rows):
            closing = row.event_type in ("complete", "exit")
            self.note(fresh, (row.session_id, row.episode_index_in_session),
                      (row.at, None if closing else row.at, row.event_type == "scroll", closing))
        self.append(fresh)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        ended = self.take_ended(timerValues.getCurrentWatermarkInMs())
        unclosed = [(*read, started, "scroll" if scrolled else "enter") for read, (_, started, scrolled, closed) in ended.items() if not closed]
        return given(unclosed, ["session_id", "episode_index_in_session", "started", "last_stage"])


def stream_unclosed_reads(events: DataFrame, closed: DataFrame, watermark: str = "30 days", patience_days: int = 1) -> DataFrame:
    """Reads that began but were never closed: session_id, episode_index_in_session, started_at, last_stage.

    A read may take ``patience_days``.  It is given once, within an hour after the
    watermark has passed that; a closing event that comes in time prevents it, in any
    order of arrival.  ``closed`` holds stored events; reads that they close are left out.
    """
    use_keyed_state(events.sparkSession)
    key = ["session_id", "episode_index_in_session"]
    timed = events.withColumn("event_ts", event_time("timestamp")).where(
        F.col("event_ts").isNotNull() & F.col("session_id").isNotNull() & F.col("episode_index_in_session").isNotNull()
        & F.col("event_type").isin("enter", "scroll", "complete", "exit")
    ).withWatermark("event_ts", watermark).select(*key, "event_type", "event_ts", F.unix_micros("event_ts").alias("at"))
    waiting = in_groups(timed, key).transformWithStateInPandas(
        OpenReads(patience_days * DAY), "session_id string, episode_index_in_session int, started long, last_stage string",
        "append", "eventTime")
    known = closed.where(F.col("event_type").isin("complete", "exit")).select(*key)
    return waiting.join(known, key, "left_anti").select(*key, F.timestamp_micros("started").alias("started_at"), "last_stage")
