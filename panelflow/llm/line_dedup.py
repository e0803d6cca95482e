"""Removal of runs of lines that an earlier document, or an earlier place, already has.

From each line, a window runs ahead to the first line that makes it hold at
least ``min_words`` words, and another runs back in the same way.  The line with
the least hash in a window is its fingerprint, so two places that share a window
share a fingerprint.  Where fingerprints recur, their windows are compared by
content, and the windows that match are joined.

A run that two places share is thereby found from its first line to its last:
where fewer than ``min_words`` words are left ahead of a line, the window that
runs back from the end of the run holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from panelflow.llm.common import let, numbered, word_array
from panelflow.session import ensure_checkpoint_dir


def has_word(line: Column) -> Column:
    """Whether a line holds more than white space."""
    return line.rlike("[^ \\t-\\r]")


def line_windows(rows: DataFrame, min_words: int) -> DataFrame:
    """One row per window: (doc_id, row, start, last, fingerprint, content); lines without a word don't count.

    A window that runs back is left out if the one that runs ahead from its first
    line is the same.
    """
    lines = (
        rows.select("doc_id", "row", F.posexplode(F.filter(F.split("text", "\n"), has_word)).alias("pos", "line"))
        .select("doc_id", "row", "pos", F.xxhash64("line").alias("h"), F.size(word_array(F.col("line"))).alias("words"))
    )
    row = Window.partitionBy("row")
    upto = F.sum("words").over(row.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    placed = lines.withColumn("end", upto).withColumn("at", F.col("end") - F.col("words"))

    def window(lines: WindowSpec, needed: Column) -> Column:
        return F.struct(
            F.min("pos").over(lines).alias("start"), F.max("pos").over(lines).alias("last"),
            F.min("h").over(lines).alias("fingerprint"), F.xxhash64(F.collect_list("h").over(lines)).alias("content"),
            needed.alias("needed"),
        )

    ahead = row.orderBy("at").rangeBetween(0, min_words - 1)
    back = row.orderBy("end").rangeBetween(1 - min_words, 0)
    both = placed.select(
        "doc_id", "row", window(ahead, F.sum("words").over(ahead) >= min_words).alias("ahead"),
        window(back, F.sum("words").over(back) - F.col("words") >= min_words).alias("back"),
    )
    return both.select("doc_id", "row", F.inline(F.array("ahead", "back"))).where("needed").drop("needed")


def repeated_runs(windows: DataFrame) -> DataFrame:
    """(row, runs): the ranges of each row's lines with words that repeat earlier ones, in order and apart.

    The first occurrence of a window is the one with the least doc_id, row and
    line.  Each later one refers to it alone, so a passage shared by many
    documents gives one row for each of them.
    """
    recurring = windows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint")
    matched = windows.join(recurring, "fingerprint")
    first = matched.groupBy("content").agg(
        F.min(F.struct("doc_id", "row", "start", "last")).alias("first"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").select("content", "first")
    later = matched.join(first, "content").select(
        "row", "last",
        F.when(F.col("row") == F.col("first.row"), F.greatest("start", F.when(F.col("start") > F.col("first.start"), F.col("first.last") + 1)
                                                              .otherwise(F.col("last") + 1)))
        .otherwise(F.col("start")).alias("start"),
    ).where("start <= last")
    before = Window.partitionBy("row").orderBy("start", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row").orderBy("start", "last").rowsBetween(Window.unboundedPreceding, 0)
    opened = later.distinct().withColumn("reach", F.max("last").over(before))
    runs = opened.withColumn("run", F.count(F.when(F.col("reach").isNull() | (F.col("start") > F.col("reach") + 1), 1)).over(upto))
    return (
        runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("last").alias("last"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "last"))).alias("runs"))
    )


def line_ranges(lines: Column, runs: Column) -> Column:
    """``runs`` over the lines with words as ranges over all ``lines``."""
    places = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: has_word(F.get(lines, i)))
    return let(places, lambda at: F.transform(runs, lambda r: F.struct(
        F.get(at, r["start"]).alias("start"), F.get(at, r["last"]).alias("last"))))


def without(lines: Column, runs: Column) -> Column:
    """The text of ``lines`` but for the ranges in ``runs``, which are in order and apart."""

    def kept(k: Column) -> Column:
        start = F.when(k == 0, 0).otherwise(F.get(runs, k - 1)["last"] + 1)
        stop = F.when(k == F.size(runs), F.size(lines)).otherwise(F.get(runs, k)["start"])
        return F.slice(lines, start + 1, stop - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), kept)), "\n")


def drop_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with repeated runs of lines deleted, plus ``removed_lines``.

    A line goes if it lies in a run of at least ``min_words`` words that occurs
    earlier, in the order of doc_id and line.  Of repeated rows all but the first
    lose such runs.  Blank lines between lines that go, go too; a text that repeats
    earlier ones throughout keeps no line with a word.  Null texts stay null and all
    columns are kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = numbered(documents)
    windows = line_windows(rows.select("doc.doc_id", "doc.text", "row"), min_words).checkpoint()
    ranges = F.when(F.col("runs").isNotNull(), let(F.split("doc.text", "\n"), lambda lines: line_ranges(lines, F.col("runs"))))
    joined = rows.join(repeated_runs(windows), "row", "left").withColumn("runs", ranges)
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(
        let(F.split("doc.text", "\n"), lambda lines: without(lines, F.col("runs"))))
    removed = F.expr("coalesce(aggregate(runs, 0, (n, r) -> n + r.last - r.start + 1), 0)")
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in documents.columns if c != "removed_lines"],
        removed.alias("removed_lines"),
    )
