"""Skew-safe ordered scans: previous row and running sums per key.

``Window.partitionBy(user).orderBy(ts)`` sends every row of a key to one
task, and a shared account can hold a large share of all events.  These
helpers order rows inside (key, bucket) windows instead, where the bucket is
a coarse slice of the order (for example the minute of the event time), and
stitch the buckets together through a per-bucket summary whose size is
bounded by the number of buckets, not by the rows of the key.  The results
equal those of the single global window.

Keys must be non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def time_bucket(ts: str | Column, width_seconds: int = 60) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000))


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row.

    ``order`` must be a total order within each key, and ``bucket`` must be
    non-decreasing along it.  The first row of a key gets nulls.
    """
    d = df.withColumn(BUCKET, bucket)
    carried = F.struct(*[F.col(c).alias(c) for c in carry])
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    d = d.withColumn("__prev_in", F.lag(carried).over(inner))
    last = d.groupBy(*keys, BUCKET).agg(
        F.max(F.struct(*[F.col(c).alias("o_" + c) for c in order], carried.alias("row"))).alias("__last")
    )
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    last = last.select(*keys, BUCKET, F.lag(F.col("__last.row")).over(across).alias("__prev_bucket"))
    d = d.join(last, on=[*keys, BUCKET], how="left")
    prev = F.coalesce(F.col("__prev_in"), F.col("__prev_bucket"))
    d = d.select(*[F.col(c) for c in df.columns], *[prev[c].alias(prefix + c) for c in carry])
    return d


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, str],
    bucket: Column,
) -> DataFrame:
    """Add inclusive running sums ``{output: value_column}`` per key along ``order``."""
    d = df.withColumn(BUCKET, bucket)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, v in values.items():
        d = d.withColumn("__in_" + out, F.sum(v).over(inner))
    totals = d.groupBy(*keys, BUCKET).agg(*[F.sum(v).alias("__tot_" + out) for out, v in values.items()])
    across = (
        (Window.partitionBy(*keys) if keys else Window.partitionBy())
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = totals.select(
        *keys,
        BUCKET,
        *[F.coalesce(F.sum("__tot_" + out).over(across), F.lit(0)).alias("__before_" + out) for out in values],
    )
    d = d.join(totals, on=[*keys, BUCKET], how="left")
    return d.select(
        *[F.col(c) for c in df.columns],
        *[(F.col("__in_" + out) + F.col("__before_" + out)).alias(out) for out in values],
    )
