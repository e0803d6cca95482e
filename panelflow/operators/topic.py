"""Topic records, producer receipts and stream progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.codec import COORDINATES, parse_messages
from panelflow.functions.payload import inspect_payload
from panelflow.functions.timefmt import event_time, seconds_between
from panelflow.operators.ordered import previous_in_order
from panelflow.schema import EVENT_FIELDS
from panelflow.session import written_once


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); whole-row copies collapse."""
    return messages.dropDuplicates(COORDINATES)


def delivery_counts(receipts: DataFrame) -> DataFrame:
    ok = F.col("error").isNull()
    return receipts.groupBy("topic", "partition").agg(
        F.count_if(ok).alias("delivered"),
        F.count_if(~ok).alias("failed"),
        F.min(F.when(ok, F.col("offset"))).alias("min_offset"),
        F.max(F.when(ok, F.col("offset"))).alias("max_offset"),
    )


def delivery_failure_summary(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(F.col("error").isNotNull())
        .groupBy(F.date_trunc("hour", "acked_at").alias("hour"), "error")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def receipt_reconciliation(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    recs = messages.select(*COORDINATES).distinct().withColumn("rec", F.lit(True))
    acks = (
        receipts.where(F.col("error").isNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .select(*COORDINATES)
        .distinct()
        .withColumn("ack", F.lit(True))
    )
    j = recs.join(acks, COORDINATES, "full_outer")
    rec = F.coalesce(F.col("rec"), F.lit(False))
    ack = F.coalesce(F.col("ack"), F.lit(False))
    return j.groupBy("topic", "partition").agg(
        F.count_if(rec).alias("records"),
        F.count_if(ack).alias("acknowledged"),
        F.count_if(rec & ~ack).alias("records_without_receipt"),
        F.count_if(ack & ~rec).alias("receipts_without_record"),
    )


def offset_ranges_join(records: DataFrame, ranges: DataFrame, width: int = 4096) -> DataFrame:
    """Records inside [start_offset, end_offset) of each range row of the same partition.

    Both sides meet on (topic, partition, offset bucket), so each record is
    compared only with ranges overlapping its bucket.
    """
    rng = ranges.withColumn(
        "__b",
        F.explode(
            F.sequence(
                F.floor(F.col("start_offset") / width),
                F.floor(F.greatest(F.col("end_offset") - 1, F.col("start_offset")) / width),
            )
        ),
    )
    rec = records.withColumn("__b", F.floor(F.col("offset") / width))
    j = rec.join(rng, ["topic", "partition", "__b"]).where(
        (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    )
    return j.drop("__b")


def checkpoint_progress(checkpoints: DataFrame, messages: DataFrame) -> DataFrame:
    batches = checkpoints.dropDuplicates(["batch_id", "topic", "partition"])
    recs = messages.select(*COORDINATES, F.col("timestamp").alias("record_ts")).dropDuplicates(COORDINATES)
    covered = offset_ranges_join(recs, batches.select("batch_id", "topic", "partition", "start_offset", "end_offset"))
    per_batch = covered.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("record_ts").alias("last_record_ts")
    )
    meta = batches.groupBy("batch_id").agg(
        F.bool_and("committed").alias("committed"), F.max("planned_at").alias("planned_at")
    )
    out = meta.join(per_batch, "batch_id", "left")
    return out.select(
        "batch_id", "committed", F.coalesce("records", F.lit(0)).alias("records"), "last_record_ts", "planned_at",
        seconds_between("planned_at", "last_record_ts").alias("delay_seconds"),
    )


def resume_offsets(checkpoints: DataFrame) -> DataFrame:
    """Per (topic, partition): the largest committed end offset."""
    return checkpoints.groupBy("topic", "partition").agg(
        F.coalesce(F.max(F.when(F.col("committed"), F.col("end_offset"))), F.lit(0)).alias("resume_offset")
    )


def start_positions(checkpoints: DataFrame) -> dict[str, dict[int, int]]:
    """The resume offsets by topic and partition; one number for each partition reaches the driver."""
    positions: dict[str, dict[int, int]] = {}
    for topic, partition, offset in resume_offsets(checkpoints).collect():
        positions.setdefault(topic, {})[partition] = offset
    return positions


def pending_records(messages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """The records at or after their partition's resume offset, of a table or a stream."""
    j = messages.select(*COORDINATES, "timestamp").join(resume_offsets(checkpoints), ["topic", "partition"], "left")
    j = j.withColumn("resume_offset", F.coalesce("resume_offset", F.lit(0)).cast("bigint"))
    return j.where(F.col("offset") >= F.col("resume_offset")).select(*COORDINATES, "timestamp", "resume_offset")


def offset_gap_report(messages: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    offs = messages.select(*COORDINATES).distinct()
    d = previous_in_order(
        offs, keys=["topic", "partition"], order=["offset"], carry=["offset"],
        bucket=F.floor(F.col("offset") / bucket_width),
    )
    g = d.where(F.col("offset") - F.col("prev_offset") > 1)
    return g.select(
        "topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    recs = distinct_records(messages).where(F.col("value").isNotNull() & (F.length("value") > 0))
    g = recs.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    return g.where(F.col("copies") >= 2).select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"), "copies", "first_seen", "last_seen"
    )


def _parsed(messages: DataFrame) -> DataFrame:
    """Distinct records with coordinates, record time and the 18 parsed fields."""
    recs = distinct_records(messages).withColumnRenamed("timestamp", "record_ts")
    return parse_messages(recs, keep=[*COORDINATES, "record_ts"])


LATENESS_BANDS = [(3600, "on_time"), (6 * 3600, "1h_6h"), (24 * 3600, "6h_1d"), (3 * 24 * 3600, "1d_3d")]


def late_arrival_report(messages: DataFrame) -> DataFrame:
    p = _parsed(messages).withColumn("event_ts", event_time("timestamp")).where(F.col("event_ts").isNotNull())
    late = seconds_between("record_ts", "event_ts")
    band = F.lit("3d_plus")
    for limit, name in reversed(LATENESS_BANDS):
        band = F.when(late < limit, F.lit(name)).otherwise(band)
    return p.groupBy(F.to_date("record_ts").alias("arrival_date"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("records")
    )


def nearest_rank_percentiles(df: DataFrame, group: list[str], value: str, ps: dict[str, float],
                             coarse_width: float = 1.0) -> DataFrame:
    """Exact nearest-rank percentiles per group without sorting a group in one task.

    Level 1 counts values per coarse bucket and finds, for each percentile,
    the bucket holding rank ceil(p * n) and the rank left inside it.  Level 2
    counts the distinct values of only those buckets and picks the value at
    that rank.  Both levels are aggregations, so a hot group is combined
    map-side before it is shuffled.
    """
    d = df.select(*group, F.col(value).alias("v")).withColumn("cb", F.floor(F.col("v") / coarse_width))
    hist = d.groupBy(*group, "cb").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group).orderBy("cb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
    targets = []
    for name, p in ps.items():
        rank = F.greatest(F.ceil(F.col("total") * F.lit(p)), F.lit(1))
        t = hist.where((F.col("cum") >= rank) & (F.col("cum") - F.col("n") < rank)).select(
            *group, "cb", F.lit(name).alias("pname"), (rank - (F.col("cum") - F.col("n"))).alias("r")
        )
        targets.append(t)
    tg = targets[0]
    for t in targets[1:]:
        tg = tg.unionByName(t)
    vals = d.join(tg.select(*group, "cb").distinct(), [*group, "cb"], "left_semi").groupBy(*group, "cb", "v").agg(
        F.count(F.lit(1)).alias("n")
    )
    picks = vals.join(tg, [*group, "cb"])
    w2 = Window.partitionBy(*group, "pname").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picks = picks.withColumn("cum", F.sum("n").over(w2)).where(
        (F.col("cum") >= F.col("r")) & (F.col("cum") - F.col("n") < F.col("r"))
    )
    wide = picks.groupBy(*group).pivot("pname", list(ps)).agg(F.first("v"))
    return wide


def ingest_lag_profile(messages: DataFrame) -> DataFrame:
    p = _parsed(messages).withColumn("event_ts", event_time("timestamp")).where(F.col("event_ts").isNotNull())
    p = p.select(F.date_trunc("hour", "record_ts").alias("hour"), seconds_between("record_ts", "event_ts").alias("lag"))
    p = written_once(p, "lags")
    basic = p.groupBy("hour").agg(F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag"))
    pct = nearest_rank_percentiles(p, ["hour"], "lag", {"p50_lag": 0.5, "p99_lag": 0.99}, coarse_width=60.0)
    return basic.join(pct, "hour").select("hour", "records", "p50_lag", "p99_lag", "max_lag")


def corrupt_payload_report(messages: DataFrame) -> DataFrame:
    recs = distinct_records(messages).select(
        "topic", "partition", F.date_trunc("hour", "timestamp").alias("hour"),
        inspect_payload(F.make_valid_utf8(F.col("value").cast("string")))["payload_class"].alias("cls"),
    )
    return recs.groupBy("topic", "partition", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("cls") == k).alias(k) for k in ("ok", "missing", "unparseable", "mistyped")],
    )


def schema_drift_keys(messages: DataFrame, known=EVENT_FIELDS) -> DataFrame:
    recs = distinct_records(messages).select(
        "timestamp", inspect_payload(F.make_valid_utf8(F.col("value").cast("string")))["keys"].alias("keys")
    )
    k = recs.where(F.col("keys").isNotNull()).select(
        "timestamp", F.explode(F.array_distinct("keys")).alias("key_name")
    ).where(~F.col("key_name").isin(list(known)))
    return k.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
