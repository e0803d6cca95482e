"""Jobs over topic records, producer receipts and stream checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions.codec import decode_payload, parse_messages as parse
from panelflow.functions.timefmt import event_time
from panelflow.operators import topic
from panelflow.operators.topic import distinct_records
from panelflow.operators.upkeep import keyed_events
from panelflow.plans.common import table
from panelflow.plans.tables import stored_events, topic_events
from panelflow.schema import EVENT_KEY


def _messages(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "messages")


def _receipts(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "delivery_receipts")


def _checkpoints(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "checkpoint_offsets")


def decode_payloads(spark, tables_dir) -> DataFrame:
    return decode_payload(_messages(spark, tables_dir))


def parse_messages(spark, tables_dir) -> DataFrame:
    return parse(distinct_records(_messages(spark, tables_dir)))


def delivery_counts(spark, tables_dir) -> DataFrame:
    return topic.delivery_counts(_receipts(spark, tables_dir))


def delivery_failure_summary(spark, tables_dir) -> DataFrame:
    return topic.delivery_failure_summary(_receipts(spark, tables_dir))


def receipt_reconciliation(spark, tables_dir) -> DataFrame:
    return topic.receipt_reconciliation(_messages(spark, tables_dir), _receipts(spark, tables_dir))


def checkpoint_progress(spark, tables_dir) -> DataFrame:
    return topic.checkpoint_progress(_checkpoints(spark, tables_dir), _messages(spark, tables_dir))


def offset_gap_report(spark, tables_dir) -> DataFrame:
    return topic.offset_gap_report(_messages(spark, tables_dir))


def duplicate_message_report(spark, tables_dir) -> DataFrame:
    return topic.duplicate_message_report(_messages(spark, tables_dir))


def late_arrival_report(spark, tables_dir) -> DataFrame:
    return topic.late_arrival_report(_messages(spark, tables_dir))


def ingest_lag_profile(spark, tables_dir) -> DataFrame:
    return topic.ingest_lag_profile(_messages(spark, tables_dir))


def corrupt_payload_report(spark, tables_dir) -> DataFrame:
    return topic.corrupt_payload_report(_messages(spark, tables_dir))


def schema_drift_keys(spark, tables_dir) -> DataFrame:
    return topic.schema_drift_keys(_messages(spark, tables_dir))


def reconcile_messages_with_log(spark, tables_dir) -> DataFrame:
    ev = keyed_events(stored_events(spark, tables_dir).unionByName(topic_events(spark, tables_dir)))
    per_key = ev.groupBy(*EVENT_KEY).agg(
        F.max(F.col("source") == "log").alias("in_log"),
        F.max(F.col("source") == "messages").alias("in_msg"),
        F.min(event_time("timestamp")).alias("first_ts"),
    )
    return per_key.groupBy(F.to_date("first_ts").alias("event_date")).agg(
        F.count_if(F.col("in_log") & F.col("in_msg")).alias("both"),
        F.count_if(F.col("in_log") & ~F.col("in_msg")).alias("log_only"),
        F.count_if(~F.col("in_log") & F.col("in_msg")).alias("messages_only"),
    )


# Reference SQL (DuckDB, tables registered as views by name) for some of the jobs above.
DELIVERY_COUNTS_SQL = """
SELECT topic, "partition",
       count(*) FILTER (WHERE error IS NULL) AS delivered,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       min("offset") FILTER (WHERE error IS NULL) AS min_offset,
       max("offset") FILTER (WHERE error IS NULL) AS max_offset
FROM delivery_receipts GROUP BY topic, "partition"
"""

DELIVERY_FAILURE_SUMMARY_SQL = """
SELECT date_trunc('hour', acked_at) AS hour, error, count(*) AS failures
FROM delivery_receipts WHERE error IS NOT NULL GROUP BY 1, 2
"""

RECEIPT_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
a AS (SELECT DISTINCT topic, "partition", "offset" FROM delivery_receipts
      WHERE error IS NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL),
j AS (SELECT coalesce(r.topic, a.topic) AS topic, coalesce(r."partition", a."partition") AS "partition",
             r."offset" IS NOT NULL AS rec, a."offset" IS NOT NULL AS ack
      FROM r FULL OUTER JOIN a USING (topic, "partition", "offset"))
SELECT topic, "partition", count(*) FILTER (WHERE rec) AS records, count(*) FILTER (WHERE ack) AS acknowledged,
       count(*) FILTER (WHERE rec AND NOT ack) AS records_without_receipt,
       count(*) FILTER (WHERE ack AND NOT rec) AS receipts_without_record
FROM j GROUP BY 1, 2
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""
