"""The ingest job: topic records -> parsed events -> appended micro-batches.

Source, sink, checkpoint and trigger come from the caller.  The writer gets
each micro-batch with its id; with a checkpoint, a restart resumes after the
last committed batch, and a writer that is idempotent per batch id (see
:func:`panelflow.sources.sinks.parquet_batch_writer`) makes a retried batch
replace its own rows.  JDBC appends stay at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelflow.functions.codec import COORDINATES, decode_payload, flatten_event, parse_event_json
from panelflow.functions.repair import repaired_event
from panelflow.operators.quality import broken_rules
from panelflow.schema import EVENT_FIELDS
from panelflow.sources.sinks import write_partitioned
from panelflow.sources.stored import replace_table
from panelflow.sources.tables import read_or_empty
from panelflow.streaming.replays import first_deliveries, remember


def microbatch_append(stream: DataFrame, writer, checkpoint: str, trigger: dict | None = None,
                      query_name: str | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``writer(batch_df, batch_id)`` in append mode."""
    w = stream.writeStream.foreachBatch(writer).outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def parse_stream(messages: DataFrame, keep=()) -> DataFrame:
    """decode -> parse -> flatten: one 18-field row per record."""
    decoded = decode_payload(messages, keep=list(keep))
    return flatten_event(parse_event_json(decoded), keep=list(keep))


def ingest_pipeline(messages: DataFrame, writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The whole job: parse every record and append it through ``writer``."""
    return microbatch_append(parse_stream(messages), writer, checkpoint, trigger, None)


def quarantine_split(messages: DataFrame) -> DataFrame:
    """Records with their parsed fields, payload text and broken row rules."""
    decoded = decode_payload(messages, keep=COORDINATES)
    parsed = parse_event_json(decoded)
    flat = parsed.select(*COORDINATES, "json_str", "data.*")
    rules = broken_rules()
    return flat.withColumn("rules", rules).withColumn("accepted", F.size("rules") == 0)


def ingest_with_quarantine(messages: DataFrame, accepted_writer, rejected_writer, written_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append valid events to the event table and the rest, with rules, to a quarantine.

    Accepted rows keep their record coordinates next to the 18 fields;
    quarantined rows hold coordinates, payload text, rules and the parsed
    session, type and time.

    A record delivered again (same topic, partition and offset) is written once,
    however old it is: ``written_path`` keeps the ranges of offsets written so far.
    A retried batch replaces its own rows there and in writers that are idempotent
    per batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, batch_id, written_path).persist()
        try:
            accepted_writer(fresh.where("accepted").drop("json_str", "rules", "accepted"), batch_id)
            rejected_writer(
                fresh.where(~F.col("accepted")).select(
                    *COORDINATES, F.col("json_str").alias("payload"), "rules", "session_id", "event_type", "timestamp"
                ),
                batch_id,
            )
            remember(fresh, batch_id, written_path)
        finally:
            fresh.unpersist()

    return microbatch_append(quarantine_split(messages), write, checkpoint, trigger)


def reprocess_quarantine(quarantine: DataFrame, events_path: str, left_path: str) -> DataFrame:
    """Repair quarantined records and append those without a broken rule to the event table.

    ``quarantine`` is the table that :func:`ingest_with_quarantine` writes.  The
    others are kept in ``left_path`` with the rules they still break.  Records
    repaired from micro-batch n form batch -1 - n of the event table, so a
    repeated run replaces its own rows.  Returns all records with their fields.
    """
    fields = quarantine.select(*COORDINATES, "payload", "ingest_batch", repaired_event(F.col("payload")).alias("event"))
    checked = fields.select(*COORDINATES, "payload", "ingest_batch", "event.*").withColumn("rules", broken_rules())
    repaired = F.size("rules") == 0
    fixed = checked.where(repaired).select(*COORDINATES, *EVENT_FIELDS, (-1 - F.col("ingest_batch")).alias("ingest_batch"))
    write_partitioned(fixed, events_path, "ingest_batch")
    left = replace_table(checked.where(~repaired).drop("ingest_batch"), left_path)
    stored = read_or_empty(quarantine.sparkSession, events_path, fixed.schema).where("ingest_batch < 0")
    columns = [*COORDINATES, "repaired", "rules", *EVENT_FIELDS]
    none = F.array().cast("array<string>")
    return stored.withColumns({"repaired": F.lit(True), "rules": none}).select(*columns).unionByName(
        left.withColumn("repaired", F.lit(False)).select(*columns))
