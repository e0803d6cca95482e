"""Shared inputs of the jobs: tables, usable events, reads and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators.events import read_facts, usable_events
from panelflow.operators.sessions import reads_with_attributes, session_attributes, session_summary
from panelflow.session import use_utc
from panelflow.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def event_log(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "event_log")


def usable(spark, tables_dir, distinct: bool = False) -> DataFrame:
    return usable_events(event_log(spark, tables_dir), distinct=distinct)


def reads(spark, tables_dir) -> DataFrame:
    """Reads with the read's own flags and signup date."""
    return read_facts(usable(spark, tables_dir))


def attributes(spark, tables_dir) -> DataFrame:
    return session_attributes(usable(spark, tables_dir))


def attributed_reads(spark, tables_dir) -> DataFrame:
    """Reads with their session's referrer, device, version and country."""
    return reads_with_attributes(usable(spark, tables_dir))


def sessions(spark, tables_dir) -> DataFrame:
    return session_summary(attributed_reads(spark, tables_dir))
