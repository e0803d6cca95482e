"""Costly steps run once for each row, and no task gets more than its part."""

import datetime as dt

from pyspark.sql import functions as F
from panelflow.operators.upkeep import clean_events, merge_events
from panelflow.plans.state import merge_into_event_table
from panelflow.sources.buckets import DEALT_BY
from panelflow.streaming.replays import joined_ranges
from tests.helpers import event, events_df

START = dt.datetime(2026, 2, 1)


def plan(df, kind="optimizedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def counted_reads(spark):
    """Made-up reads, and a count of how many of them were computed."""
    count = spark.sparkContext.accumulator(0)

    def noted(ratio):
        count.add(1)
        return ratio

    rows = [(f"u{i % 7}", f"s{i}", 1, "w", START + dt.timedelta(hours=i), "exit" if i % 3 else "complete", 0.3 if i % 3 else 0.95, 60,
             "search", "iOS", "2.0.0", "KR", False, True) for i in range(70)]
    reads = spark.createDataFrame(rows, "user_id string, session_id string, episode_index_in_session int, webtoon_id string, enter_ts timestamp, "
                                  "outcome string, scroll_ratio double, duration int, referrer string, device_type string, app_version string, "
                                  "country string, is_returning_episode boolean, thumbnail_clicked boolean")
    return reads.withColumn("scroll_ratio", F.udf(noted, "double").asNondeterministic()("scroll_ratio")), count


def counted_events(spark, source, rows):
    """The events with their source, and a count of how many of them were computed."""
    count = spark.sparkContext.accumulator(0)

    def noted(user):
        count.add(1)
        return user

    return events_df(spark, rows).withColumns({"user_id": F.udf(noted).asNondeterministic()("user_id"), "source": F.lit(source)}), count


def test_a_new_table_is_written_without_a_search_for_its_buckets(spark, scratch):
    rows, count = counted_events(spark, "log", [event(session_id=f"s{i}", event_type="enter") for i in range(800)])
    assert merge_into_event_table(spark, f"{scratch}/new", rows).count() == 800
    assert count.value < 1500


def test_merging_rows_dealt_by_bucket_needs_no_second_shuffle(spark):
    rows = events_df(spark, [event(event_type="enter")] * 2).withColumns({"source": F.lit("log"), "bucket": F.lit(1), "part": F.lit(2)})
    merged = merge_events(rows.repartition(*DEALT_BY), dealt_by=DEALT_BY)
    assert merged.count() == 1
    assert plan(merged, "executedPlan").count("Exchange") == 1


def test_repaired_fields_are_not_computed_again_by_the_filter(spark):
    clean, rejected = clean_events(events_df(spark, [event(event_type="enter")]))
    for rows in (clean, rejected):
        assert "Filter (size(rules#" in plan(rows)


def test_offsets_are_joined_across_stretches(spark):
    ranges = spark.createDataFrame([("t", 0, n, n) for n in [*range(35), *range(40, 61), 44]], "topic string, partition int, low long, high long")
    joined = joined_ranges(ranges, stretch=10)
    assert sorted(map(tuple, joined.collect())) == [("t", 0, 0, 34), ("t", 0, 40, 60)]
    assert "stretch" in plan(joined)
