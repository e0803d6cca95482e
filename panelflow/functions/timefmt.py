"""Event time text <-> typed time columns.

The producer writes times as ISO text in UTC with no offset, and leaves the
fraction out when the microseconds are zero.  Parsing checks the shape first,
because Spark's casts accept looser forms such as a bare year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS with an optional 1-6 digit fraction.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time(col) -> Column:
    """Timestamp text -> TIMESTAMP (UTC session), null unless a real date-time."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(c, F.lit(_TS_PATTERN)))


def iso_date(col) -> Column:
    """YYYY-MM-DD text -> DATE, null unless a real date."""
    c = _c(col)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def format_time(col) -> Column:
    """TIMESTAMP -> producer ISO text, without the fraction when it is zero."""
    c = _c(col)
    whole = F.pmod(F.unix_micros(c), F.lit(1_000_000)) == 0
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        whole, F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds, fractions kept."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def hour_of(col) -> Column:
    return F.date_trunc("hour", _c(col))


def parse_event_time(events):
    """Add event_ts, signup_day, last_day and days_since_signup to events."""
    return (
        events.withColumn("event_ts", event_time("timestamp"))
        .withColumn("signup_day", iso_date("signup_date"))
        .withColumn("last_day", iso_date("last_date"))
        .withColumn("days_since_signup", F.datediff(F.to_date("event_ts"), F.col("signup_day")))
    )


def format_event_time(df, columns: dict):
    """Render timestamp columns as producer text: ``{source: target}``."""
    for source, target in columns.items():
        df = df.withColumn(target, format_time(source))
    return df
