"""Fixed event schema and the value domains of the reading-event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 event fields, in the order the ingest job writes them.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("signup_date", T.StringType(), True),
        T.StructField("last_date", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("referrer", T.StringType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("app_version", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("webtoon_id", T.StringType(), True),
        T.StructField("episode_id", T.StringType(), True),
        T.StructField("episode_index_in_session", T.IntegerType(), True),
        T.StructField("scroll_ratio", T.DoubleType(), True),
        T.StructField("duration", T.IntegerType(), True),
        T.StructField("dropoff_position", T.DoubleType(), True),
        T.StructField("is_returning_episode", T.BooleanType(), True),
        T.StructField("thumbnail_clicked", T.BooleanType(), True),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Columns of a message-stream record (Kafka source layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# Value domains of the producer (exact spelling; case and spaces count).
EVENT_TYPES = ["enter", "scroll", "complete", "exit"]
REFERRERS = ["recommend", "search", "banner"]
DEVICE_TYPES = ["Android", "iOS", "Tablet", "Desktop"]
APP_VERSIONS = ["1.0.0", "1.2.3", "2.0.0"]
COUNTRIES = ["KR", "US", "JP", "TW", "TH", "ID", "VN", "FR", "ES", "DE"]

DOMAINS = {
    "event_type": EVENT_TYPES,
    "referrer": REFERRERS,
    "device_type": DEVICE_TYPES,
    "app_version": APP_VERSIONS,
    "country": COUNTRIES,
}

# A read completes when its scroll ratio reaches this value (as stored).
COMPLETE_THRESHOLD = 0.9
# Bounds of the measures on scroll and closing events.
RATIO_BOUNDS = (0.10, 1.00)
DURATION_BOUNDS = (30, 180)

# Fields that clean data never leaves null.
REQUIRED_FIELDS = [f for f in EVENT_FIELDS if f not in ("last_date", "dropoff_position")]

# Read key and event key.
READ_KEY = ["user_id", "session_id", "episode_index_in_session"]
EVENT_KEY = ["session_id", "episode_index_in_session", "event_type"]
