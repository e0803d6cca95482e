"""User, title and episode ids: ``user_<n>``, ``webtoon_<n>``, ``<webtoon_id>_ep_<n>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer without sign or leading zeros.
_NUMBER = "(0|[1-9][0-9]*)"


def user_no(user_id) -> Column:
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.when(c.rlike(f"^user_{_NUMBER}\\z"), F.substring(c, 6, 1 << 30).try_cast("bigint"))


def title_no(webtoon_id) -> Column:
    c = F.col(webtoon_id) if isinstance(webtoon_id, str) else webtoon_id
    return F.when(c.rlike(f"^webtoon_{_NUMBER}\\z"), F.substring(c, 9, 1 << 30).try_cast("bigint"))


def episode_no(episode_id, webtoon_id) -> Column:
    """n when episode_id is exactly webtoon_id followed by ``_ep_<n>``."""
    e = F.col(episode_id) if isinstance(episode_id, str) else episode_id
    w = F.col(webtoon_id) if isinstance(webtoon_id, str) else webtoon_id
    prefix = F.concat(w, F.lit("_ep_"))
    tail = F.substring(e, F.char_length(prefix) + 1, F.lit(1 << 30))
    return F.when(
        e.startswith(prefix) & tail.rlike(f"^{_NUMBER}\\z"), tail.try_cast("bigint")
    )


def compose_keys(df, user="user_no", title="title_no", episode="episode_no"):
    """Build user_id, webtoon_id and episode_id from their numbers."""
    return (
        df.withColumn("user_id", F.concat(F.lit("user_"), F.col(user).cast("string")))
        .withColumn("webtoon_id", F.concat(F.lit("webtoon_"), F.col(title).cast("string")))
        .withColumn("episode_id", F.concat(F.col("webtoon_id"), F.lit("_ep_"), F.col(episode).cast("string")))
    )


def split_keys(df):
    """Add user_no, title_no, episode_no and well_formed to rows with the three ids."""
    return (
        df.withColumn("user_no", user_no("user_id"))
        .withColumn("title_no", title_no("webtoon_id"))
        .withColumn("episode_no", episode_no("episode_id", "webtoon_id"))
        .withColumn(
            "well_formed",
            F.col("user_no").isNotNull() & F.col("title_no").isNotNull() & F.col("episode_no").isNotNull(),
        )
    )
