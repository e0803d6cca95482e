"""Graph jobs: identity stitching, title PageRank and title co-reading similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.operators.components import connected_components
from panelflow.session import ensure_checkpoint_dir, written_once


def identity_components(usable: DataFrame) -> DataFrame:
    """Connected components of users linked by shared session ids.

    Each user of a session is linked to its smallest one, which gives one link
    per user and session however many share it.  The identity is the smallest
    user id.
    """
    members = usable.where("user_id is not null").select("user_id", "session_id").distinct()
    first = members.groupBy("session_id").agg(F.min("user_id").alias("first_user"))
    alone = members.select("user_id", F.col("user_id").alias("first_user"))
    links = members.join(first, "session_id").select("user_id", "first_user").unionByName(alone)
    labels = connected_components(links, "user_id", "first_user")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("identity"), "component_size")


def title_transitions(reads: DataFrame) -> DataFrame:
    """(from_title, to_title, transitions) between consecutive reads of a session."""
    r = reads.where(F.col("webtoon_id").isNotNull()).select(
        "user_id", "session_id", "episode_index_in_session", "webtoon_id"
    )
    nxt = r.select(
        "user_id", "session_id", (F.col("episode_index_in_session") - 1).alias("episode_index_in_session"),
        F.col("webtoon_id").alias("to_title"),
    )
    pairs = r.join(nxt, ["user_id", "session_id", "episode_index_in_session"])
    return pairs.groupBy(F.col("webtoon_id").alias("from_title"), "to_title").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def title_transition_rank(reads: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, unroll: int = 4) -> DataFrame:
    """PageRank over the title transition graph (self-loops left out).

    Titles that nothing follows spread their score evenly over all titles.  That only
    scales the scores, so the iteration leaves it out and the end result is divided
    by its sum.  ``unroll`` steps run between checkpoints, until no score moves by
    more than ``tolerance``; each step shrinks the change at least by ``damping``.
    """
    ensure_checkpoint_dir(reads.sparkSession)
    used = ["user_id", "session_id", "episode_index_in_session", "webtoon_id"]
    reads = written_once(reads.select(*used), "title_reads")
    edges = title_transitions(reads).where(F.col("from_title") != F.col("to_title"))
    out = edges.groupBy("from_title").agg(F.sum("transitions").alias("total"))
    links = edges.join(out, "from_title").select(
        "from_title", "to_title", (damping * F.col("transitions") / F.col("total")).alias("share")).checkpoint()
    titles = reads.where("webtoon_id is not null").select("webtoon_id").distinct()
    titles = titles.select("webtoon_id", F.lit(1.0).alias("score")).checkpoint()
    entry = titles.withColumn("score", F.lit(1 - damping))

    def step(scores: DataFrame) -> DataFrame:
        passed = links.join(scores, F.col("from_title") == F.col("webtoon_id")).select(
            F.col("to_title").alias("webtoon_id"), (F.col("score") * F.col("share")).alias("score"))
        return passed.unionByName(entry).groupBy("webtoon_id").agg(F.sum("score").alias("score"))

    scores, moved = titles, None
    while moved is None or moved > tolerance:
        for _ in range(unroll - 1):
            scores = step(scores)
        before = scores.checkpoint()
        scores = step(before).checkpoint()
        change = F.max(F.abs(F.col("score") - F.col("old"))) / F.sum("score")
        moved = scores.join(before.withColumnRenamed("score", "old"), "webtoon_id").agg(F.coalesce(change, F.lit(0.0))).first()[0]
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("webtoon_id", (F.col("score") / F.lit(total)).alias("score"))


def title_coreading_similarity(reads: DataFrame, k: int = 10) -> DataFrame:
    """Top-k titles per title by Jaccard similarity of their reader sets.

    Pairs of one reader's titles are counted as they arise, before any shuffle, so
    what is sent grows with the pairs of titles and not with the readers.
    """
    pairs = reads.where(F.col("webtoon_id").isNotNull()).select("user_id", "webtoon_id").distinct()
    a = pairs.select("user_id", F.col("webtoon_id").alias("title_a"))
    b = pairs.select("user_id", F.col("webtoon_id").alias("title_b"))
    shared = a.join(b, "user_id").where("title_a < title_b").groupBy("title_a", "title_b").agg(
        F.count(F.lit(1)).alias("shared"))
    readers = pairs.groupBy("webtoon_id").agg(F.count(F.lit(1)).alias("readers"))
    ra = readers.select(F.col("webtoon_id").alias("title_a"), F.col("readers").alias("ra"))
    rb = readers.select(F.col("webtoon_id").alias("title_b"), F.col("readers").alias("rb"))
    s = shared.join(ra, "title_a").join(rb, "title_b").withColumn(
        "similarity", F.col("shared") / (F.col("ra") + F.col("rb") - F.col("shared"))
    )
    both = s.select(
        F.col("title_a").alias("webtoon_id"), F.col("title_b").alias("other_title"), "shared", "similarity"
    ).unionByName(
        s.select(F.col("title_b").alias("webtoon_id"), F.col("title_a").alias("other_title"), "shared", "similarity")
    )
    w = Window.partitionBy("webtoon_id").orderBy(
        F.col("similarity").desc(), F.col("shared").desc(), F.col("other_title").asc()
    )
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("webtoon_id", F.col("rank").cast("int"), "other_title", F.col("shared").alias("shared_readers"),
                "similarity")
    )
