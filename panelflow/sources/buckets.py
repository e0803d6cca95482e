"""Stored tables in hash buckets, of which an update rewrites only those that it touches.

A write puts its buckets into a folder of their own.  Then a small list that says
where each bucket lies is replaced as a whole.  Readers thus see a write entirely or
not at all, and buckets that it doesn't touch keep their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.sources.stored import matching_paths, read_current, replace_table

PLACES = "bucket int, buckets int, folder string"
#: Columns by which :func:`upsert` deals rows out before a merge that keeps them.
DEALT_BY = ("bucket", "part")


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The bucket of a row by its key; rows whose keys differ only in type or in null may share one."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """The number of buckets that the table was made with; None before the first write."""
    first = read_current(spark, f"{path}/places", PLACES).first()
    return first and first.buckets


def read_buckets(spark: SparkSession, path: str, schema, chosen: Iterable[int] | None = None) -> DataFrame:
    """The rows of the table, or of the ``chosen`` buckets; no rows before the first write."""
    places = read_current(spark, f"{path}/places", PLACES).where("folder is not null")
    if chosen is not None:
        places = places.where(F.col("bucket").isin(list(chosen)))
    folders = [f"{path}/rows/{p.folder}/bucket={p.bucket}" for p in places.collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, path: str, keys: list[str], replaced: Iterable[int] | None = None, buckets: int = 64) -> None:
    """Make ``rows`` the content of the ``replaced`` buckets, or of the whole table.

    One job at a time may write to a table: a second one fails instead of undoing
    the first.
    """
    _replace(rows.withColumn("bucket", bucket_of(keys, buckets)).repartition(buckets, "bucket"), path, replaced, buckets)


def _replace(rows: DataFrame, path: str, replaced: Iterable[int] | None, buckets: int) -> None:
    spark, folder = rows.sparkSession, uuid.uuid4().hex
    rows.write.partitionBy("bucket").parquet(f"{path}/rows/{folder}")
    replaced = range(buckets) if replaced is None else set(replaced)
    filled = {int(p.rsplit("=", 1)[1]) for p in matching_paths(spark, f"{path}/rows/{folder}/bucket=*")}
    places = {p.bucket: p.folder for p in read_current(spark, f"{path}/places", PLACES).collect()}
    places |= {b: folder if b in filled else None for b in replaced}
    replace_table(spark.createDataFrame([(b, buckets, f) for b, f in places.items()], PLACES).coalesce(1), f"{path}/places")


def upsert(rows: DataFrame, path: str, keys: list[str], merge: Callable[[DataFrame], DataFrame], buckets: int = 64,
           keeps_deal: bool = False) -> None:
    """Bring ``rows`` into the table: ``merge`` makes one row of all that have the same key.

    Only the buckets that hold a key of ``rows`` are read and written.  ``buckets``
    counts for a new table; each should fit the memory of a few tasks.

    With ``keeps_deal``, ``merge`` groups by the columns ``DEALT_BY`` too and keeps them,
    which saves a second shuffle of all rows.
    """
    spark = rows.sparkSession
    known = bucket_count(spark, path)
    buckets = known or buckets
    if known or rows.isEmpty():
        touched = [r[0] for r in rows.select(bucket_of(keys, buckets)).distinct().collect()]
    else:
        # A new table is written as a whole, so nobody needs to know which buckets the rows fall into.
        touched = range(buckets)
    stored = read_buckets(spark, path, rows.schema, touched)
    together = stored.unionByName(rows)
    if keeps_deal:
        part = F.pmod(F.shiftright(F.xxhash64(*keys), 32), F.lit(16)).cast("int")
        dealt = together.withColumns({"bucket": bucket_of(keys, buckets), "part": part}).repartition(*DEALT_BY)
        _replace(merge(dealt).drop("part"), path, touched, buckets)
    else:
        write_buckets(merge(together), path, keys, touched, buckets)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of former contents, for the table's owner to remove once nobody reads them any more."""
    used = {p.folder for p in read_current(spark, f"{path}/places", PLACES).collect()}
    return [p for p in matching_paths(spark, f"{path}/rows/*") if p.rsplit("/", 1)[1] not in used]
