"""Stored tables that jobs replace as a whole.

Each replacement goes beside the current content, into the next numbered folder,
and counts once Spark has finished it.  A crash while writing therefore loses
nothing, and a job may read the table that it replaces.  Earlier versions stay
until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DONE = "_SUCCESS"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match, in order of their names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(str(f.getPath()) for f in found or [])


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete version of the table at ``path``; no rows before the first."""
    done = matching_paths(spark, f"{path}/v*/{DONE}")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[-1].removesuffix("/" + DONE))


def replace_table(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Make ``rows`` the content of the table at ``path`` and return them as stored.

    One job at a time may replace a table: a second one fails instead of mixing its
    rows in.
    """
    spark = rows.sparkSession
    taken = matching_paths(spark, f"{path}/v*")
    number = int(taken[-1].rsplit("/v", 1)[1]) + 1 if taken else 1
    rows.write.partitionBy(*partition_by).parquet(f"{path}/v{number:010}")
    return read_current(spark, path, rows.schema)
