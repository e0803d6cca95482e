"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC; dates and hours are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; streams keep
    their checkpoints and sinks there, and long lineages are cut there.  Only a
    local session without that setting gets a folder of its own.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="panelflow-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    path = base.rstrip("/") + f"/panelflow/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """The same rows read back from the work folder, for plans that use them several times.

    Unlike ``checkpoint()``, this computes them only once.
    """
    path = work_dir(rows.sparkSession, name) + "/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, as :func:`work_dir` does."""
    if not spark.sparkContext.getCheckpointDir():
        work_dir(spark, "init")
