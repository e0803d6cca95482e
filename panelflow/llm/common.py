"""Column helpers and bounded fitting shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.session import written_once

#: ASCII white space: space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[ \\t-\\r]+"

#: Byte translation that lower-cases A-Z and blanks every ASCII character but letters and digits.
ALNUM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def word_array(text: Column) -> Column:
    """The words between runs of ASCII white space; no words for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it.

    Separate columns don't promise that: a filter on the result is moved below
    them and repeats their expressions.
    """
    return F.transform(F.array(value), body)[0]


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """Remainder of the CRC-32 of the id's text; the folds of held-out documents are cut by it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % modulus


def share_of_rows(key: Column, fraction: float) -> Column:
    """A repeatable choice of about ``fraction`` of the rows, by a hash of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1_000_000)) < F.lit(int(round(fraction * 1_000_000)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``max_rows`` labelled documents at most.

    The rows are chosen among the labels first.  That list is bounded by
    ``max_rows``, so it is broadcast and the texts are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    n = known.count()
    chosen = known.where(share_of_rows(F.col("doc_id"), min(1.0, max_rows / max(n, 1))))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def averaged_fit(rows: DataFrame, fit: Callable[[pd.DataFrame], np.ndarray], rows_per_share: int) -> np.ndarray | None:
    """Fit a convex model on equal random shares of ``rows`` in parallel and average the weights.

    ``rows`` needs a ``doc_id`` column.  A share holds about ``rows_per_share``
    rows, so no task grows with the sample.  None if there are no rows.
    """
    shares = max(1, round(rows.count() / rows_per_share))

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(pdf)], "weights": [fit(pdf.sort_values("doc_id")).tolist()]})

    fitted = (
        rows.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(shares)))
        .groupBy("share").applyInPandas(one, "n long, weights array<double>").collect()
    )
    if not fitted:
        return None
    return np.average([r.weights for r in fitted], axis=0, weights=[r.n for r in fitted])


def map_texts(documents: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str,
              text_type: str = "binary") -> DataFrame:
    """Apply ``run`` to batches of (doc_id, text); it returns doc_id and ``columns``.

    Ids travel as text, because pandas turns whole numbers into doubles next to a
    null.  They may be of any type and come back as they were.
    """
    kind = documents.schema["doc_id"].dataType
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast(text_type).alias("text"))
    return texts.mapInPandas(run, f"doc_id string, {columns}").withColumn("doc_id", F.col("doc_id").cast(kind))


def numbered(documents: DataFrame) -> DataFrame:
    """(doc, row): each row of ``documents`` with a text that names it, however Spark splits the table.

    Rows of a stored table are named by their place in its files.  Others are written
    once and read back.
    """
    try:
        place = documents.select(F.struct(*documents.columns).alias("doc"), "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return numbered(written_once(documents, "documents"))
    return place.select("doc", F.concat_ws("-", F.hex(F.xxhash64("file_path")), "row_index").alias("row"))


def slices(pdf: pd.DataFrame, column: str, max_bytes: int = 8_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch so that each part holds about ``max_bytes`` of ``column``, one row at least."""
    sizes = np.fromiter((len(x) if x is not None else 0 for x in pdf[column]), dtype=np.int64, count=len(pdf))
    part = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(pdf)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield pdf.iloc[lo:hi]
