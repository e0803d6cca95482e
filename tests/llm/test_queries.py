"""Held-out folds and thresholds of the corpus queries."""

import zlib

import pytest
from pyspark.sql import functions as F

from panelflow.llm import queries


def fold(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


@pytest.mark.parametrize("query, modulus, held_out, threshold", [
    (queries.toxic_documents, 5, 0, 0.5), (queries.line_quality, 4, 2, 0.7), (queries.languages, 4, 2, None)])
def test_held_out_labels_do_not_change_a_score(spark, data_dir, scratch, query, modulus, held_out, threshold):
    source = data_dir + "/sf0.001"
    documents, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    apart = F.crc32(F.col("doc_id").cast("string")) % modulus == held_out
    # The held-out rows get wrong labels and languages, made up for the test.
    documents.withColumn("lang", F.when(apart, "xx").otherwise(F.col("lang"))).write.parquet(scratch + "/documents.parquet")
    labels.withColumns({c: F.when(apart, 1 - F.col(c)).otherwise(F.col(c)) for c in ("quality", "toxic")}).write.parquet(
        scratch + "/labels.parquet")
    before, after = ({r.doc_id: r for r in query(spark, folder).collect()} for folder in (source, scratch))
    assert len(before) == documents.count() and before.keys() == after.keys()
    for doc_id, r in before.items():
        assert r.held_out == (fold(doc_id, modulus) == held_out) and 0 <= r.score <= 1
        assert r.score == pytest.approx(after[doc_id].score, abs=1e-6)
        if threshold:
            assert r.predicted == (r.score >= threshold)
        else:
            assert r.lang_pred == after[doc_id].lang_pred
