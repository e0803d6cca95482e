"""Ids that pandas would change, and rows without one, in every operator that runs Python."""

import pytest

from panelflow.llm import decontamination, hidden_markov, language_id, line_crf, packing, simhash, toxicity
from panelflow.llm.common import labelled_sample, numbered
from panelflow.llm.line_dedup import drop_repeated_lines
from tests.llm.helpers_llm import prose

BIG = 2**53 + 1


@pytest.mark.parametrize("kind, ids", [("long", [BIG, None, 3, 4]), ("string", ["b", None, "0003", "4"])])
def test_ids_come_back_unchanged(spark, kind, ids):
    texts = [prose(i, 60) for i in range(4)]
    docs = spark.createDataFrame([(i, t, "en", n % 2) for n, (i, t) in enumerate(zip(ids, texts))], f"doc_id {kind}, text string, lang string, label int")
    items = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    labels = docs.select("doc_id", "label")
    sample = labelled_sample(docs, labels, "label", 10)
    found = {
        "language": language_id.predict_language(docs, language_id.learn_languages(docs)),
        "likelihood": hidden_markov.score_texts(docs, docs, states=2, frequent=0.01, first_texts=4, first_steps=1),
        "toxicity": toxicity.score_toxicity(docs, toxicity.learn_toxicity(sample)),
        "lines": line_crf.score_line_quality(docs, line_crf.learn_line_quality(sample)),
        "benchmark": decontamination.find_contamination(docs, items),
        "groups": simhash.near_duplicates(docs),
    }
    for name, rows in found.items():
        assert rows.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
        assert sorted((r.doc_id for r in rows.collect()), key=repr) == sorted(ids, key=repr), name
    packed = [i for r in packing.pack_documents(docs).collect() for i in r.doc_ids]
    assert sorted(packed, key=repr) == sorted(ids, key=repr)


def test_groups_are_named_by_their_smallest_id(spark):
    text = prose(1, 50)
    docs = spark.createDataFrame([("z", text), (None, text), ("k", text + " "), ("a", prose(2, 50)), (None, prose(3, 50))], "doc_id string, text string")
    assert sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=repr) == sorted(
        [("z", "k"), (None, "k"), ("k", "k"), ("a", "a"), (None, None)], key=repr)


def test_rows_keep_their_names_when_the_table_is_split_otherwise(spark, scratch):
    # Two copies of every text, so that a changed name would cut other documents.
    rows = [(None if i % 5 == 0 else i, prose(i % 40, 120)) for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(scratch + "/docs")
    docs = spark.read.parquet(scratch + "/docs")
    named, cut = numbered(docs), drop_repeated_lines(docs)
    before = sorted(map(tuple, named.select("row", "doc.text").collect()))
    assert len({row for row, _ in before}) == 80
    kept = {}
    for splits in ("1", "16"):
        spark.conf.set("spark.sql.files.minPartitionNum", splits)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k" if splits == "16" else "128m")
        try:
            assert sorted(map(tuple, named.select("row", "doc.text").collect())) == before
            kept[splits] = sorted(map(repr, cut.collect()))
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert kept["1"] == kept["16"] and sum("removed_lines=0" in r for r in kept["1"]) == 40
