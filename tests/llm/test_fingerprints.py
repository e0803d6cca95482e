from pyspark.sql import functions as F

from panelflow.llm.fingerprints import as_hex, blocks, fingerprint, likeness, near_documents, text_fingerprint, within_radius
from tests.llm.helpers_llm import ODD_TEXTS, documents, prose


def number(print_):
    return sum((int(v) % 2**64) << 64 * i for i, v in enumerate(print_))


def test_equal_texts_are_equal_and_edited_ones_closer_than_others(spark):
    texts = [prose(i, 300) for i in range(12)]
    edited = [t[:len(t) * 2 // 3] + texts[i - 1][:len(t) // 3] for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(t, t.upper(), e, texts[i - 1]) for i, (t, e) in enumerate(zip(texts, edited))], "a string, b string, c string, d string")
    prints = rows.select(*[text_fingerprint(F.col(c)).alias(c) for c in "abcd"])
    for r in prints.select(*[likeness(F.col("a"), F.col(c)).alias(c) for c in "bcd"]).collect():
        assert r.b == 1 and r.c > 0.65 > r.d


def test_odd_texts(spark):
    found = documents(spark, ODD_TEXTS + ["x" * 3_000_000]).select("text", text_fingerprint(F.col("text")).alias("f")).select(
        "text", "f", as_hex(F.col("f")).alias("hex")).collect()
    for r in found:
        assert list(r.f) == fingerprint((r.text or "").encode()).tolist() and len(r.hex) == 64
        assert r.text or set(r.hex) == {"0"}


def test_blocks_share_out_all_bits():
    for radius in range(16):
        masks = [number(m) for m in blocks(radius)]
        assert len(masks) == radius + 1 and sum(masks) == 2**256 - 1


def test_search_finds_exactly_what_lies_within_the_radius(spark):
    base = number(fingerprint(prose(1, 200).encode()))
    near = [base]
    for i in range(60):
        flipped = base
        for j in range(i % 13):
            flipped ^= 1 << (37 * i + 23 * j) % 256
        near.append(flipped)
    near = sorted(set(near))
    signed = [[(n >> 64 * i) % 2**64 - (2**64 if n >> 64 * i + 63 & 1 else 0) for i in range(4)] for n in near]
    prints = spark.createDataFrame([(s, i) for i, s in enumerate(signed)], "fingerprint array<long>, at int")
    for radius in (0, 3, 8):
        found = [(number(r.query), number(r.fingerprint), r.bits) for r in within_radius(prints.select("fingerprint"), prints, radius).collect()]
        expected = {(a, b, (a ^ b).bit_count()) for a in near for b in near if (a ^ b).bit_count() <= radius}
        assert len(found) == len(expected) and set(found) == expected


def test_counts_of_near_documents_include_copies_and_null_ids(spark):
    rows = documents(spark, ["one text here", "one text here", "ONE text here", None, "", prose(5, 90)])
    counted = near_documents(rows.select("doc_id", text_fingerprint(F.col("text")).alias("fingerprint")), F.col("doc_id") != 1).collect()
    assert {r.doc_id: r.n_near for r in counted} == {0: 2, 1: None, 2: 2, 3: 1, 4: 1, 5: 0}
