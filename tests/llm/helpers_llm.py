"""Rows for the corpus tests.  All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, label string, doc string, score int"


def documents(spark, texts, start=0, schema=SCHEMA):
    """Documents with null, clashing and extra columns beside the text."""
    rows = [(start + i, t, None, None, None, "x", None, "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def prose(seed, words, vocabulary=400):
    """Invented words in sentences, several to a line."""
    r = random.Random(seed)
    parts = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "za"]
    names = ["".join(r.choice(parts) for _ in range(r.randint(1, 4))) for _ in range(vocabulary)]
    out = []
    for i in range(1, words + 1):
        out.append(r.choice(names) + (".\n" if i % 30 == 0 else ". " if i % 10 == 0 else " "))
    return "".join(out).strip()


ODD_TEXTS = [None, "", "   \n\t ", "\n\n", "one", "é ß 漢字 ½", "a b", "12 345 !!!", "x" * 50_000]
