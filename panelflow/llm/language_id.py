"""Language identification by known words first, character n-grams for the rest.

A word seen in training is scored by its relative frequency in each language.
An unseen word is scored by its longest character n-grams that training knows,
then by shorter ones.  A text gets the language with the best mean score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.common import map_texts

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """``entries`` maps a known word, or an n-gram in a tuple of one, to its row of ``scores``."""

    languages: list[str]
    entries: dict
    scores: np.ndarray
    longest: int


def learn_languages(labelled: DataFrame, texts_per_language: int = 4_000, words_per_language: int = 30_000,
                    grams_per_language: int = 20_000, longest: int = 5, penalty: float = 7.0) -> LanguageModel:
    """Word and n-gram frequencies per language from ``labelled`` (doc_id, text, lang).

    The model is fitted on a sample of about ``texts_per_language`` texts of
    each language and keeps the most frequent words and n-grams of each size,
    which bounds what is sent to the tasks.  A word beyond them counts as
    unseen.  ``penalty`` is the negative log10 frequency of an entry in a
    language that lacks it.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").count()
    sampled = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", F.lit("share")), F.col("count")) < texts_per_language
    )
    words = (
        sampled.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("entry"))
        .where(F.col("entry") != "").groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n"))
        .select("lang", F.lit(0).alias("size"), "entry", "n")
    )
    padded = F.concat(F.lit(" "), F.col("entry"), F.lit(" "))
    grams = words.select("lang", "n", padded.alias("padded"), F.explode(F.array(*map(F.lit, range(1, longest + 1)))).alias("size"))
    grams = (
        grams.where(F.length("padded") >= F.col("size"))
        .withColumn("start", F.explode(F.expr("sequence(1, length(padded) - size + 1)")))
        .groupBy("lang", "size", F.expr("substring(padded, start, size)").alias("entry")).agg(F.sum("n").alias("n"))
    )
    by_size = Window.partitionBy("lang", "size")
    kept = (
        words.unionByName(grams.select("lang", "size", "entry", "n"))
        .withColumn("score", F.log10(F.col("n") / F.sum("n").over(by_size)))
        .withColumn("rank", F.row_number().over(by_size.orderBy(F.desc("n"), "entry")))
        .where(F.col("rank") <= F.when(F.col("size") == 0, words_per_language).otherwise(grams_per_language))
        .select("lang", "size", "entry", "score").toPandas()
    )
    languages = sorted(kept["lang"].unique())
    column = {x: i for i, x in enumerate(languages)}
    keys = [w if s == 0 else (w,) for w, s in zip(kept["entry"], kept["size"])]
    entries: dict = {}
    for k in keys:
        entries.setdefault(k, len(entries))
    scores = np.full((len(entries), len(languages)), -penalty, dtype=np.float32)
    scores[[entries[k] for k in keys], [column[x] for x in kept["lang"]]] = kept["score"]
    return LanguageModel(languages, entries, scores, longest)


class WordRows(dict):
    """Word -> row of ``table``; unseen words get a row by back-off when first met.

    At most ``spare`` such rows are held; then they are forgotten and met anew.
    """

    def __init__(self, model: LanguageModel, spare: int = 200_000):
        super().__init__(model.entries)
        self.model, self.base, self.spare = model, len(model.scores), spare
        self.table = np.vstack([model.scores, np.zeros((spare + 1, len(model.languages)), np.float32)])
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        known, padded = self.model.entries, f" {word} "
        row = self.base + len(self.fresh)
        self.table[row] = 0
        for size in range(min(self.model.longest, len(padded)), 0, -1):
            found = [known[g] for i in range(len(padded) - size + 1) if (g := (padded[i:i + size],)) in known]
            if found:
                self.table[row] = self.model.scores[found].mean(axis=0)
                break
        self[word] = row
        self.fresh.append(word)
        return row

    def trim(self) -> None:
        for word in self.fresh:
            del self[word]
        self.fresh = []

    def mean_scores(self, words: list[str]) -> np.ndarray:
        """Mean log10 score of the words in each language."""
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), self.spare):
            part = words[i:i + self.spare]
            if len(self.fresh) + len(part) > self.spare:
                self.trim()
            total += self.table[list(map(self.__getitem__, part))].sum(axis=0, dtype=np.float64)
        return total / len(words)


def identify(texts: Iterable[str | None], rows: WordRows) -> Iterator[tuple[str, float]]:
    """(language, confidence) per text; confidence compares the languages' evidence, damped by text length."""
    for text in texts:
        words = LETTERS.findall(text.lower()) if text else []
        if not words or not rows.model.languages:
            yield UNDETERMINED, 0.0
            continue
        mean = rows.mean_scores(words)
        best = int(mean.argmax())
        yield rows.model.languages[best], float(1 / np.power(10.0, (mean - mean[best]) * len(words) ** 0.5).sum())


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents``.

    A text that is null or has no letter gives ``und`` with score 0, as every
    text does if nothing was learned.  Among equal languages the first by name
    wins.  Repeated rows give repeated results; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = WordRows(shared.value)
        for pdf in batches:
            found = list(identify(pdf["text"], rows))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    return map_texts(documents, run, "lang_pred string, score double", "string")
