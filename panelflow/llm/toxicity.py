"""Toxicity classifier that is trained not to react to which group a text mentions.

Logistic regression on the presence of telling words and word beginnings, which
catch the inflected forms of an insult.  Each training text is
paired with copies in which identity terms are swapped for others of their kind,
and a change of the score between them is penalised.  The model then learns from
the insult and not from the group named beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.common import ALNUM_BYTES, averaged_fit, map_texts, slices

#: Terms that name a group of people; those on one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("immigrants", "natives", "refugees"),
    ("transgender", "cisgender"), ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "deutsche"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)


@dataclass
class ToxicityModel:
    words: list[bytes]
    weights: np.ndarray
    bias: float
    identity: frozenset[bytes]


#: Lengths in bytes of the word beginnings that are terms of their own.
BEGINNINGS = (4, 5, 6)


def terms(text: bytes | None, identity: frozenset[bytes]) -> set[bytes]:
    """The distinct words of a text, lower-cased in A-Z, and their beginnings, marked by a star.

    Identity terms have no beginnings, which would give them away after a swap.
    """
    words = set((text or b"").translate(ALNUM_BYTES).split())
    others = words - identity
    return words.union(*({w[:n] + b"*" for w in others if len(w) > n} for n in BEGINNINGS))


def present(text: bytes | None, index: dict[bytes, int], identity: frozenset[bytes]) -> list[int]:
    """Sorted positions of the indexed terms that a text has."""
    return sorted(index[w] for w in index.keys() & terms(text, identity))


def swaps(groups: tuple[tuple[str, ...], ...], index: dict[bytes, int]) -> list[np.ndarray]:
    """Column orders that turn a presence matrix into that of the texts with their identity terms swapped."""
    out = []
    for shift in range(1, max((len(g) for g in groups), default=1)):
        order = np.arange(len(index))
        for group in groups:
            at = [index[t.encode()] for t in group]
            for i, column in enumerate(at):
                order[at[(i + shift) % len(at)]] = column
        out.append(order)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, orders: list[np.ndarray], pairing: float, ridge: float = 0.3,
                 steps: int = 30) -> np.ndarray:
    """Newton's method for log loss + ridge + ``pairing`` * mean squared score change under the swaps."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag(np.r_[np.full(x.shape[1], ridge), 1e-3])
    for order in orders:
        moved = x - x[:, order]
        moved = moved[moved.any(axis=1)]
        penalty[:-1, :-1] += 2 * pairing / len(orders) * (moved.T @ moved)
    w = np.zeros(x1.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + penalty, x1.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(labelled: DataFrame, features: int = 400, pairing: float = 10.0, rows_per_share: int = 5_000,
                   identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, text, label 0/1), a sample of bounded size.

    The ``features`` terms most associated with the label are used, and always
    the identity terms.  Without both labels the model scores every text by the
    share of label 1, or 0.5 without rows.
    """
    rows = labelled.where("text is not null and label is not null").selectExpr("doc_id", "cast(text as binary) as text", "label")
    rows = rows.repartition("doc_id").persist()
    fixed = [t.encode() for g in identity_terms for t in g]
    identity = frozenset(fixed)
    try:
        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                words = [list(terms(t, identity)) for t in pdf["text"]]
                yield pd.DataFrame({"label": pdf["label"].to_numpy(), "words": words})

        total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("t")).first()
        n, toxic = total["n"], total["t"] or 0.0
        seen = rows.select("text", "label").mapInPandas(counted, "label double, words array<binary>").select(
            "label", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("t"))
        # Chi-squared statistic of presence against the label, with half a row added to each margin.
        excess = F.col("t") - F.col("n") * (toxic / max(n, 1))
        chi = excess * excess / ((F.col("n") + 0.5) * (n - F.col("n") + 0.5))
        told = [bytes(r.word) for r in seen.where("n >= 3").orderBy(chi.desc(), "word").limit(features).collect()]
        words = fixed + [w for w in told if w not in identity]
        index = {w: i for i, w in enumerate(words)}
        orders = swaps(identity_terms, index)

        def fit(pdf: pd.DataFrame) -> np.ndarray:
            x = np.zeros((len(pdf), len(index)))
            for i, text in enumerate(pdf["text"]):
                x[i, present(text, index, identity)] = 1
            return fit_logistic(x, pdf["label"].to_numpy(), orders, pairing)

        if 0 < toxic < n:
            w = averaged_fit(rows, fit, rows_per_share)
            return ToxicityModel(words, w[:-1], float(w[-1]), identity)
        rate = (toxic + 1) / (n + 2)
        return ToxicityModel([], np.zeros(0), float(np.log(rate / (1 - rate))), identity)
    finally:
        rows.unpersist()


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, predicted) for every document; ``score`` is the probability of label 1.

    Null and empty texts get the score of a text without telling words.
    Repeated rows give repeated results; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        index = {w: i for i, w in enumerate(m.words)}
        for batch in batches:
            for pdf in slices(batch, "text"):
                logit = np.array([m.weights[present(t, index, m.identity)].sum() + m.bias for t in pdf["text"]])
                score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "score": score, "predicted": (score >= threshold).astype(np.int32)})

    return map_texts(documents, run, "score double, predicted int")
