"""Hidden Markov language model over words, with exact sequence likelihoods.

Frequent words are symbols of their own; all others share one symbol and are
told apart by their own corpus frequency.  Only the frequent words are sent to
the tasks.  The rest, however many, are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.common import map_texts, share_of_rows, slices
from panelflow.session import ensure_checkpoint_dir, written_once

#: The end of a text as a token; no word can hold white space.
END = b"\n"


def tokens(text: bytes | None) -> list[bytes]:
    """The words between ASCII white space, lower-cased in A-Z, and the end token."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def count_tokens(texts: DataFrame, max_entries: int = 500_000) -> DataFrame:
    """(word, c) over all rows of ``texts`` (text binary); tasks sum what they read before the shuffle."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for pdf in slices(batch, "text"):
                for text in pdf["text"]:
                    counts.update(tokens(text))
                if len(counts) > max_entries:
                    yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})

    return texts.select("text").mapInPandas(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """The frequent words with their counts, and the totals of the corpus.

    Symbol ``len(words)`` stands for every other word.
    """

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int

    def index(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words)}

    @property
    def rare_mass(self) -> float:
        """Denominator of a rare word's share among rare and unseen words."""
        return float(self.total - self.counts.sum() + self.distinct - len(self.words) + 1)


def frequent_words(counts: DataFrame, share: float) -> Vocabulary:
    """The words that make up at least ``share`` of all tokens; there can't be more than 1 / ``share`` of them."""
    totals = counts.agg(F.sum("c"), F.count(F.lit(1))).first()
    top = counts.where(F.col("c") >= share * (totals[0] or 0)).toPandas().sort_values(["c", "word"], ascending=[False, True])
    return Vocabulary([bytes(w) for w in top["word"]], top["c"].to_numpy(dtype=np.int64), totals[0] or 0, totals[1])


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_guess(vocabulary: Vocabulary, states: int, seed: int = 7) -> HiddenMarkovModel:
    """Corpus frequencies with a random tilt for each state, and states that tend to stay."""
    rng = np.random.default_rng(seed)
    freq = np.append(vocabulary.counts, vocabulary.rare_mass) + 0.0
    emit = freq * rng.uniform(0.5, 1.5, (states, len(freq)))
    move = np.full((states, states), 0.1 / max(states - 1, 1)) + np.eye(states) * (0.9 - 0.1 / max(states - 1, 1))
    return HiddenMarkovModel(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def by_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Layout that puts the sequences' first symbols side by side, then their second ones, and so on.

    Returns (sequences from the longest on, places, ranks, bounds): entry i of the
    layout is the symbol at ``places[i]`` and belongs to the sequence at
    ``ranks[i]``; step t lies between ``bounds[t]`` and ``bounds[t + 1]``.
    """
    order = np.argsort(-lengths, kind="stable")
    length, start = lengths[order], (np.cumsum(lengths) - lengths)[order]
    steps = np.arange(int(length[0]) if len(length) else 0)
    active = len(length) - np.searchsorted(length[::-1], steps, side="right")
    bounds = np.concatenate([[0], np.cumsum(active)])
    ranks = np.arange(bounds[-1]) - np.repeat(bounds[:-1], active)
    return order, start[ranks] + np.repeat(steps, active), ranks, bounds


def _forward(model: HiddenMarkovModel, emitted: np.ndarray, bounds: np.ndarray, alpha: np.ndarray | None = None) -> np.ndarray:
    """The scale of every entry, from its emission in each state; ``alpha`` receives the scaled states."""
    scale, ones, state = np.empty(len(emitted)), np.ones(len(model.start)), model.start
    for t, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        state = (state[:hi - lo] @ model.move if t else state) * emitted[lo:hi]
        s = np.dot(state, ones, out=scale[lo:hi])
        state /= s[:, None]
        if alpha is not None:
            alpha[lo:hi] = state
    return scale


def forward(model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log likelihood of each sequence, by the scaled forward recursion over all of them at once.

    ``symbols`` holds the sequences one after the other.
    """
    order, places, ranks, bounds = by_step(lengths)
    scale = _forward(model, np.ascontiguousarray(model.emit.T)[symbols[places]], bounds)
    likelihood = np.empty(len(lengths))
    likelihood[order] = np.bincount(ranks, np.log(scale), len(lengths))
    return likelihood


def expected_counts(model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray):
    """Log likelihood and Baum-Welch counts (first states, moves, emissions) of the sequences, by forward-backward."""
    _, places, _, bounds = by_step(lengths)
    symbols, k = symbols[places], len(model.start)
    emitted = np.ascontiguousarray(model.emit.T)[symbols]
    alpha = np.empty_like(emitted)
    scale = _forward(model, emitted, bounds, alpha)
    emitted /= scale[:, None]
    moves, beta = np.zeros((k, k)), np.ones((len(lengths), k))
    for t in range(len(bounds) - 2, -1, -1):
        lo, hi = bounds[t], bounds[t + 1]
        ahead = beta[:hi - lo] * emitted[lo:hi]
        alpha[lo:hi] *= beta[:hi - lo]
        if t:
            before = bounds[t - 1]
            moves += alpha[before:before + hi - lo].T @ ahead
            beta[:hi - lo] = ahead @ model.move.T
    first = alpha[:len(lengths)].sum(axis=0)
    return np.log(scale).sum(), first, moves * model.move, np.stack([np.bincount(symbols, alpha[:, i], model.emit.shape[1]) for i in range(k)])


def _encode(texts, index: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    rare = len(index)
    words = [tokens(t) for t in texts]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    get = index.get
    symbols = np.fromiter((get(w, rare) for ws in words for w in ws), dtype=np.int64, count=int(lengths.sum()))
    return symbols, lengths, words


def encoded_texts(texts: DataFrame, vocabulary) -> DataFrame:
    """(chosen, n, symbols) of every row of ``texts`` (chosen, text binary), written once for all steps that read them.

    Each task's texts come by length.  A step over many sequences at once takes as
    long as the longest, so long ones belong together.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = vocabulary.value.index()
        for batch in batches:
            for pdf in slices(batch, "text", 3_000_000):
                symbols, lengths, _ = _encode(pdf["text"], index)
                parts = np.split(symbols.astype("<i4"), np.cumsum(lengths)[:-1])
                yield pd.DataFrame({"chosen": pdf["chosen"].to_numpy(), "n": lengths, "symbols": [p.tobytes() for p in parts]})

    return written_once(texts.mapInPandas(run, "chosen boolean, n long, symbols binary").sortWithinPartitions("n"), "symbols")


def reestimate(texts: DataFrame, vocabulary, model: HiddenMarkovModel, smoothing: float = 0.01) -> tuple[HiddenMarkovModel, float]:
    """One Baum-Welch step over all rows of :func:`encoded_texts`; also their log likelihood under ``model``.

    Each task sums the expected counts of what it reads; Spark adds the tasks'
    sums per symbol.  What returns is one row per symbol and state.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(model)
    k, size = model.emit.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = shared.value
        sums = np.zeros((size + k + 2, k))
        for batch in batches:
            for pdf in slices(batch, "symbols", 2_000_000):
                symbols, lengths = np.frombuffer(b"".join(pdf["symbols"]), dtype="<i4"), pdf["n"].to_numpy()
                likelihood, first, moves, emissions = expected_counts(current, symbols, lengths)
                sums[:size] += emissions.T
                sums[size:size + k] += moves
                sums[size + k] += first
                sums[size + k + 1, 0] += likelihood
        at = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame({"symbol": at.astype(np.int32), **{f"s{i}": sums[at, i].astype(np.float32) for i in range(k)}})

    columns = [f"s{i}" for i in range(k)]
    summed = texts.select("n", "symbols").mapInPandas(run, "symbol int, " + ", ".join(f"{c} float" for c in columns))
    rows = summed.groupBy("symbol").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    total = np.zeros((size + k + 2, k))
    total[rows["symbol"].to_numpy(dtype=np.int64)] = rows[columns].to_numpy(dtype=float)
    counts = vocabulary.value.counts
    prior = np.append(counts, vocabulary.value.rare_mass) / (counts.sum() + vocabulary.value.rare_mass)
    emit = total[:size].T + smoothing * size * prior
    move, start = total[size:size + k] + smoothing, total[size + k] + smoothing
    better = HiddenMarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))
    return better, float(total[size + k + 1, 0])


def fit(texts: DataFrame, vocabulary, model: HiddenMarkovModel, least_gain: float) -> HiddenMarkovModel:
    """Baum-Welch steps over all rows of ``texts`` until one raises the log likelihood by ``least_gain`` a token or less."""
    before = -np.inf
    while True:
        model, likelihood = reestimate(texts, vocabulary, model)
        if likelihood - before <= least_gain * vocabulary.value.total:
            return model
        before = likelihood


def score_texts(documents: DataFrame, training: DataFrame, states: int = 8, frequent: float = 2e-6,
                first_texts: int = 2_000, first_steps: int = 10, least_gain: float = 0.001) -> DataFrame:
    """Log10 probability of every text of ``documents`` under a model of ``training``.

    ``training`` and ``documents`` have (doc_id, text).  All training texts are
    counted.  Words with at least the share ``frequent`` of the tokens are symbols
    of their own.  The states start from ``first_steps`` Baum-Welch steps on about
    ``first_texts`` texts; then steps over the whole corpus fit them, until one
    raises the log likelihood by no more than ``least_gain`` a token.

    Columns: doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one unigram model), score (hidden
    Markov model).  A null text is empty, and has the end token alone.  Repeated
    rows give repeated results; other columns are left out.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    corpus = training.selectExpr("doc_id", "cast(text as binary) as text")
    counts = count_tokens(corpus).checkpoint()
    known = frequent_words(counts, frequent)
    vocabulary = spark.sparkContext.broadcast(known)
    model = first_guess(known, states)
    n = corpus.select("doc_id").count()
    if n:
        chosen = share_of_rows(F.col("doc_id"), min(1.0, first_texts / n))
        corpus = encoded_texts(corpus.select(chosen.alias("chosen"), "text"), vocabulary)
        sample = written_once(corpus.where("chosen"), "first-symbols")
        for _ in range(first_steps):
            model, _ = reestimate(sample, vocabulary, model)
        model = fit(corpus, vocabulary, model, least_gain)
    shared = spark.sparkContext.broadcast(model)
    unigram = np.log10(np.append(known.counts, 0) + 1.0)
    denominator = float(np.log10(known.total + known.distinct + 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = vocabulary.value.index()
        rare = len(index)
        for batch in batches:
            by_length = batch.iloc[batch["text"].str.len().fillna(0).argsort(kind="stable")]
            for pdf in slices(by_length, "text", 3_000_000):
                symbols, lengths, words = _encode(pdf["text"], index)
                starts = np.cumsum(lengths) - lengths
                yield pd.DataFrame({
                    "doc_id": pdf["doc_id"].to_numpy(), "n_tokens": lengths,
                    "n_frequent": np.add.reduceat(symbols != rare, starts, dtype=np.int64),
                    "base": np.add.reduceat(unigram[symbols], starts) - lengths * denominator,
                    "states": forward(shared.value, symbols, lengths) / np.log(10),
                    "others": [b" ".join([w for w in ws if w not in index]) for ws in words],
                })

    scored = map_texts(
        documents, run, "n_tokens long, n_frequent long, base double, states double, others binary"
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare_words = scored.where(F.octet_length("others") > 0).select(
        "row", F.explode(F.split(F.col("others").cast("string"), " ")).alias("word")
    ).withColumn("word", F.col("word").cast("binary"))
    seen = rare_words.join(counts, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("c") + 1.0)).alias("gain"))
    n_others = F.col("n_tokens") - F.col("n_frequent")
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.drop("others").join(seen, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"), (F.col("base") + gain).alias("base_score"),
        (F.col("states") + gain - n_others * float(np.log10(known.rare_mass))).alias("score"),
    )
