"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own shape, that of its neighbours and
the labels beside it.  The quality of a document is the mean probability of its
lines being good, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelflow.llm.common import averaged_fit, map_texts, slices

#: Byte classes counted in each line: upper case, lower case, digits, blanks, sentence ends, other marks, non-ASCII.
CLASSES = 7


def _byte_classes() -> np.ndarray:
    kind = np.full(256, 5, dtype=np.uint8)
    kind[65:91], kind[97:123], kind[48:58], kind[128:] = 0, 1, 2, 6
    kind[[9, 10, 11, 12, 13, 32]] = 3
    kind[[ord(c) for c in ".,;:?"]] = 4
    return kind


BYTE_CLASS = _byte_classes()
OWN = CLASSES + 5
FEATURES = 3 * OWN + 3


def line_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features per line, bytes per line, lines per text); a null text is one empty line."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    kind = BYTE_CLASS[data]
    counts = np.stack([np.add.reduceat(kind == c, starts, dtype=np.int32) for c in range(CLASSES)], axis=1).astype(float)
    counts[:, 3] -= 1
    split = [line.split() for t in texts for line in t.split(b"\n")]
    words = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    distinct = np.fromiter((len(set(ws)) for ws in split), dtype=np.int64, count=len(split))
    last = np.where(size > 0, kind[np.maximum(ends - 1, 0)], 3)
    own = np.column_stack([counts / np.maximum(size, 1)[:, None], np.log1p(size) / 5, np.log1p(words) / 4, last == 4, size == 0,
                           distinct / np.maximum(words, 1)])
    lines = np.fromiter((t.count(b"\n") + 1 for t in texts), dtype=np.int64, count=len(texts))
    first = np.zeros(len(size), dtype=bool)
    first[np.cumsum(lines)[:-1]] = True
    first[:1] = True
    final = np.roll(first, -1)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[final] = 0, 0
    return np.column_stack([own, before, after, first, final, np.ones(len(size))]), size, lines


def marginals(emission: np.ndarray, lines: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability of good per line, expected label pairs) by scaled forward-backward over all chains at once.

    ``emission`` is the log-odds of good per line; ``lines`` are the lengths of
    the chains, which lie one after the other; ``transition`` holds the log
    potentials of neighbouring labels.
    """
    order = np.argsort(-lines, kind="stable")
    length = lines[order]
    start = (np.cumsum(lines) - lines)[order]
    potential = np.exp(np.stack([-emission / 2, emission / 2], axis=1).clip(-50, 50))
    move, forward, pairs = np.exp(transition), np.empty_like(potential), np.zeros((2, 2))
    steps = int(length[0]) if len(length) else 0
    active = len(length) - np.searchsorted(length[::-1], np.arange(steps), side="right")
    for t in range(steps):
        at = start[:active[t]] + t
        f = potential[at] if t == 0 else (forward[at - 1] @ move) * potential[at]
        forward[at] = f / f.sum(axis=1, keepdims=True)
    good, backward = np.empty(len(emission)), np.ones((len(length), 2))
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        joint = forward[at] * backward[:n]
        good[at] = joint[:, 1] / joint.sum(axis=1)
        if t:
            after = potential[at] * backward[:n]
            both = forward[at - 1][:, :, None] * move * after[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = after @ move.T
            backward[:n] = b / b.sum(axis=1, keepdims=True)
    return good, pairs


def fit_chains(features: np.ndarray, lines: np.ndarray, labels: np.ndarray, ridge: float = 1e-3,
               steps: int = 250, rate: float = 0.1) -> np.ndarray:
    """Maximum likelihood by gradient ascent with adaptive steps; ``labels`` are per line."""
    w, m, v = (np.zeros(features.shape[1] + 4) for _ in range(3))
    inner = np.ones(len(labels), dtype=bool)
    inner[(np.cumsum(lines) - lines)] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1].astype(int), labels[at].astype(int)), 1)
    for k in range(1, steps + 1):
        good, pairs = marginals(features @ w[:-4], lines, w[-4:].reshape(2, 2))
        g = np.r_[features.T @ (labels - good), (seen - pairs).ravel()] / len(labels) - ridge * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w + rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return w


def learn_line_quality(labelled: DataFrame, rows_per_share: int = 2_500, chain_lines: int = 32) -> np.ndarray:
    """Weights fitted on ``labelled`` (doc_id, text, label 0/1), a sample of bounded size.

    Only whole documents have labels, so each line takes its document's.  Lines
    of long documents form several chains of ``chain_lines``.  Without rows all
    weights are zero.
    """

    def fit(pdf: pd.DataFrame) -> np.ndarray:
        x, _, lines = line_features(list(pdf["text"]))
        y = np.repeat(pdf["label"].to_numpy(), lines)
        cut = np.concatenate([np.diff(np.r_[np.arange(0, n, chain_lines), n]) for n in lines])
        return fit_chains(x, cut, y)

    rows = labelled.where("label is not null").selectExpr("doc_id", "cast(text as binary) as text", "label")
    w = averaged_fit(rows, fit, rows_per_share)
    return np.zeros(FEATURES + 4) if w is None else w


def score_line_quality(documents: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted, n_lines, n_bad_lines) for every document.

    ``score`` is the length-weighted mean probability of a good line.  A null or
    empty text is one empty line of weight one.  Repeated rows give repeated
    results; other columns are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pdf in slices(batch, "text", 4_000_000):
                x, size, lines = line_features(list(pdf["text"]))
                good, _ = marginals(x @ weights[:-4], lines, weights[-4:].reshape(2, 2))
                starts, mass = np.cumsum(lines) - lines, size + 1e-9
                score = np.add.reduceat(good * mass, starts) / np.add.reduceat(mass, starts)
                yield pd.DataFrame({
                    "doc_id": pdf["doc_id"].to_numpy(), "score": score.clip(0, 1), "predicted": (score >= threshold).astype(np.int32),
                    "n_lines": lines, "n_bad_lines": np.add.reduceat(good < 0.5, starts, dtype=np.int64),
                })

    return map_texts(documents, run, "score double, predicted int, n_lines long, n_bad_lines long")
