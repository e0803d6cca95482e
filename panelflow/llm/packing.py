"""Best-fit packing of documents into training sequences of several lengths.

Pieces are placed longest first into the open sequence that they leave fullest.
If none has room, the length that costs least per token is opened, judged by
how well the remaining pieces would fill it.  At the end each sequence shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.common import slices

WORD = re.compile(rb"[^ \t-\r]+")


def sequence_cost(length: int, attention: float = 1 / 16384, overhead: int = 16) -> float:
    """Relative cost of training on one sequence: linear in its length, plus attention, plus a fixed part."""
    return length + attention * length * length + overhead


def _cheapest(first: int, rest: list[int], capacities: Sequence[int]) -> int:
    """The capacity with the least cost per token when filled by ``first`` and the longest of ``rest`` that fit."""
    best = None
    for capacity in capacities:
        if capacity < first:
            continue
        used, hi = first, len(rest)
        while hi and used < capacity:
            i = bisect_left(rest, capacity - used + 1, 0, hi) - 1
            if i < 0:
                break
            used += rest[i]
            hi = i
        price = sequence_cost(capacity) / used
        if best is None or price < best[0]:
            best = (price, capacity)
    return best[1]


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, list[int]]]:
    """(capacity, indices of its pieces) per sequence; every length must be at most the largest capacity."""
    capacities = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    rest = sorted(lengths)
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    used: list[int] = []
    for i in order:
        n = lengths[i]
        rest.pop()
        at = bisect_left(room, (n, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = _cheapest(n, rest, capacities), len(bins)
            bins.append([])
            used.append(0)
        bins[b].append(i)
        used[b] += n
        if left > n:
            insort(room, (left - n, b))
    return [(capacities[bisect_left(capacities, u)], members) for u, members in zip(used, bins)]


def pieces(text: bytes, longest: int) -> list[tuple[int, int, bytes]]:
    """(first word, tokens, text) of the stretches of a text that hold ``longest`` tokens at most.

    The last stretch also holds the end-of-document token.
    """
    n = len(text.split())
    if n + 1 <= longest:
        return [(0, n + 1, text)]
    starts = [m.start() for m in WORD.finditer(text)]
    cuts = [0, *starts[longest::longest], len(text)]
    out = [(k * longest, min(longest, n - k * longest), text[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    first, last, rest = out[-1]
    if last < longest:
        out[-1] = (first, last + 1, rest)
    else:
        out.append((n, 1, b""))
    return out


def pack_documents(documents: DataFrame, capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
                   group_bytes: int = 8_000_000) -> DataFrame:
    """One row per training sequence, holding every token of every document once.

    Tokens are the words between ASCII white space plus one end token per
    document, so a null or empty text is one token.  A longer document than the
    largest capacity continues in further pieces.  Documents are packed where
    they lie, in groups of about ``group_bytes`` of text: no text is shuffled,
    memory stays bounded, and only a group's last sequences can end up short.

    Columns: sequence_id, capacity, n_tokens, padding, doc_ids, first_words and
    token_counts (one entry per piece), texts (the pieces' texts).  Repeated
    rows are packed as often as they occur; other columns are left out.
    """
    longest = max(capacities)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, group = TaskContext.get().partitionId(), 0
        for batch in batches:
            for pdf in slices(batch, "text", group_bytes):
                parts = [(d, *p) for d, t in zip(pdf["doc_id"], pdf["text"]) for p in pieces(t or b"", longest)]
                packed = best_fit([p[2] for p in parts], capacities)
                rows = []
                for k, (capacity, members) in enumerate(packed):
                    held = [parts[i] for i in members]
                    n = sum(p[2] for p in held)
                    rows.append((f"{task}-{group}-{k}", capacity, n, capacity - n, [p[0] for p in held],
                                 [p[1] for p in held], [p[2] for p in held],
                                 [p[3].decode("utf-8", "replace") for p in held]))
                group += 1
                yield pd.DataFrame(rows, columns=["sequence_id", "capacity", "n_tokens", "padding", "doc_ids",
                                                  "first_words", "token_counts", "texts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(
        run, "sequence_id string, capacity int, n_tokens int, padding int, doc_ids array<string>, first_words array<int>, "
             "token_counts array<int>, texts array<string>").withColumn("doc_ids", F.col("doc_ids").cast(f"array<{kind}>"))
