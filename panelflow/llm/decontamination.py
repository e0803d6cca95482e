"""Search for benchmark passages in documents with an Aho-Corasick automaton.

Items are cut into blocks of half a window, and every window holds a whole block.
The automaton finds the blocks, and the windows around them are then looked up.
That takes a small part of the memory of an automaton over all windows, which
overlap.  Benchmarks too large for a worker are searched in parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.common import ALNUM_BYTES, map_texts, numbered, slices

WORD = re.compile(rb"[^ ]+")

#: An item, or a piece of one, as its name and its words.
Item = tuple[str, list[bytes]]

FOUND = "n_words long, hits array<struct<first: long, last: long, start: long, end: long>>, items array<string>"


def benchmark_parts(items: list[tuple[object, bytes | None]], size: int, max_bytes: int) -> list[list[Item]]:
    """The items with words, in parts of about ``max_bytes``.

    Long items are cut into pieces that overlap, so that each window of ``size``
    words lies in one of them.
    """
    parts: list[list[Item]] = []
    room = 0
    step = max(size, max_bytes // 32)
    for item, text in items:
        words = (text or b"").translate(ALNUM_BYTES).split()
        for at in range(0, max(1, len(words) - size + 1) if words else 0, step):
            piece = words[at:at + step + size - 1]
            if room <= 0:
                parts.append([])
                room = max_bytes
            parts[-1].append((str(item), piece))
            room -= sum(map(len, piece)) + len(piece)
    return parts


def digest(window: bytes) -> bytes:
    return blake2b(window, digest_size=16).digest()


class Passages:
    """The windows of ``size`` words of all items; a shorter item is one window."""

    def __init__(self, items: list[Item], size: int) -> None:
        block = (size + 1) // 2
        self.holders: dict[bytes, list[str]] = {}
        around: dict[bytes, set[tuple[int, int]]] = {}
        for name, words in items:
            length = min(size, len(words))
            for at in range(len(words) - length + 1):
                names = self.holders.setdefault(digest(b" ".join(words[at:at + length])), [])
                if name not in names[-1:]:
                    names.append(name)
                # The first block that starts in the window ends in it, too.
                first = -(-at // block) * block
                anchor = b" ".join(words[first:min(first + block, at + length)])
                around.setdefault(anchor, set()).add((first - at, length))
        # Bytes stand for characters (Latin-1), so that positions are byte offsets.
        # A blank on both sides keeps matches to whole words.
        self.blocks = ahocorasick.Automaton()
        for anchor, windows in around.items():
            self.blocks.add_word(f" {anchor.decode('latin-1')} ", (anchor.count(b" ") + 1, tuple(windows)))
        if around:
            self.blocks.make_automaton()

    def scan(self, text: bytes | None) -> tuple[int, list[dict[str, int]], list[str]]:
        """(words, hits, items found); a hit is a range of words and of bytes of the original text."""
        plain = (text or b"").translate(ALNUM_BYTES)
        words = plain.split()
        found = list(self.blocks.iter(f" {b' '.join(words).decode('latin-1')} ")) if words and self.holders else []
        if not found:
            return len(words), [], []
        ends = np.cumsum([len(w) + 1 for w in words])
        windows = set()
        for last, (n, around) in zip(np.searchsorted(ends, [end for end, _ in found]).tolist(), (value for _, value in found)):
            windows.update((last - n + 1 - back, length) for back, length in around)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        items: set[str] = set()
        for at, length in windows:
            if at >= 0 and at + length <= len(words):
                names = self.holders.get(digest(b" ".join(words[at:at + length])))
                if names:
                    change[at] += 1
                    change[at + length] -= 1
                    items.update(names)
        hit = (np.cumsum(change[:-1]) > 0).astype(np.int8)
        edges = np.flatnonzero(np.diff(hit, prepend=0, append=0)).tolist()
        spans = [m.span() for m in WORD.finditer(plain)] if edges else []
        hits = [{"first": a, "last": b - 1, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
        return len(words), hits, sorted(items)


def search(documents: DataFrame, items: list[Item], size: int) -> DataFrame:
    """(doc_id, n_words, hits, items) of every document, for one part of a benchmark."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passages = Passages(shared.value, size)
        for batch in batches:
            for pdf in slices(batch, "text"):
                found = [passages.scan(t) for t in pdf["text"]]
                yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "n_words": [x[0] for x in found],
                                    "hits": [x[1] for x in found], "items": [x[2] for x in found]})

    return map_texts(documents, run, FOUND)


def combined(found: DataFrame) -> DataFrame:
    """One row per ``doc_id`` from the results for several parts; hits that overlap or touch become one."""
    order = Window.partitionBy("doc_id").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = found.select("doc_id", F.inline("hits")).withColumn("apart", F.coalesce(F.col("first") > reach + 1, F.lit(True)))
    runs = ranges.withColumn("run", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    hits = (
        runs.groupBy("doc_id", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last", "start", "end"))).alias("hits"))
    )
    documents = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return documents.join(hits, "doc_id", "left").withColumn("hits", F.coalesce("hits", F.array()))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5,
                       max_part_bytes: int = 4_000_000, max_benchmark_bytes: int = 64_000_000) -> DataFrame:
    """Benchmark passages in every document.

    Columns: doc_id, n_words, n_hit (words inside an occurrence of a benchmark
    window), n_items, items_sha256, contaminated (``n_hit`` is at least
    ``min_percent`` of the words), spans (byte ranges in the original text).
    Words are runs of letters, digits and non-ASCII characters, lower-cased in
    A-Z.  Null texts have no words; items without words match nothing.
    Repeated rows give repeated results; other columns are left out.

    The documents are read once for each ``max_part_bytes`` of benchmark text, which
    bounds the memory of a Python worker.  The benchmark passes through the driver, so
    one over ``max_benchmark_bytes`` is refused.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text, and max_benchmark_bytes is {max_benchmark_bytes}")
    items = [(r[0], r[1] and bytes(r[1])) for r in benchmark.selectExpr("item_id", "cast(text as binary)").collect()]
    parts = benchmark_parts([(i, t) for i, t in items if i is not None], window_words, max_part_bytes)
    if len(parts) < 2:
        found = search(documents, parts[0] if parts else [], window_words)
    else:
        rows = numbered(documents.select("doc_id", "text"))
        texts = rows.select(F.col("row").alias("doc_id"), "doc.text")
        first, *others = [search(texts, part, window_words) for part in parts]
        each = combined(reduce(DataFrame.union, [first, *[o.where(F.size("hits") > 0) for o in others]]))
        found = rows.select("row", "doc.doc_id").join(each.withColumnRenamed("doc_id", "row"), "row").drop("row")
    n_hit = F.expr("aggregate(hits, 0L, (n, h) -> n + h.last - h.first + 1)")
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))).alias("contaminated"),
        F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))).alias("spans"),
    )
