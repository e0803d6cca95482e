"""Near-duplicate groups by SimHash, searched with the binary Golay code.

The 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  The perfect
Golay code maps a segment to the codeword within three bits of it; a segment and
its one-bit neighbours reach six codewords at most, and two segments at most two
bits apart always share one.  Three differing bits either leave a segment
untouched, and then the next one differs by two bits at most or the one after it
is untouched too, or they fall one to each segment, and then half of every
segment is untouched.  The keys cover both cases, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.common import map_texts, slices
from panelflow.operators.components import connected_components
from panelflow.session import ensure_checkpoint_dir

GENERATOR = 0xAE3
SEGMENTS = ((0, 23), (23, 23), (46, 18))


@cache
def golay_index() -> np.ndarray:
    """Number of the nearest codeword for each 23-bit value."""
    data = np.arange(4096, dtype=np.uint32)
    rest = data << 11
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ np.uint32(GENERATOR << (bit - 11)), rest)
    codewords = data << 11 | rest
    bits = 1 << np.arange(23, dtype=np.uint32)
    one = [int(b) for b in bits]
    errors = [0, *one]
    errors += [a | b for i, a in enumerate(one) for b in one[:i]]
    errors += [a | b | c for i, a in enumerate(one) for j, b in enumerate(one[:i]) for c in one[:j]]
    table = np.empty(1 << 23, dtype=np.uint16)
    for e in errors:
        table[codewords ^ np.uint32(e)] = data
    return table


def fingerprint(text: bytes, size: int = 3) -> int:
    """SimHash of the ``size``-word shingles of a text: a bit is set if over half the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) >= size:
        starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 100_000):
        part = hashes[lo:lo + 100_000]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) such that any two prints at most three bits apart share a key."""
    table, n = golay_index(), len(prints)
    parts = [(prints >> np.uint64(at)) & np.uint64((1 << width) - 1) for at, width in SEGMENTS]
    rows, keys = [], []
    for kind in range(3):
        exact, (_, width), near = parts[kind], SEGMENTS[(kind + 1) % 3], parts[(kind + 1) % 3].astype(np.uint32)
        flips = np.concatenate([[0], 1 << np.arange(width)]).astype(np.uint32)
        found = np.sort(table[near[:, None] ^ flips[None, :]], axis=1)
        fresh = np.ones(found.shape, dtype=bool)
        fresh[:, 1:] = found[:, 1:] != found[:, :-1]
        i, j = np.nonzero(fresh)
        rows.append(i)
        keys.append(np.uint64(kind) << np.uint64(60) | exact[i] << np.uint64(12) | found[i, j].astype(np.uint64))
    for choice in range(8):
        mask = 0
        for s, (at, width) in enumerate(SEGMENTS):
            half = width // 2
            mask |= (((1 << half) - 1) << at) if choice >> s & 1 else (((1 << (width - half)) - 1) << (at + half))
        mixed = (prints & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15)
        rows.append(np.arange(n))
        keys.append(np.uint64(3) << np.uint64(60) | np.uint64(choice) << np.uint64(57) | mixed >> np.uint64(7))
    return np.concatenate(rows), np.concatenate(keys)


def _tree(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join what lies within ``max_bits`` in one bucket: a spanning tree per component, not all pairs."""
    left = np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            for other in left[near].tolist():
                yield at, other
                queue.append(other)
            left = left[~near]


def links_by_key(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) between close prints, from rows (key, print) in the order of the keys."""
    carry = None
    for pdf in batches:
        key, prints = (pdf[c].to_numpy() for c in ("key", "print"))
        if carry is not None:
            key, prints = (np.concatenate([x, y]) for x, y in zip(carry, (key, prints)))
        if not len(key):
            continue
        last = np.searchsorted(key, key[-1])
        carry = (key[last:], prints[last:])
        yield from _bucket_links(key[:last], prints[:last], max_bits)
    if carry is not None:
        yield from _bucket_links(*carry, max_bits)


def _bucket_links(key: np.ndarray, signed: np.ndarray, max_bits: int) -> Iterator[pd.DataFrame]:
    if len(key) < 2:
        return
    prints = signed.view(np.uint64)
    cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
    size = np.diff(cuts)
    pair = cuts[:-1][size == 2]
    pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
    yield pd.DataFrame({"a": signed[pair], "b": signed[pair + 1]})
    for at, n in zip(cuts[:-1][size > 2].tolist(), size[size > 2].tolist()):
        found = list(_tree(prints[at:at + n], max_bits))
        if found:
            a, b = np.array(found).T
            yield pd.DataFrame({"a": signed[at + a], "b": signed[at + b]})


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, print) with the SimHash as a signed 64-bit number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pdf in slices(batch, "text"):
                prints = np.array([fingerprint(t or b"", shingle_words) for t in pdf["text"]], dtype=np.uint64)
                yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "print": prints.view(np.int64)})

    return map_texts(documents, run, "print long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits (three at
    most) are linked; component_id is the smallest doc_id reachable over links.
    Words are lower-cased in A-Z.  Null and blank texts have fingerprint zero and
    are linked by it.  Equal fingerprints are reduced to one before the search,
    so many copies cost no more than one.  Ids may be of any type that has an order;
    a group without any id has null as component_id.  Repeated rows give repeated
    results; other columns are left out.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find pairs that differ in three bits at most")
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    prints = fingerprints(documents, shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = pdf["print"].to_numpy()
            rows, keys = search_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": keys.view(np.int64), "print": values[rows]})

    links = (
        distinct.select("print").mapInPandas(keyed, "key long, print long")
        .repartition("key").sortWithinPartitions("key")
        .mapInPandas(lambda batches: links_by_key(batches, max_bits), "a long, b long")
    )
    linked = distinct.join(connected_components(links, "a", "b").withColumnRenamed("node", "print"), "print")
    smallest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = linked.join(smallest, "component").select("print", "component_id")
    named = distinct.join(groups, "print", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
