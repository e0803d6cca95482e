"""Document fingerprints by weighted SimHash, and search for all that lie within a Hamming radius.

The terms of a text are its runs of eight bytes.  Every distinct term votes on
each bit with the sign of its hash and a weight that grows with the logarithm of
its count, so repeated lines don't drown the rest.

For the search a fingerprint is cut into one block more than the radius.  Two
fingerprints within the radius then agree in a block at least, so each is stored
once for every block, under that block's bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

#: Numbers of 64 bits that make up a fingerprint.
WORDS = 4
#: Bytes of a text whose terms are counted together.
PIECE = 1_000_000
SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") - 1


def terms(text: bytes) -> np.ndarray:
    """Every run of eight bytes as a number; a shorter text is filled up with zeros."""
    text = text.ljust(8, b"\0")
    found = np.empty(len(text) - 7, dtype="<u8")
    for at in range(min(8, len(found))):
        found[at::8] = np.frombuffer(text, "<u8", (len(text) - at) // 8, at)
    return found


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash of 64-bit numbers."""
    values = (values ^ np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(29)


def fingerprint(text: bytes) -> np.ndarray:
    """The bits for which the weights of the terms that set them outweigh the others; zero for an empty text."""
    votes, text = np.zeros((WORDS * 8, 8)), text.lower()
    for lo in range(0, len(text), PIECE):
        found, counts = np.unique(terms(text[lo:lo + PIECE + 7]), return_counts=True)
        weights = 1 + np.log(counts)
        for word in range(WORDS):
            octets = mixed(found, word).view(np.uint8).reshape(-1, 8)
            for i in range(8):
                votes[8 * word + i] += np.bincount(octets[:, i], weights, 256) @ SIGNS
    return np.packbits(votes > 0, axis=1, bitorder="little").ravel().view("<i8")


@pandas_udf(ArrayType(LongType()))
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t or b"") for t in texts])


def text_fingerprint(text: Column) -> Column:
    """Fingerprint of a text as an array of longs.

    Equal texts have equal fingerprints; case is ignored in A-Z.  Null and empty
    texts have the fingerprint zero.
    """
    return _fingerprints(text.cast("binary"))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[i]), 16, "0") for i in range(WORDS)]))


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, WORDS)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - distance(a, b) / F.lit(64.0 * WORDS)


def blocks(radius: int) -> list[list[int]]:
    """Masks (one signed 64-bit number a word) of ``radius`` + 1 blocks that share out all bits."""
    cuts = [64 * WORDS * i // (radius + 1) for i in range(radius + 2)]
    whole = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    words = [[mask >> 64 * i & 2**64 - 1 for i in range(WORDS)] for mask in whole]
    return [[w - 2**64 if w >= 2**63 else w for w in mask] for mask in words]


def _masked(value: list[Column], mask: list[int]) -> list[Column]:
    return [v.bitwiseAND(F.lit(m)) for v, m in zip(value, mask) if m]


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 8, spread: int = 16) -> DataFrame:
    """(query, fingerprint, bits, and the other columns of ``fingerprints``) for all pairs at most ``radius`` bits apart.

    Both tables have a column ``fingerprint`` without repeats or nulls;
    ``queries`` needs no other.  Each pair comes once, from the first block in
    which it agrees.  Fingerprints that share a block are dealt to ``spread`` tasks
    and the queries sent to each, so a large group of near copies is no single
    task's work.
    """
    if not 0 <= radius < 16:
        raise ValueError("blocks of less than 16 bits tell too few fingerprints apart")
    masks = blocks(radius)

    def stored(fingerprint: Column) -> Column:
        value = [fingerprint[i] for i in range(WORDS)]
        return F.explode(F.array(*[
            F.struct(F.lit(i).alias("block"), F.xxhash64(F.lit(i), *_masked(value, mask)).alias("key")) for i, mask in enumerate(masks)]))

    tables = fingerprints.select(F.struct("*").alias("found"), stored(F.col("fingerprint")).alias("at")).select(
        "found", "at.*", F.pmod(F.hash("found.fingerprint"), F.lit(spread)).alias("part"))
    asked = queries.select(F.col("fingerprint").alias("query"), stored(F.col("fingerprint")).alias("at")).select(
        "query", "at.*", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"))
    differing = [F.col("query")[i].bitwiseXOR(F.col("found.fingerprint")[i]) for i in range(WORDS)]
    first = F.lit(len(masks))
    for i, mask in reversed(list(enumerate(masks))):
        agree = F.lit(True)
        for part in _masked(differing, mask):
            agree &= part == 0
        first = F.when(agree, i).otherwise(first)
    bits = distance(F.col("query"), F.col("found.fingerprint"))
    return asked.join(tables, ["block", "key", "part"]).where((bits <= radius) & (F.col("block") == first)).select(
        "query", bits.alias("bits"), "found.*")


def near_documents(documents: DataFrame, asked: Column, radius: int = 8) -> DataFrame:
    """``documents`` (with a column ``fingerprint``) and ``n_near``, the number of others within ``radius`` bits.

    ``asked`` chooses the rows to search for among all rows; the others get null.
    Equal fingerprints are searched for once.
    """
    counted = documents.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.coalesce(asked, F.lit(False))).alias("asked"))
    near = within_radius(counted.where("asked").select("fingerprint"), counted.select("fingerprint", "copies"), radius)
    found = near.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("copies") - 1).alias("n_near"))
    marked = documents.withColumn("_asked", F.coalesce(asked, F.lit(False)))
    searched = marked.where("_asked").join(found, "fingerprint").select(*documents.columns, "n_near")
    return searched.unionByName(marked.where(~F.col("_asked")).select(*documents.columns, F.lit(None).cast("long").alias("n_near")))
