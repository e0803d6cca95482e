"""Trie of the turns with which conversations begin, from vertical bitmaps.

Conversations are cut into shards of neighbouring ids.  In a shard every (position,
turn) has a bitmap of the conversations that hold it there.  Depth-first, a node's
bitmap meets those of the next position and gives its children, their sizes and
the conversations that end there.  Nodes of all shards with the same turns are then
added up.

Sums over subtrees need no walk over the merged trie.  A node belongs to its
smallest conversation, which then also owns all that follow on its own path.  So
each conversation knows from its first own depth on which turns it shares with a
smaller one, and a second pass over the shards adds that up for every node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.common import word_array
from panelflow.session import written_once

#: Conversations of a shard, and so the bits of a bitmap.
SHARD = 4096
ROOT = bytes(16)


class Node(NamedTuple):
    key: bytes
    parent: bytes | None
    depth: int
    members: int
    ended: int


def nodes(paths: list[list[bytes]]) -> Iterator[Node]:
    """The nodes of a shard; bit i of a bitmap stands for ``paths[i]``, a list of turns."""
    postings: dict = defaultdict(int)
    ends: dict = defaultdict(int)
    for i, path in enumerate(paths):
        ends[len(path)] |= 1 << i
        for depth, turn in enumerate(path):
            postings[depth, turn] |= 1 << i
    stack = [(ROOT, None, 0, (1 << len(paths)) - 1)]
    while stack:
        key, parent, depth, members = stack.pop()
        ended = members & ends.get(depth, 0)
        yield Node(key, parent, depth, members, ended)
        rest = members ^ ended
        while rest:
            turn = paths[lowest(rest)][depth]
            child = members & postings[depth, turn]
            stack.append((blake2b(key + turn, digest_size=16).digest(), key, depth + 1, child))
            rest ^= child


def lowest(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def positions(bitmap: int) -> np.ndarray:
    """The set bits, in order."""
    octets = np.frombuffer(bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), dtype=np.uint8)
    return np.flatnonzero(np.unpackbits(octets, bitorder="little"))


def turn_lists(pdf: pd.DataFrame) -> list[list[bytes]]:
    """Each conversation's turns as keys of 16 bytes."""
    joined = [np.column_stack([a, b]).astype("<i8").tobytes() for a, b in zip(pdf["a"], pdf["b"])]
    return [[turns[i:i + 16] for i in range(0, len(turns), 16)] for turns in joined]


def in_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for lo in range(0, len(pdf), SHARD):
            yield pdf.iloc[lo:lo + SHARD]


def shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of each shard with the ids that end there, in order and joined by commas."""
    for pdf in in_shards(batches):
        ids = pdf["conv_id"].to_numpy()
        yield pd.DataFrame(
            [(n.key, n.parent, n.depth, int(ids[lowest(n.members)]), n.members.bit_count(),
              ",".join(map(str, ids[positions(n.ended)].tolist())) if n.ended else None) for n in nodes(turn_lists(pdf))],
            columns=["key", "parent", "depth", "conv_id", "n_convs", "ends"])


def shard_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For the shared nodes of each shard, the leaves and the repeated words that its conversations add to their subtrees.

    ``own`` is the depth from which on no smaller conversation has the same turns,
    ``alone`` that from which on no other has, and ``leaf`` says whether nothing
    follows the conversation's end, and it is the smallest to end there.
    """
    for pdf in in_shards(batches):
        paths = [turns[:max(alone - 1, 0)] for turns, alone in zip(turn_lists(pdf), pdf["alone"])]
        leaf = pdf["leaf"].to_numpy(dtype=np.int64)
        repeated = []
        for words, own in zip(pdf["words"], pdf["own"]):
            # Entry d: words of the turns from depth d up to the first own one; the root has no turn.
            shared = np.concatenate([[0], words])[:own]
            repeated.append(np.cumsum(shared[::-1])[::-1])
        rows = []
        for n in nodes(paths):
            members = positions(n.members)
            saved = sum(int(repeated[i][n.depth]) for i in members if n.depth < len(repeated[i]))
            rows.append((n.key, int(leaf[members].sum()), saved))
        yield pd.DataFrame(rows, columns=["key", "n_leaves", "saved_tokens"])


def list_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each key's lists, joined by commas; rows come by key and in order, and are hashed as they pass."""
    current, digest = None, sha256()
    for pdf in batches:
        done = []
        for key, ends in zip(pdf["key"], pdf["ends"]):
            if key != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "ends_sha256"])


def turns_by_conversation(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, a, b, words): for each conversation two hashes and the number of words of its turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                    F.size(word_array(F.col("text"))).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    ordered = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return ordered.select("conv_id", "at.a", "at.b", "at.words")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, spread: int = 16) -> DataFrame:
    """One row for every distinct sequence of first turns of ``turns`` (conv_id, turn, role, text), the empty one included.

    ``conversations`` (conv_id) may name further conversations, without turns.
    Members of a node are the conversations that begin with it.

    Columns: conv_id (the smallest member), depth (number of turns), parent_conv_id
    (the smallest member of the node one turn shorter, null for the root), n_convs
    (members), n_children, n_leaves (nodes without children in the subtree, the node
    itself included), saved_tokens (words that needn't be read again if members share
    them: over the subtree, the members but one times the words of the last turn)
    and ends_sha256 (SHA-256 of the ids that end there, ascending, joined by commas).

    Turns are ordered by ``turn``, null first, and equal numbers by a hash of role
    and text; repeated rows are turns of their own.  A null role or text is empty.
    Rows without conv_id are left out, as are other columns.  No conversation gives
    no row.  The turns of one conversation are held in memory at once, as hashes.
    """
    whole = written_once(turns_by_conversation(turns, conversations), "turns")
    parts = written_once(
        whole.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInPandas(
            shard_nodes, "key binary, parent binary, depth long, conv_id long, n_convs long, ends string"), "shard-nodes")
    merged = parts.groupBy("key").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    trie = written_once(merged.join(children, "key", "left").fillna(0, "n_children"), "trie")

    never = F.lit(2**31 - 1)
    owners = trie.groupBy("conv_id").agg(
        F.min("depth").alias("own"), F.min(F.when(F.col("n_convs") == 1, F.col("depth"))).alias("alone"),
        F.max(F.col("n_children") == 0).alias("leaf"))
    shared = whole.join(owners, "conv_id", "left").select(
        "a", "b", "words", F.coalesce("own", never).alias("own"), F.coalesce("alone", never).alias("alone"),
        F.coalesce("leaf", F.lit(False)).alias("leaf"))
    sums = shared.mapInPandas(shard_sums, "key binary, n_leaves long, saved_tokens long").groupBy("key").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = parts.where("ends is not null").select("key", "ends", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("first"))
    digests = ends.repartition("key").sortWithinPartitions("key", "first").mapInPandas(list_digests, "key binary, ends_sha256 string")

    # Many nodes may have the same parent, so parents with several members are sent to several tasks.
    # All others have the member of their child.
    parents = trie.where("n_convs > 1").select(
        F.col("key").alias("parent"), F.col("conv_id").alias("above"), F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"))
    alone = F.col("n_convs") == 1
    return (
        trie.withColumn("part", F.pmod(F.hash("key"), F.lit(spread))).join(parents, ["parent", "part"], "left")
        .join(sums, "key", "left").join(digests, "key", "left")
        .select(
            "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
            F.when(alone, F.lit(1)).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"),
            F.when(alone, F.lit(0)).otherwise(F.col("saved_tokens")).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )
