"""Placement of documents on a weighted tree of regions, racks and shards.

Every shard draws an exponential number from a hash of the document id and its
own name, at a rate equal to its weight.  A rack's draw is the least of its
shards' draws and a region's the least of its racks', which makes them draws at
the summed weights.  A document descends to the least draw at each level.  A
changed or added shard alters only its own draws, so documents move only to or
from that shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 5) -> list[Shard]:
    """Equal shards 0 .. ``shards`` - 1, filling one rack and one region after the other."""
    return [Shard(i // (shards_per_rack * racks_per_region), i // shards_per_rack, i) for i in range(shards)]


def draw(key: Column, leaf: Shard) -> Column:
    """Exponential draw of one shard at the rate of its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(leaf.shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(float(leaf.weight))


def _least(columns: list[Column]) -> Column:
    return columns[0] if len(columns) == 1 else F.least(*columns)


def place(key: Column, tree: list[Shard]) -> Column:
    """Struct (draw, region, rack, shard) of the shard that ``key`` descends to."""
    regions: dict[int, dict[int, list[Column]]] = {}
    for leaf in tree:
        if leaf.weight > 0:
            chosen = F.struct(draw(key, leaf).alias("draw"), F.lit(leaf.region).alias("region"),
                              F.lit(leaf.rack).alias("rack"), F.lit(leaf.shard).alias("shard"))
            regions.setdefault(leaf.region, {}).setdefault(leaf.rack, []).append(chosen)
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")
    return _least([_least([_least(shards) for shards in racks.values()]) for racks in regions.values()])


def number_rows(rows: DataFrame, group: str, order: list[str], rows_per_block: int = 200_000) -> DataFrame:
    """Add ``slot``, gapless from 0 within ``group``, without gathering a group in one task.

    Rows are dealt to hash blocks of about ``rows_per_block`` and numbered in
    each; the blocks' counts give the offsets.
    """
    blocks = max(1, -(-rows.count() // rows_per_block))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    counts = dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_block").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within)).join(offsets, [group, "_block"])
        .withColumn("slot", (F.col("_before") + F.col("_row") - 1).cast("long")).drop("_block", "_row", "_before")
    )


def assign_shards(documents: DataFrame, tree: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, region, rack, shard, slot, grown_shard) for every document.

    ``size`` is the text's UTF-8 length plus 16 bytes for the id and offset.  A
    null text counts as empty.  ``grown_shard`` is the place in the tree
    ``grown``, null without one.  Rows with the same id share a shard and get
    slots of their own; other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        place(F.col("doc_id"), tree).alias("_at"),
        (place(F.col("doc_id"), grown)["shard"] if grown else F.lit(None).cast("int")).alias("grown_shard"),
    ).select("doc_id", "size", "text_crc32", "_at.region", "_at.rack", "_at.shard", "grown_shard")
    numbered = number_rows(placed, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "region", "rack", "shard", "slot", "grown_shard")
