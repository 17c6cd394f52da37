"""Sharding by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays together.  Groups are
placed by descending size, each into the shard with the least room that still
holds it, found in a balanced tree of the shards' remaining capacities.

The number of groups grows with the corpus, so the driver never sees them
all.  Groups above a fixed fraction of a shard are placed one by one; their
number is bounded by that fraction.  The many small ones are first gathered by
hash into a fixed number of parcels, which are then placed like groups.
"""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketflow.llm.tables import read_table, text_of
from marketflow.operators.iterative import cut_lineage

#: A group over this fraction of a shard is placed on its own.
FRACTION = 1024
#: Parcels that hold the smaller groups, for each shard.
PARCELS = 512
#: Shards may exceed their share by this fraction before a group that would fit into one is split.
UNEVEN = 0.01
#: Parts of a shard that are numbered independently.
CELLS = 256


# ---------------------------------------------------------------------- packing of a bounded list

@dataclass
class _Node:
    """A node of a treap, ordered by (room, bin) and balanced by random weights."""

    key: tuple[int, int]
    weight: float
    left: "_Node | None" = None
    right: "_Node | None" = None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, high = _split(node.right, key)
        return node, high
    low, node.left = _split(node.left, key)
    return low, node


def _join(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.weight < high.weight:
        low.right = _join(low.right, high)
        return low
    high.left = _join(low, high.left)
    return high


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item.  Items go by descending size into the bin with the
    least remaining room that holds them; a new bin opens when none does.

    No item may exceed ``capacity``.  Equal sizes are taken in the given order,
    and of bins with equal room the one opened first is taken.
    """
    if sizes and max(sizes) > capacity:
        raise ValueError("an item is larger than a bin")
    weights, tree, opened, bins = random.Random(0), None, 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        low, high = _split(tree, (sizes[item], -1))
        if high is None:
            room, found = capacity, opened
            opened += 1
        else:
            tightest = high
            while tightest.left:
                tightest = tightest.left
            room, found = tightest.key
            _, high = _split(high, (room, found + 1))
        bins[item] = found
        left = (room - sizes[item], found)
        before, after = _split(_join(low, high), left)
        tree = _join(_join(before, _Node(left, weights.random())), after)
    return bins


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The bin of each item, for the smallest capacity found that needs no more
    than ``shards`` bins."""
    if not sizes:
        return []
    least = max(max(sizes), -(-sum(sizes) // shards))
    # With room for one more item than the mean, every item fits somewhere.
    most = -(-sum(sizes) // shards) + max(sizes)
    best = best_fit_decreasing(sizes, most)
    while least < most and most - least > sum(sizes) // (shards * 20_000):
        middle = (least + most) // 2
        bins = best_fit_decreasing(sizes, middle)
        if max(bins) < shards:
            best, most = bins, middle
        else:
            least = middle + 1
    return best


def pack_groups(items: list[tuple[int, int, int]], shards: int) -> list[int]:
    """The shard of each item (group, piece, size).

    The pieces of a group that fits into a shard's share stay together.  Only if that
    leaves the shards uneven are such groups split, as few as possible and small ones first.
    Items with a negative piece are packed on their own.
    """
    totals = Counter()
    for group, piece, size in items:
        if piece >= 0:
            totals[group] += size
    share = sum(size for *_, size in items) / shards
    pieces = Counter(group for group, piece, _ in items if piece >= 0)
    whole = sorted((g for g, n in pieces.items() if n > 1 and totals[g] <= share), key=lambda g: (totals[g], g))

    def packed(n_split: int) -> tuple[int, list[int]]:
        together = set(whole[n_split:])
        names = [(group, 0 if piece >= 0 and group in together else piece) for group, piece, _ in items]
        sizes, loads = Counter(), Counter()
        for name, (*_, size) in zip(names, items):
            sizes[name] += size
        bins = dict(zip(sizes, pack_evenly(list(sizes.values()), shards)))
        for name, size in sizes.items():
            loads[bins[name]] += size
        return max(loads.values(), default=0), [bins[name] for name in names]

    best = packed(0)
    if whole and best[0] > share * (1 + UNEVEN):
        least, most, split = 0, len(whole), packed(len(whole))
        enough = max(split[0], share * (1 + UNEVEN))
        if enough < best[0]:
            best = split
            while most - least > 1:
                middle = (least + most) // 2
                tried = packed(middle)
                if tried[0] <= enough:
                    best, most = tried, middle
                else:
                    least = middle
    return best[1]


# ---------------------------------------------------------------------- sharding of a table

def shard_documents(docs: DataFrame, shards: int, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal bytes.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus one, as a line of a text file takes), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard, counted from 0 without gaps.

    Rows with equal texts share a shard.  Only a group larger than a shard is dealt
    out over several, or one over half a shard if sizes would be uneven otherwise.  A
    missing text counts as an empty one.  Repeated rows and ids each keep a slot of
    their own.  An empty table gives an empty result.
    """
    content = text_of(text)
    rows = cut_lineage(docs.select(
        F.col(doc_id), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("_group"), F.xxhash64(F.col(doc_id)).alias("_deal")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // shards)

    # Large groups, measured in pieces when they exceed half a shard.
    groups = rows.groupBy("_group").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") > share // FRACTION).select(
        "_group", F.greatest(F.lit(1), F.when(F.col("bytes") > share // 2, F.ceil(F.col("bytes") * 64 / share))
                             .otherwise(1)).cast("int").alias("_pieces"))
    # At most shards * FRACTION rows, by the limit on their size.
    large = F.broadcast(cut_lineage(large))
    parcel = F.pmod("_group", F.lit(shards * PARCELS))
    placed = rows.join(large, "_group", "left").withColumns({
        "_item": F.when(F.col("_pieces").isNull(), parcel).otherwise(F.col("_group")),
        "_piece": F.coalesce(F.pmod("_deal", F.col("_pieces")), F.lit(-1)).cast("int")})

    items = placed.groupBy("_item", "_piece").agg(F.sum("size").alias("bytes")).orderBy("_item", "_piece").collect()
    bins = pack_groups([tuple(r) for r in items], shards)
    plan = rows.sparkSession.createDataFrame(
        [(r["_item"], r["_piece"], b) for r, b in zip(items, bins)], "_item long, _piece int, shard int")
    placed = placed.join(F.broadcast(plan), ["_item", "_piece"])

    # A shard's slots are numbered cell by cell, so no task sorts a whole shard.
    cell = placed.withColumn("_cell", F.pmod("_deal", F.lit(CELLS)).cast("int"))
    counts = cell.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("shard", "_cell", (F.sum("n").over(Window.partitionBy("shard").orderBy("_cell"))
                                               - F.col("n")).alias("_offset"))
    number = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(doc_id, "text_crc32"))
    return cell.withColumn("_number", number).join(F.broadcast(offsets), ["shard", "_cell"]).select(
        doc_id, "size", "text_crc32", "shard", (F.col("_offset") + F.col("_number") - 1).cast("long").alias("slot"))


def shard_corpus(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, for shards of nearly equal bytes that
    keep equal texts together."""
    placed = shard_documents(read_table(spark, source_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
