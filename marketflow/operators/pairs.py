"""Pairs of items that share a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Items of a group that one task pairs with as many others.
BLOCK = 1_000


def pairs_within(df: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """Every pair of different items of a group, once: ``group``, ``a`` and ``b`` with a < b.

    Groups and items that are NULL are left out; repeated rows count once.

    A group with more than ``block`` items is split into blocks, and each pair of
    blocks is a join key of its own.  So a very large group is paired by many tasks.
    """
    items = df.select(F.col(group).alias("_g"), F.col(item).alias("_i")).where("_g IS NOT NULL AND _i IS NOT NULL").distinct()
    sizes = items.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    dealt = items.join(sizes, "_g").select(
        "_g", "_i", F.ceil(F.col("_n") / block).cast("int").alias("_blocks")).withColumn(
        "_own", F.pmod(F.xxhash64("_i"), F.col("_blocks")).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select("_g", F.col("_i").alias("a"), F.col("_own").alias("_x"), each.alias("_y"))
    right = dealt.select("_g", F.col("_i").alias("b"), each.alias("_x"), F.col("_own").alias("_y"))
    return left.join(right, ["_g", "_x", "_y"]).where("a < b").select(F.col("_g").alias(group), "a", "b")
