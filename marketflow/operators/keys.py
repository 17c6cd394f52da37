"""Dense surrogate keys and ranks without a global sort into one partition.

Rows are range-partitioned on the order by Spark's range partitioner (sampled
boundaries), sorted within each partition and stored in the shared folder, so
that partition ids and row positions are fixed from then on.  A row's number
is its position in its partition plus the rows of all earlier partitions,
from a count with one row per partition.  Every later evaluation gives the
same numbers, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketflow.operators.iterative import cut_lineage

# monotonically_increasing_id puts the partition id in the upper 31 bits.
_POSITION_BITS = 33


def _ranged(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` in stored order, with each row's partition ``_part`` and position ``_index`` in it."""
    stored = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    return stored.withColumns({"_part": part, "_index": F.col("_pos") - F.shiftleft(part, _POSITION_BITS)}).drop("_pos")


def dense_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name`` = dense rank 1..N of ``key`` ascending (binary order).

    ``key`` must be unique in ``df`` (one row per key, as after cleaning).
    """
    return numbered(df, [key], name)


def numbered(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1..N, each row's place in the ascending order of the
    columns ``order`` (NULL first; rows that tie in all of them take any order)."""
    ranged = _ranged(df, *[F.col(c).asc() for c in order])
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so the offsets table is small and broadcast.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_index") + 1).cast("bigint")).drop("_part", "_offset", "_index")


def rank_within(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + the number of rows of the same ``group`` with a
    strictly larger ``value`` (rank with gaps, largest first; NULL values
    rank last).

    A row's position in its group is its position in the partition plus the
    rows of its group in earlier partitions.  Tied rows take the first
    position of their value, found by a map-side-combined aggregation.
    """
    ranged = _ranged(df, F.col(group).asc(), F.col(value).desc_nulls_last())
    stats = ranged.groupBy("_part", F.col(group)).agg(F.count(F.lit(1)).alias("_n"), F.min("_index").alias("_first"))
    # One row per partition and group in it, so adaptive execution decides whether to broadcast it.
    stats = stats.select(
        F.col("_part").alias("_sp"), F.col(group).alias("_sg"), "_first",
        (F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")).alias("_offset"))
    same = (F.col("_part") == F.col("_sp")) & F.col(group).eqNullSafe(F.col("_sg"))
    placed = ranged.join(stats, same).drop("_sp", "_sg").withColumn(
        "_in_group", F.col("_offset") + F.col("_index") - F.col("_first"))
    ties = placed.groupBy(F.col(group).alias("_g"), F.col(value).alias("_v")).agg(F.min("_in_group").alias("_tie"))
    out = placed.join(ties, F.col(group).eqNullSafe(F.col("_g")) & F.col(value).eqNullSafe(F.col("_v"))).drop("_g", "_v")
    return out.withColumn(name, (F.col("_tie") + 1).cast("int")).drop(
        "_offset", "_first", "_in_group", "_tie", "_part", "_index")
