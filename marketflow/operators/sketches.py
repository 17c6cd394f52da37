"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna aggregate; both merge partial sketches, so their results do
not depend on partitioning beyond their error bound.  Heavy hitters use its
frequent-items sketch, followed by an exact count of just the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def approx_distinct(c: Column | str, relative_sd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with the given relative standard deviation."""
    return F.approx_count_distinct(c, rsd=relative_sd)


def approx_quantiles(c: Column | str, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles; each returned value is an actual input
    value whose rank is within ``1 / accuracy`` of the target."""
    return F.percentile_approx(c, probabilities, accuracy)


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, exclude_below: float = 0.005) -> DataFrame:
    """Values whose share of rows is at least ``min_share``, with exact counts.

    Spark's frequent-items sketch names the candidates with bounded memory: with
    ``tracked`` counters, every value above one in ``tracked`` / 4 rows is among them.
    A second pass counts just those.  Values at or above the midpoint of
    ``exclude_below`` and ``min_share`` are reported: all true heavy hitters, none
    below ``exclude_below``.
    """
    k, tracked = int(2 / min_share), int(50 / min_share)
    vals = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull())
    top = vals.agg(F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top"))
    candidates = top.select(F.explode("top.item").alias(column))  # at most k rows
    n = vals.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    exact = vals.join(F.broadcast(candidates), column).groupBy(column).agg(F.count(F.lit(1)).alias("est_items"))
    threshold = (min_share + exclude_below) / 2
    return (exact.withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one")
            .where(F.col("est_items") >= F.col("_n") * F.lit(threshold))
            .select(column, "est_items"))
