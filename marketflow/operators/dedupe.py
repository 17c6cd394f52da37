"""One row per key, chosen by a total order.

A row is chosen with ``min`` over a struct of ordering fields, which is an
ordinary aggregate: Spark combines it map-side before the shuffle, so exact
copies and hot keys collapse in the task that reads them and never pile up
in one reducer.  The same aggregate also runs as a streaming aggregation,
where its state is one struct per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def nulls_last(c: Column | str, name: str) -> list[Column]:
    """Two struct fields that sort ``c`` ascending with NULL after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull().alias(f"{name}__null"), c.alias(name)]


def smallest_first(columns: Sequence[str]) -> Column:
    """Struct ordering rows by ``columns`` left to right, ascending, NULL last."""
    fields: list[Column] = []
    for i, c in enumerate(columns):
        fields += nulls_last(F.col(c), f"c{i}")
    return F.struct(*fields)


def dedupe_smallest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key: the row whose other columns, compared left to
    right in table order, are smallest, NULL sorting last.

    Exact copies collapse; the result does not depend on arrival order or
    partitioning.  Column order and types are preserved.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    best = F.min(smallest_first(others)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.c{others.index(c)}").alias(c)
                        for c in df.columns])


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    carry: Sequence[str], count_as: str | None = None) -> DataFrame:
    """Top row per group under ``order`` (a list of struct fields, smallest
    first) and the ``carry`` columns of that row.

    ``order`` fields must be aliased; build descending or NULL-last orders
    with :func:`nulls_last` and negation.  With ``count_as`` the group's row
    count is returned too, from the same aggregation pass.
    """
    ordering = F.struct(*order, *[F.col(c).alias(f"carry__{c}") for c in carry])
    aggs = [F.min(ordering).alias("_top")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_top.carry__{c}").alias(c) for c in carry]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
