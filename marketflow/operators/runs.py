"""Runs of consecutive rows with the same state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from marketflow.operators.keys import numbered


def runs(df: DataFrame, group: str, order: Sequence[str], state: Sequence[str]) -> DataFrame:
    """One row per run: rows of a ``group`` that follow each other in the order of
    the columns ``order`` and agree in all ``state`` columns (NULL equals NULL).

    The columns are ``group``, ``run`` (1, 2, ... within the group), the ``state``
    columns, ``since`` and ``until`` (the first order column at the run's first row
    and at that of the group's next run, NULL for the last one) and ``rows``.

    Rows are numbered over the whole table in the order of group and ``order``, and
    each is compared with the row of the number before it.  So the work is spread by
    row number, and a group that holds most rows is no burden for a single task.
    """
    at, same = order[0], F.struct(*state)
    rows = numbered(df.select(group, *order, *[c for c in state if c not in order]), [group, *order], "_n")
    before = rows.select((F.col("_n") + 1).alias("_n"), F.struct(F.col(group), same).alias("_before"))
    starts = rows.join(before, "_n", "left").where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(F.col(group), same)))
    starts = numbered(starts.select("_n", group, *state, F.col(at).alias("since")), ["_n"], "_k")
    # The next run in the table tells where this one ends, whichever group it belongs to.
    after = starts.select((F.col("_k") - 1).alias("_k"), F.col("_n").alias("_end"), F.struct(group).alias("_group"),
                          F.col("since").alias("_next"))
    first = starts.groupBy(F.struct(group).alias("_g")).agg(F.min("_k").alias("_first"))
    last = rows.agg((F.max("_n") + 1).alias("_last")).scalar()
    return starts.join(after, "_k", "left").join(first, F.struct(group).eqNullSafe(F.col("_g"))).select(
        group, (F.col("_k") - F.col("_first") + 1).cast("int").alias("run"), *state, "since",
        F.when(F.col("_group").eqNullSafe(F.struct(group)), F.col("_next")).alias("until"),
        (F.coalesce("_end", last) - F.col("_n")).alias("rows"))
