"""Mixing sources to target weights by Poisson replication.

Each source has a target repetition rate: the share of the mixture it should
have, over the share it has.  Every document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a number
hashed from the document's id and its stored row number.  The draw needs no state
and no order, so any task can repeat it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketflow.llm.tables import read_table
from marketflow.operators.iterative import cut_lineage


def poisson_table(rate: float) -> tuple[int, list[float]]:
    """The smallest count with a noticeable chance, and the cumulative
    probabilities from it on, up to where they reach 1 in double precision."""
    if rate <= 0:
        return 0, [1.0]
    spread = 10 * rate ** 0.5 + 30
    first, last = max(0, int(rate - spread)), int(rate + spread)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, last + 1)))])
    counts = np.arange(first, last + 1)
    chances = np.cumsum(np.exp(counts * np.log(rate) - rate - log_factorial[first:]))
    return first, np.minimum(chances / chances[-1], 1.0).tolist()


def uniform(seed: int, *columns: str) -> Column:
    """A number from 0 to below 1, hashed from the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(F.col, columns)), 11) * F.lit(2.0 ** -53)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, *, source: str = "source",
                     temperature: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """Per source: ``n_docs`` and ``rate``, the mean number of copies of its documents.

    ``weights`` are the sources' shares of the mixture, on any scale; a source
    that is not named gets none.  Without them, a source's share follows its size
    to the power ``temperature``, which lifts small sources.  The mixture has about
    ``epochs`` times as many documents as the input.  A missing source is a source
    of its own, named None in ``weights``.
    """
    counts = docs.groupBy(source).agg(F.count(F.lit(1)).alias("n_docs"))
    if weights is None:
        weighted = counts.withColumn("_weight", F.pow(F.col("n_docs").cast("double"), F.lit(temperature)))
    else:
        named = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()] or [(None, 0.0)], "_source string, _weight double")
        weighted = counts.join(named, F.col(source).cast("string").eqNullSafe(F.col("_source")), "left").fillna(
            0.0, ["_weight"])
    sums = weighted.agg(F.sum("n_docs").alias("_docs"), F.sum("_weight").alias("_weights"))
    share = F.when(F.col("_weights") > 0, F.col("_weight") / F.col("_weights")).otherwise(0.0)
    return weighted.crossJoin(F.broadcast(sums)).select(  # sums is one row
        source, "n_docs", (share * F.col("_docs") * epochs / F.col("n_docs")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, *, doc_id: str = "doc_id",
                source: str = "source", temperature: float = 0.7, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Replicate documents so that sources take their target shares, in random order.

    The columns are those of ``docs`` and ``copy_no``, from 1.  A document whose
    draw is 0 is left out.  See ``repetition_rates`` for the targets.

    Every row draws for itself, also if its id is missing or repeated.  Texts may be
    missing or empty.  An empty table gives an empty result; a column named ``copy_no``
    is an error.
    """
    if "copy_no" in docs.columns:
        raise ValueError("column name taken by the result: copy_no")
    rates = repetition_rates(docs, weights, source=source, temperature=temperature, epochs=epochs)

    def tables(batches):
        for batch in batches:
            found = [poisson_table(r) for r in batch["rate"]]
            yield pd.DataFrame({"source": batch["source"], "missing": batch["missing"],
                                "first": [f for f, _ in found], "chances": [c for _, c in found]})

    # Stored, so that Spark knows the size of this table of sources and broadcasts it only if it is small.
    name, missing = F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(source).isNull().alias("missing")
    draws = cut_lineage(rates.select(name, missing, "rate").mapInPandas(
        tables, "source string, missing boolean, first long, chances array<double>"))
    # Numbers tell rows without an id, and repeated ones, apart; they are stored, so that every task sees the same.
    rows = cut_lineage(docs.select(name, missing, F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("number"),
                                   F.struct("*").alias("row")))
    copies = rows.withColumn("draw", uniform(seed, "id", "number")).join(draws, ["source", "missing"]).withColumn(
        "copies", F.col("first") + F.size(F.filter("chances", lambda c: c <= F.col("draw")))).where("copies > 0").select(
        "row", "id", "number", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy_no"))
    # A hashed place for every copy deals them over all partitions and orders them there.
    place = F.xxhash64(F.lit(seed + 1), "id", "number", "copy_no")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*", "copy_no")


def mix_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with small sources lifted and large ones held back, shuffled for training."""
    return mix_sources(read_table(spark, source_dir, "documents"))
