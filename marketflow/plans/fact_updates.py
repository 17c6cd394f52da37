"""Bring a stored Gold set up to date by replacing only the months of the fact that changed."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from marketflow.plans import gold, refresh
from marketflow.plans.warehouse import LazyTables, Warehouse
from marketflow.sources.store import HadoopFS, TableStore

log = logging.getLogger("marketflow.fact_updates")

KEY = ("OrderId", "OrderItemID")
FACT = "FactOrderItems"
CHANGES = "Year int, Month int, inserted bigint, updated bigint, removed bigint, unchanged bigint"


def month_digests(fact: DataFrame) -> DataFrame:
    """Per ``OrderMonth`` the number of rows and a digest of their contents, the same in any row order."""
    def digest(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *gold.FACT_COLUMNS).cast("decimal(38,0)")).cast("string")

    return fact.groupBy("OrderMonth").agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", digest(1), digest(2)).alias("digest"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per ``OrderMonth`` how many fact rows were inserted, updated, removed or left
    as they were.  Removed rows count in their old month, all others in their new one."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(k).alias(f"{name}_{k}") for k in KEY], F.col("OrderMonth").alias(f"{name}_month"),
                           F.struct(*gold.FACT_COLUMNS).alias(name))

    same_key = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in KEY]
    both = side(old, "old").join(side(new, "new"), same_key, "full")
    is_old, is_new, same = F.col("old_month").isNotNull(), F.col("new_month").isNotNull(), F.col("old").eqNullSafe(F.col("new"))
    return both.groupBy(F.coalesce("new_month", "old_month").alias("OrderMonth")).agg(
        F.count_if(~is_old).alias("inserted"), F.count_if(is_old & is_new & ~same).alias("updated"),
        F.count_if(~is_new).alias("removed"), F.count_if(is_old & is_new & same).alias("unchanged"))


class MonthlyFact:
    """A Gold set whose fact is replaced month by month.

    An update stores the new dimensions and the new fact in a folder of its own.
    A month whose digest is the same as before keeps its earlier files, and the new
    copy is dropped.  The rows of the other months are compared.  Then one small
    pointer file names the dimensions and the folder of each month, so readers see
    all changes at once, and none if the update stops before.

    Surrogate keys are dense and follow the order of the ids.  Where an id is added
    between others, the later ones move on and the rows that use them change.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pointers = refresh.Publisher(spark, self.root)

    def months(self) -> dict[str, dict]:
        """The stored months by name (yyyyMM), each with its ``path``, ``rows`` and ``digest``."""
        current = self.pointers.current()
        return current["months"] if current else {}

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The stored fact, or only the given months of it."""
        current = self.pointers.current()
        if current is None:
            raise FileNotFoundError("no fact has been stored yet")
        paths = [m["path"] for name, m in current["months"].items() if months is None or name in months]
        schema = StructType.fromJson(current["schema"])
        fact = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return fact.withColumn("OrderMonth", F.floor(F.col("OrderDateKey") / 100).cast("int"))

    def warehouse(self, silver=None) -> Warehouse:
        """The stored Gold set for any analysis."""
        dims = TableStore(self.spark, self.pointers.current()["gold"])
        tables = LazyTables(refresh.GOLD_TABLES, lambda name: self.read() if name == FACT else dims.read("gold", name))
        return Warehouse(self.spark, {}, silver=silver or {}, gold=tables)

    def update(self, warehouse: Warehouse) -> DataFrame:
        """Store what ``warehouse`` has new, and report per purchase month which rows changed."""
        run_id = uuid.uuid4().hex
        staging = TableStore(self.spark, f"{self.root}/runs/{run_id}")
        counts, before = refresh.build_and_store_gold(staging, warehouse), self.months()
        # Without rows there are no month folders to read a schema from.
        new = staging.read("gold", FACT) if counts[FACT] else warehouse.fact.withColumn("OrderMonth", F.lit(0)).limit(0)
        # One row per month from here on.
        after = {str(r.OrderMonth): {"path": f"{staging.path('gold', FACT)}/OrderMonth={r.OrderMonth}", "rows": r.rows,
                                     "digest": r.digest} for r in month_digests(new).collect()}
        kept = {m for m in after if m in before and before[m]["digest"] == after[m]["digest"]
                and before[m]["rows"] == after[m]["rows"]}
        changed = sorted((before.keys() | after.keys()) - kept)
        report = [(int(m), 0, 0, 0, after[m]["rows"]) for m in kept]
        new_rows = new.where(F.col("OrderMonth").isin([int(m) for m in changed]))
        if before and changed:
            report += [tuple(r) for r in row_changes(self.read(changed), new_rows).collect()]
        else:
            report += [(int(m), after[m]["rows"], 0, 0, 0) for m in changed]
        schema = new.select(*gold.FACT_COLUMNS).schema
        fs = HadoopFS(self.spark)
        for m in kept:  # copies that this run has just written
            fs.delete(after[m]["path"])
        self.pointers.publish(staging.root, run_id, schema=schema.jsonValue(),
                              months={m: before[m] if m in kept else after[m] for m in sorted(after)})
        log.info("fact updated: %d months replaced, %d kept", len(changed), len(kept))
        return self.spark.createDataFrame([(m // 100, m % 100, *n) for m, *n in sorted(report)], CHANGES)
