"""Raw -> Bronze -> Silver -> Gold -> gate -> publish.

A refresh writes every layer into its own staging folder, runs the quality
checks on the staged Gold tables and, only when every critical check
passes, publishes the whole staged Gold set at once by writing one small
pointer file.  Readers resolve the newest pointer, so they see either the
previous complete set or the new complete set, never a mix.  A run stopped
midway leaves an unpublished staging folder and the published set
untouched; running again builds the same tables from the same input.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.plans import gold, quality
from marketflow.plans.silver import build_silver
from marketflow.plans.warehouse import GOLD_ATTRS, LazyTables, Warehouse
from marketflow.sources.schemas import RAW_TABLES, SILVER_NAMES
from marketflow.sources.store import HadoopFS, TableStore

log = logging.getLogger("marketflow.refresh")

GOLD_TABLES = ("DimDate", "DimLocation", "DimCustomer", "DimSeller", "DimProduct", "FactOrderItems")


def land_bronze(store: TableStore, raw: dict[str, DataFrame]) -> dict[str, int]:
    """Store each raw table unchanged under its own (lower-case) name; the
    nine loads run as concurrent jobs."""
    counts = store.write_many({name.lower(): raw[name] for name in RAW_TABLES}, "bronze")
    for name, rows in counts.items():
        log.info("bronze.%s: %d rows", name, rows)
    return counts


def read_bronze(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read("bronze", name.lower()) for name in RAW_TABLES}


def build_and_store_silver(store: TableStore, bronze: dict[str, DataFrame]) -> dict[str, int]:
    """Build and store the nine Silver tables as concurrent jobs."""
    counts = store.write_many(build_silver(bronze), "silver")
    for name, rows in counts.items():
        log.info("silver.%s: %d rows", name, rows)
    return counts


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read("silver", name) for name in SILVER_NAMES.values()}


def build_and_store_dimensions(store: TableStore, warehouse: Warehouse) -> dict[str, int]:
    """Build and store the five dimensions, locations before the parties that look them up."""
    def plan(w: Warehouse, name: str):
        return lambda: getattr(w, GOLD_ATTRS[name])

    counts = store.write_many({n: plan(warehouse, n) for n in ("DimDate", "DimLocation", "DimProduct")}, "gold")
    located = Warehouse(warehouse.spark, warehouse.raw, calendar=warehouse.calendar, silver=warehouse.silver,
                        gold={"DimLocation": store.read("gold", "DimLocation")})
    counts.update(store.write_many({n: plan(located, n) for n in ("DimCustomer", "DimSeller")}, "gold"))
    for k, v in counts.items():
        log.info("gold.%s: %d rows", k, v)
    return counts


def build_and_store_fact(store: TableStore, silver: Mapping[str, DataFrame], dimensions: TableStore) -> int:
    """Build the fact from stored dimensions and store it, partitioned by order month."""
    fact = gold.fact_order_items(
        silver["order_items"], silver["orders"], silver["reviews"], silver["payments"],
        *[dimensions.read("gold", name) for name in ("DimCustomer", "DimSeller", "DimProduct", "DimDate")],
    ).withColumn("OrderMonth", (F.col("OrderDateKey") / 100).cast("int"))
    # Rows of a month meet in few tasks, sized by adaptive execution, so a month gets few files.
    fact = fact.hint("rebalance", "OrderMonth")
    rows = store.write(fact, "gold", "FactOrderItems", partition_by=["OrderMonth"])
    log.info("gold.FactOrderItems: %d rows", rows)
    return rows


def build_and_store_gold(store: TableStore, warehouse: Warehouse) -> dict[str, int]:
    """Dimensions first, then the fact from the stored dimensions, so the
    fact's keys are exactly the stored keys."""
    counts = build_and_store_dimensions(store, warehouse)
    return {**counts, "FactOrderItems": build_and_store_fact(store, warehouse.silver, store)}


def stored_report(store: TableStore) -> DataFrame:
    g = {name: store.read("gold", name) for name in GOLD_TABLES}
    return quality.quality_report(
        g["FactOrderItems"].drop("OrderMonth"), g["DimCustomer"], g["DimSeller"], g["DimProduct"],
        g["DimDate"], g["DimLocation"], store.read("silver", "order_items"))


class Publisher:
    """Pointers to published Gold sets under ``<root>/_published``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark)

    @property
    def pointer_dir(self) -> str:
        return f"{self.root}/_published"

    def publish(self, gold_root: str, run_id: str, **more) -> None:
        """Point readers to a Gold set; ``more`` is kept with the pointer."""
        name = f"{time.time_ns():020d}-{run_id}.json"
        self.fs.write_text(f"{self.pointer_dir}/{name}", json.dumps({"gold": gold_root, "run": run_id, **more}))

    def current(self) -> dict | None:
        names = [n for n in self.fs.list_files(self.pointer_dir) if n.endswith(".json")]
        return json.loads(self.fs.read_text(f"{self.pointer_dir}/{names[-1]}")) if names else None

    def _store(self) -> TableStore:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError("nothing has been published yet")
        return TableStore(self.spark, cur["gold"])

    def read(self, table: str) -> DataFrame:
        return self._store().read("gold", table)

    def warehouse(self) -> Warehouse:
        """The newest Gold set that passed the gate, with the layers it was built
        from, for any analysis.  It stays the same set when a newer one is published."""
        store = self._store()
        return Warehouse(
            self.spark, LazyTables(RAW_TABLES, lambda name: store.read("bronze", name.lower())),
            silver=LazyTables(SILVER_NAMES.values(), lambda name: store.read("silver", name)),
            gold=LazyTables(GOLD_TABLES, lambda name: store.read("gold", name)))


def refresh_warehouse(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                      calendar=(gold.CALENDAR_START, gold.CALENDAR_END)) -> DataFrame:
    """Run every layer into a fresh staging folder under ``root`` and
    publish the staged Gold set only when the gate passes.  Returns the
    quality report with ``published`` set on every row."""
    run_id = uuid.uuid4().hex
    staging = TableStore(spark, f"{root.rstrip('/')}/runs/{run_id}")
    land_bronze(staging, raw)
    build_and_store_silver(staging, read_bronze(staging))
    warehouse = Warehouse(spark, read_bronze(staging), calendar=calendar, silver=read_silver(staging))
    build_and_store_gold(staging, warehouse)
    report = stored_report(staging)
    rows = [r.asDict() for r in report.collect()]
    published = 0
    try:
        quality.raise_on_failures(rows)
        Publisher(spark, root).publish(staging.root, run_id)
        published = 1
    except quality.QualityGateError as err:
        log.error("not published: %s", err.message)
    schema = "CheckName string, ResultCount double, Expected string, IsCritical int, published int"
    return spark.createDataFrame([(r["CheckName"], r["ResultCount"], r["Expected"], r["IsCritical"], published)
                                  for r in rows], schema)

