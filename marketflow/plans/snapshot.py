"""Silver and Gold built once per snapshot of the raw extracts.

Analyses over a data set do not rebuild the star schema each time: the
first one that needs a part of it (the dimensions, the cleaned sales records
or the fact) writes that part to the shared work folder, under a fingerprint
of the input files (paths, sizes and modification times), and later ones read
those tables.  A changed input file gives a new fingerprint and a fresh build.
A part is written to a folder of its own, marked complete, then renamed into
place, so a reader never sees a partial build; if two builds race, the first
one renamed in is used.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketflow.plans import refresh, silver
from marketflow.plans.warehouse import LazyTables, Warehouse
from marketflow.sources.raw import raw_path, read_raw
from marketflow.sources.schemas import RAW_TABLES, SILVER_NAMES
from marketflow.sources.store import HadoopFS, TableStore, work_root

log = logging.getLogger("marketflow.snapshot")

COMPLETE = "_COMPLETE"
FACT = "FactOrderItems"
#: Cleaned tables that are no part of the dimensions.
RECORDS = ("orders", "order_items", "payments", "reviews")


def fingerprint(spark: SparkSession, base_dir: str) -> str:
    """Hash of every raw input file's path, size and modification time."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(raw_path(base_dir, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


class Snapshot:
    """The stored parts of one state of the raw extracts, each built when it is first needed."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/marketflow/snapshots"
        self.key = fingerprint(spark, base_dir)
        self.raw = LazyTables(RAW_TABLES, lambda name: read_raw(spark, base_dir, name))
        self.silver = LazyTables(SILVER_NAMES.values(), lambda name: self.part(
            "records" if name in RECORDS else "dimensions").read("silver", name))
        # The fact keeps its OrderMonth partition column for pruning.
        self.gold = LazyTables(refresh.GOLD_TABLES, lambda name: self.part(
            "fact" if name == FACT else "dimensions").read("gold", name))

    def part(self, name: str) -> TableStore:
        """The store that holds the part ``name``."""
        fs, final = HadoopFS(self.spark), f"{self.root}/{self.key}-{name}"
        if not fs.exists(f"{final}/{COMPLETE}"):
            staging = f"{self.root}/_building-{uuid.uuid4().hex}"
            self._build(name, TableStore(self.spark, staging))
            fs.write_text(f"{staging}/{COMPLETE}", "")
            if not fs.rename(staging, final) and not fs.exists(f"{final}/{COMPLETE}"):
                raise RuntimeError(f"could not publish snapshot build {staging}")
            log.info("%s built at %s", name, final)
        return TableStore(self.spark, final)

    def _build(self, name: str, store: TableStore) -> None:
        if name == "fact":
            refresh.build_and_store_fact(store, self.silver, self.part("dimensions"))
            return
        cleaned = {n: df for n, df in silver.build_silver(self.raw).items() if (n in RECORDS) == (name == "records")}
        store.write_many(cleaned, "silver")
        if name == "dimensions":
            stored = LazyTables(cleaned, lambda n: store.read("silver", n))
            refresh.build_and_store_dimensions(store, Warehouse(self.spark, self.raw, silver=stored))


def snapshot_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """A Warehouse whose Silver and Gold tables are read from the snapshot
    of ``base_dir``; what is missing is built first."""
    stored = Snapshot(spark, base_dir)
    return Warehouse(spark, stored.raw, silver=stored.silver, gold=stored.gold)
