"""Lazy access to every layer of the model, built from the raw extracts.

``Warehouse`` memoises each DataFrame plan it builds, so one query that
needs, say, the fact and a dimension shares the dimension's plan.  Nothing
is computed until an action runs, except the row count that each dense key
checks (see :mod:`marketflow.operators.keys`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.plans import gold, silver
from marketflow.sources.raw import read_raw_tables


class LazyTables(Mapping):
    """Named tables opened on first access (opening a table lists its
    files, so a query only pays for the tables it uses)."""

    def __init__(self, names, load: Callable[[str], DataFrame]):
        self._names = list(names)
        self._load = load
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = self._load(name)
        return self._open[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


GOLD_ATTRS = {"DimDate": "dim_date", "DimLocation": "dim_location", "DimCustomer": "dim_customer",
              "DimSeller": "dim_seller", "DimProduct": "dim_product", "FactOrderItems": "fact"}


class Warehouse:
    """Silver and Gold tables of one set of raw extracts."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 calendar: tuple[dt.date, dt.date] = (gold.CALENDAR_START, gold.CALENDAR_END),
                 silver: Mapping[str, DataFrame] | None = None, gold: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.raw = raw  # a mapping; LazyTables opens each raw table on first use
        self.calendar = calendar
        if silver is not None:
            self.__dict__["silver"] = silver
        self._gold = gold

    def _stored(self, name: str) -> DataFrame | None:
        return self._gold[name] if self._gold is not None and name in self._gold else None

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str, **kw) -> "Warehouse":
        """Raw extracts stored as ``<base_dir>/<table>.parquet``; every layer
        is planned lazily from them."""
        return cls(spark, read_raw_tables(spark, base_dir), **kw)

    @classmethod
    def snapshot(cls, spark: SparkSession, base_dir: str) -> "Warehouse":
        """Silver and Gold read from the stored build of this input snapshot
        (built on first use); see :mod:`marketflow.plans.snapshot`."""
        from marketflow.plans.snapshot import snapshot_warehouse

        return snapshot_warehouse(spark, base_dir)

    # ------------------------------------------------------------------ Silver
    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        """Silver tables built from the raw tables (unless given)."""
        return silver.build_silver(self.raw)

    # ------------------------------------------------------------------ Gold
    @cached_property
    def dim_date(self) -> DataFrame:
        if (stored := self._stored("DimDate")) is not None:
            return stored
        return gold.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_location(self) -> DataFrame:
        if (stored := self._stored("DimLocation")) is not None:
            return stored
        return gold.dim_location(self.silver["geolocation"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        if (stored := self._stored("DimCustomer")) is not None:
            return stored
        return gold.dim_customer(self.silver["customers"], self.dim_location)

    @cached_property
    def dim_seller(self) -> DataFrame:
        if (stored := self._stored("DimSeller")) is not None:
            return stored
        return gold.dim_seller(self.silver["sellers"], self.dim_location)

    @cached_property
    def dim_product(self) -> DataFrame:
        if (stored := self._stored("DimProduct")) is not None:
            return stored
        return gold.dim_product(self.silver["products"], self.silver["product_category_translation"])

    @cached_property
    def fact(self) -> DataFrame:
        if (stored := self._stored("FactOrderItems")) is not None:
            return stored
        s = self.silver
        return gold.fact_order_items(
            s["order_items"], s["orders"], s["reviews"], s["payments"],
            self.dim_customer, self.dim_seller, self.dim_product, self.dim_date,
        )

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "DimDate": self.dim_date,
            "DimLocation": self.dim_location,
            "DimCustomer": self.dim_customer,
            "DimSeller": self.dim_seller,
            "DimProduct": self.dim_product,
            "FactOrderItems": self.fact,
        }

    # ------------------------------------------------------------------ star views
    def fact_in(self, first: dt.date, last: dt.date) -> DataFrame:
        """Fact rows purchased from ``first`` to ``last``.  When the fact is
        read from storage partitioned by order month, the month filter
        prunes whole partitions before any file is opened."""
        f = self.fact
        cond = F.col("OrderDateKey").between(int(first.strftime("%Y%m%d")), int(last.strftime("%Y%m%d")))
        if "OrderMonth" in f.columns:
            cond = cond & F.col("OrderMonth").between(first.year * 100 + first.month, last.year * 100 + last.month)
        return f.where(cond)

    def star(self, *dims: str, fact: DataFrame | None = None) -> DataFrame:
        """The fact (or the given fact rows) joined to the named dimensions
        ('date', 'customer', 'seller', 'product'), on their surrogate keys.
        Only the requested dimensions are joined."""
        df = self.fact if fact is None else fact
        for d in dims:
            if d == "date":
                df = df.join(F.broadcast(self.dim_date.select(
                    F.col("DateKey").alias("OrderDateKey"), "Date", "Year", "Month", "Quarter")),
                    "OrderDateKey")
            elif d == "customer":
                df = df.join(self.dim_customer, "CustomerKey")
            elif d == "seller":
                df = df.join(self.dim_seller, "SellerKey")
            elif d == "product":
                df = df.join(self.dim_product, "ProductKey")
            else:
                raise ValueError(f"unknown dimension {d!r}")
        return df
