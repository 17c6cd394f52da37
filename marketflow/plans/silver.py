"""Silver layer: typed tables with one row per business key.

Every table follows one rule set:

* time text becomes ``timestamp_ntz`` when it is a valid local date-time,
  otherwise NULL (the job never fails on bad text);
* money becomes ``decimal(18,2)``, rounded half away from zero to cents;
* one row per key: exact copies collapse, and among differing rows the one
  whose other columns (after parsing, left to right) are smallest wins,
  NULL sorting last;
* text is kept as read, except in the location master, where city and
  state are normalised and the best-supported spelling per zip prefix wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

from marketflow.functions import (
    exact_mean,
    normalize_city,
    normalize_state,
    parse_local_timestamp,
    state_name,
    to_cents,
)
from marketflow.operators import dedupe_smallest, first_per_group, nulls_last


@dataclass(frozen=True)
class SilverSpec:
    """How one raw extract becomes its Silver table."""

    source: str
    name: str
    keys: tuple[str, ...]
    timestamps: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    columns: tuple[str, ...] = field(default=())


SILVER_SPECS: dict[str, SilverSpec] = {
    "orders": SilverSpec(
        "shop_orders", "orders", ("order_id",),
        timestamps=("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"),
    ),
    "order_items": SilverSpec(
        "order_items", "order_items", ("order_id", "order_item_id"), money=("price", "freight_value"),
    ),
    "payments": SilverSpec(
        "order_payments", "payments", ("order_id", "payment_sequential"), money=("payment_value",),
    ),
    "reviews": SilverSpec(
        "order_reviews", "reviews", ("review_id", "order_id"),
        timestamps=("review_creation_date", "review_answer_timestamp"),
    ),
    "customers": SilverSpec("shop_customers", "customers", ("customer_id",)),
    "sellers": SilverSpec("shop_sellers", "sellers", ("seller_id",)),
    "products": SilverSpec("shop_products", "products", ("product_id",)),
    "product_category_translation": SilverSpec(
        "category_translation", "product_category_translation", ("product_category_name",),
    ),
}


def parse_columns(df: DataFrame, spec: SilverSpec) -> DataFrame:
    """Apply the timestamp and money rules, keeping column order."""
    cols = []
    for c in df.columns:
        if c in spec.timestamps:
            cols.append(parse_local_timestamp(c).alias(c))
        elif c in spec.money:
            cols.append(to_cents(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def clean_table(raw: DataFrame, spec: SilverSpec) -> DataFrame:
    """Parse, then keep one row per key under the smallest-row rule."""
    return dedupe_smallest(parse_columns(raw, spec), spec.keys)


def normalized_geolocation(geo: DataFrame) -> DataFrame:
    """Raw geolocation rows with city and state normalised (every row kept)."""
    return geo.select(
        F.col("geolocation_zip_code_prefix"),
        F.col("geolocation_lat"),
        F.col("geolocation_lng"),
        normalize_city("geolocation_city").alias("geolocation_city"),
        normalize_state("geolocation_state").alias("geolocation_state"),
    )


def location_groups(geo: DataFrame) -> DataFrame:
    """Support and mean coordinates per normalised (zip, city, state).

    Every raw row counts, exact copies included.  Means come from exact
    decimal sums, so a streaming build from running sums gives the same
    values.  The aggregate is combined
    map-side, so a zip prefix holding a large share of the rows is reduced
    in the tasks that read it.
    """
    return normalized_geolocation(geo).groupBy(
        "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"
    ).agg(
        exact_mean("geolocation_lat").alias("avg_lat"),
        exact_mean("geolocation_lng").alias("avg_lng"),
        F.count(F.lit(1)).alias("rows"),
    )


def resolve_locations(geo: DataFrame) -> DataFrame:
    """One location per zip prefix: the (city, state) group with the most
    rows (ties: smallest city, then state), its mean coordinates and the
    name of its state."""
    groups = location_groups(geo)
    best = first_per_group(
        groups,
        ["geolocation_zip_code_prefix"],
        order=[(-F.col("rows")).alias("neg_rows"),
               *nulls_last("geolocation_city", "city"),
               *nulls_last("geolocation_state", "state")],
        carry=["geolocation_city", "geolocation_state", "avg_lat", "avg_lng"],
    )
    return best.withColumn("geolocation_state_name", state_name("geolocation_state"))


def build_silver(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine Silver tables from the raw (or Bronze) tables, lazily."""
    out = {name: clean_table(raw[spec.source], spec) for name, spec in SILVER_SPECS.items()}
    out["geolocation"] = resolve_locations(raw["geolocation"])
    return out


def state_name_table(geo: DataFrame) -> DataFrame:
    """Every normalised state code in geolocation with its name and raw row count."""
    return (
        geo.select(normalize_state("geolocation_state").alias("state"))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("state", state_name("state").alias("state_name"), "rows")
    )
