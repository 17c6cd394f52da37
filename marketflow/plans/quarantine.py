"""Values and rows that cleaning and the fact build lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketflow.functions import parse_local_timestamp
from marketflow.plans.silver import SILVER_SPECS


def unreadable_times(raw: DataFrame, spec_name: str) -> DataFrame:
    """Texts in time columns of a raw extract that are no time, per order, each
    with the number of raw rows that hold it.  Missing times are not listed."""
    spec = SILVER_SPECS[spec_name]
    held = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), parse_local_timestamp(c)
                              .alias("time")) for c in spec.timestamps])
    lost = F.filter(held, lambda t: t["value"].isNotNull() & t["time"].isNull())
    return raw.select("order_id", F.explode(lost).alias("t")).groupBy(
        F.lit(spec.source).alias("source_table"), "order_id", F.col("t.column_name").alias("column_name"),
        F.col("t.value").alias("value")).agg(F.count(F.lit(1)).alias("raw_rows")).withColumn(
        "reason", F.lit("unreadable time"))


def items_without_fact(raw_items: DataFrame, fact: DataFrame) -> DataFrame:
    """Items that the fact leaves out, because their order, customer, seller,
    product or purchase day is missing."""
    number = F.col("order_item_id").cast("string")
    items = raw_items.groupBy("order_id", number.alias("value")).agg(F.count(F.lit(1)).alias("raw_rows"))
    sold = fact.select(F.col("OrderId").alias("order_id"), F.col("OrderItemID").alias("value"))
    return items.join(sold, ["order_id", "value"], "left_anti").withColumns(
        {"source_table": F.lit("order_items"), "column_name": F.lit("order_item_id"), "reason": F.lit("no fact row")})


def quarantine(raw: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Everything that orders, reviews and items lose, with the reason, for
    correction at the source."""
    lost = unreadable_times(raw["shop_orders"], "orders").unionByName(
        unreadable_times(raw["order_reviews"], "reviews")).unionByName(items_without_fact(raw["order_items"], fact))
    return lost.select("source_table", "order_id", "column_name", "value", "reason", "raw_rows")
