"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketflow.functions import ratio
from marketflow.operators import pairs_within


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders that hold both and
    either, and how many times more often than by chance they meet (``lift``).

    An order counts once for a product, however often it lists it.
    """
    baskets = items.select("order_id", "product_id")
    single = baskets.distinct().groupBy("product_id").agg(F.count("order_id").alias("orders"))
    together = pairs_within(baskets, "order_id", "product_id").groupBy(
        F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        together = together.join(single.select(F.col("product_id").alias(f"product_{side}"),
                                               F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    n_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           ratio(F.col("orders_together") * n_orders, by_chance).alias("lift"))
