"""Sales measures with all their subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, functions as F

from marketflow.functions import ratio, sentence_case

BY = ("Year", "CustomerState", "ProductCategory")


def sales_measures_cube(rows: DataFrame) -> DataFrame:
    """The sales measures for every combination of year, customer state and category,
    and for every coarser one up to the grand total (NULL: all values).

    ``rows`` are fact rows with their calendar, customer, seller and product.  Revenue
    and items are summed per seller city first, and all levels are built from these
    sums.  The top city is picked anew on each level: the name is empty if several
    cities tie, and the revenue is that of all of them.

    Orders are counted anew, too, since one can span categories.  But it has a single
    year and customer, so it is enough to count each order once per category and once
    for all categories together, and to add up these counts over years and states.
    """
    rows = rows.withColumns({"CustomerState": F.upper("CustomerState"), "_city": F.lower("SellerCity")})
    level = 4 * F.grouping("Year") + 2 * F.grouping("CustomerState")

    cities = rows.groupBy(*BY, "_city").agg(F.sum("Price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    sets = [[*map(F.col, kept), F.col("_city")] for n in range(len(BY) + 1) for kept in combinations(BY, n)]
    cities = cities.groupingSets(sets, *BY, "_city").agg(
        (level + F.grouping("ProductCategory")).alias("_level"), F.sum("revenue").alias("revenue"),
        F.sum("items").alias("items"))
    tied = cities.groupBy("_level", *BY, "revenue").agg(
        F.count(F.lit(1)).alias("_cities"), F.min("_city").alias("_city"), F.sum("items").alias("items"))

    orders = rows.groupBy("OrderId", "Year", "CustomerState").agg(F.collect_set("ProductCategory").alias("_categories"))
    category = F.struct(F.lit(0).alias("all"), F.lit("").alias("name"))
    listed = F.concat(F.array(F.struct(F.lit(1).alias("all"), F.lit(None).cast("string").alias("name"))),
                      F.transform("_categories", lambda c: category.withField("name", c)))
    orders = orders.select("Year", "CustomerState", F.explode(listed).alias("_c")).groupBy(
        "Year", "CustomerState", "_c").agg(F.count(F.lit(1)).alias("orders"))
    sets = [[*map(F.col, kept), F.col("_c")] for n in range(3) for kept in combinations(BY[:2], n)]
    orders = orders.groupingSets(sets, *BY[:2], "_c").agg(level.alias("_level"), F.sum("orders").alias("orders"))
    orders = orders.select((F.col("_level") + F.col("_c.all")).alias("_level"), *BY[:2],
                           F.col("_c.name").alias("ProductCategory"), "orders")

    top, revenue = F.col("_top"), F.col("revenue")
    return tied.unionByName(orders, allowMissingColumns=True).groupBy("_level", *BY).agg(
        F.max(F.struct("revenue", "_cities", "_city")).alias("_top"),
        F.sum(revenue * F.col("_cities")).cast("decimal(28,2)").alias("revenue"),
        F.sum("orders").alias("orders"), F.sum("items").alias("items"),
    ).select(
        *BY, "revenue", "orders", ratio(revenue, F.col("orders")).alias("avg_order_value"), "items",
        ratio(revenue, F.col("items")).alias("avg_item_price"),
        F.when(top["_cities"] == 1, sentence_case(top["_city"])).otherwise("").alias("top_seller_city"),
        (top["revenue"] * top["_cities"]).cast("decimal(28,2)").alias("top_seller_city_revenue"))
