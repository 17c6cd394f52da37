"""Dashboard analyses: the tables behind each chart, over the star schema.

Each function takes a :class:`~marketflow.plans.warehouse.Warehouse` and
returns a lazy DataFrame.  Grouping uses the measures of
:mod:`marketflow.plans.measures`; a state is grouped without regard to case
(upper-cased), and only groups that have fact rows appear.

Rankings run over aggregated rows whose count is bounded by a dimension's
size (categories, calendar days, sellers of one state), never over items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketflow.functions import complement_rate, haversine_km, ratio
from marketflow.operators import rank_within
from marketflow.plans import measures as M
from marketflow.plans.warehouse import Warehouse

#: Sums of money keep this type, however many steps they are summed in.
MONEY_SUM = "decimal(28,2)"


def _late_rate(late: Column, delivered: Column) -> Column:
    """late / delivered, NULL when either count is 0."""
    return ratio(F.nullif(late, F.lit(0)), F.nullif(delivered, F.lit(0)))


def _delivery_aggs() -> list[Column]:
    return [
        F.count_if(F.col("IsLateDelivery") == 1).alias("_late"),
        F.count_if(F.col("IsDelivered") == 1).alias("_delivered"),
    ]


def _rank_desc(col: str, partition: list[str] | None = None) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.rank().over(w.orderBy(F.col(col).desc())).cast("int")


# ---------------------------------------------------------------------- sales

def sales_by_category(w: Warehouse) -> DataFrame:
    """Revenue, orders, average order value and items per English product category."""
    rows = w.star("product")
    out = M.evaluate(rows, [M.TOTAL_REVENUE, M.TOTAL_ORDERS, M.AVERAGE_ORDER_VALUE, M.TOTAL_ITEMS],
                     by=["ProductCategory"])
    return out.select(
        "ProductCategory",
        F.col("total_revenue").alias("revenue"),
        F.col("total_orders").alias("orders"),
        "avg_order_value",
        F.col("total_items").alias("items"),
    )


def executive_kpis(w: Warehouse) -> DataFrame:
    """One row of headline measures: revenue, orders, order value, delivery, freight, customers, reviews."""
    out = M.evaluate(w.fact, [
        M.TOTAL_REVENUE, M.TOTAL_ORDERS, M.AVERAGE_ORDER_VALUE, M.AVERAGE_DELIVERY_DAYS,
        M.LATE_DELIVERY_RATE, M.ON_TIME_RATE, M.FREIGHT_RATIO, M.TOTAL_CUSTOMERS, M.AVERAGE_REVIEW_SCORE,
    ])
    return out.select(
        F.col("total_revenue").alias("revenue"), F.col("total_orders").alias("orders"),
        "avg_order_value", "avg_delivery_days", "late_rate", "on_time_rate", "freight_ratio",
        F.col("total_customers").alias("customers"), "avg_review_score",
    )


def revenue_trend(w: Warehouse) -> DataFrame:
    """Revenue and orders per year, month and day in one rollup pass; the
    distinct order count is recomputed at every level."""
    rows = w.star("date")
    agg = rows.rollup("Year", "Month", "Date").agg(
        F.sum("Price").alias("revenue"),
        F.count_distinct("OrderId").alias("orders"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "year"))
    return agg.where(F.col("_gid") != 7).select(
        level.alias("level"), "Year", "Month", "Date", "revenue", "orders")


def category_revenue_vs_volume(w: Warehouse) -> DataFrame:
    """Revenue and items per category, each with its rank (ties share a rank)."""
    per = w.star("product").groupBy("ProductCategory").agg(
        F.sum("Price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    return per.select("ProductCategory", "revenue", "items",
                      _rank_desc("revenue").alias("revenue_rank"),
                      _rank_desc("items").alias("items_rank"))


def category_avg_price(w: Warehouse) -> DataFrame:
    """Average item price and items per product category."""
    out = M.evaluate(w.star("product"), [M.AVERAGE_ITEM_PRICE, M.TOTAL_ITEMS], by=["ProductCategory"])
    return out.select("ProductCategory", F.col("avg_item_price").alias("avg_price"),
                      F.col("total_items").alias("items"))


def seller_revenue_by_place(w: Warehouse) -> DataFrame:
    """Revenue per (state, city) as stored; coordinates are the mean over
    the group's distinct sellers, each seller once."""
    per_seller = w.star("seller").groupBy("SellerState", "SellerCity", "SellerKey").agg(
        F.sum("Price").alias("revenue"), F.count(F.lit(1)).alias("items"),
        F.first("SellerLatitude").alias("lat"), F.first("SellerLongitude").alias("lng"))
    return per_seller.groupBy("SellerState", "SellerCity").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("sellers"),
        F.sum("items").alias("items"),
        F.avg("lat").alias("latitude"),
        F.avg("lng").alias("longitude"),
    )


def top_seller_city(w: Warehouse) -> DataFrame:
    """Per order year and overall (Year NULL).  Cities are grouped by
    lower-case name, ignoring state."""
    rows = w.star("seller", "date")
    overall = M.top_city(rows, []).select(F.lit(None).cast("int").alias("Year"), "top_city", "top_city_revenue")
    return M.top_city(rows, ["Year"]).unionByName(overall)


def top_seller_city_by_state(w: Warehouse) -> DataFrame:
    """Top seller city and its revenue within each seller state."""
    rows = w.star("seller").where(F.col("SellerState").isNotNull())
    return M.top_city(rows.withColumn("SellerState", F.upper("SellerState")), ["SellerState"])


# ---------------------------------------------------------------------- logistics

def logistics_by_month(w: Warehouse) -> DataFrame:
    """Delivery time, late and on-time rates, freight ratio, delivered counts and accuracy per month."""
    rows = w.star("date")
    out = M.evaluate(rows, [
        M.AVERAGE_DELIVERY_DAYS, M.LATE_DELIVERY_RATE, M.ON_TIME_RATE, M.FREIGHT_RATIO,
        M.DELIVERED_ITEMS, M.TOTAL_DELIVERED, M.AVERAGE_ESTIMATE_ACCURACY, M.TOTAL_ITEMS,
    ], by=["Year", "Month"])
    return out.select(
        "Year", "Month", "avg_delivery_days", "late_rate", "on_time_rate", "freight_ratio",
        F.coalesce("delivered_items", F.lit(0)).alias("delivered_items"),
        F.coalesce("total_delivered", F.lit(0)).alias("total_delivered"),
        "avg_estimate_accuracy", F.col("total_items").alias("items"),
    )


def delivery_time_by_state(w: Warehouse) -> DataFrame:
    """Average delivery days per customer state (case-insensitive)."""
    rows = w.star("customer").withColumn("CustomerState", F.upper("CustomerState"))
    return rows.groupBy("CustomerState").agg(
        F.avg(F.col("DeliveryDays").cast("double")).alias("avg_delivery_days"),
        F.count("DeliveryDays").alias("delivered_items"),
        F.count(F.lit(1)).alias("items"),
    )


def punctuality_trend(w: Warehouse) -> DataFrame:
    """Items, late rate and on-time rate per purchase year and per month."""
    rows = w.star("date")
    agg = rows.rollup("Year", "Month").agg(
        F.count(F.lit(1)).alias("items"), *_delivery_aggs(), F.grouping_id().alias("_gid"))
    late = _late_rate(F.col("_late"), F.col("_delivered"))
    return agg.where(F.col("_gid") != 3).select(
        F.when(F.col("_gid") == 0, "month").otherwise("year").alias("level"),
        "Year", "Month", "items", late.alias("late_rate"), complement_rate(late).alias("on_time_rate"))


def estimate_accuracy(w: Warehouse) -> DataFrame:
    """Per accuracy bucket, with the mean over the whole fact on every row
    (a one-row aggregate, broadcast)."""
    fact = w.fact
    per = fact.where(F.col("BucketSortOrder").isNotNull()).groupBy("BucketSortOrder").agg(
        F.first("EstimateAccuracyBucket").alias("EstimateAccuracyBucket"),
        F.count("DeliveryDays").alias("delivered_items"),
        F.count(F.lit(1)).alias("items"),
        F.avg(F.col("EstimateAccuracyDays").cast("double")).alias("bucket_avg_days"),
    )
    overall = fact.agg(F.avg(F.col("EstimateAccuracyDays").cast("double")).alias("overall_avg_days"))
    one = F.lit(1).alias("_one")
    return per.select("*", one).join(F.broadcast(overall.select("*", one)), "_one").drop("_one")


def late_rate_top_categories(w: Warehouse, top: int = 10) -> DataFrame:
    """Late delivery rate of the ten highest-revenue categories, ties kept."""
    per = w.star("product").groupBy("ProductCategory").agg(
        F.sum("Price").alias("revenue"), *_delivery_aggs())
    ranked = per.withColumn("revenue_rank", _rank_desc("revenue"))
    return ranked.where(F.col("revenue_rank") <= top).select(
        "ProductCategory", "revenue", "revenue_rank",
        _late_rate(F.col("_late"), F.col("_delivered")).alias("late_rate"))


def delivery_measures_by_flags(w: Warehouse) -> DataFrame:
    """Grouped by the flags the delivery measures override: the late count
    replaces the IsLateDelivery grouping and the delivered count replaces
    the IsDelivered grouping, while 'delivered items' keeps the grouping."""
    out = M.evaluate(w.fact, [M.LATE_DELIVERY_RATE, M.DELIVERED_ITEMS, M.TOTAL_DELIVERED],
                     by=["IsDelivered", "IsLateDelivery"])
    parts = M.evaluate(w.fact, [
        M.Measure("late_num", {"v": M.LATE_DELIVERY_RATE.parts["late"]}, lambda p: F.coalesce(p["v"], F.lit(0))),
        M.Measure("delivered_den", {"v": M.LATE_DELIVERY_RATE.parts["delivered"]},
                  lambda p: F.coalesce(p["v"], F.lit(0))),
    ], by=["IsDelivered", "IsLateDelivery"])
    return parts.join(out, ["IsDelivered", "IsLateDelivery"]).select(
        "IsDelivered", "IsLateDelivery", F.col("late_num").cast("bigint").alias("late_num"),
        F.col("delivered_den").cast("bigint").alias("delivered_den"), "late_rate",
        "delivered_items", "total_delivered")


def seller_state_flows(w: Warehouse) -> DataFrame:
    """Items, revenue, freight, delivery time and late rate from seller state to customer state."""
    rows = w.star("seller", "customer")
    agg = rows.groupBy(F.upper("SellerState").alias("SellerState"),
                       F.upper("CustomerState").alias("CustomerState")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("Price").alias("revenue"),
        F.sum("FreightValue").alias("freight"),
        F.avg(F.col("DeliveryDays").cast("double")).alias("avg_delivery_days"), *_delivery_aggs())
    return agg.select("SellerState", "CustomerState", "items", "revenue", "freight", "avg_delivery_days",
                      _late_rate(F.col("_late"), F.col("_delivered")).alias("late_rate"))


def seller_scorecard(w: Warehouse) -> DataFrame:
    """Per seller: sales, freight share, punctuality, delivery time, satisfaction and rank in state."""
    rows = w.star("seller")
    agg = rows.groupBy("SellerId", "SellerState").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("OrderId").alias("orders"),
        F.sum("Price").alias("revenue"), F.sum("FreightValue").alias("_freight"),
        F.avg(F.col("DeliveryDays").cast("double")).alias("avg_delivery_days"),
        F.avg(F.col("ReviewScore").cast("double")).alias("avg_review_score"), *_delivery_aggs())
    ranked = rank_within(agg.withColumn("_state", F.upper("SellerState")), "_state", "revenue", "state_rank")
    return ranked.select(
        "SellerId", "SellerState", "items", "orders", "revenue",
        ratio(F.col("_freight"), F.col("revenue") + F.col("_freight")).alias("freight_ratio"),
        _late_rate(F.col("_late"), F.col("_delivered")).alias("late_rate"),
        "avg_delivery_days", "avg_review_score", "state_rank",
    )


DISTANCE_BANDS = ((0.0, "0-100"), (100.0, "100-500"), (500.0, "500-1000"), (1000.0, "1000-2000"),
                  (2000.0, "2000+"))


def freight_by_distance(w: Warehouse) -> DataFrame:
    """Freight, delivery days and late rate per great-circle distance band."""
    rows = w.star("seller", "customer").where(
        F.col("SellerLatitude").isNotNull() & F.col("SellerLongitude").isNotNull()
        & F.col("CustomerLatitude").isNotNull() & F.col("CustomerLongitude").isNotNull())
    dist = haversine_km(F.col("SellerLatitude"), F.col("SellerLongitude"),
                        F.col("CustomerLatitude"), F.col("CustomerLongitude"))
    band = None
    for lo, label in reversed(DISTANCE_BANDS):
        band = F.when(dist >= lo, F.lit(label)) if band is None else band.when(dist >= lo, F.lit(label))
    # The chain above tests the highest band first.
    agg = rows.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(F.col("FreightValue").cast("double")).alias("avg_freight"),
        F.avg(F.col("DeliveryDays").cast("double")).alias("avg_delivery_days"), *_delivery_aggs())
    return agg.select("band", "items", "avg_freight", "avg_delivery_days",
                      _late_rate(F.col("_late"), F.col("_delivered")).alias("late_rate"))


# ---------------------------------------------------------------------- satisfaction

def review_distribution(w: Warehouse) -> DataFrame:
    """Reviewed items per score and each score's share of reviewed items."""
    out = M.evaluate(w.fact, [M.REVIEWED_ITEMS, M.REVIEW_SCORE_SHARE], by=["ReviewScore"])
    return out.where(F.col("ReviewScore").isNotNull()).select(
        "ReviewScore", "reviewed_items", F.col("review_share").alias("share"))


def review_share_by_state(w: Warehouse) -> DataFrame:
    """Each score's share of reviewed items within each customer state."""
    rows = w.star("customer").withColumn("CustomerState", F.upper("CustomerState"))
    out = M.evaluate(rows, [M.REVIEWED_ITEMS, M.REVIEW_SCORE_SHARE], by=["CustomerState", "ReviewScore"])
    return out.where(F.col("ReviewScore").isNotNull()).select(
        "CustomerState", "ReviewScore", "reviewed_items", F.col("review_share").alias("share"))


def satisfaction_trend(w: Warehouse) -> DataFrame:
    """Average review score and reviewed items per purchase year and per month."""
    agg = w.star("date").rollup("Year", "Month").agg(
        F.avg(F.col("ReviewScore").cast("double")).alias("avg_review_score"),
        F.count("ReviewScore").alias("reviewed_items"), F.grouping_id().alias("_gid"))
    return agg.where(F.col("_gid") != 3).select(
        F.when(F.col("_gid") == 0, "month").otherwise("year").alias("level"),
        "Year", "Month", "avg_review_score", "reviewed_items")


def delivery_vs_satisfaction(w: Warehouse) -> DataFrame:
    """Average review score and reviewed items for each number of delivery days."""
    return w.fact.where(F.col("DeliveryDays").isNotNull()).groupBy("DeliveryDays").agg(
        F.avg(F.col("ReviewScore").cast("double")).alias("avg_review_score"),
        F.count("ReviewScore").alias("reviewed_delivered_items"),
        F.count(F.lit(1)).alias("items"))


def satisfaction_by_state(w: Warehouse) -> DataFrame:
    """Average review score and delivery days per customer state."""
    rows = w.star("customer")
    return rows.groupBy(F.upper("CustomerState").alias("CustomerState")).agg(
        F.avg(F.col("ReviewScore").cast("double")).alias("avg_review_score"),
        F.avg(F.col("DeliveryDays").cast("double")).alias("avg_delivery_days"),
        F.count(F.lit(1)).alias("items"))


def customer_measures_by_year(w: Warehouse) -> DataFrame:
    """Customers, average review score and reviewed item counts per purchase year."""
    out = M.evaluate(w.star("date"), [M.TOTAL_CUSTOMERS, M.AVERAGE_REVIEW_SCORE, M.REVIEWED_ITEMS,
                                      M.REVIEWED_DELIVERED_ITEMS, M.TOTAL_ITEMS], by=["Year"])
    return out.select(
        "Year", F.col("total_customers").alias("customers"), "avg_review_score",
        F.coalesce("reviewed_items", F.lit(0)).alias("reviewed_items"),
        F.coalesce("reviewed_delivered_items", F.lit(0)).alias("reviewed_delivered_items"),
        F.col("total_items").alias("items"))


def filtered_kpis(w: Warehouse, year: int = 2018, state: str = "SP") -> DataFrame:
    """Headline measures under a purchase-year filter and a customer-state
    filter (case-insensitive).  Always one row."""
    year_rows = w.fact_in(dt.date(year, 1, 1), dt.date(year, 12, 31))
    rows = w.star("date", "customer", fact=year_rows).withColumn("_state", F.upper("CustomerState"))
    out = M.evaluate(rows, [M.TOTAL_REVENUE, M.TOTAL_ORDERS, M.AVERAGE_ORDER_VALUE, M.TOTAL_ITEMS,
                            M.LATE_DELIVERY_RATE, M.ON_TIME_RATE, M.AVERAGE_REVIEW_SCORE],
                     where={"Year": F.col("Year") == year, "_state": F.col("_state") == state.upper()})
    return out.select(
        F.lit(year).cast("int").alias("year"), F.lit(state).alias("state"),
        F.col("total_revenue").alias("revenue"), F.col("total_orders").alias("orders"),
        "avg_order_value", F.col("total_items").alias("items"), "late_rate", "on_time_rate",
        "avg_review_score")


# ---------------------------------------------------------------------- time series

def peak_revenue_days(w: Warehouse, top: int = 10) -> DataFrame:
    """The ten purchase days with the most revenue, ties kept."""
    per = w.star("date").groupBy("Date").agg(F.sum("Price").alias("revenue"),
                                             F.count_distinct("OrderId").alias("orders"))
    ranked = per.withColumn("revenue_rank", _rank_desc("revenue"))
    return ranked.where(F.col("revenue_rank") <= top)


def running_revenue_ytd(w: Warehouse) -> DataFrame:
    """Daily revenue with the running year-to-date total."""
    per = w.star("date").groupBy("Year", "Date").agg(F.sum("Price").alias("revenue"))
    ytd = Window.partitionBy("Year").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("Date", "revenue", F.sum("revenue").over(ytd).cast(MONEY_SUM).alias("ytd_revenue"))


def category_monthly_growth(w: Warehouse) -> DataFrame:
    """Month-over-month growth per category; the previous month is the
    calendar month before, found by an equi-join on a month index, so a
    gap gives NULL rather than reaching back further."""
    per = w.star("product", "date").groupBy("ProductCategory", "Year", "Month").agg(
        F.sum("Price").alias("revenue")).withColumn("_m", F.col("Year") * 12 + F.col("Month"))
    prev = per.select(F.col("ProductCategory").alias("_c"), (F.col("_m") + 1).alias("_pm"),
                      F.col("revenue").alias("prev_revenue"))
    j = per.join(prev, (per["ProductCategory"] == prev["_c"]) & (per["_m"] == prev["_pm"]), "left")
    growth = F.try_divide(F.col("revenue").cast("double"), F.nullif(F.col("prev_revenue").cast("double"), F.lit(0.0))) - 1
    return j.select("ProductCategory", "Year", "Month", "revenue", "prev_revenue", growth.alias("growth"))


def order_size_distribution(w: Warehouse) -> DataFrame:
    """Orders, revenue and freight by the number of items in the order."""
    per_order = w.fact.groupBy("OrderId").agg(
        F.count(F.lit(1)).alias("items_per_order"), F.sum("Price").alias("revenue"),
        F.sum("FreightValue").alias("freight"),
        (F.count_distinct("ProductKey") < F.count(F.lit(1))).alias("_repeat"))
    return per_order.groupBy("items_per_order").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("freight").cast(MONEY_SUM).alias("freight"), F.count_if("_repeat").alias("repeat_product_orders"))


# ---------------------------------------------------------------------- shipping cost drift

def state_pair_freight_index(w: Warehouse) -> DataFrame:
    """Freight per kilogram and per 100 km for each seller-state to
    customer-state lane, month by month, and each month's freight per
    kilogram as a multiple of the lane's first month that had one.

    Rates are ratios of sums (total freight over total weight or total
    distance of the items that carry that measure), so a few very light
    or very near items do not dominate.  The items are summed per lane
    and month first, with map-side partial aggregation; the window that
    finds a lane's first month then runs over those summaries, whose
    number per lane is bounded by the number of months, not by the items.
    """
    rows = w.star("date", "seller", "customer", "product").select(
        F.upper("SellerState").alias("seller_state"), F.upper("CustomerState").alias("customer_state"),
        F.trunc("Date", "month").alias("month"),
        F.col("FreightValue").cast("double").alias("freight"),
        (F.col("ProductWeightG").cast("double") / 1000.0).alias("kg"),
        haversine_km(F.col("SellerLatitude"), F.col("SellerLongitude"),
                     F.col("CustomerLatitude"), F.col("CustomerLongitude")).alias("km"))
    weighed = F.col("kg") > 0
    located = F.col("km").isNotNull()
    per = rows.groupBy("seller_state", "customer_state", "month").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight").alias("freight"),
        F.sum(F.when(weighed, F.col("freight"))).alias("_freight_weighed"),
        F.sum(F.when(weighed, F.col("kg"))).alias("weight_kg"),
        F.sum(F.when(located, F.col("freight"))).alias("_freight_located"),
        F.sum(F.when(located, F.col("km"))).alias("distance_km"))
    per = per.withColumns({
        "freight_per_kg": ratio(F.col("_freight_weighed"), F.col("weight_kg")),
        "freight_per_100km": ratio(F.col("_freight_located"), F.col("distance_km") / 100.0)})
    lane = Window.partitionBy("seller_state", "customer_state").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.first("freight_per_kg", ignorenulls=True).over(lane)
    return per.select("seller_state", "customer_state", "month", "items", "freight", "weight_kg",
                      "freight_per_kg", "distance_km", "freight_per_100km",
                      ratio(F.col("freight_per_kg"), base).alias("freight_per_kg_index"))


def lane_delivery_reliability(w: Warehouse) -> DataFrame:
    """Per seller-state to customer-state lane and purchase month: delivered orders, the
    late share and how far days early spread, to find lanes whose promises slip.

    An order counts once per lane.  Percentiles are exact and interpolated; Spark keeps
    a count per number of days for them, not the orders.
    """
    lane = ["SellerState", "CustomerState", "Year", "Month"]
    rows = w.star("date", "customer", "seller").where(F.col("IsDelivered") == 1).withColumns(
        {c: F.upper(c) for c in lane[:2]})
    orders = rows.select(*lane, "OrderId", "IsLateDelivery", F.col("EstimateAccuracyDays").alias("early")).distinct()
    found = orders.groupBy(*lane).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(F.col("IsLateDelivery") == 1).alias("late_orders"),
        F.avg("early").alias("avg_days_early"), F.percentile("early", F.array(F.lit(0.1), F.lit(0.9))).alias("_p"))
    low, high = F.col("_p")[0], F.col("_p")[1]
    return found.select(
        *lane, "delivered_orders", "late_orders", ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
        "avg_days_early", low.alias("p10_days_early"), high.alias("p90_days_early"), (high - low).alias("spread_days"))


def monthly_dashboard(w: Warehouse) -> DataFrame:
    """Revenue, orders, late rate and review score per purchase month."""
    out = M.evaluate(w.star("date"), [M.TOTAL_REVENUE, M.TOTAL_ORDERS, M.LATE_DELIVERY_RATE, M.AVERAGE_REVIEW_SCORE],
                     by=["Year", "Month"])
    return out.select("Year", "Month", F.col("total_revenue").alias("revenue"), F.col("total_orders").alias("orders"),
                      "late_rate", "avg_review_score")
