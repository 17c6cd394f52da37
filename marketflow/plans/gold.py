"""Gold layer: the star schema.

Dimensions carry dense surrogate keys in natural-key order; the fact has
one row per sold item, with order-level values (latest review, payment
summary, delivery features) repeated on each item.  One-to-many children
are reduced to one row per order *before* they are joined, so the fact
never multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketflow.functions import calendar_days, cut, flag
from marketflow.operators import dense_key, first_per_group, nulls_last

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")

# Estimate-accuracy bands: (label, sort order, lowest days, highest days).
# Days are estimate date minus delivery date; anything not in a band,
# including a missing estimate, is 'Much later' (5).
ACCURACY_BANDS = (
    ("Much earlier", 1, 6, None),
    ("Slightly earlier", 2, 1, 5),
    ("Exactly on estimate", 3, 0, 0),
    ("Slightly late", 4, -5, -1),
)
ACCURACY_FALLBACK = ("Much later", 5)


def descending(c: Column | str, name: str) -> list[Column]:
    """Struct fields that sort a timestamp newest first, NULL last."""
    c = F.col(c) if isinstance(c, str) else c
    return nulls_last(_epoch() - c, name)


# --------------------------------------------------------------------------- dimensions

def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The weekend is Saturday and Sunday.  The date range is a parameter so
    that the calendar can cover the data's years.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("Date")
    )
    return days.select(
        "Date",
        F.date_format("Date", "yyyyMMdd").cast("int").alias("DateKey"),
        F.year("Date").alias("Year"),
        F.month("Date").alias("Month"),
        F.date_format("Date", "MMMM").alias("MonthName"),
        F.quarter("Date").alias("Quarter"),
        F.date_format("Date", "EEEE").alias("WeekdayName"),
        flag(F.dayofweek("Date").isin(1, 7)).alias("IsWeekend"),
        F.dayofmonth("Date").alias("DayOfMonth"),
    )


def dim_location(silver_geolocation: DataFrame) -> DataFrame:
    """One keyed row per resolved zip prefix."""
    g = silver_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("ZipCodePrefix"),
        cut("geolocation_city", 50).alias("City"),
        cut("geolocation_state", 2).alias("State"),
        cut("geolocation_state_name", 50).alias("StateName"),
        F.col("avg_lat").alias("AvgLatitude"),
        F.col("avg_lng").alias("AvgLongitude"),
    )
    keyed = dense_key(g, "ZipCodePrefix", "LocationKey")
    return keyed.select("LocationKey", "ZipCodePrefix", "City", "State", "StateName",
                        "AvgLatitude", "AvgLongitude")


def _party_dim(parties: DataFrame, locations: DataFrame, role: str, id_col: str,
               zip_col: str, city_col: str, state_col: str) -> DataFrame:
    """Customer or seller dimension from one row per id: own city and state cut
    to size, place looked up by zip prefix (NULL when the zip is unknown)."""
    loc = locations.select(
        F.col("ZipCodePrefix").alias("_zip"),
        F.col("StateName").alias(f"{role}StateName"),
        F.col("AvgLatitude").alias(f"{role}Latitude"),
        F.col("AvgLongitude").alias(f"{role}Longitude"),
    )
    base = parties.select(
        F.col(id_col).alias(f"{role}Id"),
        cut(city_col, 50).alias(f"{role}City"),
        cut(state_col, 2).alias(f"{role}State"),
        F.col(zip_col).alias(f"{role}ZipCodePrefix"),
    )
    enriched = base.join(loc, base[f"{role}ZipCodePrefix"] == loc["_zip"], "left").drop("_zip")
    keyed = dense_key(enriched, f"{role}Id", f"{role}Key")
    return keyed.select(f"{role}Key", f"{role}Id", f"{role}City", f"{role}State", f"{role}StateName",
                        f"{role}ZipCodePrefix", f"{role}Latitude", f"{role}Longitude")


def dim_customer(silver_customers: DataFrame, locations: DataFrame) -> DataFrame:
    return _party_dim(silver_customers, locations, "Customer", "customer_id",
                      "customer_zip_code_prefix", "customer_city", "customer_state")


def dim_seller(silver_sellers: DataFrame, locations: DataFrame) -> DataFrame:
    return _party_dim(silver_sellers, locations, "Seller", "seller_id",
                      "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_product(silver_products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category, or 'unknown' when the code is NULL or untranslated."""
    tr = translation.select(
        F.col("product_category_name").alias("_code"),
        F.col("product_category_name_english").alias("_english"),
    )
    p = silver_products.join(tr, silver_products["product_category_name"] == tr["_code"], "left")
    base = p.select(
        F.col("product_id").alias("ProductId"),
        cut(F.coalesce(F.col("_english"), F.lit("unknown")), 50).alias("ProductCategory"),
        F.col("product_weight_g").alias("ProductWeightG"),
        F.col("product_length_cm").alias("ProductLengthCm"),
        F.col("product_height_cm").alias("ProductHeightCm"),
        F.col("product_width_cm").alias("ProductWidthCm"),
    )
    keyed = dense_key(base, "ProductId", "ProductKey")
    return keyed.select("ProductKey", "ProductId", "ProductCategory", "ProductWeightG",
                        "ProductLengthCm", "ProductHeightCm", "ProductWidthCm")


# --------------------------------------------------------------------------- order-level reductions

def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Score of the most recently created review of each order.

    Ties: latest answer, then smallest review_id; NULL times sort last.
    One aggregation pass, combined map-side.
    """
    return first_per_group(
        reviews,
        ["order_id"],
        order=[*descending("review_creation_date", "created"),
               *descending("review_answer_timestamp", "answered"),
               *nulls_last("review_id", "review")],
        carry=["review_score"],
        count_as="review_count",
    )


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """Main payment type (of the single largest payment row, ties to the
    smallest payment number), exact total, row count and most instalments,
    all from one aggregation pass."""
    ordering = F.struct(
        *nulls_last(-F.col("payment_value"), "value_desc"),
        *nulls_last("payment_sequential", "seq"),
        F.col("payment_type").alias("payment_type"),
    )
    return payments.groupBy("order_id").agg(
        F.min(ordering).getField("payment_type").alias("payment_type"),
        F.sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
    )


def delivery_columns(purchase: Column, delivered: Column, estimate: Column, status: Column) -> list[Column]:
    """The seven delivery columns of an order, as expressions."""
    accuracy = calendar_days(delivered, estimate)
    label = F.when(delivered.isNull(), F.lit(None).cast("string"))
    order = F.when(delivered.isNull(), F.lit(None).cast("int"))
    for name, rank, lo, hi in ACCURACY_BANDS:
        cond = accuracy >= lo if hi is None else accuracy.between(lo, hi)
        label = label.when(cond, F.lit(name))
        order = order.when(cond, F.lit(rank))
    label = label.otherwise(F.lit(ACCURACY_FALLBACK[0]))
    order = order.otherwise(F.lit(ACCURACY_FALLBACK[1]))
    return [
        flag(delivered.isNotNull()).alias("IsDelivered"),
        flag((status == F.lit("delivered")) & delivered.isNull()).alias("StatusDateMismatch"),
        calendar_days(purchase, delivered).alias("DeliveryDays"),
        flag(delivered > estimate).alias("IsLateDelivery"),
        accuracy.alias("EstimateAccuracyDays"),
        label.alias("EstimateAccuracyBucket"),
        order.alias("BucketSortOrder"),
    ]


DELIVERY_COLUMNS = ["IsDelivered", "StatusDateMismatch", "DeliveryDays", "IsLateDelivery",
                    "EstimateAccuracyDays", "EstimateAccuracyBucket", "BucketSortOrder"]


def delivery_features(orders: DataFrame) -> DataFrame:
    """Per order: delivery flags, days, lateness, accuracy and its band."""
    return orders.select(
        "order_id",
        *delivery_columns(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"),
                          F.col("order_estimated_delivery_date"), F.col("order_status")),
    )


# --------------------------------------------------------------------------- fact

FACT_COLUMNS = [
    "CustomerKey", "SellerKey", "ProductKey", "OrderDateKey", "OrderId", "OrderItemID",
    "Price", "FreightValue", "ReviewScore", "PaymentType", "TotalPaymentValue", "PaymentCount",
    "MaxInstallments", *DELIVERY_COLUMNS,
]


def order_level(items: DataFrame, orders: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Items with their order and the order's latest review and payment
    summary.  Every join here is on order_id, so the reductions (already
    hash-partitioned on order_id by their aggregation) join without another
    shuffle."""
    rv = latest_review_per_order(reviews).select("order_id", "review_score")
    pay = order_payment_summary(payments)
    return items.join(orders, "order_id").join(rv, "order_id", "left").join(pay, "order_id", "left")


def fact_order_items(items: DataFrame, orders: DataFrame, reviews: DataFrame, payments: DataFrame,
                     customers: DataFrame, sellers: DataFrame, products: DataFrame,
                     dates: DataFrame) -> DataFrame:
    """One row per Silver item whose order, customer, seller, product and
    purchase date all exist; nothing is duplicated.

    The calendar is bounded by its date range, so it is broadcast.  The
    other dimensions are left to adaptive execution, which broadcasts them
    only when their measured size is under the broadcast threshold.

    Items and orders look up their keys before they meet.  From then on a
    row carries short numbers instead of long ids, and it is shuffled by
    order only once.
    """
    cal = F.broadcast(dates.select(F.col("Date").alias("_date"), F.col("DateKey").alias("OrderDateKey")))
    keyed_orders = (
        orders
        .join(cal, F.to_date("order_purchase_timestamp") == F.col("_date"))
        .join(customers.select(F.col("CustomerId").alias("customer_id"), "CustomerKey"), "customer_id")
        .select("order_id", "CustomerKey", "OrderDateKey",
                *delivery_columns(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"),
                                  F.col("order_estimated_delivery_date"), F.col("order_status")))
    )
    keyed_items = (
        items
        .join(sellers.select(F.col("SellerId").alias("seller_id"), "SellerKey"), "seller_id")
        .join(products.select(F.col("ProductId").alias("product_id"), "ProductKey"), "product_id")
        .select("order_id", "order_item_id", "SellerKey", "ProductKey", "price", "freight_value")
    )
    return order_level(keyed_items, keyed_orders, reviews, payments).select(
        "CustomerKey", "SellerKey", "ProductKey", "OrderDateKey",
        F.col("order_id").alias("OrderId"),
        F.col("order_item_id").cast("string").alias("OrderItemID"),
        F.col("price").alias("Price"),
        F.col("freight_value").alias("FreightValue"),
        F.col("review_score").alias("ReviewScore"),
        F.col("payment_type").alias("PaymentType"),
        F.col("total_payment_value").alias("TotalPaymentValue"),
        F.col("payment_count").alias("PaymentCount"),
        F.col("max_installments").alias("MaxInstallments"),
        *DELIVERY_COLUMNS,
    )


def order_item_quantities(fact: DataFrame) -> DataFrame:
    """Quantity and summed money per (order, product, seller)."""
    return fact.groupBy("OrderId", "ProductKey", "SellerKey").agg(
        F.count(F.lit(1)).alias("Quantity"),
        F.sum("Price").alias("Price"),
        F.sum("FreightValue").alias("FreightValue"),
    )
