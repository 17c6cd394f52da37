"""Customer, payment and operations analytics beyond the dashboards.

Persons are told apart by ``customer_unique_id`` (a buyer gets a new
``customer_id`` per order).  Per-person work is keyed and aggregated
(never collected per person); time ordering within a person uses a window
partitioned by person, whose size is that person's order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketflow.functions import elapsed_seconds, fold_accents, ratio
from marketflow.plans.warehouse import Warehouse


def _person_rows(w: Warehouse, *dims: str) -> DataFrame:
    """Fact rows with the purchase date, the attributes of ``dims`` and the
    buyer's person id."""
    persons = w.silver["customers"].select(F.col("customer_id").alias("CustomerId"), "customer_unique_id")
    return (w.star("date", *dims).join(w.dim_customer.select("CustomerKey", "CustomerId"), "CustomerKey")
            .join(persons, "CustomerId"))


def customer_rfm(w: Warehouse) -> DataFrame:
    """Recency, frequency and monetary value per person over the fact."""
    rows = _person_rows(w)
    per = rows.groupBy("customer_unique_id").agg(
        F.max("Date").alias("last_purchase"),
        F.count_distinct("OrderId").alias("frequency"),
        F.sum("Price").alias("monetary"),
        F.count(F.lit(1)).alias("items"),
    )
    # The fact and the calendar alone tell the latest date.
    latest = w.star("date").agg(F.max("Date").alias("_latest")).withColumn("_one", F.lit(1))
    return per.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one").select(
        "customer_unique_id", "last_purchase",
        F.datediff("_latest", "last_purchase").alias("recency_days"),
        "frequency", "monetary", "items")


def cohort_retention(w: Warehouse) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort active in
    each later month."""
    rows = _person_rows(w).select("customer_unique_id", F.trunc("Date", "month").alias("month"))
    active = rows.distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(first, "customer_unique_id").withColumn(
        "months_since", (F.months_between("month", "cohort")).cast("int"))
    per = j.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    return per.join(sizes, "cohort").select(
        "cohort", "months_since", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def purchase_sessions(orders: DataFrame, customers: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Each person's orders, in purchase-time order, split into sessions
    where the gap to the previous order exceeds ``gap_hours``; sessions of
    two or more orders are returned.

    Orders are first counted per (person, slot), where slots are
    consecutive time intervals as long as the gap; that aggregation combines
    map-side, so an account with a huge share of the orders is reduced in
    the tasks that read it.  Two orders in one slot are less than a gap
    apart, so only a slot's first order can start a session and all orders
    of a slot share one session.  The per-person window therefore runs over
    slot summaries, whose number is bounded by the time span divided by the
    gap, not by the order volume.
    """
    gap = int(gap_hours * 3600)
    o = orders.select("customer_id", F.col("order_purchase_timestamp").alias("ts")).where(F.col("ts").isNotNull())
    c = customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    secs = elapsed_seconds(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), "ts")
    slots = o.join(c, "customer_id").groupBy("customer_unique_id", F.floor(secs / gap).alias("_slot")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    w = Window.partitionBy("customer_unique_id").orderBy("_slot")
    prev = F.lag("_last").over(w)
    starts = slots.withColumn(
        "_start", F.when(prev.isNull() | (elapsed_seconds(prev, "_first") > gap), F.col("_first")))
    owned = starts.withColumn(
        "session_start", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = owned.groupBy("customer_unique_id", "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_n").alias("orders"))
    return per.where(F.col("orders") >= 2).select("customer_unique_id", "session_start", "session_end", "orders")


def payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month and payment type: rows, value and share of the
    month's value."""
    o = orders.select("order_id", F.year("order_purchase_timestamp").alias("Year"),
                      F.month("order_purchase_timestamp").alias("Month")).where(F.col("Year").isNotNull())
    per = payments.join(o, "order_id").groupBy("Year", "Month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value"))
    month = Window.partitionBy("Year", "Month")
    return per.select("Year", "Month", "payment_type", "payments", "value",
                      ratio(F.col("value"), F.sum("value").over(month)).alias("value_share"))


def installment_profile(payments: DataFrame, payment_type: str = "credit_card") -> DataFrame:
    """Card payments by number of instalments."""
    card = payments.where(F.col("payment_type") == payment_type)
    per = card.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value"))
    total = card.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "payment_installments", "payments", "value",
        ratio(F.col("value"), F.col("payments")).alias("avg_value"),
        (F.col("payments") / F.col("_total")).alias("share"))


def _elapsed(start: str, end: str, unit_seconds: float):
    return elapsed_seconds(start, end) / F.lit(unit_seconds)


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    """Per purchase month: mean hours to approval and days to carrier and
    to customer, as exact elapsed time."""
    p = "order_purchase_timestamp"
    o = orders.where(F.col(p).isNotNull())
    return o.groupBy(F.year(p).alias("Year"), F.month(p).alias("Month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(_elapsed(p, "order_approved_at", 3600.0)).alias("approval_hours"),
        F.avg(_elapsed(p, "order_delivered_carrier_date", 86400.0)).alias("carrier_days"),
        F.avg(_elapsed(p, "order_delivered_customer_date", 86400.0)).alias("delivery_days"),
    )


def seller_handover_compliance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, the share of items handed to the carrier after the
    item's shipping limit."""
    o = orders.select("order_id", F.col("order_delivered_carrier_date").alias("_carrier")).where(
        F.col("_carrier").isNotNull())
    j = items.select("order_id", "seller_id", "shipping_limit_date").join(o, "order_id")
    per = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handed_items"),
        F.count_if(F.col("_carrier") > F.col("shipping_limit_date")).alias("late_handovers"))
    return per.withColumn("late_share", F.col("late_handovers") / F.col("handed_items"))


def _counting_text(c: str):
    """Text that is present after trimming spaces, tabs, CR and LF."""
    return F.col(c).isNotNull() & (F.length(F.regexp_replace(F.col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")) > 0)


def review_comment_profile(reviews: DataFrame) -> DataFrame:
    """Per score: reviews with a title or a comment, and comment lengths in
    code points."""
    has_comment = _counting_text("review_comment")
    n = F.when(has_comment, F.length("review_comment"))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(has_comment).alias("with_comment"),
        F.count_if(_counting_text("review_comment_title")).alias("with_title"),
        F.avg(n.cast("double")).alias("avg_comment_chars"),
        F.max(n).alias("max_comment_chars"),
    )


def category_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products per raw category code, with its translation if any."""
    per = products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    tr = translation.select(F.col("product_category_name").alias("_code"),
                            F.col("product_category_name_english").alias("english"))
    j = per.join(tr, per["product_category_name"] == tr["_code"], "left")
    return j.select("product_category_name", "products", "english",
                    F.when(F.col("english").isNotNull(), 1).otherwise(0).alias("translated"))


def delivery_days_percentiles(w: Warehouse, percentiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of item delivery days per state.

    Delivery days are integers with a small range, so each state is first
    reduced to a histogram (value, count) by an ordinary aggregation; the
    cumulative counts then run over the histogram, whose size is the
    number of distinct values, not the number of items.
    """
    rows = w.star("customer").where(F.col("DeliveryDays").isNotNull()).select(
        F.upper("CustomerState").alias("CustomerState"), "DeliveryDays")
    hist = rows.groupBy("CustomerState", "DeliveryDays").agg(F.count(F.lit(1)).alias("_n"))
    state = Window.partitionBy("CustomerState")
    cum = hist.withColumn("_cum", F.sum("_n").over(state.orderBy("DeliveryDays")
                                                   .rowsBetween(Window.unboundedPreceding, 0))) \
              .withColumn("_total", F.sum("_n").over(state))
    aggs = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(p)), F.col("DeliveryDays")))
            .alias(f"p{int(round(p * 100))}") for p in percentiles]
    return cum.groupBy("CustomerState").agg(F.first("_total").alias("delivered_items"), *aggs)


def delivery_promise_calibration(orders: DataFrame) -> DataFrame:
    """Per promised lead time (calendar days from purchase to the estimate):
    orders, delivered orders, late deliveries, the late share and the mean
    days delivered early.  Shows whether short promises are kept less
    often, at order grain."""
    p, d, e = (F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"),
               F.col("order_estimated_delivery_date"))
    o = orders.where(p.isNotNull() & e.isNotNull()).withColumn("lead_days", F.datediff(F.to_date(e), F.to_date(p)))
    per = o.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(d).alias("delivered"),
        F.count_if(d > e).alias("late"),
        F.avg(F.datediff(F.to_date(e), F.to_date(d)).cast("double")).alias("avg_days_early"))
    return per.select("lead_days", "orders", "delivered", "late",
                      ratio(F.col("late"), F.nullif(F.col("delivered"), F.lit(0))).alias("late_share"),
                      "avg_days_early")


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review score (NULL included): reviews with both times, the share
    answered on the day the survey was sent, and mean hours to answer."""
    c, a = F.col("review_creation_date"), F.col("review_answer_timestamp")
    r = reviews.where(c.isNotNull() & a.isNotNull())
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.to_date(a) == F.to_date(c)) / F.count(F.lit(1))).alias("same_day_share"),
        F.avg(elapsed_seconds(c, a) / F.lit(3600.0)).alias("avg_response_hours"))


def seller_cohort_retention(w: Warehouse) -> DataFrame:
    """Sellers grouped by the month of their first sale in the fact, and
    the share of each cohort selling again in each later month."""
    active = w.star("date").select("SellerKey", F.trunc("Date", "month").alias("month")).distinct()
    first = active.groupBy("SellerKey").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = active.join(first, "SellerKey").groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    return per.join(sizes, "cohort").select("cohort", "months_since", "active", "cohort_size",
                                            (F.col("active") / F.col("cohort_size")).alias("retention"))


def repeat_buyer_basket_overlap(w: Warehouse) -> DataFrame:
    """For persons with two or more orders: per product category of their
    first order, how many such persons there are and how many bought that
    category again in a later order; the row with a NULL category counts
    each person once, as a repeater if any first-order category came back.

    The first order is the earliest purchase time (the smaller order id on
    a tie).  Products without a known category are left out, since an
    unknown category cannot be said to repeat; a person whose first order
    holds no known category is therefore not counted.  Every step is a keyed
    aggregation or join: orders are reduced per person with map-side
    partial aggregation (a person holding a large share of all orders is
    reduced in the tasks that read it), and categories are compared as
    (person, category) pairs, never as one collected list per person.
    """
    orders = w.silver["orders"].select(F.col("order_id").alias("OrderId"),
                                       F.col("order_purchase_timestamp").alias("ts"))
    pairs = _person_rows(w, "product").select("customer_unique_id", "OrderId", "ProductCategory").distinct()
    items = pairs.where(F.col("ProductCategory") != "unknown")
    per_order = pairs.select("customer_unique_id", "OrderId").distinct().join(orders, "OrderId")
    firsts = per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(F.struct("ts", "OrderId")).getField("OrderId").alias("first_order")).where(F.col("orders") >= 2)
    # One aggregation per (person, category) says whether the category is
    # in the first order and whether it is in a later one.
    is_first = F.col("OrderId") == F.col("first_order")
    flags = items.join(firsts, "customer_unique_id").groupBy("customer_unique_id", "ProductCategory").agg(
        F.max(is_first.cast("int")).alias("in_first"),
        F.max((~is_first).cast("int")).alias("again")).where(F.col("in_first") == 1)
    by_category = flags.groupBy("ProductCategory").agg(
        F.count(F.lit(1)).alias("repeat_persons"), F.sum("again").alias("repeaters"))
    overall = (flags.groupBy("customer_unique_id").agg(F.max("again").alias("again"))
               .agg(F.count(F.lit(1)).alias("repeat_persons"), F.sum("again").alias("repeaters"))
               .where(F.col("repeat_persons") > 0)
               .select(F.lit(None).cast("string").alias("ProductCategory"), "repeat_persons", "repeaters"))
    return by_category.unionByName(overall).select(
        "ProductCategory", "repeat_persons", F.col("repeaters").cast("long").alias("repeaters"),
        ratio(F.col("repeaters"), F.col("repeat_persons")).alias("share"))


def orders_per_day(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """The calendar with the number of orders placed on each day, 0 if none."""
    placed = orders.select(F.to_date("order_purchase_timestamp").alias("Date")).groupBy("Date").agg(
        F.count(F.lit(1)).alias("OrdersPlaced"))
    return calendar.join(placed, "Date", "left").fillna(0, ["OrdersPlaced"])


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Late deliveries per purchase month, split by who caused the delay.

    The seller did if the carrier got the order after the shipping limit of one
    of its items.  Otherwise it was delayed in transit.  Without a carrier time or
    without items the cause is unknown.  Durations are exact elapsed days.
    """
    p, c, d, e = (F.col(f"order_{x}") for x in ("purchase_timestamp", "delivered_carrier_date",
                                                "delivered_customer_date", "estimated_delivery_date"))
    late = orders.where(p.isNotNull() & (d > e))
    # Late at all means later than the earliest limit.
    limits = items.groupBy("order_id").agg(F.min("shipping_limit_date").cast("timestamp_ntz").alias("_limit"))
    cause = F.when(c.isNull() | F.col("_limit").isNull(), "unknown").when(c > F.col("_limit"), "seller").otherwise("transit")
    days = lambda a, b: F.avg(elapsed_seconds(a, b) / 86400.0)
    per = late.join(limits, "order_id", "left").groupBy(
        F.year(p).alias("Year"), F.month(p).alias("Month"), cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("late_orders"), days(e, d).alias("avg_days_late"),
        days(p, c).alias("avg_handover_days"), days(c, d).alias("avg_transit_days"))
    month = Window.partitionBy("Year", "Month")  # three causes at most
    return per.select("Year", "Month", "cause", "late_orders",
                      (F.col("late_orders") / F.sum("late_orders").over(month)).alias("share"),
                      "avg_days_late", "avg_handover_days", "avg_transit_days")


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """How much more often each word stands in low reviews (score 1 or 2) than in high
    ones (4 or 5), as smoothed log odds; positive values mark complaints.

    Words are runs of letters, told apart without case and accents, and count once per
    review.
    """
    rated = reviews.where(F.col("review_comment").isNotNull() & F.col("review_score").isin(1, 2, 4, 5)).select(
        (F.col("review_score") <= 2).alias("low"), F.lower(fold_accents("review_comment")).alias("text"))
    low, high = F.count_if("low"), F.count_if(~F.col("low"))
    words = rated.select("low", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")))).alias("word"))
    counts = words.groupBy("word").agg(low.alias("low_reviews"), high.alias("high_reviews"))

    def log_odds(n: str, total):
        return F.log((F.col(n) + 0.5) / (total - F.col(n) + 0.5))

    return counts.withColumn("log_odds", log_odds("low_reviews", rated.agg(low).scalar())
                             - log_odds("high_reviews", rated.agg(high).scalar()))
