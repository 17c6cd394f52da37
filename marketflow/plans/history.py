"""The state of persons and orders over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketflow.functions import normalize_city, normalize_state
from marketflow.operators import runs

STAGES = ("to_approve", "to_ship", "in_transit")


def person_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Where each person lived over which period, as their orders tell.

    Consecutive orders of a person from one place (zip prefix, city and state,
    spelled alike after normalisation) form a version.  It is valid from its first
    order until the first one of the next version, so periods leave no gaps and do
    not overlap.  Orders without a readable purchase time or a known customer are
    left out.
    """
    visits = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(customers, "customer_id").select(
        "customer_unique_id", "order_purchase_timestamp", "order_id",
        F.col("customer_zip_code_prefix").alias("zip"), normalize_city("customer_city").alias("city"),
        normalize_state("customer_state").alias("state"))
    stays = runs(visits, "customer_unique_id", ["order_purchase_timestamp", "order_id"], ["zip", "city", "state"])
    return stays.select(
        "customer_unique_id", F.col("run").alias("version"), "zip", "city", "state", F.col("since").alias("valid_from"),
        F.col("until").alias("valid_to"), F.col("until").isNull().cast("int").alias("is_current"),
        F.col("rows").alias("orders"))


def order_backlog(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Orders open at the end of each day of the calendar, by stage, and those overdue.

    An order is open from its purchase until it is delivered, and without a delivery
    time for good.  Canceled and unavailable orders are left out, and so are those
    marked delivered without a time.  An open order waits for approval, then for its
    hand-over to the carrier, and is then in transit; a missing time is never reached.

    Each order adds to a stage on the day it enters it and takes away on the day it
    leaves.  These changes are summed per day, then over the days.  So the work grows
    with the orders, not with the days they stay open.
    """
    never = F.lit("9999-12-31").cast("date")

    def day(c: str):
        return F.coalesce(F.to_date(c), never)

    times = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & ~F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
        & ~(F.col("order_status").eqNullSafe("delivered") & F.col("order_delivered_customer_date").isNull())
    ).select(F.to_date("order_purchase_timestamp").alias("bought"), day("order_delivered_customer_date").alias("done"),
             day("order_approved_at").alias("approved"), day("order_delivered_carrier_date").alias("shipped"),
             day("order_estimated_delivery_date").alias("due")).where("bought < done")
    # A stage is entered at the purchase at the earliest and left at the delivery at the latest.
    times = times.select("bought", "done", F.least(F.greatest("bought", "shipped"), "done").alias("shipped"),
                         F.least(F.greatest("bought", "approved"), F.greatest("bought", "shipped"), "done").alias("approved"),
                         F.least(F.greatest("bought", "due"), "done").alias("due"))
    names = [*STAGES, "overdue"]

    def change(on: str, **by: int):
        return F.struct(F.col(on).alias("day"), *[F.lit(by.get(n, 0)).alias(n) for n in names])

    changes = times.select(F.explode(F.array(
        change("bought", to_approve=1), change("approved", to_approve=-1, to_ship=1),
        change("shipped", to_ship=-1, in_transit=1), change("due", overdue=1),
        change("done", in_transit=-1, overdue=-1))).alias("c")).select("c.*")
    daily = changes.groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    # One row per day from here on.  Changes before the calendar begins count in all its days.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    calendar = dates.select(F.col("Date").alias("day"), F.lit(True).alias("_listed"))
    open_ = calendar.join(daily, "day", "full").select(
        "day", "_listed", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]).where("_listed")
    return open_.select("day", sum(F.col(n) for n in STAGES).alias("open_orders"), *names)
