"""Data-quality checks on Gold (and Silver items) and the publication gate.

The twenty checks are computed from a handful of fused aggregates (one pass
per table for all its conditional counts, one anti join per foreign key,
one grouped count per dimension key), joined into one wide row and unpivoted
into the report.  Only the twenty-row report reaches the driver, when the
gate decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from marketflow.functions import BRAZIL_BOX, inside_box

CRITICAL = "Should be 0"
KNOWN_GAP = "Known gap"
KNOWN_PATTERN = "Known pattern"
MONITOR = "Monitoring metric, not pass/fail"
GATE_ERROR_CODE = 50001

# (check name, report column, expected label), in the order they are computed.
CHECKS = (
    ("Orphan Customers", "orphan_customers", CRITICAL),
    ("Orphan Sellers", "orphan_sellers", CRITICAL),
    ("Orphan Products", "orphan_products", CRITICAL),
    ("Orphan Dates", "orphan_dates", CRITICAL),
    ("Duplicate CustomerKeys", "dup_customer", CRITICAL),
    ("Duplicate SellerKeys", "dup_seller", CRITICAL),
    ("Duplicate ProductKeys", "dup_product", CRITICAL),
    ("Duplicate DateKeys", "dup_date", CRITICAL),
    ("Duplicate ZipCodePrefix in DimLocation", "dup_zip", CRITICAL),
    ("Implausible Values (negative price/freight/payment)", "implausible", CRITICAL),
    ("Invalid Review Scores (outside 1-5)", "invalid_scores", CRITICAL),
    ("Negative Delivery Days", "negative_days", CRITICAL),
    ("Fact vs OrderItems Row Count Mismatch", "row_mismatch", CRITICAL),
    ("Multiple Review Scores per OrderId", "multi_scores", CRITICAL),
    ("Customers without Geo Coordinates", "customers_no_geo", KNOWN_GAP),
    ("Sellers without Geo Coordinates", "sellers_no_geo", KNOWN_GAP),
    ("Customer Coordinates Outside Brazil Range", "customers_outside", KNOWN_GAP),
    ("Seller Coordinates Outside Brazil Range", "sellers_outside", KNOWN_GAP),
    ("Payment/Item Value Discrepancy (Orders)", "payment_gaps", KNOWN_PATTERN),
    ("Late Delivery Rate (%)", "late_rate_pct", MONITOR),
)


class QualityGateError(RuntimeError):
    """Raised when a critical check fails; carries the full report."""

    def __init__(self, message: str, report: list[dict], code: int = GATE_ERROR_CODE):
        super().__init__(f"{code}: {message}")
        self.code = code
        self.message = message
        self.report = report


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def quality_report(fact: DataFrame, dim_customer: DataFrame, dim_seller: DataFrame,
                   dim_product: DataFrame, dim_date: DataFrame, dim_location: DataFrame,
                   silver_items: DataFrame, box=BRAZIL_BOX, tolerance: float = 0.01) -> DataFrame:
    """The twenty checks as (CheckName, ResultCount, Expected, IsCritical), sorted by name.

    Seven passes: the fact's row-level counts; one per-order aggregation
    for both the review-score and the payment checks; one chain of key
    lookups for the four orphan checks; one keyed count over the union of
    all dimension keys for the five duplicate checks; one aggregate per
    party dimension; and the Silver item count.
    """
    fact_aggs = fact.agg(
        F.count_if((F.col("Price") < 0) | (F.col("FreightValue") < 0) | (F.col("TotalPaymentValue") < 0))
        .alias("implausible"),
        F.count_if(F.col("ReviewScore").isNotNull() & ((F.col("ReviewScore") < 1) | (F.col("ReviewScore") > 5)))
        .alias("invalid_scores"),
        F.count_if(F.col("DeliveryDays") < 0).alias("negative_days"),
        F.count(F.lit(1)).alias("_fact_rows"),
        F.count_if(F.col("IsLateDelivery") == 1).alias("_late"),
        F.count_if(F.col("IsDelivered") == 1).alias("_delivered"),
    )
    per_order = fact.groupBy("OrderId").agg(
        (F.min("ReviewScore") != F.max("ReviewScore")).alias("_multi"),
        F.sum(F.col("Price") + F.col("FreightValue")).alias("_items_total"),
        F.max("TotalPaymentValue").alias("_paid_total"),
    ).agg(
        F.count_if("_multi").alias("multi_scores"),
        F.count_if(F.abs(F.col("_items_total") - F.col("_paid_total")) > F.lit(tolerance)).alias("payment_gaps"),
    )
    lookups = fact.select("CustomerKey", "SellerKey", "ProductKey", "OrderDateKey")
    for dim, key, fact_key, flag_name in ((dim_customer, "CustomerKey", "CustomerKey", "_c"),
                                          (dim_seller, "SellerKey", "SellerKey", "_s"),
                                          (dim_product, "ProductKey", "ProductKey", "_p"),
                                          (dim_date, "DateKey", "OrderDateKey", "_d")):
        keys = dim.select(F.col(key).alias(fact_key)).distinct().withColumn(flag_name, F.lit(True))
        lookups = lookups.join(keys, fact_key, "left")
    orphan_counts = lookups.agg(*[F.count_if(F.col(f).isNull()).alias(n) for f, n in (
        ("_c", "orphan_customers"), ("_s", "orphan_sellers"), ("_p", "orphan_products"), ("_d", "orphan_dates"))])
    tagged = [d.select(F.lit(tag).alias("_dim"), F.col(k).cast("bigint").alias("_key"))
              for d, k, tag in ((dim_customer, "CustomerKey", "dup_customer"), (dim_seller, "SellerKey", "dup_seller"),
                                (dim_product, "ProductKey", "dup_product"), (dim_date, "DateKey", "dup_date"),
                                (dim_location, "ZipCodePrefix", "dup_zip"))]
    repeated = reduce(DataFrame.unionByName, tagged).groupBy("_dim", "_key").count().where(F.col("count") > 1)
    dups = repeated.agg(*[F.count_if(F.col("_dim") == tag).alias(tag)
                          for tag in ("dup_customer", "dup_seller", "dup_product", "dup_date", "dup_zip")])

    def party(dim: DataFrame, lat: str, lng: str, prefix: str) -> DataFrame:
        la, ln = F.col(lat), F.col(lng)
        outside = la.isNotNull() & ln.isNotNull() & ~inside_box(la, ln, box)
        return dim.agg(F.count_if(la.isNull() | ln.isNull()).alias(f"{prefix}_no_geo"),
                       F.count_if(outside).alias(f"{prefix}_outside"))

    parts = [
        fact_aggs, per_order, orphan_counts, dups,
        party(dim_customer, "CustomerLatitude", "CustomerLongitude", "customers"),
        party(dim_seller, "SellerLatitude", "SellerLongitude", "sellers"),
        silver_items.agg(F.count(F.lit(1)).alias("_item_rows")),
    ]
    # Every part is a one-row global aggregate, so each join is a broadcast of one row.
    wide = reduce(lambda a, b: a.join(F.broadcast(b), "_one"), [_one(p) for p in parts])
    wide = wide.withColumn("row_mismatch", F.abs(F.col("_fact_rows") - F.col("_item_rows"))).withColumn(
        "late_rate_pct",
        F.round(F.try_divide(F.lit(100.0) * F.col("_late"), F.nullif(F.col("_delivered"), F.lit(0))), 2),
    )
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("CheckName"), F.col(col).cast("double").alias("ResultCount"),
                 F.lit(expected).alias("Expected"))
        for name, col, expected in CHECKS
    ])).alias("c")).select("c.*")
    return stacked.withColumn(
        "IsCritical",
        F.when((F.col("Expected") == CRITICAL) & (F.col("ResultCount") > 0), 1).otherwise(0),
    ).orderBy("CheckName")


def failed_checks(report: DataFrame) -> DataFrame:
    """The critical failures, with integer counts, in name order."""
    return report.where(F.col("IsCritical") == 1).select(
        "CheckName", F.col("ResultCount").cast("bigint").alias("ResultCount")).orderBy("CheckName")


def raise_on_failures(rows: list[dict]) -> None:
    """Raise :class:`QualityGateError` (code 50001) naming each failed
    critical check as 'Name (count)', in name order."""
    failed = sorted((r for r in rows if r["IsCritical"] == 1), key=lambda r: r["CheckName"])
    if failed:
        items = ", ".join(f"{r['CheckName']} ({int(r['ResultCount'])})" for r in failed)
        raise QualityGateError(
            f"Data Quality Check FAILED. {len(failed)} critical check(s) failed: {items}", rows)


def gate(report: DataFrame) -> list[dict]:
    """Collect the report (twenty rows) once and raise when a critical
    check failed; return the rows when all pass."""
    rows = [r.asDict() for r in report.collect()]
    raise_on_failures(rows)
    return rows
