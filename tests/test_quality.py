"""The data-quality report, the gate and gated publication."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketflow.plans import analyses, quality
from marketflow.plans.refresh import Publisher, refresh_warehouse
from marketflow.plans.warehouse import Warehouse
from marketflow.sources.raw import read_raw_tables
from tests.rawdata import marketplace


def report_of(w: Warehouse, fact=None):
    return quality.quality_report(fact if fact is not None else w.fact, w.dim_customer, w.dim_seller,
                                  w.dim_product, w.dim_date, w.dim_location, w.silver["order_items"])


def test_clean_tables_pass(spark, tiny):
    rows = quality.gate(report_of(Warehouse.from_parquet(spark, tiny)))
    assert len(rows) == 20 and [r["CheckName"] for r in rows] == sorted(r["CheckName"] for r in rows)
    assert all(r["IsCritical"] == 0 for r in rows)


def _dup(df):
    return df.unionByName(df.limit(1))


# Each fault breaks one critical check: (table to change, change, check name).
FAULTS = [
    ("fact", lambda f: f.withColumn("CustomerKey", F.col("CustomerKey") + 10**9), "Orphan Customers"),
    ("fact", lambda f: f.withColumn("SellerKey", F.col("SellerKey") + 10**9), "Orphan Sellers"),
    ("fact", lambda f: f.withColumn("ProductKey", F.col("ProductKey") + 10**9), "Orphan Products"),
    ("fact", lambda f: f.withColumn("OrderDateKey", F.lit(19990101)), "Orphan Dates"),
    ("dim_customer", _dup, "Duplicate CustomerKeys"),
    ("dim_seller", _dup, "Duplicate SellerKeys"),
    ("dim_product", _dup, "Duplicate ProductKeys"),
    ("dim_date", _dup, "Duplicate DateKeys"),
    ("dim_location", _dup, "Duplicate ZipCodePrefix in DimLocation"),
    ("fact", lambda f: f.withColumn("Price", -F.col("Price")), "Implausible Values (negative price/freight/payment)"),
    ("fact", lambda f: f.withColumn("ReviewScore", F.lit(9)), "Invalid Review Scores (outside 1-5)"),
    ("fact", lambda f: f.withColumn("DeliveryDays", F.lit(-1)), "Negative Delivery Days"),
    ("fact", _dup, "Fact vs OrderItems Row Count Mismatch"),
    ("fact", lambda f: f.unionByName(f.limit(1).withColumn("OrderItemID", F.lit("2"))
                                     .withColumn("ReviewScore", F.lit(1))), "Multiple Review Scores per OrderId"),
]


@pytest.mark.parametrize("table,fault,check", FAULTS, ids=[c for _, _, c in FAULTS])
def test_each_injected_fault_fails_the_gate(spark, table, fault, check):
    w = Warehouse(spark, marketplace(spark))
    t = {n: getattr(w, n) for n in ("fact", "dim_customer", "dim_seller", "dim_product", "dim_date", "dim_location")}
    t[table] = fault(t[table])
    report = quality.quality_report(t["fact"], t["dim_customer"], t["dim_seller"], t["dim_product"], t["dim_date"],
                                    t["dim_location"], w.silver["order_items"])
    with pytest.raises(quality.QualityGateError) as err:
        quality.gate(report)
    assert err.value.code == 50001
    assert err.value.message.startswith("Data Quality Check FAILED. ")
    assert f"{check} (" in err.value.message
    assert len(err.value.report) == 20


def test_message_lists_failures_in_name_order_with_integer_counts():
    rows = [{"CheckName": "B", "ResultCount": 2.0, "IsCritical": 1}, {"CheckName": "A", "ResultCount": 1.0, "IsCritical": 1},
            {"CheckName": "C", "ResultCount": 7.0, "IsCritical": 0}]
    with pytest.raises(quality.QualityGateError) as err:
        quality.raise_on_failures(rows)
    assert err.value.message == "Data Quality Check FAILED. 2 critical check(s) failed: A (1), B (2)"


def test_duplicate_keys_count_values_not_rows(spark):
    w = Warehouse(spark, marketplace(spark))
    dup = w.dim_product.unionByName(w.dim_product).unionByName(w.dim_product)
    rep = {r.CheckName: r for r in quality.quality_report(
        w.fact, w.dim_customer, w.dim_seller, dup, w.dim_date, w.dim_location, w.silver["order_items"]).collect()}
    assert rep["Duplicate ProductKeys"].ResultCount == 1.0


def test_failed_refresh_publishes_nothing_and_keeps_previous_set(spark, tiny, scratch):
    good = read_raw_tables(spark, tiny)
    refresh_warehouse(spark, good, scratch)
    before = Publisher(spark, scratch).current()
    assert before is not None
    kpis = analyses.executive_kpis(Publisher(spark, scratch).warehouse()).collect()
    bad = dict(good)
    # An item of an unknown seller is dropped from the fact, so the row counts disagree.
    bad["order_items"] = good["order_items"].unionByName(
        good["order_items"].limit(1).withColumn("seller_id", F.lit("unknown-seller")).withColumn("order_item_id", F.lit(999)))
    out = refresh_warehouse(spark, bad, scratch)
    assert {r.published for r in out.collect()} == {0}
    assert Publisher(spark, scratch).current() == before
    assert analyses.executive_kpis(Publisher(spark, scratch).warehouse()).collect() == kpis
    assert Publisher(spark, scratch).read("FactOrderItems").count() == Warehouse.from_parquet(spark, tiny).fact.count()


def test_checks_that_only_inform_count_what_they_name(spark):
    # Made-up rows: two customers and a seller without a location, one of each far outside the country,
    # an order paid twice over, and one late delivery out of two.
    orders = [{"order_id": f"o{i}", "customer_id": f"c{i}"} for i in range(2)]
    orders[1]["order_delivered_customer_date"] = "2017-03-20 10:00:00"
    w = Warehouse(spark, marketplace(
        spark, shop_orders=orders,
        order_items=[{"order_id": "o0", "product_id": "p1", "seller_id": "s0"},
                     {"order_id": "o1", "product_id": "p1", "seller_id": "s1"}],
        order_payments=[{"order_id": "o0", "payment_value": 22.0}, {"order_id": "o1"}],
        shop_customers=[{"customer_id": f"c{i}", "customer_unique_id": f"u{i}", "customer_zip_code_prefix": z}
                        for i, z in enumerate((1000, 2000, 3000, 3000))],
        shop_sellers=[{"seller_id": "s0", "seller_zip_code_prefix": 2000}, {"seller_id": "s1", "seller_zip_code_prefix": 3000}],
        geolocation=[{"geolocation_zip_code_prefix": 1000}, {"geolocation_zip_code_prefix": 2000, "geolocation_lat": 48.0}]))
    found = {r.CheckName: r.ResultCount for r in report_of(w).collect()}
    named = lambda *words: next(v for k, v in found.items() if all(x.lower() in k.lower() for x in words))
    assert named("customers", "without") == 2.0 and named("sellers", "without") == 1.0
    assert named("customer", "coordinates") == 1.0 and named("seller", "coordinates") == 1.0
    assert named("payment", "item value") == 1.0 and named("late delivery rate") == 50.0
