"""The star schema on hand-made orders that exercise its edge cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marketflow.plans import gold
from marketflow.plans.warehouse import Warehouse
from tests.rawdata import marketplace


def fact_rows(spark, **tables):
    w = Warehouse(spark, marketplace(spark, **tables))
    return w, {(r.OrderId, r.OrderItemID): r for r in w.fact.collect()}


def test_reviews_reduce_to_latest_before_the_join(spark):
    w, rows = fact_rows(
        spark,
        order_items=[{"order_id": "o1", "order_item_id": i, "product_id": "p1", "seller_id": "s1"} for i in (1, 2)],
        order_reviews=[
            {"review_id": "r1", "order_id": "o1", "review_score": 1, "review_creation_date": "2017-03-06 00:00:00"},
            {"review_id": "r2", "order_id": "o1", "review_score": 4, "review_creation_date": "2017-03-08 00:00:00"},
        ])
    assert len(rows) == 2
    assert {r.ReviewScore for r in rows.values()} == {4}


def test_review_ties_go_to_latest_answer_then_smallest_id(spark):
    _, rows = fact_rows(spark, order_reviews=[
        {"review_id": "rb", "order_id": "o1", "review_score": 2, "review_answer_timestamp": "2017-03-07 00:00:00"},
        {"review_id": "ra", "order_id": "o1", "review_score": 3, "review_answer_timestamp": "2017-03-07 00:00:00"},
        {"review_id": "rc", "order_id": "o1", "review_score": 1, "review_answer_timestamp": "N/A"},
    ])
    assert rows[("o1", "1")].ReviewScore == 3


def test_payment_type_is_that_of_the_largest_single_payment(spark):
    _, rows = fact_rows(spark, order_payments=[
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "voucher", "payment_value": 30.0},
        {"order_id": "o1", "payment_sequential": 2, "payment_type": "voucher", "payment_value": 30.0},
        {"order_id": "o1", "payment_sequential": 3, "payment_type": "credit_card", "payment_value": 40.0},
    ])
    r = rows[("o1", "1")]
    assert (r.PaymentType, r.TotalPaymentValue, r.PaymentCount) == ("credit_card", Decimal("100.00"), 3)


def test_delivery_features_and_accuracy_bands(spark):
    cases = {  # order id -> (delivered, estimate, status)
        "late_same_day": ("2017-03-10 10:00:00", "2017-03-10 00:00:00", "delivered"),
        "no_estimate": ("2017-03-05 10:00:00", None, "delivered"),
        "status_only": (None, "2017-03-10 00:00:00", "delivered"),
        "midnight": ("2017-03-02 00:01:00", "2017-03-10 00:00:00", "delivered"),
    }
    for acc in (6, 5, 1, 0, -1, -5, -6):
        cases[f"acc{acc}"] = ("2017-03-10 12:00:00", f"2017-03-{10 + acc:02d} 00:00:00", "delivered")
    orders = [{"order_id": k, "customer_id": "c1", "order_delivered_customer_date": d,
               "order_estimated_delivery_date": e, "order_status": s,
               "order_purchase_timestamp": "2017-03-01 23:59:00"} for k, (d, e, s) in cases.items()]
    items = [{"order_id": k, "product_id": "p1", "seller_id": "s1"} for k in cases]
    w = Warehouse(spark, marketplace(spark, shop_orders=orders, order_items=items))
    f = {r.order_id: r for r in gold.delivery_features(w.silver["orders"]).collect()}
    assert (f["late_same_day"].IsLateDelivery, f["late_same_day"].BucketSortOrder) == (1, 3)
    assert (f["no_estimate"].IsLateDelivery, f["no_estimate"].EstimateAccuracyBucket) == (0, "Much later")
    assert (f["status_only"].StatusDateMismatch, f["status_only"].IsDelivered, f["status_only"].DeliveryDays) == (1, 0, None)
    assert f["status_only"].BucketSortOrder is None
    assert f["midnight"].DeliveryDays == 1
    assert [f[f"acc{a}"].BucketSortOrder for a in (6, 5, 1, 0, -1, -5, -6)] == [1, 2, 2, 3, 4, 4, 5]


def test_items_outside_calendar_or_unknown_seller_are_dropped_not_duplicated(spark):
    w, rows = fact_rows(
        spark,
        shop_orders=[{"order_id": "o1", "customer_id": "c1"},
                     {"order_id": "o2", "customer_id": "c1", "order_purchase_timestamp": "2019-02-01 10:00:00"}],
        order_items=[{"order_id": "o1", "product_id": "p1", "seller_id": "s1"},
                     {"order_id": "o1", "order_item_id": 2, "product_id": "p1", "seller_id": "nobody"},
                     {"order_id": "o2", "product_id": "p1", "seller_id": "s1"}])
    assert list(rows) == [("o1", "1")]


def test_keys_are_dense_and_follow_id_order(spark):
    customers = [{"customer_id": c, "customer_unique_id": "u"} for c in ("c5", "c2", "c9")]
    w = Warehouse(spark, marketplace(spark, shop_customers=customers))
    assert sorted((r.CustomerId, r.CustomerKey) for r in w.dim_customer.collect()) == [("c2", 1), ("c5", 2), ("c9", 3)]
    customers.append({"customer_id": "c0", "customer_unique_id": "u"})
    w2 = Warehouse(spark, marketplace(spark, shop_customers=customers))
    assert sorted((r.CustomerId, r.CustomerKey) for r in w2.dim_customer.collect()) == \
        [("c0", 1), ("c2", 2), ("c5", 3), ("c9", 4)]


def test_dimension_text_is_cut_and_place_follows_zip(spark):
    long_city = "x" * 60
    w = Warehouse(spark, marketplace(
        spark,
        shop_sellers=[{"seller_id": "s1", "seller_city": long_city, "seller_state": "rj", "seller_zip_code_prefix": 1000},
                      {"seller_id": "s2", "seller_city": "Rio", "seller_zip_code_prefix": 4242}]))
    s = {r.SellerId: r for r in w.dim_seller.collect()}
    assert s["s1"].SellerCity == "x" * 50 and s["s1"].SellerState == "rj" and s["s1"].SellerStateName == "Sao Paulo"
    assert s["s2"].SellerLatitude is None and s["s2"].SellerStateName is None


def test_location_master_picks_best_supported_spelling(spark):
    geo = [{"geolocation_zip_code_prefix": 7, "geolocation_city": c, "geolocation_lat": lat, "geolocation_state": st}
           for c, lat, st in [("Ibiaça", -10.0, "SP"), ("IBIACA ", -20.0, "sp"), ("ibiaka", -30.0, "SP"),
                              ("beta", -1.0, "XX"), ("alfa", -2.0, "XX")]] + \
          [{"geolocation_zip_code_prefix": 8, "geolocation_city": c, "geolocation_state": "ZZ"} for c in ("b", "a")]
    w = Warehouse(spark, marketplace(spark, geolocation=geo))
    loc = {r.geolocation_zip_code_prefix: r for r in w.silver["geolocation"].collect()}
    assert (loc[7].geolocation_city, loc[7].avg_lat, loc[7].geolocation_state_name) == ("ibiaca", -15.0, "Sao Paulo")
    assert (loc[8].geolocation_city, loc[8].geolocation_state_name) == ("a", None)


def test_product_category_falls_back_to_unknown(spark):
    w = Warehouse(spark, marketplace(
        spark,
        shop_products=[{"product_id": "p1"}, {"product_id": "p2", "product_category_name": None},
                       {"product_id": "p3", "product_category_name": "Cama"}]))
    assert sorted((r.ProductId, r.ProductCategory) for r in w.dim_product.collect()) == \
        [("p1", "bed"), ("p2", "unknown"), ("p3", "unknown")]


def test_fact_rows_equal_item_rows_on_real_tables(spark, tiny):
    w = Warehouse.from_parquet(spark, tiny)
    assert w.fact.count() == w.silver["order_items"].count()
    keys = w.fact.groupBy("OrderId", "OrderItemID").count().where(F.col("count") > 1)
    assert keys.isEmpty()
