"""Sessions, percentiles and other per-person or per-state analytics."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketflow.plans import analyses, insights
from marketflow.plans.insights import purchase_sessions, review_comment_profile
from marketflow.plans.silver import SILVER_SPECS, clean_table
from marketflow.plans.warehouse import Warehouse
from tests.rawdata import marketplace, table


def test_sessions_split_on_gaps_over_a_day(spark):
    times = ["2017-01-01 10:00:00", "2017-01-02 09:00:00", "2017-01-03 10:00:01", "2017-01-03 11:00:00",
             "2017-01-05 00:00:00"]
    orders = clean_table(table(spark, "shop_orders", [
        {"order_id": f"o{i}", "customer_id": f"c{i}", "order_purchase_timestamp": t} for i, t in enumerate(times)]),
        SILVER_SPECS["orders"])
    customers = table(spark, "shop_customers", [{"customer_id": f"c{i}", "customer_unique_id": "p"} for i in range(5)])
    got = sorted((r.session_start, r.orders) for r in purchase_sessions(orders, customers).collect())
    assert got == [(dt.datetime(2017, 1, 1, 10), 2), (dt.datetime(2017, 1, 3, 10, 0, 1), 2)]


def test_comment_profile_counts_trimmed_text(spark):
    rows = [{"review_id": f"r{i}", "order_id": "o", "review_score": 5, "review_comment": c}
            for i, c in enumerate(["ok", " \t\r\n", None, "👍🏽!"])]
    r = review_comment_profile(table(spark, "order_reviews", rows)).first()
    assert (r.reviews, r.with_comment, r.max_comment_chars, r.avg_comment_chars) == (4, 2, 3, 2.5)


def test_sessions_match_brute_force_with_a_hot_account(spark):
    import random

    random.seed(21)
    base = dt.datetime(2017, 1, 1)
    times = {"hot": [base + dt.timedelta(hours=random.choice([0, 6, 24, 30, 49, 200]) * i / 3) for i in range(400)],
             "a": [base, base + dt.timedelta(hours=24), base + dt.timedelta(hours=48, seconds=1),
                   base + dt.timedelta(hours=48, seconds=1)],
             "b": [base + dt.timedelta(days=d) for d in (0, 2, 4)]}
    rows, custs, i = [], [], 0
    for person, ts in times.items():
        for t in ts:  # made-up orders, one customer record per order
            rows.append({"order_id": f"o{i}", "customer_id": f"c{i}", "order_purchase_timestamp": t.strftime("%Y-%m-%d %H:%M:%S")})
            custs.append({"customer_id": f"c{i}", "customer_unique_id": person})
            i += 1
    orders = clean_table(table(spark, "shop_orders", rows), SILVER_SPECS["orders"])
    got = sorted((r.customer_unique_id, r.session_start, r.session_end, r.orders)
                 for r in purchase_sessions(orders, table(spark, "shop_customers", custs)).collect())
    expected = []
    for person, ts in times.items():
        ts = sorted(ts)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > 24 * 3600:
                if n >= 2:
                    expected.append((person, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        if n >= 2:
            expected.append((person, start, last, n))
    assert got == sorted(expected)


def test_repeat_buyers_compare_later_orders_with_the_first(spark):
    # Made-up orders: u1 has two accounts and a tie on its first purchase time,
    # u5 has a tie broken by the smaller order id, u3 bought once and u4's
    # first order holds only a product without a category.
    orders = [("o1", "c1", "2017-03-01 10:00:00"), ("o2", "c2", "2017-03-01 10:00:00"),
              ("o3", "c1", "2017-04-01 10:00:00"), ("o4", "c3", "2017-05-01 10:00:00"),
              ("o5", "c3", "2017-06-01 10:00:00"), ("o6", "c4", "2017-06-01 10:00:00"),
              ("o7", "c5", "2017-03-01 10:00:00"), ("o8", "c5", "2017-04-01 10:00:00"),
              ("o10", "c6", "2017-03-01 10:00:00"), ("o9", "c6", "2017-03-01 10:00:00"),
              ("o11", "c6", "2017-05-01 10:00:00")]
    items = [("o1", "p1"), ("o1", "p2"), ("o2", "p3"), ("o3", "p1"), ("o4", "p3"), ("o5", "p1"), ("o6", "p1"),
             ("o7", "p2"), ("o8", "p2"), ("o10", "p3"), ("o9", "p1"), ("o11", "p3")]
    persons = {"c1": "u1", "c2": "u1", "c3": "u2", "c4": "u3", "c5": "u4", "c6": "u5"}
    w = Warehouse(spark, marketplace(
        spark,
        shop_orders=[{"order_id": o, "customer_id": c, "order_purchase_timestamp": t,
                      "order_approved_at": t, "order_delivered_carrier_date": None,
                      "order_delivered_customer_date": None, "order_status": "shipped",
                      "order_estimated_delivery_date": "2017-07-01 00:00:00"} for o, c, t in orders],
        order_items=[{"order_id": o, "order_item_id": 1, "product_id": p, "seller_id": "s1"} for o, p in items],
        shop_customers=[{"customer_id": c, "customer_unique_id": u} for c, u in persons.items()],
        shop_products=[{"product_id": "p1"}, {"product_id": "p2", "product_category_name": None},
                       {"product_id": "p3", "product_category_name": "brinquedos"}],
        category_translation=[{"product_category_name": "cama", "product_category_name_english": "bed"},
                              {"product_category_name": "brinquedos", "product_category_name_english": "toys"}]))
    got = {r.ProductCategory: (r.repeat_persons, r.repeaters, r.share)
           for r in insights.repeat_buyer_basket_overlap(w).collect()}
    assert got == {"bed": (1, 1, 1.0), "toys": (2, 1, 0.5), None: (3, 2, 2 / 3)}


def test_lane_freight_rates_and_index_against_first_weighed_month(spark):
    # Made-up lane from a seller in SP to a buyer in RJ: January's only product
    # has no weight, March adds a zero-weight item that counts as an item but
    # not as weight.
    orders = [("o1", "2017-01-10 10:00:00"), ("o2", "2017-02-10 10:00:00"), ("o3", "2017-03-10 10:00:00"),
              ("o4", "2017-03-11 10:00:00")]
    items = [("o1", "pn", 7.0), ("o2", "p1", 10.0), ("o3", "p2", 40.0), ("o4", "p0", 5.0)]
    w = Warehouse(spark, marketplace(
        spark,
        shop_orders=[{"order_id": o, "customer_id": "c1", "order_purchase_timestamp": t, "order_approved_at": t}
                     for o, t in orders],
        order_items=[{"order_id": o, "product_id": p, "seller_id": "s1", "freight_value": f} for o, p, f in items],
        shop_customers=[{"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 20000,
                         "customer_city": "rio de janeiro", "customer_state": "RJ"}],
        shop_products=[{"product_id": "pn", "product_weight_g": None}, {"product_id": "p1", "product_weight_g": 1000},
                       {"product_id": "p2", "product_weight_g": 2000}, {"product_id": "p0", "product_weight_g": 0}],
        geolocation=[{"geolocation_zip_code_prefix": 1000},
                     {"geolocation_zip_code_prefix": 20000, "geolocation_lat": -22.9, "geolocation_lng": -43.2,
                      "geolocation_city": "rio de janeiro", "geolocation_state": "RJ"}]))
    lat1, lng1, lat2, lng2 = map(math.radians, (-23.5, -46.6, -22.9, -43.2))
    km = 2 * 6371.0 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2
                                          + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2))
    got = {r.month: r for r in analyses.state_pair_freight_index(w).collect()}
    assert {(r.seller_state, r.customer_state) for r in got.values()} == {("SP", "RJ")}
    jan, feb, mar = got[dt.date(2017, 1, 1)], got[dt.date(2017, 2, 1)], got[dt.date(2017, 3, 1)]
    assert (jan.items, jan.weight_kg, jan.freight_per_kg, jan.freight_per_kg_index) == (1, None, None, None)
    assert (feb.freight_per_kg, feb.freight_per_kg_index) == (10.0, 1.0)
    assert (mar.items, mar.freight, mar.weight_kg, mar.freight_per_kg, mar.freight_per_kg_index) == \
        (2, 45.0, 2.0, 20.0, 2.0)
    assert mar.freight_per_100km == pytest.approx(45.0 / (2 * km / 100.0), rel=1e-9)
