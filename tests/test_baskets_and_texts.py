"""Product pairs, the sales cube, lost values, complaint words and lanes, on made-up rows."""

from __future__ import annotations

import math
from itertools import combinations

from marketflow.operators import pairs_within
from marketflow.plans import analyses, baskets, cube, insights, quarantine
from marketflow.plans.warehouse import Warehouse
from tests.rawdata import marketplace


def test_pairs_do_not_depend_on_the_block_size(spark):
    held = {"large": [f"p{i:02d}" for i in range(23)], "small": ["b", "a"], "single": ["a"]}
    rows = [(g, i) for g, items in held.items() for i in items + items[:1]] + [(None, "a"), (None, "b"), ("small", None)]
    expected = sorted((g, *pair) for g, items in held.items() for pair in combinations(sorted(items), 2))
    df = spark.createDataFrame(rows, "g string, i string")
    for block in (3, 1000):
        assert sorted(map(tuple, pairs_within(df, "g", "i", block).collect())) == expected


def test_bought_together_counts_orders_not_items(spark):
    lists = {"o1": "aab", "o2": "ab", "o3": "a", "o4": "bc"}
    items = spark.createDataFrame([(o, p) for o, ps in lists.items() for p in ps], "order_id string, product_id string")
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.products_bought_together(items).collect()}
    assert found == {("a", "b"): (2, 3, 3, 2 * 4 / 9), ("b", "c"): (1, 3, 1, 4 / 3)}


def sold(spark, **tables):
    """Two orders: one with a bed and a lamp from two cities, one with a bed."""
    return Warehouse(spark, marketplace(spark, **{
        "shop_orders": [{"order_id": o, "customer_id": "c1"} for o in ("o1", "o2")],
        "order_items": [{"order_id": "o1", "order_item_id": 1, "product_id": "bed", "seller_id": "s1", "price": 10.0},
                        {"order_id": "o1", "order_item_id": 2, "product_id": "lamp", "seller_id": "s2", "price": 15.0},
                        {"order_id": "o2", "product_id": "bed", "seller_id": "s1", "price": 5.0}],
        "shop_products": [{"product_id": "bed"}, {"product_id": "lamp", "product_category_name": "luz"}],
        "shop_sellers": [{"seller_id": "s1"}, {"seller_id": "s2", "seller_city": "Santos"}], **tables}))


def test_cube_counts_orders_anew_and_leaves_ties_without_a_name(spark):
    rows = sold(spark).star("date", "customer", "seller", "product")
    found = {tuple(r)[:3]: r for r in cube.sales_measures_cube(rows).collect()}
    assert len(found) == 12  # four combinations of year and state, each for two categories and for all
    total, beds = found[None, None, None], found[2017, "SP", "bed"]
    assert (float(total.revenue), total.orders, total["items"], total.avg_order_value, total.avg_item_price) == (30, 2, 3, 15, 10)
    assert (total.top_seller_city, float(total.top_seller_city_revenue)) == ("", 30)
    assert (beds.orders, beds["items"], beds.top_seller_city, float(beds.top_seller_city_revenue)) == (2, 2, "Sao paulo", 15)
    assert found[None, "SP", "unknown"].top_seller_city == "Santos"


def test_quarantine_lists_lost_values_with_their_rows(spark):
    w = sold(spark, shop_orders=[
        {"order_id": "o1", "customer_id": "c1", "order_approved_at": ""},
        {"order_id": "o1", "customer_id": "c1", "order_approved_at": ""},
        {"order_id": "o1", "customer_id": "c1", "order_approved_at": None},
        {"order_id": "o2", "customer_id": "c1", "order_purchase_timestamp": "2017-02-30 10:00:00"}])
    found = {tuple(r) for r in quarantine.quarantine(w.raw, w.fact).collect()}
    assert found == {
        ("shop_orders", "o1", "order_approved_at", "", "unreadable time", 2),
        ("shop_orders", "o2", "order_purchase_timestamp", "2017-02-30 10:00:00", "unreadable time", 1),
        ("order_items", "o2", "order_item_id", "1", "no fact row", 1)}


def test_complaint_words_fold_case_and_accents(spark):
    # Made-up comments.
    reviews = spark.createDataFrame([(1, "NÃO veio, não!"), (2, "nao2chegou"), (3, "nao"), (5, "chegou"), (4, "..."), (1, None)],
                                    "review_score int, review_comment string")
    found = {r.word: tuple(r)[1:] for r in insights.review_complaint_words(reviews).collect()}
    assert {w: n[:2] for w, n in found.items()} == {"nao": (2, 0), "veio": (1, 0), "chegou": (1, 1)}
    assert math.isclose(found["nao"][2], math.log(2.5 / 0.5) - math.log(0.5 / 2.5))


def test_lanes_count_an_order_once_and_interpolate(spark):
    deliveries = {"o1": "2017-03-08 10:00:00", "o2": "2017-03-12 10:00:00", "o3": "2017-03-09 10:00:00"}
    w = sold(spark, shop_orders=[{"order_id": o, "customer_id": "c1", "order_delivered_customer_date": t}
                                 for o, t in deliveries.items()],
             order_items=[{"order_id": o, "order_item_id": i, "product_id": "bed", "seller_id": "s1"}
                          for o in deliveries for i in (1, 2)])
    row, = analyses.lane_delivery_reliability(w).collect()  # 2, -2 and 1 days early
    assert tuple(row)[:7] == ("SP", "SP", 2017, 3, 3, 1, 1 / 3)
    expected = (1 / 3, -2 + 0.2 * 3, 1 + 0.8 * 1, 1.8 + 1.4)
    assert all(math.isclose(a, b) for a, b in zip(tuple(row)[7:], expected))
