"""Measures under keep, override and remove filter semantics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketflow.plans import measures as M


@pytest.fixture
def fact(spark):
    # Made-up item rows: (order, customer, price, freight, score, delivered, late, days)
    rows = [("o1", 1, 10.0, 1.0, 5, 1, 0, 3), ("o1", 1, 10.0, 1.0, 5, 1, 0, 3), ("o1", 1, 10.0, 1.0, 5, 1, 0, 3),
            ("o2", 2, 40.0, 4.0, 1, 1, 1, 9), ("o3", 2, 20.0, 2.0, None, 0, 0, None),
            ("o4", 3, 30.0, 3.0, 5, 1, 0, None)]
    return spark.createDataFrame(rows, "OrderId string, CustomerKey int, Price double, FreightValue double, "
                                       "ReviewScore int, IsDelivered int, IsLateDelivery int, DeliveryDays int")


def test_review_share_removes_only_the_score_grouping(fact):
    out = {r.ReviewScore: r for r in M.evaluate(fact, [M.REVIEWED_ITEMS, M.REVIEW_SCORE_SHARE], by=["ReviewScore"]).collect()}
    assert out[5].reviewed_items == 4 and out[5].review_share == pytest.approx(0.8)
    assert out[1].review_share == pytest.approx(0.2)
    assert out[None].reviewed_items is None and out[None].review_share is None


def test_review_mean_is_item_weighted(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 5), ("b", 1)], "OrderId string, ReviewScore int")
    assert M.evaluate(df, [M.AVERAGE_REVIEW_SCORE]).first().avg_review_score == 4.0


def test_late_rate_blank_when_nothing_late(fact):
    out = M.evaluate(fact.where(F.col("OrderId") != "o2"), [M.LATE_DELIVERY_RATE, M.ON_TIME_RATE]).first()
    assert out.late_rate is None and out.on_time_rate == 1.0


def test_override_replaces_the_flag_grouping_while_keep_narrows(fact):
    out = {(r.IsDelivered, r.IsLateDelivery): r for r in M.evaluate(
        fact, [M.LATE_DELIVERY_RATE, M.DELIVERED_ITEMS, M.TOTAL_DELIVERED],
        by=["IsDelivered", "IsLateDelivery"]).collect()}
    # Late count replaces the IsLateDelivery grouping; delivered count the IsDelivered grouping.
    assert out[(1, 0)].late_rate == pytest.approx(1 / 4)
    assert out[(1, 1)].late_rate == pytest.approx(1.0)
    assert out[(0, 0)].late_rate is None
    assert out[(1, 0)].delivered_items == 3 and out[(0, 0)].delivered_items is None
    assert out[(0, 0)].total_delivered == 4


def test_filters_and_single_pass_when_no_column_is_overridden(fact):
    out = M.evaluate(fact, [M.TOTAL_REVENUE, M.TOTAL_ORDERS, M.AVERAGE_ORDER_VALUE, M.LATE_DELIVERY_RATE],
                     by=["CustomerKey"], where={"IsDelivered": F.col("IsDelivered") == 1})
    got = {r.CustomerKey: r for r in out.collect()}
    assert set(got) == {1, 2, 3}
    assert got[2].total_revenue == 40.0 and got[2].late_rate == 1.0
    assert got[1].avg_order_value == 30.0
    # IsDelivered is filtered, so the delivered count needs its own pass and a join.
    assert "Join" in out._jdf.queryExecution().optimizedPlan().toString()
    single = M.evaluate(fact, [M.TOTAL_REVENUE, M.LATE_DELIVERY_RATE, M.DELIVERED_ITEMS], by=["CustomerKey"],
                        where={"OrderId": F.col("OrderId") != "o3"})
    assert "Join" not in single._jdf.queryExecution().optimizedPlan().toString()
    assert {r.CustomerKey: r.late_rate for r in single.collect()} == {1: None, 2: 1.0, 3: None}


def test_empty_filter_still_gives_one_row(fact):
    out = M.evaluate(fact, [M.TOTAL_REVENUE, M.TOTAL_ITEMS, M.ON_TIME_RATE], where={"OrderId": F.col("OrderId") == "none"})
    r = out.collect()
    assert len(r) == 1 and r[0].total_revenue is None and r[0].total_items is None and r[0].on_time_rate == 1.0


def test_remove_ignores_a_column_but_keeps_other_filters(fact):
    share = M.Measure(
        "revenue_share_of_customer",
        {"part": M.Aggregate(M._sum("Price")), "whole": M.Aggregate(M._sum("Price"), remove=("OrderId",))},
        lambda p: p["part"] / p["whole"])
    out = {(r.CustomerKey, r.OrderId): r.revenue_share_of_customer for r in M.evaluate(
        fact, [share], by=["CustomerKey", "OrderId"], where={"OrderId": F.col("OrderId") != "o4"}).collect()}
    assert out[(2, "o2")] == pytest.approx(40 / 60) and out[(2, "o3")] == pytest.approx(20 / 60)
    assert out[(1, "o1")] == 1.0 and (3, "o4") not in out


def test_top_city_and_category_share_under_a_filter(spark):
    # Made-up item rows: (year, category, city, price, delivered)
    rows = [(2017, "bed", "SANTOS", 5.0, 1), (2017, "bed", "santos", 5.0, 1), (2017, "toys", "Campinas", 8.0, 1),
            (2017, "toys", "campinas", 90.0, 0), (2018, "bed", "santos", 7.0, 1), (2018, "toys", "campinas", 7.0, 1)]
    items = spark.createDataFrame(rows, "Year int, ProductCategory string, SellerCity string, Price double, IsDelivered int")
    delivered = {"IsDelivered": F.col("IsDelivered") == 1}
    top = {r.Year: (r.top_city, float(r.top_city_revenue)) for r in M.evaluate(
        items, ["top_city", "top_city_revenue"], by=["Year"], where=delivered).collect()}
    assert top == {2017: ("Santos", 10.0), 2018: ("", 14.0)}
    assert M.evaluate(items, ["top_city"]).first().top_city == "Campinas"
    share = {(r.Year, r.ProductCategory): r.category_revenue_share for r in M.evaluate(
        items, ["category_revenue_share"], by=["Year", "ProductCategory"], where=delivered).collect()}
    assert share[2017, "bed"] == pytest.approx(10 / 18) and share[2018, "toys"] == pytest.approx(0.5)
