"""Durations that do not depend on the time zone, the calendar, and late deliveries by cause."""

from __future__ import annotations

import datetime as dt

import pytest

from marketflow.functions import parse_local_timestamp
from marketflow.plans import gold, insights
from marketflow.plans.silver import build_silver
from tests.rawdata import marketplace


@pytest.fixture(params=["UTC", "America/Sao_Paulo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def orders_of(spark, *rows):
    return build_silver(marketplace(spark, shop_orders=[{"customer_id": "c1", **r} for r in rows]))["orders"]


def test_text_with_a_final_line_break_is_no_timestamp(spark):
    df = spark.createDataFrame([("2017-02-03 10:00:00\n",), ("2017-02-03 10:00:00",)], "t string")
    assert [r[0] for r in df.select(parse_local_timestamp("t")).collect()] == [None, dt.datetime(2017, 2, 3, 10)]


def test_elapsed_time_ignores_clock_changes(spark, zone):
    # Clocks in Sao Paulo went from 0:00 to 1:00 on 15 October 2017.
    orders = orders_of(spark, {"order_id": "o1", "order_purchase_timestamp": "2017-10-14 23:30:00",
                               "order_approved_at": "2017-10-15 00:30:00"})
    assert insights.order_lifecycle_durations(orders).first()["approval_hours"] == 1.0


def test_calendar_has_names_weekends_and_orders(spark):
    orders = orders_of(spark, {"order_id": "o1", "order_purchase_timestamp": "2017-03-04 23:59:59"},
                       {"order_id": "o2", "order_purchase_timestamp": "2017-03-04 00:00:00"},
                       {"order_id": "o3", "order_purchase_timestamp": "N/A"})
    days = {r["Date"]: r for r in insights.orders_per_day(gold.dim_date(spark), orders).collect()}
    assert len(days) == 1096 and sum(r["OrdersPlaced"] for r in days.values()) == 2
    assert days[dt.date(2017, 3, 4)].asDict() == {
        "Date": dt.date(2017, 3, 4), "DateKey": 20170304, "Year": 2017, "Month": 3, "MonthName": "March", "Quarter": 1,
        "WeekdayName": "Saturday", "IsWeekend": 1, "DayOfMonth": 4, "OrdersPlaced": 2}
    assert days[dt.date(2017, 3, 6)]["IsWeekend"] == 0


def test_late_deliveries_by_cause(spark, zone):
    limit = dt.datetime(2017, 3, 3)
    late = {"order_delivered_customer_date": "2017-03-11 12:00:00"}
    raw = marketplace(
        spark,
        shop_orders=[{"order_id": o, "customer_id": "c1", **late, "order_delivered_carrier_date": c} for o, c in (
            ("seller", "2017-03-04 10:00:00"), ("transit", "2017-03-02 10:00:00"), ("no carrier", None),
            ("no items", "2017-03-02 10:00:00"))] + [{"order_id": "in time", "customer_id": "c1"}],
        order_items=[{"order_id": o, "order_item_id": i, "product_id": "p1", "seller_id": "s1", "shipping_limit_date": limit
                      + dt.timedelta(days=9 * i)} for o in ("seller", "transit", "no carrier", "in time") for i in (0, 1)])
    silver = build_silver(raw)
    got = {r["cause"]: r for r in insights.late_delivery_causes(silver["orders"], silver["order_items"]).collect()}
    assert {c: (r["late_orders"], r["share"]) for c, r in got.items()} == {
        "seller": (1, 0.25), "transit": (1, 0.25), "unknown": (2, 0.5)}
    assert got["seller"]["avg_days_late"] == 1.5 and got["seller"]["avg_handover_days"] == 3.0
