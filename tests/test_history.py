"""Person history, the order backlog and the runs behind them, on made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from marketflow.operators import runs
from marketflow.plans import gold, history
from marketflow.plans.warehouse import Warehouse
from tests.rawdata import marketplace


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_runs_equal_a_plain_loop_with_one_group_holding_most_rows(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a"] * 8 + ["b", None]), n, draw.choice(["x", "x", "x", "y", None])) for n in range(400)]
    expected = []
    for group, members in groupby(sorted(rows, key=lambda r: (r[0] or "", r[1])), key=lambda r: r[0]):
        stays = [[m[1] for m in part] for _, part in groupby(members, key=lambda r: r[2])]
        for k, stay in enumerate(stays):
            expected.append((group, k + 1, stay[0], stays[k + 1][0] if k + 1 < len(stays) else None, len(stay)))
    df = spark.createDataFrame(rows, "g string, n int, s string").repartition(7)
    found = [(r.g, r.run, r.since, r.until, r.rows) for r in runs(df, "g", ["n"], ["s"]).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_runs_of_an_empty_table(spark):
    assert runs(spark.createDataFrame([], "g string, n int, s string"), "g", ["n"], ["s"]).collect() == []


def test_person_history_starts_a_version_on_every_move(spark):
    places = [("São Paulo", "SP"), ("sao-paulo", "sp"), ("santos", "SP"), ("sao paulo", "SP")]
    raw = marketplace(
        spark,
        shop_orders=[{"order_id": f"o{i}", "customer_id": f"c{i}", "order_purchase_timestamp": f"2017-03-0{i + 1} 10:00:00"}
                     for i in range(4)] + [
            {"order_id": "unreadable", "customer_id": "c0", "order_purchase_timestamp": "N/A"},
            {"order_id": "nobody", "customer_id": "c9"}, {"order_id": "other", "customer_id": "c5"}],
        shop_customers=[{"customer_id": f"c{i}", "customer_unique_id": "u1", "customer_city": city, "customer_state": state}
                        for i, (city, state) in enumerate(places)] + [{"customer_id": "c5", "customer_unique_id": "u2"}])
    s = Warehouse(spark, raw).silver
    found = {(r.customer_unique_id, r.version): tuple(r)[3:] for r in history.person_history(s["orders"], s["customers"]).collect()}
    assert found == {
        ("u1", 1): ("sao paulo", "SP", day("2017-03-01T10:00"), day("2017-03-03T10:00"), 0, 2),
        ("u1", 2): ("santos", "SP", day("2017-03-03T10:00"), day("2017-03-04T10:00"), 0, 1),
        ("u1", 3): ("sao paulo", "SP", day("2017-03-04T10:00"), None, 1, 1),
        ("u2", 1): ("sao paulo", "SP", day("2017-03-01T10:00"), None, 1, 1)}


def test_backlog_follows_each_order_through_its_stages(spark):
    raw = marketplace(spark, shop_orders=[
        {"order_id": "plain", "customer_id": "c1", "order_purchase_timestamp": "2017-03-01 00:00:00",
         "order_approved_at": "2017-03-02 09:00:00", "order_delivered_carrier_date": "2017-03-03 09:00:00",
         "order_delivered_customer_date": "2017-03-05 09:00:00", "order_estimated_delivery_date": "2017-03-04 00:00:00"},
        # Handed over before its approval was recorded, and never delivered.
        {"order_id": "open", "customer_id": "c1", "order_status": "shipped", "order_purchase_timestamp": "2017-03-04 23:59:59",
         "order_approved_at": None, "order_delivered_carrier_date": "2017-03-06 00:00:00",
         "order_delivered_customer_date": None, "order_estimated_delivery_date": None},
        {"order_id": "canceled", "customer_id": "c1", "order_status": "canceled"},
        {"order_id": "no_time", "customer_id": "c1", "order_delivered_customer_date": None}])
    dates = gold.dim_date(spark, dt.date(2017, 2, 28), dt.date(2017, 3, 7))
    found = {str(r.day)[5:]: tuple(r)[1:] for r in history.order_backlog(Warehouse(spark, raw).silver["orders"], dates).collect()}
    # open, to approve, to ship, in transit, overdue
    assert found == {"02-28": (0, 0, 0, 0, 0), "03-01": (1, 1, 0, 0, 0), "03-02": (1, 0, 1, 0, 0), "03-03": (1, 0, 0, 1, 0),
                     "03-04": (2, 1, 0, 1, 1), "03-05": (1, 1, 0, 0, 0), "03-06": (1, 0, 0, 1, 0), "03-07": (1, 0, 0, 1, 0)}


def test_orders_from_before_the_calendar_stay_open(spark):
    raw = marketplace(spark, shop_orders=[{"order_id": "o", "customer_id": "c1", "order_status": "created",
                                           "order_approved_at": None, "order_delivered_carrier_date": None,
                                           "order_delivered_customer_date": None}])
    dates = gold.dim_date(spark, dt.date(2018, 1, 1), dt.date(2018, 1, 2))
    assert [tuple(r)[1:] for r in history.order_backlog(Warehouse(spark, raw).silver["orders"], dates).collect()] == [
        (1, 1, 0, 0, 1)] * 2
