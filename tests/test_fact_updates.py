"""A stored fact is brought up to date month by month; single dimensions leave it alone."""

from __future__ import annotations

import pytest

from marketflow import jobs
from marketflow.plans import gold, refresh
from marketflow.plans.fact_updates import MonthlyFact
from marketflow.plans.warehouse import Warehouse
from marketflow.sources.store import HadoopFS
from tests.rawdata import marketplace


def extract(spark, scores: dict[str, int], days: dict[str, str]) -> Warehouse:
    """Orders with their purchase day and review score, each with one item."""
    return Warehouse(spark, marketplace(
        spark,
        shop_orders=[{"order_id": o, "customer_id": "c1", "order_purchase_timestamp": f"{d} 10:00:00"} for o, d in days.items()],
        order_items=[{"order_id": o, "product_id": "p1", "seller_id": "s1"} for o in days],
        order_payments=[{"order_id": o} for o in days],
        order_reviews=[{"review_id": o, "order_id": o, "review_score": s} for o, s in scores.items()]))


def rows(fact):
    return sorted(map(tuple, fact.select(*gold.FACT_COLUMNS).collect()), key=str)


def test_only_changed_months_are_replaced(spark, scratch):
    stored = MonthlyFact(spark, scratch)
    with pytest.raises(FileNotFoundError):
        stored.read()
    old = extract(spark, {"a": 5, "b": 5, "c": 5}, {"a": "2017-01-05", "b": "2017-02-05", "c": "2017-03-05", "d": "2017-03-06"})
    assert {tuple(r) for r in stored.update(old).collect()} == {(2017, 1, 1, 0, 0, 0), (2017, 2, 1, 0, 0, 0), (2017, 3, 2, 0, 0, 0)}
    before = stored.months()

    # b has another score, c is gone, d has moved to April, e is new there.
    new = extract(spark, {"a": 5, "b": 1}, {"a": "2017-01-05", "b": "2017-02-05", "d": "2017-04-06", "e": "2017-04-07"})
    changes = {tuple(r) for r in stored.update(new).collect()}
    assert changes == {(2017, 1, 0, 0, 0, 1), (2017, 2, 0, 1, 0, 0), (2017, 3, 0, 0, 1, 0), (2017, 4, 1, 1, 0, 0)}
    after = stored.months()
    assert sorted(after) == ["201701", "201702", "201704"]
    assert after["201701"] == before["201701"] and after["201702"]["path"] != before["201702"]["path"]
    assert rows(stored.read()) == rows(new.fact)
    assert stored.warehouse().star("date", "customer", "seller", "product").count() == 4

    again = {tuple(r) for r in stored.update(new).collect()}
    assert again == {(2017, 1, 0, 0, 0, 1), (2017, 2, 0, 0, 0, 1), (2017, 4, 0, 0, 0, 2)} and stored.months() == after


def test_a_stopped_update_changes_nothing(spark, scratch, monkeypatch):
    stored = MonthlyFact(spark, scratch)
    stored.update(extract(spark, {"a": 5}, {"a": "2017-01-05"}))
    before = stored.months()

    def stop(*args, **more):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh.Publisher, "publish", stop)
    with pytest.raises(RuntimeError):
        stored.update(extract(spark, {"a": 1}, {"a": "2017-01-05", "b": "2017-02-05"}))
    assert stored.months() == before and [r.ReviewScore for r in stored.read().collect()] == [5]


def test_an_empty_fact_can_be_stored_and_filled(spark, scratch):
    stored = MonthlyFact(spark, scratch)
    assert stored.update(extract(spark, {}, {"a": "1999-01-05"})).collect() == []
    assert stored.read().collect() == []
    assert [tuple(r) for r in stored.update(extract(spark, {}, {"a": "2017-01-05"})).collect()] == [(2017, 1, 1, 0, 0, 0)]


def test_single_dimensions_leave_the_stored_fact_alone(spark, scratch):
    def write(raw):
        for name, df in raw.items():
            df.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    write(marketplace(spark))
    jobs.fact_order_items(spark, scratch)
    store = jobs.store_for(spark, scratch)
    write(marketplace(spark, shop_customers=[{"customer_id": c, "customer_unique_id": c} for c in ("a", "b", "c1")]))
    assert jobs.dim_customer(spark, scratch).count() == 3
    assert HadoopFS(spark).exists(store.path("gold", "DimCustomer"))
    joined = store.read("gold", "FactOrderItems").join(store.read("gold", "DimCustomer"), "CustomerKey")
    assert [r.CustomerId for r in joined.collect()] == ["c1"]
