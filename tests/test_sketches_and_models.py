"""Jobs without reference SQL, checked against exact answers, brute force
or held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from marketflow import jobs
from marketflow.plans import models
from marketflow.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_buyers_within_six_percent(spark, small_dir):
    w = Warehouse.snapshot(spark, small_dir)
    persons = w.silver["customers"].select(F.col("customer_id").alias("CustomerId"), "customer_unique_id")
    exact = {(r.Year, r.Month): r.n for r in w.star("date").join(w.dim_customer.select("CustomerKey", "CustomerId"),
                                                                 "CustomerKey").join(persons, "CustomerId")
             .groupBy("Year", "Month").agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    got = {(r.Year, r.Month): r.buyers for r in jobs.approx_distinct_buyers_by_month(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.06 * exact[k] for k in exact)


def test_delivery_quantiles_within_one_percent_rank(spark, small_dir):
    w = Warehouse.snapshot(spark, small_dir)
    values = {}
    for r in w.star("customer").where(F.col("DeliveryDays").isNotNull()).select(
            F.upper("CustomerState").alias("s"), "DeliveryDays").collect():
        values.setdefault(r.s, []).append(r.DeliveryDays)
    for r in jobs.approx_delivery_quantiles(spark, small_dir).collect():
        v = np.array(values[r.CustomerState])
        n = len(v)
        assert r.delivered_items == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert q in set(v.tolist())
            assert (v <= q).sum() >= (p - 0.01) * n and (v >= q).sum() >= (1 - p - 0.01) * n


def test_heavy_hitter_products_against_exact_counts(spark, small_dir):
    items = Warehouse.snapshot(spark, small_dir).silver["order_items"]
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_items for r in jobs.heavy_hitter_products(spark, small_dir).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_freight_model_explains_half_the_variance(spark, small_dir):
    w = Warehouse.snapshot(spark, small_dir)
    pred = jobs.freight_value_model(spark, small_dir)
    truth = w.fact.select("OrderId", "OrderItemID", F.col("FreightValue").cast("double").alias("y"))
    r2 = RegressionEvaluator(predictionCol="predicted_freight", labelCol="y", metricName="r2").evaluate(
        pred.join(truth, ["OrderId", "OrderItemID"]))
    assert r2 >= 0.5


def test_late_delivery_model_on_held_out_orders(spark, data_root, scratch):
    # The larger scale gives a test split big enough for a stable AUC.
    w = Warehouse.snapshot(spark, f"{data_root}/sf0.1")
    scores = models.late_delivery_model(w, f"{scratch}/late")
    labels = models.order_features(w).where(F.col("IsDelivered") == 1).select(
        "OrderId", F.col("IsLateDelivery").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(
        scores.join(labels, "OrderId"))
    assert auc >= 0.70


def test_demand_forecast_matches_least_squares(spark, small_dir):
    w = Warehouse.snapshot(spark, small_dir)
    monthly = {}
    for r in w.star("product", "date").groupBy("ProductCategory", "Year", "Month").count().collect():
        monthly.setdefault(r.ProductCategory, {})[r.Year * 12 + r.Month - 1] = r["count"]
    last = max(t for m in monthly.values() for t in m)
    x = np.arange(-11, 1)
    for r in jobs.category_demand_forecast(spark, small_dir).collect():
        y = np.array([monthly[r.ProductCategory].get(last + int(k), 0) for k in x], dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        assert r.items_forecast == pytest.approx(max(0.0, intercept + slope), abs=1e-6)
        assert r.monthly_trend == pytest.approx(slope, abs=1e-9)
        nxt = last + 1
        assert (r.forecast_month.year, r.forecast_month.month) == (nxt // 12, nxt % 12 + 1)
        assert math.isclose(r.last_month_items, y[-1])
