"""Models meet their quality bars on held-out recent orders; segments are
an exact k-means fixed point."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketflow.plans import insights, models
from marketflow.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Warehouse.from_parquet(spark, f"{data_root}/sf0.01")


def test_low_review_model_auc_and_repeatability(spark, small, scratch):
    scores = models.low_review_model(small, f"{scratch}/m1")
    labels = models.order_features(small).where(F.col("ReviewScore").isNotNull()).select(
        "OrderId", (F.col("ReviewScore") <= 2).cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(scores.join(labels, "OrderId"))
    assert auc >= 0.65
    again = models.low_review_model(small, f"{scratch}/m2")
    a = {r.OrderId: r.p_low for r in scores.collect()}
    assert a == {r.OrderId: r.p_low for r in again.collect()}
    assert all(0.0 <= p <= 1.0 for p in a.values())


@pytest.mark.parametrize("model", [models.low_review_model, models.freight_value_model])
def test_fitting_reads_stored_features(small, scratch, monkeypatch, capsys, model):
    class Planned(Exception):
        """Ends the run before the model is fitted."""

    def show(pipe, train, path):
        train.explain()
        raise Planned

    monkeypatch.setattr(models, "fit_and_store", show)
    with pytest.raises(Planned):
        model(small, f"{scratch}/m")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan


def test_kmeans_segments_are_a_fixed_point(small):
    rfm = insights.customer_rfm(small)
    seg = models.kmeans_segments(rfm).toPandas()
    z = models.standardized(rfm, ["recency_days", "frequency", "monetary"]).select(
        "customer_unique_id", "z_recency_days", "z_frequency", "z_monetary").toPandas()
    m = seg.merge(z, on="customer_unique_id")
    cols = ["z_recency_days", "z_frequency", "z_monetary"]
    centres = m.groupby("segment")[cols].mean()
    assert len(centres) == 5
    for row in m.itertuples():
        d = [math.dist([getattr(row, c) for c in cols], centres.loc[s].tolist()) for s in centres.index]
        assert row.distance == pytest.approx(d[list(centres.index).index(row.segment)], abs=1e-9)
        assert row.distance <= min(d) + 1e-9
