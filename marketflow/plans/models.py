"""Predictive models and segmentation on the star schema, with Spark ML.

Every model trains on orders purchased before a cut-off date and scores the
orders on or after it, so evaluation never sees the future.  Features are
assembled with DataFrame expressions; missing numbers are filled with a
sentinel and flagged, because the learners take no NULLs.  The classifiers
are logistic regressions over a few strong order features (delivery
outcomes for reviews, the promised lead time for lateness); the freight
regression is a gradient-boosted tree ensemble.  Seeds are fixed and
subsampling is off, so a rerun on the same input gives the same scores.
The fitted pipeline is saved next to a JSON file with its test metric.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, functions as F

from marketflow.functions import elapsed_seconds, haversine_km
from marketflow.operators.iterative import cut_lineage
from marketflow.plans.warehouse import Warehouse
from marketflow.sources.store import HadoopFS

log = logging.getLogger("marketflow.models")

CUTOFF = dt.date(2018, 6, 1)
MISSING = -999.0
SEED = 7


def _filled(cols: list[str]) -> list:
    """Numeric feature columns with NULLs replaced by a sentinel, plus a
    0/1 missing flag for each column that can be NULL."""
    out = []
    for c in cols:
        out.append(F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"f_{c}"))
        out.append(F.col(c).isNull().cast("double").alias(f"m_{c}"))
    return out


def fixed_layout(df: DataFrame, *keys: str) -> DataFrame:
    """Rows hash-partitioned by ``keys`` into the session's shuffle
    partition count and sorted within each partition, so that learners see
    them in the same order on every run and floating-point sums repeat."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def fit_and_store(pipe: Pipeline, train: DataFrame, path: str) -> PipelineModel:
    """Fit, save, and return the saved pipeline as loaded back from storage.

    Scoring with the stored model is what a later job would do anyway, and
    a loaded model carries no training summary (which holds the session
    and must not travel with the scoring tasks)."""
    pipe.fit(train).write().overwrite().save(path)
    return PipelineModel.load(path)


def order_features(w: Warehouse) -> DataFrame:
    """One row per fact order: purchase-time facts (calendar, promised
    lead time, places, distance, basket) and delivery outcomes."""
    orders = w.silver["orders"].select(
        F.col("order_id").alias("OrderId"), "order_purchase_timestamp", "order_estimated_delivery_date")
    items = w.star("date", "customer", "seller", "product").groupBy("OrderId").agg(
        F.first("Date").alias("Date"),
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.col("Price").cast("double")).alias("price"),
        F.sum(F.col("FreightValue").cast("double")).alias("freight"),
        F.max("ProductWeightG").alias("max_weight"),
        F.sum("ProductWeightG").alias("weight"),
        F.max(F.col("ProductLengthCm") * F.col("ProductHeightCm") * F.col("ProductWidthCm")).alias("max_volume"),
        F.first("CustomerLatitude").alias("c_lat"), F.first("CustomerLongitude").alias("c_lng"),
        F.avg("SellerLatitude").alias("s_lat"), F.avg("SellerLongitude").alias("s_lng"),
        F.upper(F.first("CustomerState")).alias("c_state"), F.upper(F.min("SellerState")).alias("s_state"),
        F.count_distinct("SellerKey").alias("n_sellers"),
        F.max("ReviewScore").alias("ReviewScore"),
        F.max("IsDelivered").alias("IsDelivered"), F.max("IsLateDelivery").alias("IsLateDelivery"),
        F.max("DeliveryDays").alias("DeliveryDays"), F.max("EstimateAccuracyDays").alias("EstimateAccuracyDays"),
    )
    p = F.col("order_purchase_timestamp")
    return items.join(orders, "OrderId").select(
        "*",
        (elapsed_seconds(p, "order_estimated_delivery_date") / 86400.0).alias("lead_days"),
        F.datediff(F.to_date(p), F.lit(CUTOFF)).alias("days_to_cutoff"),
        F.month(p).alias("month"), F.dayofweek(p).alias("weekday"), F.hour(p).alias("hour"),
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("distance_km"),
    )


def _classifier(frame: DataFrame, numeric: list[str], categorical: list[str], label: str, out: str,
                model_path: str, cutoff: dt.date) -> DataFrame:
    data = frame.select("OrderId", "Date", F.col(label).cast("double").alias("label"), *categorical,
                        *_filled(numeric))
    # Fitting and scoring read the rows several times; the joins behind them run once.
    data = cut_lineage(data)
    feats = [c for c in data.columns if c.startswith(("f_", "m_"))] + [f"{c}_ix" for c in categorical]
    pipe = Pipeline(stages=[
        *[StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical],
        VectorAssembler(inputCols=feats, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.001,
                           elasticNetParam=0.0, standardization=True),
    ])
    train = fixed_layout(data.where(F.col("Date") < F.lit(cutoff)), "OrderId")
    test = data.where(F.col("Date") >= F.lit(cutoff))
    model = fit_and_store(pipe, train, model_path)
    # Distributed training merges partial sums in task-completion order, so
    # coefficients can differ in the last bits between runs; six decimals
    # keep reruns identical.
    scored = model.transform(test).select(
        "OrderId", "label", F.round(vector_to_array("probability")[1], 6).alias(out))
    scored = cut_lineage(scored)
    auc = BinaryClassificationEvaluator(rawPredictionCol=out, labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    log.info("%s test AUC: %.4f", out, auc)
    HadoopFS(frame.sparkSession).write_text(f"{model_path}.metrics.json", json.dumps({"test_auc": auc}))
    return scored.select("OrderId", out)


def low_review_model(w: Warehouse, model_path: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """P(review score 1 or 2) per order, from everything known about the
    order except its reviews; scored for orders from ``cutoff`` on."""
    f = order_features(w).where(F.col("ReviewScore").isNotNull()).withColumn(
        "low", (F.col("ReviewScore") <= 2).cast("int"))
    numeric = ["IsDelivered", "IsLateDelivery", "DeliveryDays", "EstimateAccuracyDays", "lead_days",
               "n_items", "n_sellers", "price", "freight"]
    return _classifier(f, numeric, [], "low", "p_low", model_path, cutoff)


def late_delivery_model(w: Warehouse, model_path: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """P(delivered after the estimate) per delivered order, from what is
    known at purchase only: calendar, promised lead time, places, distance
    and basket."""
    f = order_features(w).where(F.col("IsDelivered") == 1)
    numeric = ["lead_days", "days_to_cutoff", "month"]
    return _classifier(f, numeric, [], "IsLateDelivery", "p_late", model_path, cutoff)


def freight_value_model(w: Warehouse, model_path: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Predicted freight per item from product size, price and places."""
    rows = w.star("date", "customer", "seller", "product").select(
        "OrderId", "OrderItemID", "Date", F.col("FreightValue").cast("double").alias("label"),
        F.upper("CustomerState").alias("c_state"), F.upper("SellerState").alias("s_state"),
        *_filled(["ProductWeightG", "ProductLengthCm", "ProductHeightCm", "ProductWidthCm", "Price",
                  "CustomerLatitude", "CustomerLongitude", "SellerLatitude", "SellerLongitude"]),
        F.coalesce(haversine_km(F.col("SellerLatitude"), F.col("SellerLongitude"), F.col("CustomerLatitude"),
                                F.col("CustomerLongitude")), F.lit(MISSING)).alias("f_distance"))
    rows = cut_lineage(rows)
    feats = [c for c in rows.columns if c.startswith(("f_", "m_"))] + ["c_state_ix", "s_state_ix"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="c_state", outputCol="c_state_ix", handleInvalid="keep"),
        StringIndexer(inputCol="s_state", outputCol="s_state_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=feats, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5, seed=SEED, maxBins=64),
    ])
    model = fit_and_store(pipe, fixed_layout(rows.where(F.col("Date") < F.lit(cutoff)), "OrderId", "OrderItemID"),
                          model_path)
    scored = cut_lineage(model.transform(rows.where(F.col("Date") >= F.lit(cutoff))).select(
        "OrderId", "OrderItemID", "label", F.round("prediction", 6).alias("predicted_freight")))
    r2 = RegressionEvaluator(predictionCol="predicted_freight", labelCol="label", metricName="r2").evaluate(scored)
    log.info("freight test R-squared: %.4f", r2)
    HadoopFS(rows.sparkSession).write_text(f"{model_path}.metrics.json", json.dumps({"test_r2": r2}))
    return scored.select("OrderId", "OrderItemID", "predicted_freight")


# ---------------------------------------------------------------------- segmentation

def standardized(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population standard deviation, 0 when the deviation is 0."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"mu_{c}") for c in cols],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}") for c in cols])
    j = df.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one")
    return j.select("*", *[F.when(F.col(f"sd_{c}") > 0, (F.col(c).cast("double") - F.col(f"mu_{c}"))
                                  / F.col(f"sd_{c}")).otherwise(F.lit(0.0)).alias(f"z_{c}") for c in cols])


def kmeans_segments(rfm: DataFrame, k: int = 5) -> DataFrame:
    """Segments of persons by standardised recency, frequency and monetary
    value: k-means|| initialisation and Lloyd iterations in Spark ML, then
    Lloyd rounds over DataFrames until no person changes segment, so the
    result is an exact fixed point (each centre is its members' mean and
    each person sits with a nearest centre).  Centres are a k-row table,
    broadcast to the scan of persons."""
    cols = ["recency_days", "frequency", "monetary"]
    z = standardized(rfm, cols).select("customer_unique_id", *[f"z_{c}" for c in cols])
    z = cut_lineage(fixed_layout(z, "customer_unique_id"))
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features").transform(z)
    km = KMeans(k=k, seed=SEED, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centres = [[float(x) for x in c] for c in km.clusterCenters()]

    def assign(df: DataFrame, cs: list[list[float]]) -> DataFrame:
        # k centres are literals in the projection: no join, no shuffle.
        d2 = [sum((F.col(f"z_{c}") - F.lit(cs[i][j])) ** 2 for j, c in enumerate(cols)) for i in range(len(cs))]
        best = F.array_min(F.array(*[F.struct(d.alias("d2"), F.lit(i).alias("segment")) for i, d in enumerate(d2)]))
        prev = F.col("segment") if "segment" in df.columns else F.lit(-1)
        return df.select("customer_unique_id", *[f"z_{c}" for c in cols], prev.alias("prev"), best.alias("_b")).select(
            "customer_unique_id", *[f"z_{c}" for c in cols], "prev", F.col("_b.segment").alias("segment"),
            F.sqrt(F.col("_b.d2")).alias("distance"))

    current = cut_lineage(assign(z, centres))
    while True:  # each round that moves someone brings the persons nearer to their centres, so this ends
        # k rows: the new centres are collected to the driver.
        means = {r.segment: [r[f"c_{c}"] for c in cols] for r in current.groupBy("segment").agg(
            *[F.avg(f"z_{c}").alias(f"c_{c}") for c in cols]).collect()}
        centres = [means.get(i, centres[i]) for i in range(len(centres))]
        for i in sorted(set(range(len(centres))) - set(means)):
            # An empty segment restarts at the person farthest from their centre.
            far = current.orderBy(F.col("distance").desc(), "customer_unique_id").first()
            centres[i] = [far[f"z_{c}"] for c in cols]
        current = cut_lineage(assign(current, centres))
        if len(means) == len(centres) and current.where(F.col("prev") != F.col("segment")).isEmpty():
            break
    return current.select("customer_unique_id", "segment", "distance")


# ---------------------------------------------------------------------- forecasting

def category_demand_forecast(w: Warehouse, history_months: int = 12) -> DataFrame:
    """Next month's items sold per category: a least-squares trend over the
    last ``history_months`` months of each category (missing months count
    as 0), computed from per-category sums, floored at 0."""
    monthly = w.star("product", "date").groupBy("ProductCategory", "Year", "Month").agg(
        F.count(F.lit(1)).alias("items")).withColumn("t", F.col("Year") * 12 + F.col("Month") - 1)
    last = monthly.agg(F.max("t").alias("last_t")).withColumn("_one", F.lit(1))
    # Each category gets the last ``history_months`` months as generated
    # rows, so months without sales take part in the fit as 0.
    grid = monthly.select("ProductCategory").distinct().withColumn("_one", F.lit(1)).join(
        F.broadcast(last), "_one").select(
        "ProductCategory", "last_t",
        F.explode(F.sequence(F.col("last_t") - history_months + 1, F.col("last_t"))).alias("t"))
    h = grid.join(monthly.select("ProductCategory", "t", "items"), ["ProductCategory", "t"], "left").fillna(
        0, subset=["items"]).withColumn("x", F.col("t") - F.col("last_t"))
    s = h.groupBy("ProductCategory").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("items").alias("sy"),
        F.sum(F.col("x") * F.col("items")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.when(F.col("x") == 0, F.col("items"))).alias("last_items"), F.first("last_t").alias("last_t"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    nxt = F.col("last_t") + 1
    return s.select(
        "ProductCategory",
        F.make_date((nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        F.greatest(F.lit(0.0), intercept + slope).alias("items_forecast"),
        F.col("last_items").cast("bigint").alias("last_month_items"),
        slope.alias("monthly_trend"))
