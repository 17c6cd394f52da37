"""Streaming jobs over the raw marketplace extracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.functions import exact_sum, mean_from, normalize_city, normalize_state, state_name
from marketflow.operators import dedupe_smallest, first_per_group, nulls_last
from marketflow.plans.silver import SILVER_SPECS, SilverSpec, parse_columns
from marketflow.sources.schemas import RAW_SCHEMAS
from marketflow.sources.versioned import VersionedStore, merged_smallest, replaced

Derive = Callable[[DataFrame], DataFrame]
Affected = Callable[[DataFrame], DataFrame]


def file_stream(spark: SparkSession, table: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one raw extract as they arrive in ``path``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
        stop_after_batches: int | None = None, output_mode: str = "append") -> None:
    """Process everything available now, then stop (``availableNow``).

    ``stop_after_batches`` stops the query early, as an interrupted run
    would; a later run with the same checkpoint resumes from there.
    """
    seen = {"n": 0}

    def guarded(df: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            raise InterruptedError("stopped")
        sink(df, batch_id)
        seen["n"] += 1

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(guarded)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception:
        if stop_after_batches is None:
            raise
    finally:
        query.stop()


def silver_sink(store: VersionedStore, spec: SilverSpec, derive: Derive | None = None,
                affected: Affected | None = None, result_keys: Sequence[str] = ()):
    """foreachBatch sink: commit the batch (reduced per key) as a delta of
    the Silver part and rewrite the derived ``results`` part with the
    groups the batch touched recomputed from the merged Silver rows."""
    keys = list(spec.keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        incoming = dedupe_smallest(parse_columns(batch, spec), keys)
        full = {}
        if derive is not None:
            current = store.read("silver")
            touched = incoming.select(*keys)
            before = current.join(touched, keys, "left_semi") if current is not None else None
            after = merged_smallest(before, incoming, keys)
            new_silver = after if current is None else replaced(current, touched, after, keys)
            rows = after if before is None else before.unionByName(after)
            groups = affected(rows).select(*result_keys).distinct()
            fresh = derive(new_silver).join(groups, list(result_keys), "left_semi")
            full["results"] = replaced(store.read("results"), groups, fresh, result_keys)
        store.commit(full=full, deltas={"silver": (incoming, keys)}, batch=batch_id)

    return sink


# ---------------------------------------------------------------------- jobs

def ingest_orders(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                  files_per_batch: int | None = 1, stop_after_batches: int | None = None) -> VersionedStore:
    """Raw orders stream -> Silver orders, deduplicated across the stream."""
    store = VersionedStore(spark, store_path)
    run(file_stream(spark, "shop_orders", source, files_per_batch),
        silver_sink(store, SILVER_SPECS["orders"]), checkpoint, stop_after_batches)
    return store


def daily_review_scores(silver_reviews: DataFrame) -> DataFrame:
    """Per answer day: reviews, mean score and share of low (1-2) scores."""
    r = silver_reviews.where(F.col("review_answer_timestamp").isNotNull()).withColumn(
        "day", F.to_date("review_answer_timestamp"))
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        F.try_divide(F.count_if(F.col("review_score") <= 2).cast("double"),
                     F.nullif(F.count("review_score"), F.lit(0)).cast("double")).alias("low_share"))


def review_scores_stream(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                         files_per_batch: int | None = 1, stop_after_batches: int | None = None) -> VersionedStore:
    store = VersionedStore(spark, store_path)
    sink = silver_sink(store, SILVER_SPECS["reviews"], derive=daily_review_scores,
                       affected=lambda rows: rows.select(F.to_date("review_answer_timestamp").alias("day")),
                       result_keys=["day"])
    run(file_stream(spark, "order_reviews", source, files_per_batch), sink, checkpoint, stop_after_batches)
    return store


def weekly_late_rates(orders: DataFrame, customers: DataFrame, min_delivered: int = 20,
                      threshold: float = 0.2) -> DataFrame:
    """Per 7-day window starting Monday and customer state: delivered and
    late orders, late rate and an alert flag."""
    c = customers.select("customer_id", F.trim(F.upper("customer_state")).alias("state"))
    o = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(c, "customer_id")
    # 1970-01-05 was a Monday; windows are aligned to it.
    week = F.window("order_purchase_timestamp", "7 days", startTime="4 days")
    delivered = o.where(F.col("order_delivered_customer_date").isNotNull())
    agg = delivered.groupBy(week.alias("w"), "state").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    return agg.select(
        F.to_date(F.col("w.start")).alias("week_start"), "state", "delivered", "late",
        (F.col("late") / F.col("delivered")).alias("late_rate"),
        F.when((F.col("delivered") >= min_delivered) & (F.col("late") / F.col("delivered") > threshold), 1)
        .otherwise(0).alias("alert"))


def weekly_late_alerts_stream(spark: SparkSession, source: str, customers: DataFrame, store_path: str,
                              checkpoint: str, files_per_batch: int | None = 1,
                              stop_after_batches: int | None = None) -> VersionedStore:
    store = VersionedStore(spark, store_path)
    c = customers.select("customer_id", F.trim(F.upper("customer_state")).alias("state"))
    week = F.to_date(F.window("order_purchase_timestamp", "7 days", startTime="4 days").start)
    sink = silver_sink(
        store, SILVER_SPECS["orders"], derive=lambda o: weekly_late_rates(o, customers),
        affected=lambda rows: rows.where(F.col("order_purchase_timestamp").isNotNull()).join(c, "customer_id")
        .select(week.alias("week_start"), "state"),
        result_keys=["week_start", "state"])
    run(file_stream(spark, "shop_orders", source, files_per_batch), sink, checkpoint, stop_after_batches)
    return store


def daily_item_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("day"))
    return items.join(o, "order_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))


def item_revenue_stream(spark: SparkSession, source: str, orders: DataFrame, store_path: str,
                        checkpoint: str, files_per_batch: int | None = 1,
                        stop_after_batches: int | None = None) -> VersionedStore:
    store = VersionedStore(spark, store_path)
    o = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("day"))
    sink = silver_sink(store, SILVER_SPECS["order_items"], derive=lambda i: daily_item_revenue(i, orders),
                       affected=lambda rows: rows.join(o, "order_id").select("day"), result_keys=["day"])
    run(file_stream(spark, "order_items", source, files_per_batch), sink, checkpoint, stop_after_batches)
    return store


def seller_low_reviews(reviews: DataFrame, items: DataFrame, min_low: int = 3) -> DataFrame:
    """Per seller and answer day: low (1-2) reviews and all reviews, kept
    when there are at least ``min_low`` low ones.  A review counts once for
    every distinct seller of its order."""
    sellers = items.select("order_id", "seller_id").distinct()
    r = reviews.where(F.col("review_answer_timestamp").isNotNull()).select(
        "review_id", "order_id", "review_score", F.to_date("review_answer_timestamp").alias("day"))
    agg = r.join(sellers, "order_id").groupBy("seller_id", "day").agg(
        F.count_if(F.col("review_score") <= 2).alias("low_reviews"), F.count(F.lit(1)).alias("reviews"))
    return agg.where(F.col("low_reviews") >= min_low)


def low_review_alerts_stream(spark: SparkSession, source: str, items: DataFrame, store_path: str,
                             checkpoint: str, files_per_batch: int | None = 1,
                             stop_after_batches: int | None = None) -> VersionedStore:
    store = VersionedStore(spark, store_path)
    sink = silver_sink(store, SILVER_SPECS["reviews"], derive=lambda r: seller_low_reviews(r, items),
                       affected=lambda rows: _review_groups(rows, items), result_keys=["seller_id", "day"])
    run(file_stream(spark, "order_reviews", source, files_per_batch), sink, checkpoint, stop_after_batches)
    return store


def _review_groups(rows: DataFrame, items: DataFrame) -> DataFrame:
    sellers = items.select("order_id", "seller_id").distinct()
    return rows.where(F.col("review_answer_timestamp").isNotNull()).join(sellers, "order_id").select(
        "seller_id", F.to_date("review_answer_timestamp").alias("day"))


# ---------------------------------------------------------------------- geolocation: a running aggregation

def geolocation_stream(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                       files_per_batch: int | None = 1, stop_after_batches: int | None = None) -> VersionedStore:
    """Every geolocation row counts (copies included), so the running
    support and coordinate sums per normalised (zip, city, state) are kept
    by a streaming aggregation in Spark's state store; each micro-batch
    emits only the groups it changed, which replace their stored rows, and
    the resolved location is recomputed for the zips they belong to."""
    store = VersionedStore(spark, store_path)
    keys = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    stream = file_stream(spark, "geolocation", source, files_per_batch).select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        normalize_city("geolocation_city").alias("geolocation_city"),
        normalize_state("geolocation_state").alias("geolocation_state"))
    groups = stream.groupBy(*keys).agg(
        exact_sum("geolocation_lat").alias("lat_sum"), F.count("geolocation_lat").alias("lat_n"),
        exact_sum("geolocation_lng").alias("lng_sum"), F.count("geolocation_lng").alias("lng_n"),
        F.count(F.lit(1)).alias("rows"))

    def sink(changed: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        new_groups = replaced(store.read("groups"), changed, changed, keys)
        zips = changed.select("geolocation_zip_code_prefix").distinct()
        fresh = resolve_from_groups(new_groups).join(zips, "geolocation_zip_code_prefix", "left_semi")
        store.commit(full={"groups": new_groups,
                           "results": replaced(store.read("results"), zips, fresh, ["geolocation_zip_code_prefix"])},
                     batch=batch_id)

    run(groups, sink, checkpoint, stop_after_batches, output_mode="update")
    return store


def resolve_from_groups(groups: DataFrame) -> DataFrame:
    """Best-supported group per zip from running sums (as the batch rule)."""
    g = groups.select("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state", "rows",
                      mean_from(F.col("lat_sum"), F.col("lat_n")).alias("avg_lat"),
                      mean_from(F.col("lng_sum"), F.col("lng_n")).alias("avg_lng"))
    best = first_per_group(
        g, ["geolocation_zip_code_prefix"],
        order=[(-F.col("rows")).alias("neg_rows"), *nulls_last("geolocation_city", "city"),
               *nulls_last("geolocation_state", "state")],
        carry=["geolocation_city", "geolocation_state", "avg_lat", "avg_lng"])
    return best.withColumn("geolocation_state_name", state_name("geolocation_state"))
