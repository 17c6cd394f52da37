"""Runnable jobs: each takes a Spark session and the folder holding the raw
extracts (``<folder>/<table>.parquet``) and returns a DataFrame.

Build jobs (Bronze, Silver, the dimensions, the fact, the refresh) plan
their layer from the raw tables and write it to the shared work store
(``spark.checkpoint.dir``), replacing the earlier version, log the row count
gathered during the write, and return the stored table.  Analyses read the
Silver and Gold tables of the input snapshot, which are built once per
snapshot and then reused (see :mod:`marketflow.plans.snapshot`).
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.operators import sketches
from marketflow.plans import analyses as _an
from marketflow.plans import baskets, cube, diagnostics, geography, gold, history, measures, models
from marketflow.plans import quality, quarantine, refresh, silver
from marketflow.plans import insights as _in
from marketflow.plans.warehouse import Warehouse
from marketflow.sources.csv import read_raw_csv
from marketflow.sources.raw import read_raw, read_raw_tables
from marketflow.sources.store import TableStore, new_run_dir, work_root

log = logging.getLogger("marketflow")


def store_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store that belongs to one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{work_root(spark)}/marketflow/{digest}")


def _save(spark: SparkSession, source_dir: str, layer: str, name: str, df: DataFrame,
          partition_by: list[str] | None = None) -> DataFrame:
    store = store_for(spark, source_dir)
    rows = store.write(df, layer, name, partition_by)
    log.info("wrote %s.%s: %d rows", layer, name, rows)
    return store.read(layer, name)


# ---------------------------------------------------------------------- Silver

def _silver_job(name: str):
    spec = silver.SILVER_SPECS[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        df = silver.clean_table(read_raw(spark, source_dir, spec.source), spec)
        return _save(spark, source_dir, "silver", name, df)

    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Silver {name}: one row per {', '.join(spec.keys)}, stored."
    return job


silver_orders = _silver_job("orders")
silver_order_items = _silver_job("order_items")
silver_payments = _silver_job("payments")
silver_reviews = _silver_job("reviews")
silver_customers = _silver_job("customers")
silver_sellers = _silver_job("sellers")
silver_products = _silver_job("products")
silver_category_translation = _silver_job("product_category_translation")


def silver_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location master: one resolved location per zip prefix, stored."""
    df = silver.resolve_locations(read_raw(spark, source_dir, "geolocation"))
    return _save(spark, source_dir, "silver", "geolocation", df)


def state_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each normalised state code of geolocation with its name and row count."""
    return silver.state_name_table(read_raw(spark, source_dir, "geolocation"))


# ---------------------------------------------------------------------- Gold
# Single dimensions are stored apart from the Gold set: its fact keeps the
# keys of the dimensions that it was built with.

def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension: one keyed row per resolved zip prefix, stored."""
    w = Warehouse.from_parquet(spark, source_dir)
    return _save(spark, source_dir, "dimensions", "DimLocation", w.dim_location)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension with the orders placed on each day, stored."""
    w = Warehouse.from_parquet(spark, source_dir)
    return _save(spark, source_dir, "dimensions", "DimDate", _in.orders_per_day(w.dim_date, w.silver["orders"]))


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late deliveries per purchase month by cause: the seller's handover or the transit."""
    w = Warehouse.snapshot(spark, source_dir)
    return _in.late_delivery_causes(w.silver["orders"], w.silver["order_items"])


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with dense keys and the place of each zip prefix, stored."""
    w = Warehouse.from_parquet(spark, source_dir)
    return _save(spark, source_dir, "dimensions", "DimCustomer", w.dim_customer)


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension with dense keys and the place of each zip prefix, stored."""
    w = Warehouse.from_parquet(spark, source_dir)
    return _save(spark, source_dir, "dimensions", "DimSeller", w.dim_seller)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with dense keys and the English category, stored."""
    w = Warehouse.from_parquet(spark, source_dir)
    return _save(spark, source_dir, "dimensions", "DimProduct", w.dim_product)


def dim_person_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person dimension with history: where each person lived over which period, stored."""
    s = Warehouse.snapshot(spark, source_dir).silver
    return _save(spark, source_dir, "dimensions", "DimPersonHistory", history.person_history(s["orders"], s["customers"]))


def latest_review_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of the most recently created review of each order."""
    w = Warehouse.snapshot(spark, source_dir)
    return gold.latest_review_per_order(w.silver["reviews"])


def order_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main payment type, total paid, payment count and most instalments per order."""
    w = Warehouse.snapshot(spark, source_dir)
    return gold.order_payment_summary(w.silver["payments"])


def delivery_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery flags, days, lateness and estimate-accuracy band per order."""
    w = Warehouse.snapshot(spark, source_dir)
    return gold.delivery_features(w.silver["orders"])


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the dimensions and the fact together and store them; the
    fact is stored partitioned by order month."""
    w = Warehouse.from_parquet(spark, source_dir)
    store = store_for(spark, source_dir)
    refresh.build_and_store_gold(store, w)
    return store.read("gold", "FactOrderItems").select(*gold.FACT_COLUMNS)


def order_item_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and summed price and freight per order, product and seller."""
    w = Warehouse.snapshot(spark, source_dir)
    return gold.order_item_quantities(w.fact)


# ---------------------------------------------------------------------- analyses over the star

def _on_warehouse(fn, name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(Warehouse.snapshot(spark, source_dir))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job




sales_by_category = _on_warehouse(_an.sales_by_category, "sales_by_category")
executive_kpis = _on_warehouse(_an.executive_kpis, "executive_kpis")
revenue_trend = _on_warehouse(_an.revenue_trend, "revenue_trend")
category_revenue_vs_volume = _on_warehouse(_an.category_revenue_vs_volume, "category_revenue_vs_volume")
category_avg_price = _on_warehouse(_an.category_avg_price, "category_avg_price")
seller_revenue_by_place = _on_warehouse(_an.seller_revenue_by_place, "seller_revenue_by_place")
top_seller_city = _on_warehouse(_an.top_seller_city, "top_seller_city")
top_seller_city_by_state = _on_warehouse(_an.top_seller_city_by_state, "top_seller_city_by_state")
logistics_by_month = _on_warehouse(_an.logistics_by_month, "logistics_by_month")
delivery_time_by_state = _on_warehouse(_an.delivery_time_by_state, "delivery_time_by_state")
punctuality_trend = _on_warehouse(_an.punctuality_trend, "punctuality_trend")
estimate_accuracy = _on_warehouse(_an.estimate_accuracy, "estimate_accuracy")
late_rate_top_categories = _on_warehouse(_an.late_rate_top_categories, "late_rate_top_categories")
delivery_measures_by_flags = _on_warehouse(_an.delivery_measures_by_flags, "delivery_measures_by_flags")
seller_state_flows = _on_warehouse(_an.seller_state_flows, "seller_state_flows")
seller_scorecard = _on_warehouse(_an.seller_scorecard, "seller_scorecard")
freight_by_distance = _on_warehouse(_an.freight_by_distance, "freight_by_distance")
review_distribution = _on_warehouse(_an.review_distribution, "review_distribution")
review_share_by_state = _on_warehouse(_an.review_share_by_state, "review_share_by_state")
satisfaction_trend = _on_warehouse(_an.satisfaction_trend, "satisfaction_trend")
delivery_vs_satisfaction = _on_warehouse(_an.delivery_vs_satisfaction, "delivery_vs_satisfaction")
satisfaction_by_state = _on_warehouse(_an.satisfaction_by_state, "satisfaction_by_state")
customer_measures_by_year = _on_warehouse(_an.customer_measures_by_year, "customer_measures_by_year")
filtered_kpis = _on_warehouse(_an.filtered_kpis, "filtered_kpis")
peak_revenue_days = _on_warehouse(_an.peak_revenue_days, "peak_revenue_days")
running_revenue_ytd = _on_warehouse(_an.running_revenue_ytd, "running_revenue_ytd")
category_monthly_growth = _on_warehouse(_an.category_monthly_growth, "category_monthly_growth")
order_size_distribution = _on_warehouse(_an.order_size_distribution, "order_size_distribution")
lane_delivery_reliability = _on_warehouse(_an.lane_delivery_reliability, "lane_delivery_reliability")


def sales_measures_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sales measures per year, customer state and category, with every subtotal."""
    return cube.sales_measures_cube(Warehouse.snapshot(spark, source_dir).star("date", "customer", "seller", "product"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return baskets.products_bought_together(Warehouse.snapshot(spark, source_dir).silver["order_items"])


def order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders at the end of each day by stage, and how many are overdue."""
    w = Warehouse.snapshot(spark, source_dir)
    return history.order_backlog(w.silver["orders"], w.dim_date)


def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that set low reviews apart from high ones."""
    return _in.review_complaint_words(Warehouse.snapshot(spark, source_dir).silver["reviews"])


# ---------------------------------------------------------------------- quality

def _report(w: Warehouse) -> DataFrame:
    return quality.quality_report(w.fact, w.dim_customer, w.dim_seller, w.dim_product, w.dim_date,
                                  w.dim_location, w.silver["order_items"])


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty data-quality checks on Gold and Silver items."""
    return _report(Warehouse.snapshot(spark, source_dir))


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical failures of the report; raises QualityGateError (50001)
    with the whole report attached when there is any."""
    report = _report(Warehouse.snapshot(spark, source_dir))
    # The twenty rows are computed once, and both the gate and the result use them.
    report = spark.createDataFrame(report.collect(), report.schema)
    quality.gate(report)
    return quality.failed_checks(report)


def data_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values and rows that cleaning and the fact build lose, with the reason, stored."""
    w = Warehouse.snapshot(spark, source_dir)
    return _save(spark, source_dir, "quality", "quarantine", quarantine.quarantine(w.raw, w.fact))


# ---------------------------------------------------------------------- investigations

def join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count after each join of the fact build, and the change it made."""
    return diagnostics.join_audit(Warehouse.snapshot(spark, source_dir))


def review_fanout_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extra rows from joining items to unreduced reviews, split into plain and multiplicative parts."""
    w = Warehouse.snapshot(spark, source_dir)
    return diagnostics.review_fanout_breakdown(w.silver["order_items"], w.silver["reviews"])


def payment_gap_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from price plus freight, with the likely cause."""
    return diagnostics.payment_gap_causes(Warehouse.snapshot(spark, source_dir))


def location_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip prefixes with several city-state spellings after each normalisation stage."""
    return diagnostics.location_conflicts(read_raw(spark, source_dir, "geolocation"))


def ambiguous_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised city names found in more than one state."""
    return diagnostics.ambiguous_cities(read_raw(spark, source_dir, "geolocation"))


def coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip prefixes used by customers or sellers that have no resolved location."""
    w = Warehouse.snapshot(spark, source_dir)
    return diagnostics.coverage_gaps(w.silver["customers"], w.silver["sellers"], w.silver["geolocation"])


def bad_coordinates_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-range customers and sellers traced to their raw geolocation rows."""
    return diagnostics.bad_coordinates_trace(Warehouse.snapshot(spark, source_dir))


# ---------------------------------------------------------------------- customers, payments, operations

customer_rfm = _on_warehouse(_in.customer_rfm, "customer_rfm")
cohort_retention = _on_warehouse(_in.cohort_retention, "cohort_retention")
delivery_days_percentiles = _on_warehouse(_in.delivery_days_percentiles, "delivery_days_percentiles")


def purchase_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's purchases grouped into sessions split by gaps over a day."""
    w = Warehouse.snapshot(spark, source_dir)
    return _in.purchase_sessions(w.silver["orders"], w.silver["customers"])


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment count, value and value share per payment type."""
    w = Warehouse.snapshot(spark, source_dir)
    return _in.payment_type_mix(w.silver["orders"], w.silver["payments"])


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card payments by number of instalments, with value and share."""
    w = Warehouse.snapshot(spark, source_dir)
    return _in.installment_profile(w.silver["payments"])


def order_lifecycle_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hours to approval and days to carrier and to customer per purchase month."""
    w = Warehouse.snapshot(spark, source_dir)
    return _in.order_lifecycle_durations(w.silver["orders"])


def seller_handover_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller, the share of items handed to the carrier after the shipping limit."""
    w = Warehouse.snapshot(spark, source_dir)
    return _in.seller_handover_compliance(w.silver["order_items"], w.silver["orders"])


def review_comment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review score, titles and comments present and comment lengths."""
    w = Warehouse.snapshot(spark, source_dir)
    return _in.review_comment_profile(w.silver["reviews"])


def category_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products per raw category code and whether it has an English name."""
    w = Warehouse.snapshot(spark, source_dir)
    return _in.category_coverage(w.silver["products"], w.silver["product_category_translation"])


# ---------------------------------------------------------------------- sketches

def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of item delivery days per state,
    from a mergeable quantile sketch (rank error well under 1%)."""
    w = Warehouse.snapshot(spark, source_dir)
    rows = w.star("customer").where(F.col("DeliveryDays").isNotNull())
    q = sketches.approx_quantiles("DeliveryDays", [0.5, 0.9, 0.99])
    per = rows.groupBy(F.upper("CustomerState").alias("CustomerState")).agg(
        F.count(F.lit(1)).alias("delivered_items"), q.alias("_q"))
    return per.select("CustomerState", "delivered_items",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q50", "q90", "q99"])])


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying persons per purchase month from HyperLogLog++
    sketches (relative standard deviation 1%)."""
    w = Warehouse.snapshot(spark, source_dir)
    persons = w.silver["customers"].select(F.col("customer_id").alias("CustomerId"), "customer_unique_id")
    rows = (w.star("date").join(w.dim_customer.select("CustomerKey", "CustomerId"), "CustomerKey")
            .join(persons, "CustomerId"))
    return rows.groupBy("Year", "Month").agg(
        sketches.approx_distinct("customer_unique_id").cast("double").alias("buyers"))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least 1% of item rows, found with Spark's frequent-items
    sketch and counted exactly."""
    w = Warehouse.snapshot(spark, source_dir)
    return sketches.heavy_hitters(w.silver["order_items"], "product_id")


# ---------------------------------------------------------------------- layers and refresh

def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table_name string, rows bigint")


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine raw tables unchanged as Bronze; one row per load with
    its row count."""
    store = store_for(spark, source_dir)
    return _counts_frame(spark, refresh.land_bronze(store, read_raw_tables(spark, source_dir)))


def bronze_ingest_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine raw tables from CSV files (``<folder>/<table>.csv``) as Bronze;
    one row per load with its row count."""
    return _counts_frame(spark, refresh.land_bronze(store_for(spark, source_dir), read_raw_csv(spark, source_dir)))


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land Bronze, build the nine Silver tables from it and store them;
    one row per Silver table with its row count."""
    store = store_for(spark, source_dir)
    refresh.land_bronze(store, read_raw_tables(spark, source_dir))
    return _counts_frame(spark, refresh.build_and_store_silver(store, refresh.read_bronze(store)))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw to Bronze, Silver, staged Gold and the gate; publish the staged
    Gold set only when every critical check passes."""
    return refresh.refresh_warehouse(spark, read_raw_tables(spark, source_dir), _published_root(spark, source_dir))


def _published_root(spark: SparkSession, source_dir: str) -> str:
    return f"{store_for(spark, source_dir).root}/warehouse"


def published_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executive indicators from the newest Gold set that passed the quality gate.

    Refreshes the warehouse first when nothing has been published yet."""
    publisher = refresh.Publisher(spark, _published_root(spark, source_dir))
    if publisher.current() is None:
        refresh_warehouse(spark, source_dir)
    return _an.executive_kpis(publisher.warehouse())


def review_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export reviews as quoted multi-line CSV and read them back."""
    path = new_run_dir(spark, "marketflow/csv") + "/order_reviews"
    return diagnostics.csv_roundtrip(spark, read_raw(spark, source_dir, "order_reviews"), path, "review_score")


# ---------------------------------------------------------------------- geography

def geolocation_robust_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zip, the resolved town's centre after trimming far rows."""
    return geography.robust_centroids(read_raw(spark, source_dir, "geolocation"))


def city_typo_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spellings merged across single typos, with a canonical name."""
    return geography.city_typo_merge(read_raw(spark, source_dir, "geolocation"))


# ---------------------------------------------------------------------- models

def _model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{store_for(spark, source_dir).root}/models/{name}"


def low_review_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that an order's review is low (1-2), for recent orders."""
    return models.low_review_model(Warehouse.snapshot(spark, source_dir),
                                   _model_path(spark, source_dir, "low_review"))


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability, at purchase, that a delivered order arrives late."""
    return models.late_delivery_model(Warehouse.snapshot(spark, source_dir),
                                      _model_path(spark, source_dir, "late_delivery"))


def freight_value_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted freight per recent item."""
    return models.freight_value_model(Warehouse.snapshot(spark, source_dir),
                                      _model_path(spark, source_dir, "freight_value"))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five segments of persons by standardised recency, frequency and monetary value."""
    return models.kmeans_segments(_in.customer_rfm(Warehouse.snapshot(spark, source_dir)))


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's items sold per category from a linear trend."""
    return models.category_demand_forecast(Warehouse.snapshot(spark, source_dir))


def measure_evaluator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every named measure for delivered items with a poor review (score 1 or 2), per
    purchase year and product category.

    Measures that narrow the filters see only these items.  Those that override
    the score or the delivery flag compare them with all others, and the revenue
    share compares a category with all categories."""
    rows = Warehouse.snapshot(spark, source_dir).star("date", "product", "seller")
    return measures.evaluate(rows, list(measures.MEASURES), by=["Year", "ProductCategory"],
                             where={"ReviewScore": F.col("ReviewScore") <= 2, "IsDelivered": F.col("IsDelivered") == 1})


# ---------------------------------------------------------------------- further marketplace views

def delivery_promise_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share and days early per promised lead time, at order grain."""
    return _in.delivery_promise_calibration(Warehouse.snapshot(spark, source_dir).silver["orders"])


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast reviews are answered, per score."""
    return _in.review_response_time(Warehouse.snapshot(spark, source_dir).silver["reviews"])


seller_cohort_retention = _on_warehouse(_in.seller_cohort_retention, "seller_cohort_retention")
state_pair_freight_index = _on_warehouse(_an.state_pair_freight_index, "state_pair_freight_index")
repeat_buyer_basket_overlap = _on_warehouse(_in.repeat_buyer_basket_overlap, "repeat_buyer_basket_overlap")
