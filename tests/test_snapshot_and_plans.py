"""Snapshot builds are reused until an input changes; analysis plans stay
on the JVM and join only the dimensions they use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketflow import jobs
from marketflow.plans.snapshot import fingerprint, snapshot_warehouse
from marketflow.plans.warehouse import Warehouse
from marketflow.sources.raw import raw_path, read_raw
from marketflow.sources.schemas import RAW_TABLES
from marketflow.sources.store import HadoopFS, TableStore, work_root
from tests.rawdata import marketplace


def copy_tables(spark, source: str, target: str) -> None:
    for t in RAW_TABLES:
        read_raw(spark, source, t).write.parquet(raw_path(target, t))


def test_snapshot_reused_until_an_input_changes(spark, tiny, scratch):
    copy_tables(spark, tiny, scratch)
    before = fingerprint(spark, scratch)
    first = snapshot_warehouse(spark, scratch).fact.count()
    assert snapshot_warehouse(spark, scratch).fact.count() == first
    assert fingerprint(spark, scratch) == before
    items = read_raw(spark, scratch, "order_items")
    # One extra made-up item on an existing order, appended as a new file.
    items.limit(1).selectExpr("order_id", "order_item_id + 100 AS order_item_id", "product_id", "seller_id",
                              "shipping_limit_date", "price", "freight_value").write.mode("append").parquet(
        raw_path(scratch, "order_items"))
    assert fingerprint(spark, scratch) != before
    assert snapshot_warehouse(spark, scratch).fact.count() == first + 1


def test_analysis_of_dimensions_does_not_build_the_fact(spark, scratch):
    for name, df in marketplace(spark).items():
        df.write.parquet(raw_path(scratch, name))
    assert jobs.bad_coordinates_trace(spark, scratch).collect() == []
    stored = HadoopFS(spark).list_dirs(f"{work_root(spark)}/marketflow/snapshots")
    assert [n for n in stored if n.startswith(fingerprint(spark, scratch))] == [f"{fingerprint(spark, scratch)}-dimensions"]


def test_fact_rows_meet_by_order_after_their_keys_are_found(spark):
    plan = Warehouse(spark, marketplace(spark)).fact._jdf.queryExecution().optimizedPlan().toString()
    outermost = [line for line in plan.splitlines() if "Join " in line][:3]
    assert all("order_id" in line for line in outermost)


def test_stored_hexadecimal_ids_take_less_space_than_their_text(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(0, 20000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("id")), "silver", "ids")
    size = spark.read.format("binaryFile").load(store.path("silver", "ids")).agg(F.sum("length")).first()[0]
    assert size < 0.7 * 64 * 20000


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["sales_by_category", "executive_kpis", "revenue_trend", "seller_scorecard",
                                  "delivery_days_percentiles", "quality_report", "customer_rfm", "join_audit",
                                  "top_seller_city", "review_share_by_state"])
def test_analysis_plans_have_no_python_evaluation(spark, tiny, name):
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_only_requested_dimensions_are_joined(spark, tiny):
    plan = jobs.sales_by_category(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    kpis = jobs.executive_kpis(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join " not in kpis
