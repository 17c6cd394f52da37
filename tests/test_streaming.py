"""Streaming jobs: results equal the batch rules; a restart from the
checkpoint neither loses nor doubles rows; a replayed batch is skipped."""

from __future__ import annotations

from marketflow.plans.silver import SILVER_SPECS, clean_table
from marketflow.sources.versioned import VersionedStore, merge_into
from marketflow.streaming import jobs as S
from tests.helpers import canonical_rows
from tests.rawdata import table

ORDERS = [  # made-up orders; o1 arrives three times, the last copy from a later extract
    {"order_id": "o1", "customer_id": "c1", "order_status": "delivered"},
    {"order_id": "o2", "customer_id": "c2", "order_purchase_timestamp": "junk"},
    {"order_id": "o1", "customer_id": "c1", "order_status": "delivered"},
    {"order_id": "o3", "customer_id": "c3", "order_purchase_timestamp": "2017-03-02T08:00:00"},
    {"order_id": "o1", "customer_id": "c1", "order_status": "shipped", "order_delivered_customer_date": None},
    {"order_id": "o4", "customer_id": "c1", "order_status": "canceled"},
]


def stage(spark, rows, path, files):
    df = table(spark, "shop_orders", rows).coalesce(1)
    per = max(1, len(rows) // files)
    for i in range(files):
        chunk = rows[i * per:(i + 1) * per] if i < files - 1 else rows[i * per:]
        table(spark, "shop_orders", chunk).coalesce(1).write.mode("append").parquet(path)
    return df


def expected(spark, rows):
    return canonical_rows(clean_table(table(spark, "shop_orders", rows), SILVER_SPECS["orders"]).toPandas())


def test_stream_equals_batch_rule(spark, scratch):
    stage(spark, ORDERS, f"{scratch}/in", 3)
    store = S.ingest_orders(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt")
    assert canonical_rows(store.read("silver").toPandas()) == expected(spark, ORDERS)


def test_restart_after_stop_gives_same_table(spark, scratch):
    stage(spark, ORDERS, f"{scratch}/in", 3)
    S.ingest_orders(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt", stop_after_batches=1)
    partial = VersionedStore(spark, f"{scratch}/store").read("silver").count()
    assert partial < 4
    store = S.ingest_orders(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt")
    assert canonical_rows(store.read("silver").toPandas()) == expected(spark, ORDERS)


def test_late_file_after_restart_updates_the_table(spark, scratch):
    stage(spark, ORDERS[:4], f"{scratch}/in", 2)
    S.ingest_orders(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt")
    table(spark, "shop_orders", ORDERS[4:]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    store = S.ingest_orders(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt")
    assert canonical_rows(store.read("silver").toPandas()) == expected(spark, ORDERS)


def test_replayed_batch_is_skipped(spark, scratch):
    spec = SILVER_SPECS["orders"]
    store = VersionedStore(spark, f"{scratch}/store")
    sink = S.silver_sink(store, spec)
    batch = table(spark, "shop_orders", ORDERS[:3])
    sink(batch, 0)
    sink(batch, 0)
    assert store.latest()[0] == 1
    assert merge_into(store, clean_table(batch, spec), spec.keys, batch=0) is False


def test_merge_is_idempotent_and_order_free(spark, scratch):
    spec = SILVER_SPECS["orders"]
    a = clean_table(table(spark, "shop_orders", ORDERS[:3]), spec)
    b = clean_table(table(spark, "shop_orders", ORDERS[3:]), spec)
    one, two = VersionedStore(spark, f"{scratch}/one"), VersionedStore(spark, f"{scratch}/two")
    for x in (a, b, b):
        merge_into(one, x, spec.keys)
    for x in (b, a):
        merge_into(two, x, spec.keys)
    assert canonical_rows(one.read().toPandas()) == canonical_rows(two.read().toPandas()) == expected(spark, ORDERS)


def test_deltas_compact_into_a_base_and_reads_stay_exact(spark, scratch):
    spec = SILVER_SPECS["orders"]
    store = VersionedStore(spark, f"{scratch}/store", compact_every=3)
    rows = ORDERS * 2
    for i, r in enumerate(rows):
        merge_into(store, clean_table(table(spark, "shop_orders", [r]), spec), spec.keys, batch=i)
        assert canonical_rows(store.read().toPandas()) == expected(spark, rows[: i + 1])
    kinds = [store._manifest(name)["parts"]["data"]["kind"] for _, _, name in store._committed()]
    assert kinds[0] == "base" and kinds.count("base") >= 3 and "delta" in kinds
    assert len(store._chain("data")[0]) <= 3
