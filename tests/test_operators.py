"""Building blocks: one row per key, dense keys, top row per group, sketches."""

from __future__ import annotations

import random

from pyspark.sql import Window, functions as F

from marketflow.operators import dedupe_smallest, dense_key, first_per_group, nulls_last
from marketflow.operators.components import connected_components
from marketflow.operators.sketches import heavy_hitters


def test_dedupe_keeps_smallest_row_with_nulls_last(spark):
    rows = [("a", None, "z"), ("a", 1, "y"), ("a", 1, "x"), ("a", 1, "x"), ("b", None, None), ("b", None, "q"),
            ("c", 5, "k")]
    df = spark.createDataFrame(rows, "k string, n int, s string")
    got = sorted(tuple(r) for r in dedupe_smallest(df, ["k"]).collect())
    assert got == [("a", 1, "x"), ("b", None, "q"), ("c", 5, "k")]
    assert dedupe_smallest(df, ["k"]).columns == ["k", "n", "s"]


def test_dedupe_does_not_depend_on_partitioning(spark):
    random.seed(3)
    rows = [(random.randint(0, 50), random.choice([None, 1, 2, 3]), random.choice(["a", "b", None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, n int, s string")
    one = sorted(tuple(r) for r in dedupe_smallest(df.repartition(1), ["k"]).collect())
    many = sorted(tuple(r) for r in dedupe_smallest(df.repartition(13, "n"), ["k"]).collect())
    assert one == many


def test_dense_key_matches_global_row_number(spark):
    random.seed(5)
    ids = list({"%032x" % random.getrandbits(128) for _ in range(3000)})
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    expected = {r.id: r.k for r in df.withColumn("k", F.row_number().over(Window.orderBy("id"))).collect()}
    assert {r.id: r.key for r in dense_key(df, "id", "key").collect()} == expected
    assert {r.id: r.key for r in dense_key(df.repartition(7), "id", "key").collect()} == expected


def test_first_per_group_breaks_ties_and_counts(spark):
    df = spark.createDataFrame([("o1", 3, "b", 10), ("o1", 3, "a", 20), ("o1", 1, "c", 30), ("o2", None, "d", 40)],
                               "g string, rank int, tie string, v int")
    out = first_per_group(df, ["g"], order=[*nulls_last(-F.col("rank"), "r"), *nulls_last("tie", "t")],
                          carry=["v"], count_as="n")
    assert sorted(tuple(r) for r in out.collect()) == [("o1", 20, 3), ("o2", 40, 1)]


def test_heavy_hitters_against_exact_counts(spark):
    # Made-up skewed keys: one key holds a third of the rows, a few hold 1-3%.
    random.seed(11)
    rows = ["hot"] * 3000 + [f"warm{i}" for i in range(4) for _ in range(150)] + \
           [f"edge{i}" for i in range(3) for _ in range(60)] + [f"cold{random.randint(0, 4000)}" for _ in range(5220)]
    n = len(rows)
    df = spark.createDataFrame([(r,) for r in rows], "product_id string").repartition(6)
    got = {r.product_id: r.est_items for r in heavy_hitters(df, "product_id").collect()}
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_rank_within_matches_window_rank(spark):
    from marketflow.operators import rank_within

    random.seed(8)
    # Made-up groups: one holds most rows; values repeat to create ties, some are NULL.
    rows = [("big" if random.random() < 0.7 else random.choice(["x", "y", None]),
             random.choice([None, *range(40)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = {r.id: r.r for r in df.withColumn("r", F.rank().over(w)).collect()}
    assert {r.id: r.r for r in rank_within(df, "g", "v", "r").collect()} == expected


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    # Made-up links: a shuffled chain of 300 nodes, a star around 500, and a node linked with itself.
    order = random.Random(4).sample(range(300), 300)
    links = list(zip(order, order[1:])) + [(500, 501 + i) for i in range(50)] + [(900, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(300)} | {500 + i: 500 for i in range(51)}
