"""Quality scores, mixtures and shards."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from marketflow.llm.bin_packing import best_fit_decreasing, pack_groups, shard_documents
from marketflow.llm.compression_quality import fit_quality, score_quality
from marketflow.llm.poisson_mix import mix_sources, poisson_table


def test_held_out_quality(spark):
    # Made-up texts: good ones are words, bad ones are the same words between symbols.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(i, (" " if i % 2 else " ## | ").join(rng.choices(words, k=60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = fit_quality(docs.drop("quality"), docs.where("doc_id < 300"))
    scored = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert sum((scored[i].score >= 0.5) == (i % 2 == 1) for i in range(300, 400)) >= 97
    assert 0 <= scored[900].score == scored[901].score <= 1


def test_scores_keep_the_balance_of_the_labels(spark):
    # Made-up texts of one kind, so that only the share of good labels can tell: 6 of 7.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=60)), int(i % 7 > 0)) for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs.drop("quality"), docs.where("doc_id < 1050"), per_class=60)
    mean = score_quality(docs.where("doc_id >= 1050"), model).agg(F.avg("score")).first()[0]
    assert abs(mean - 6 / 7) < 0.08


def test_mixture_follows_its_weights(spark):
    df = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6000, "big").when(
        F.col("id") < 8900, "small").alias("source"))
    mixed = mix_sources(df, {"big": 1, "small": 2}).groupBy("source").count().collect()
    got = {r["source"]: r["count"] for r in mixed}
    assert set(got) == {"big", "small"} and abs(got["big"] - 3000) < 250 and abs(got["small"] - 6000) < 350
    first, chances = poisson_table(2.0)
    assert first == 0 and abs(chances[1] - 3 * 2.718281828459045 ** -2) < 1e-12


def test_rows_draw_one_by_one_without_ids_and_when_repeated(spark):
    rows = [(None, "same", "a", 7)] * 3000 + [(5, "same", "a", 7)] * 3000
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, draw int").repartition(5)
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy_no"]
    for group in mixed.groupBy("doc_id", "draw").agg(F.count("*").alias("n"), F.count_if(F.col("copy_no") == 1).alias("kept")).collect():
        assert group.draw == 7 and abs(group.n - 3000) < 300 and abs(group.kept - 3000 * (1 - 2.718281828459045 ** -1)) < 200
    assert mix_sources(docs.limit(0)).collect() == []


def test_packing_takes_the_tightest_bin():
    assert best_fit_decreasing([5, 7, 3, 2, 3], 10) == [1, 0, 0, 1, 1]


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rng = random.Random(2)
    texts = ["x" * rng.randint(0, 300) + str(i // 2) for i in range(3000)] + ["hot" * 20] * 2000 + [None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(df, 4).collect()
    sizes, counts = Counter(), Counter(r.shard for r in rows)
    for r in rows:
        sizes[r.shard] += r["size"]
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    where = {}
    for r in rows:
        if texts[r.doc_id] != "hot" * 20:
            assert where.setdefault(texts[r.doc_id] or "", r.shard) == r.shard


def test_a_group_that_fits_into_a_shard_stays_whole(spark):
    texts = [f"text {i} " + "x" * (i % 90) for i in range(6000)] + ["hot" * 20] * 600
    share = sum(len(t) + 1 for t in texts) / 8
    assert share / 2 < 600 * 61 < share
    rows = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert len({r.shard for r in rows if r.doc_id >= 6000}) == 1
    assert len(sizes) == 8 and max(sizes.values()) < 1.01 * share


def test_groups_are_split_only_where_sizes_need_it():
    # Five groups of 0.6 shares cannot lie whole in four shards.
    items = [(g, p, 10) for g in range(5) for p in range(60)] + [(k, -1, 10) for k in range(100)]
    bins = pack_groups(items, 4)
    shards = [{b for (g, p, _), b in zip(items, bins) if g == k and p >= 0} for k in range(5)]
    assert max(Counter(bins).values()) <= 101 and sum(len(s) > 1 for s in shards) == 1
