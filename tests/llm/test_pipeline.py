"""Every stage of the corpus pipeline, on made-up documents, and the whole of it on a small corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(words))


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in zip(ids, texts)], SCHEMA)


def test_bad_documents_are_rejected(spark, scratch):
    draw = random.Random(2)
    words = [prose(draw, 1) for _ in range(300)]
    texts = [(" ## | " if i % 4 == 0 else " ").join(draw.choices(words, k=60)) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = cp.keep_good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sum(i % 4 == 0 for i in ids) <= 3 and sum(i % 4 > 0 for i in ids) >= 290


def test_repeated_passages_go(spark):
    draw = random.Random(3)
    passage = "\n".join(prose(draw, 12) for _ in range(4))
    docs = documents(spark, [f"{prose(draw, 9)}\n{passage}\n{prose(draw, 9)}" for _ in range(3)] + [None, passage])
    found = {r.doc_id: r for r in cp.drop_repeated_passages(spark, docs, "").collect()}
    assert sorted(found) == [0, 1, 2, 3] and passage in found[0].text and passage not in found[1].text
    assert found[1].n_chars == len(found[1].text)


def test_one_of_similar_documents_stays_also_without_ids(spark):
    draw = random.Random(4)
    text, other = prose(draw, 100), prose(draw, 100)
    docs = documents(spark, [text, text + " end", text, other, None, ""], [None, None, 7, None, 1, 1])
    rest = cp.keep_one_of_similar(spark, docs, "")
    assert rest.columns == docs.columns
    texts = sorted((r.text or "")[:50] for r in rest.collect())
    assert texts == sorted(["", "", text[:50], other[:50]])


def test_mixture_keeps_the_columns(spark):
    docs = documents(spark, ["a"] * 500)
    mixed = cp.mix(spark, docs, "")
    assert mixed.columns == docs.columns and 400 < mixed.count() < 600


def test_encoded_documents_have_token_ids(spark):
    found = {r.doc_id: r for r in cp.encode(spark, documents(spark, ["hello world", None]), "").collect()}
    assert found[0].n_tokens == len(found[0].token_ids) // 4 > 0 == found[1].n_tokens


@pytest.mark.parametrize("empty", [True, False])
def test_all_stages_run_in_turn(spark, data_root, scratch, empty):
    source = f"{data_root}/sf0.001"
    if empty:
        for name in ("documents", "labels"):
            spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
        source = scratch
    found = cp.run(spark, source)
    assert "token_ids" in found.columns and (found.count() == 0) == empty
