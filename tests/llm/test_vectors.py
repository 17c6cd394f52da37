"""Vector search against brute force on small invented vectors."""

from __future__ import annotations

import numpy as np

from marketflow.llm import vector_graph
from marketflow.llm.cover_tree import top_k_by_product, top_products
from marketflow.llm.vector_graph import _united, near_duplicate_vectors, spanning_pairs


def test_top_products_are_exact_with_ties_and_copies():
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.integers(-9, 9, (900, 6)), np.full((200, 6), 3)])
    ids = rng.permutation(len(data))
    score, found = top_products(data[:40], ids[:40], data, ids, 20)
    for i in range(40):
        s = data @ data[i]
        other = np.flatnonzero(ids != ids[i])
        best = other[np.lexsort((ids[other], -s[other]))[:20]]
        assert found[i].tolist() == ids[best].tolist() and score[i].tolist() == s[best].tolist()


def test_few_candidates_and_missing_vectors(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, None), (4, [None, 1]), (5, [1, 1])], "vec_id long, vector array<long>")
    got = top_k_by_product(df.where("vec_id = 1"), df).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 11), (1, 2, 5, 3)]


def test_near_duplicates(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 16))
    rows = np.concatenate([centres, centres[:50] + rng.normal(size=(50, 16)) * 0.1, np.repeat(centres[:1], 30, axis=0)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(rows))] == (close.sum(axis=1) - 1).tolist()
    assert got[200].component_id == 0 and not got[200].kept and got[0].kept
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def _turned(rng, unit, cosine):
    """A random unit vector with the given cosine to ``unit``."""
    other = rng.normal(size=len(unit))
    other -= (other @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


def _against_brute_force(spark, rows):
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    while (new := np.where(close, label, len(rows)).min(axis=1)).tolist() != label.tolist():
        label = new
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(rows))] == (close.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == label.tolist()
    assert [got[i].kept for i in range(len(rows))] == (label == np.arange(len(rows))).tolist()


def test_tight_sets_near_each_other_are_linked(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(12):
        first = rng.normal(size=32)
        first /= np.linalg.norm(first)
        for centre in (first, _turned(rng, first, 0.96)):
            rows += [centre + rng.normal(size=32) * 1e-4 for _ in range(80)]
    _against_brute_force(spark, np.array(rows))


def test_rare_links_count_at_both_ends_across_portions(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "PORTION", 40_000)
    rng = np.random.default_rng(6)
    first = rng.normal(size=(2500, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    _against_brute_force(spark, np.concatenate([first, [_turned(rng, v, 0.955) for v in first[:600]]]))


def test_dense_groups_leave_few_pairs():
    rng = np.random.default_rng(7)
    near = np.zeros((600, 500), bool)
    near[:300, :250] = rng.random((300, 250)) < 0.9
    near[300:, 250:] = rng.random((300, 250)) < 0.5
    i, j = spanning_pairs(near)
    assert near[i, j].all() and len(i) <= 6 * sum(near.shape)
    root = _united(np.arange(1100), i, j + 600)
    assert set(root[:300]) | set(root[600:850]) == {0} and set(root[300:600]) | set(root[850:]) == {300}


def test_near_vectors_without_an_id_are_linked(spark):
    df = spark.createDataFrame([(5, [1.0, 0.0]), (None, [1.0, 0.1]), (6, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}
    assert got == {5: (1, 5, True), None: (1, 5, False), 6: (0, 6, True)}
