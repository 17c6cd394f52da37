"""Duplicate removal against brute force on small invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marketflow.llm.jaccard_groups import first_tokens, shared_tokens, similar_documents
from marketflow.llm.line_chunks import drop_repeated_chunks
from marketflow.llm.repeat_intervals import maximal_repeats, suffix_array
from marketflow.llm.repeated_bytes import remove_repeats
from marketflow.llm.shingles import shingle_sets


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: fresh ones, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(60))
    out: dict[int, str | None] = {}
    for i in range(60):
        words = [word() for _ in range(rng.randint(3, 120))]
        if i % 4 == 1:
            words = out[i - 1].split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = word()
        out[i] = " ".join(words) + (f"\n{passage}" if i % 5 == 0 else "")
    out |= {60: None, 61: "", 62: " \n\t", 63: "One Two", 64: "one\ttwo", 65: "a" * 700, 66: out[0], 67: out[0]}
    return out


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)


def plain_classes(texts):
    """Set size and class of every text, from comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            break
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_jaccard_classes(table, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table).collect()}
    assert got == plain_classes(texts)


def test_jaccard_classes_of_many_variants(spark):
    # Made-up variants of one text, some changed so much that few or none of the others are similar.
    rng = random.Random(3)
    base = [f"w{k}" for k in range(150)]
    texts = {}
    for i in range(120):
        words = list(base)
        for k in rng.sample(range(150), rng.randint(1, 12)):
            words[k] = f"x{rng.randrange(3)}" if rng.random() < 0.3 else f"y{i}-{k}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    expected = plain_classes(texts)
    assert 1 < len({c for _, c in expected.values()}) < 120
    assert got == expected


def test_a_frequent_passage_alone_pairs_no_texts(spark):
    # Made-up texts that share a passage, but too little of it comes early enough for them to be similar.
    passage = " ".join(f"w{k}" for k in range(110))
    rows = [(i, passage + "".join(f" own{i}-{k}" for k in range(40))) for i in range(30)]
    docs = spark.createDataFrame(rows, "_id long, _text string")
    common = shingle_sets(pa.array([passage]))[0]
    assert shared_tokens(first_tokens(docs, common, 5, 75, 4)).isEmpty()


def test_repeated_bytes(table, texts):
    seen, want = set(), {}
    for i, t in texts.items():
        content = (t or "").encode()
        stay = [True] * len(content)
        for p in range(len(content) - 99):
            if content[p:p + 100] in seen:
                stay[p:p + 100] = [False] * 100
            seen.add(content[p:p + 100])
        want[i] = bytes(b for b, s in zip(content, stay) if s)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table).collect()}
    assert got == want and len(want[66]) < len(want[0])


def test_maximal_repeats_are_complete():
    text = np.frombuffer(b"abracadabra", np.uint8)
    left = np.arange(11, 0, -1)
    assert [int(i) for i in suffix_array(text, left)[0]] == [10, 7, 0, 3, 5, 8, 1, 4, 6, 9, 2]
    found = {(n, tuple(sorted(map(int, p)))) for n, p in maximal_repeats(text, left, left == 11, 1)}
    assert found == {(4, (0, 7)), (1, (0, 3, 5, 7, 10))}


def test_repeated_lines_go_and_the_first_stay(spark):
    rng = random.Random(1)
    line = lambda: "".join(rng.choices("abcdefgh ", k=20))
    shared = [line() for _ in range(30)]
    own = [[line() for _ in range(5)] for _ in range(6)]
    rows = [(i, "\n".join(own[i] + shared + own[i][::-1]), i) for i in range(6)] + [(7, None, 0), (8, "", 0), (9, shared[3], 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n long")
    got = {r.doc_id: r for r in drop_repeated_chunks(df).collect()}
    assert got[0].text == rows[0][1] and (got[7].text, got[8].text, got[9].text) == (None, "", shared[3])
    for i in range(1, 6):
        kept = got[i].text.split("\n")
        assert set(own[i]) <= set(kept) and len(kept) == 40 - got[i].n_removed
        assert got[i].n_removed >= 20  # the passage but for the chunks at its ends


def test_short_passages_go_whatever_surrounds_them(spark):
    # Made-up lines: passages of 2 to 6 lines, each in two texts with other lines around it.
    rng = random.Random(3)
    line = lambda: "".join(rng.choices("abcdefgh ", k=20))
    rows, rest = [], {}
    for i in range(40):
        passage = [line() for _ in range(2 + i % 5)]
        for k in (i, 100 + i):
            before, after = ([line() for _ in range(rng.randint(0, 3))] for _ in range(2))
            rows.append((k, "\n".join(before + passage + after)))
            rest[k] = "\n".join(before + passage * (k < 100) + after)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in drop_repeated_chunks(df).collect()}
    assert {k: r.text for k, r in got.items()} == rest
    assert [got[100 + i].n_removed for i in range(40)] == [2 + i % 5 for i in range(40)]


def test_repeated_lines_equal_a_plain_loop(spark):
    # Made-up texts of few different lines, some of them blank, so that many passages repeat and overlap.
    rng = random.Random(9)
    rows = [(i, "\n".join(rng.choice(["", " ", *"abcdefghijklmnopqrstuvwxyz"]) for _ in range(rng.randint(0, 12)))) for i in range(80)]
    seen, rest = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            if "".join(pair).strip():
                gone |= {k, k + 1} if pair in seen else set()
                seen.add(pair)
        rest[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert {r.doc_id: r.text for r in drop_repeated_chunks(df).collect()} == rest


def test_near_copies_without_an_id_are_linked(spark):
    words = [f"w{i}" for i in range(80)]
    rows = [(5, " ".join(words)), (None, " ".join(words[:-1])), (None, " ".join(words[:-1])), (6, "some other text")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, r.component_id) for r in got) == [(1, 6), (75, 5), (75, 5), (76, 5)]
