"""Spelling variants equal a comparison of every word with all others."""

from __future__ import annotations

import random

import pytest

from marketflow.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for w in counts:
        others = sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v))
        near[w] = len(others)
        form[w] = others[0] if others and counts[others[0]] >= 5 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], near[w], form[w] and counts[form[w]]))
    return out


@pytest.mark.parametrize("letters", [300_000, 60])
def test_equals_brute_force(spark, letters):
    """Small trees split the halves that many words share."""
    draw = random.Random(8)
    words = {"".join(draw.choices("abÀé", k=draw.choice((1, 4, 6, 6, 7, 7, 8)))) for _ in range(350)}
    words |= {"aaaaaaa", "aaaaaaaa", "aabaaaa", "x" * 3000, "x" * 2999 + "y", "x" * 3001}  # repeated letters, very long words
    counts = {w: draw.choice((5, 6, 25, 30, 150, 900, 5000)) for w in words}
    found = sv.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5), letters=letters)
    assert {tuple(r) for r in found.collect()} == brute_force(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = [("ÀBc déf-GHI2jklćmno ×",), (None,), ("",)]
    df = spark.createDataFrame(texts, "text string")
    found = df.select(sv.letter_runs(sv.text_of())).collect()
    assert [r[0] for r in found] == [["Àbc", "déf", "ghi", "jkl", "mno", "×"], [], []]


def test_rare_and_short_words_are_left_out(spark):
    rows = ["sentence"] * 5 + ["sentense"] * 4 + ["short"] * 9 + [None]
    df = spark.createDataFrame([(w,) for w in rows], "word string")
    assert [tuple(r) for r in sv.spelling_variants(sv.count_words(df)).collect()] == [("sentence", None, "sentence", 5, 0, None)]
    assert sv.spelling_variants(sv.count_words(df.where("word = 'none'"))).collect() == []
