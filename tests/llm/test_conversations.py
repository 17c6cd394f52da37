"""Repairs are the cheapest, and among those the least, as a search over all edits finds them."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from marketflow.llm import conversation_repair as cr

RIGHT = re.compile(r"(s?(ua)+)?")


def search(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The least (cost, edits) that gives right initials, by trying repairs in that order."""
    seen, lines = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        lost = not shown or (role, text) in seen
        seen.add((role, text))
        lines.append((role, text, lost, shown[-1:] not in (".", "!", "?")))
    queue, done = [(0, "", 0, "", "")], set()
    while queue:
        cost, edits, at, spoken, out = heapq.heappop(queue)
        if at == len(lines) and RIGHT.fullmatch(spoken):
            return cost, edits, out[1:]
        if (at, spoken[-1:]) in done:
            continue
        done.add((at, spoken[-1:]))

        def go(letter, price, at, role=None, text=""):
            said = spoken + (role[:1] if role else "")
            if role is None or re.fullmatch(r"s?(ua)*u?", said):
                heapq.heappush(queue, (cost + price, edits + letter, at, said, out + (f"\n{role}:{text}" if role else "")))

        for role in ("user", "assistant"):
            go("I", 2, at, role)
        if at < len(lines):
            role, text, lost, open_ = lines[at]
            go("D", 3, at + 1)
            if not lost:
                go("K", open_, at + 1, role, text)
                for other in ("user", "assistant"):
                    go("R", 2 + open_, at + 1, other, text)


def made_up(draw: random.Random, n: int) -> list[tuple[str, str]]:
    return [(draw.choice(("user", "user", "assistant", "assistant", "system", "tool")),
             draw.choice(("Yes.", "No!", "why", " \n", "", f"Number {draw.randrange(99)}. ", f"open {draw.randrange(99)}")))
            for _ in range(n)]


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(4)
    talks = {k: made_up(draw, draw.randrange(1, 9)) for k in range(250)}
    rows = [(k, 2 * t, *turn) for k, turns in talks.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    found = cr.repaired_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(talks)
    for r in found:
        cost, edits, text = search(talks[r.conv_id])
        assert (r.cost, r.audit) == (cost, edits), talks[r.conv_id]
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.gaps == len(talks[r.conv_id]) - 1


def test_faults_nulls_and_repeated_turns(spark):
    # A made-up conversation with missing values; the turn without a number comes first.
    rows = [(1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (1, None, "system", "Be kind."), (1, 7, None, None), (1, 8, "assistant", "So"),
            (None, 1, "user", "Alone?"), (None, None, "assistant", "Yes.")]
    found = {r.conv_id: tuple(r)[1:8] for r in cr.inspect_conversations(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 1, 1, 1, 3, 7, "KKDDK"), None: (0, 0, 0, 0, 0, 4, "IKKI")}


def test_long_conversations_are_repaired_in_stretches(monkeypatch):
    draw = np.random.default_rng(1)
    roles, faults = draw.integers(0, 4, 700), draw.integers(0, 4, 700)
    whole = cr.cheapest_edits(roles, faults)
    for stretch in (1, 13, 699):
        monkeypatch.setattr(cr, "STRETCH", stretch)
        assert cr.cheapest_edits(roles, faults) == whole


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "")]])
def test_nothing_to_keep(spark, rows):
    found = cr.repaired_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.cost, r.audit, r.repaired_sha256) for r in found] == [(3, "D", hashlib.sha256().hexdigest())] * len(rows)
