"""Maximal repeats from an enhanced suffix array.

The suffix array with its table of longest common prefixes (LCPs) describes a
tree of intervals: neighbouring suffixes that share a prefix.  A scan with a
stack visits the intervals.  One whose suffixes are preceded by different
bytes cannot be extended to the left; its prefix is a maximal repeat, and the
suffixes are all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_array(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and for each the LCP with the one before it.

    ``text`` holds bytes, ``left`` how many of them each suffix has before its piece
    of the text ends; no suffix reaches beyond.  Prefixes are compared in doubling
    lengths, beginning with eight bytes at once.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    word = np.zeros(n, np.uint64)
    for k in range(8):
        # A place beyond the piece's end counts as lower than any byte; the length tells it from a zero byte.
        word = (word << np.uint64(8)) | np.where(left > k, padded[k:n + k], 0).astype(np.uint64)
    order = np.lexsort((np.minimum(left, 8), word))
    short = np.minimum(left, 8)
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.cumsum(np.append(1, (word[order][1:] != word[order][:-1]) | (short[order][1:] != short[order][:-1])))
    levels, length, longest = [(8, rank)], 8, int(left.max(initial=0))
    while length < longest:
        follow = np.where(left > length, rank[np.minimum(np.arange(n) + length, n)], 0)
        key = rank[:-1] * (n + 2) + follow
        order = np.argsort(key, kind="stable")
        rank = np.zeros(n + 1, np.int64)
        rank[order] = np.cumsum(np.append(1, key[order][1:] != key[order][:-1]))
        length *= 2
        levels.append((length, rank))
    a, b, lcp = order[:-1], order[1:], np.zeros(max(0, n - 1), np.int64)
    for length, rank in reversed(levels):
        # Equal ranks mean equal prefixes of this length, if both pieces reach as far.
        x, y = np.minimum(a + lcp, n), np.minimum(b + lcp, n)
        lcp += length * ((left[a] - lcp >= length) & (left[b] - lcp >= length) & (rank[x] == rank[y]))
    room, going = np.minimum(left[a], left[b]), np.ones(len(lcp), bool)
    for _ in range(7):
        going &= (lcp < room) & (padded[np.minimum(a + lcp, n)] == padded[np.minimum(b + lcp, n)])
        lcp += going
    return order, np.append(0, lcp)


def maximal_repeats(text: np.ndarray, left: np.ndarray, first: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every maximal repeat of at least ``least`` bytes: its length and all places where it begins.

    ``first`` marks the places where a piece of the text begins; what stands
    before them is unknown and counts as different.
    """
    if len(text) < 2:
        return
    order, lcp = suffix_array(text, left)
    before = np.where(first, -1 - np.arange(len(text)), np.append(0, text[:-1]).astype(np.int64))[order]
    # Runs of suffixes that share ``least`` bytes hold all the intervals in question.
    inside = np.append(lcp >= least, False)
    begins = np.flatnonzero(~inside[:-1] & inside[1:])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # changes[i]: how often the preceding byte changed up to the i-th suffix.
    changes = np.cumsum(np.append(0, before[1:] != before[:-1]))
    for begin, end in zip(begins.tolist(), ends.tolist()):
        if changes[end - 1] == changes[begin]:
            continue  # all can be extended to the left, and so can all intervals inside
        open_: list[tuple[int, int]] = []  # (LCP, first suffix) of the intervals around the current suffix
        for i, value in enumerate(lcp[begin + 1:end].tolist() + [0], begin + 1):
            start = i - 1
            while open_ and open_[-1][0] > value:
                length, start = open_.pop()
                if changes[i - 1] != changes[start]:
                    yield length, order[start:i]
            if value >= least and (not open_ or open_[-1][0] < value):
                open_.append((value, start))
