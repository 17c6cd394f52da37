"""Replay of BPE merges over many words at once, through an inverted index."""

from __future__ import annotations

import heapq

import numpy as np

#: Positions of a rank from which on they are merged as arrays; below, one by one is faster.
AS_ARRAYS = 48


class PairMerges:
    """A merge table: the pair ``(left, right)`` becomes ``made``, lowest ``rank`` first.

    All four are arrays of one length; the symbols are non-negative integers.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, made: np.ndarray, rank: np.ndarray):
        self.base = int(max(left.max(), right.max(), made.max())) + 1
        codes = left.astype(np.int64) * self.base + right
        order = np.argsort(codes)
        self.codes, self.rank = codes[order], rank[order].astype(np.int64)
        self.rank_of = dict(zip(self.codes.tolist(), self.rank.tolist()))
        self.made = dict(zip(rank.tolist(), made.tolist()))

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The pairs' ranks; -1 where no merge exists or a word ends."""
        codes = a * self.base + b
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where((a >= 0) & (b >= 0) & (self.codes[at] == codes), self.rank[at], -1)

    def replay(self, symbol: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Merge all words and return the symbol array; merged-away places hold -1.

        ``symbol`` holds the words one after the other, each followed by a -1 at
        its position in ``ends``.  In every word the pair with the lowest rank
        merges first, the leftmost of equal ones before the others.
        """
        symbol = np.append(symbol, -1)  # the last place reads as an end, also as place -1
        replay = _Replay(self, symbol, ends)
        while replay.heap:
            rank = heapq.heappop(replay.heap)
            single, arrays = replay.index.pop(rank)
            if len(single) + sum(map(len, arrays)) < AS_ARRAYS:
                replay.merge_each(rank, sorted(single + [p for a in arrays for p in a.tolist()]))
            else:
                replay.merge_all(rank, np.unique(np.concatenate([np.array(single, dtype=np.int64), *arrays])))
        return symbol[:-1]


class _Replay:
    """The state of one replay: linked symbols and the index from rank to positions."""

    def __init__(self, table: PairMerges, symbol: np.ndarray, ends: np.ndarray):
        n = len(symbol) - 1
        self.table, self.symbol, self.ends = table, symbol, ends
        self.after, self.before = np.arange(1, n + 2), np.arange(-1, n)
        self.after[-1] = n
        self.index: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        self.heap: list[int] = []
        self._enter(np.arange(n), table._ranks(symbol[:-1], symbol[1:]))

    def _at(self, rank: int) -> tuple[list[int], list[np.ndarray]]:
        if rank not in self.index:
            self.index[rank] = ([], [])
            heapq.heappush(self.heap, rank)
        return self.index[rank]

    def _enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index positions under the rank of the pair that starts there."""
        found = np.flatnonzero(ranks >= 0)
        if not len(found):
            return
        found = found[np.argsort(ranks[found], kind="stable")]
        positions, ranks = positions[found], ranks[found]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            self._at(rank)[1].append(positions[a:b])

    def merge_each(self, rank: int, positions: list[int]) -> None:
        """Merge the pairs of ``rank`` at these ascending positions one by one."""
        symbol, after, before = memoryview(self.symbol), memoryview(self.after), memoryview(self.before)
        rank_of, base, made = self.table.rank_of.get, self.table.base, self.table.made[rank]
        for k, i in enumerate(positions):
            a, j = symbol[i], after[i]
            b = symbol[j]
            if a < 0 or b < 0 or rank_of(a * base + b) != rank:
                continue  # an earlier merge has taken one of the two
            symbol[i], symbol[j] = made, -1
            after[i] = right = after[j]
            before[right] = i
            left, lower = before[i], False
            if symbol[left] >= 0 and (r := rank_of(symbol[left] * base + made)) is not None:
                self._at(r)[0].append(left)
                lower = r < rank
            if symbol[right] >= 0 and (r := rank_of(made * base + symbol[right])) is not None:
                self._at(r)[0].append(i)
                lower = lower or r < rank
            if lower and k + 1 < len(positions):
                # The new pair comes first in its word; this rank's other positions wait.
                self._at(rank)[0].extend(positions[k + 1:])
                break

    def merge_all(self, rank: int, at: np.ndarray) -> None:
        """Merge the pairs of ``rank`` at these ascending positions together."""
        symbol, ranks, made = self.symbol, self.table._ranks, self.table.made[rank]
        nxt = self.after[at]
        live = ranks(symbol[at], symbol[nxt]) == rank
        at, nxt = at[live], nxt[live]
        # Of pairs that overlap in a row, every second one merges, from the left.
        if len(chained := np.flatnonzero(at[1:] == nxt[:-1]) + 1):
            start = np.arange(len(at))
            start[chained] = 0
            keep = (np.arange(len(at)) - np.maximum.accumulate(start)) % 2 == 0
            at, nxt = at[keep], nxt[keep]
        new = np.full(len(at), made)
        # A new pair may rank lower than this one.  It then comes first in its
        # word, so this rank's later positions in that word wait for it.
        beside = np.stack([ranks(new, symbol[self.after[nxt]]), ranks(symbol[self.before[at]], new), ranks(new, new)])
        if len(low := np.flatnonzero(((beside >= 0) & (beside < rank)).any(axis=0))):
            word = np.searchsorted(self.ends, at)
            first = np.full(len(self.ends), len(symbol))
            np.minimum.at(first, word[low], at[low])
            wait = at > first[word]
            if wait.any():
                self._at(rank)[1].append(at[wait])
                at, nxt, new = at[~wait], nxt[~wait], new[~wait]
        right = self.after[nxt]
        symbol[at], symbol[nxt] = made, -1
        self.after[at], self.before[right] = right, at
        # Only the pairs with the touched neighbours are new.
        left = self.before[at]
        self._enter(at, ranks(new, symbol[right]))
        self._enter(left, ranks(symbol[left], new))
