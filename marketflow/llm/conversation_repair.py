"""Repair of conversations: the cheapest edits after which speakers take turns.

A repaired conversation may begin with a system turn; then user and assistant turns
alternate, from a user's to an assistant's.  It can also be empty.

The edits of a conversation form a graph.  Its nodes say how many turns have been read
and who spoke last; each edit is an arc with a letter and a cost.  Costs to the end are
computed backwards.  Among the arcs of cheapest repairs, nodes are ranked by the letters
that follow them, for 1, 2, 4, ... letters at a time: a rank for twice the length comes
from the ranks of a node and of the one that its doubled pointer leads to.  The ranks
select the least of all cheapest repairs, and the pointers read it out.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketflow.operators.iterative import cut_lineage
from marketflow.operators.keys import numbered

#: What can be wrong with a turn.
NONE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Costs of deleting, inserting and keeping a turn, and of giving it another role; and of leaving one truncated.
DELETE, INSERT, KEEP, REROLE, LEFT_OPEN = 3, 2, 0, 2, 1
#: Edits in the order of their letters.
LETTERS = "DIKR"
#: Turns whose graph is held at once.
STRETCH = 20_000

# Who spoke last: nobody, the system, a user or an assistant.  The next speaker is then:
_NEXT = np.array([2, 2, 3, 2])
# And a kept turn of the system, a user, an assistant or someone else leads to (0: it cannot be kept):
_KEPT = np.array([[1, 2, 0, 0], [0, 2, 0, 0], [0, 0, 3, 0], [0, 2, 0, 0]])
_NEVER = 1 << 40
_SPACES = " \t\n\x0b\x0c\r"
#: Turns per row while their codes are brought together.
_PACK = 4_096


def _costs(roles: np.ndarray, faults: np.ndarray, after: list[int]) -> np.ndarray:
    """The least cost to the end from every node of a stretch; ``after`` is that from its last turn on."""
    out = [after]
    for role, fault in zip(roles[::-1].tolist(), faults[::-1].tolist()):
        then = out[-1]
        cost = [DELETE + c for c in then]
        if fault not in (BLANK, DUPLICATE):
            left = LEFT_OPEN * (fault == TRUNCATED)
            for s in range(4):
                kept = _KEPT_LIST[s][role]
                cost[s] = min(cost[s], REROLE + left + then[_NEXT_LIST[s]], KEEP + left + then[kept] if kept else _NEVER)
        out.append(_with_inserts(cost))
    return np.array(out[::-1])


def _with_inserts(cost: list[int]) -> list[int]:
    user, assistant = min(cost[2], INSERT + cost[3]), min(cost[3], INSERT + cost[2])
    return [min(cost[0], INSERT + user), min(cost[1], INSERT + user), user, assistant]


_KEPT_LIST, _NEXT_LIST = _KEPT.tolist(), _NEXT.tolist()


def _least_path(roles: np.ndarray, faults: np.ndarray, cost: np.ndarray, state: int, last: bool) -> tuple[str, int]:
    """The least letters of a cheapest way through a stretch, and who has spoken last at its end."""
    n = len(roles)
    row, spoke = np.divmod(np.arange(4 * n + 4), 4)
    role, fault = np.append(roles, 3)[row], np.append(faults, BLANK)[row]
    kept, usable, left = _KEPT[spoke, role], (fault != BLANK) & (fault != DUPLICATE), LEFT_OPEN * (fault == TRUNCATED)
    target = np.stack([4 * row + 4 + spoke, 4 * row + _NEXT[spoke], 4 * row + 4 + kept, 4 * row + 4 + _NEXT[spoke]])
    price = np.stack([np.full(len(row), DELETE), np.full(len(row), INSERT), KEEP + left, REROLE + left])
    open_ = np.stack([row < n, (row < n) | last, usable & (kept > 0), usable])
    flat = np.append(cost.ravel(), [_NEVER] * 4)
    cheapest = open_ & (flat[target] + price == flat[:len(row)])
    target = np.where(cheapest, target, np.arange(len(row)))

    # A node without an arc is an end; it leads to itself, by no letter.
    ends = ~cheapest.any(axis=0)
    first = np.where(ends, 0, cheapest.argmax(axis=0))
    rank, pointer, length = np.where(ends, 0, first + 1), target[first, np.arange(len(row))], 1
    while length < 3 * n + 3:
        rank = np.unique(rank * (len(row) + 5) + rank[pointer], return_inverse=True)[1]
        pointer, length = pointer[pointer], 2 * length

    order = np.where(cheapest, np.arange(4)[:, None] * len(row) + rank[target], _NEVER)
    chosen = np.where(ends, 0, order.argmin(axis=0))
    pointers, path = [target[chosen, np.arange(len(row))]], np.array([state])
    while not ends[path[-1]]:
        # The nodes so far, and as many again from where the pointer of that length leads.
        path = np.append(path, pointers[-1][path])
        pointers.append(pointers[-1][pointers[-1]])
    path = path[:np.argmax(ends[path]) + 1]
    return "".join(LETTERS[k] for k in chosen[path[:-1]]), int(spoke[path[-1]])


def cheapest_edits(roles: np.ndarray, faults: np.ndarray) -> tuple[int, str]:
    """The least cost of a repair, and its edits in order as letters (ties: the least in letter order)."""
    cuts = range(0, max(1, len(roles)), STRETCH)
    parts = [(roles[k:k + STRETCH], faults[k:k + STRETCH]) for k in cuts]
    ends = [_with_inserts([0, _NEVER, _NEVER, 0])]
    for part in reversed(parts[1:]):
        ends.append(_costs(*part, ends[-1])[0].tolist())
    letters, state, cost = [], 0, None
    for k, part in enumerate(parts):
        costs = _costs(*part, ends.pop())
        cost = int(costs[0, 0]) if cost is None else cost
        found, state = _least_path(*part, costs, state, k == len(parts) - 1)
        letters.append(found)
    return cost, "".join(letters)


def _report(codes: str) -> tuple[int, int, int, int, int, str]:
    """Turns by fault, neighbours that do not follow each other, and the cheapest edits with their cost."""
    roles, faults = np.divmod(np.frombuffer(codes.encode(), np.uint8).astype(np.int64) - ord("A"), 4)
    count = np.bincount(faults, minlength=4)
    pairs = 4 * roles[:-1] + roles[1:]
    illegal = len(pairs) - int(np.isin(pairs, (4 * 0 + 1, 4 * 1 + 2, 4 * 2 + 1)).sum())
    return int(count[BLANK]), int(count[DUPLICATE]), int(count[TRUNCATED]), illegal, *cheapest_edits(roles, faults)


@lru_cache(20_000)
def _short_report(codes: str) -> tuple[int, int, int, int, int, str]:
    """The same, kept for short conversations, of which many are alike."""
    return _report(codes)


def _ordered(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with what decides their order.  A text stands for itself by its beginning and a digest."""
    rows = turns.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    return rows.withColumns({"begin": F.left("text", F.lit(100)), "digest": F.unhex(F.sha2("text", 256))})


_ORDER = ["turn", "role", "begin", "digest"]


def inspect_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """What is wrong with each conversation, and how to repair it at the least cost.

    One row per conversation: the id, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` turns (each turn counts for its first fault),
    ``illegal`` (neighbours who do not follow each other), ``cost`` and ``audit``, the
    edits in order: K keeps a turn, R gives it another role, D deletes it, I
    inserts an empty one.  Blank and duplicate turns are always deleted.

    Turns are taken by number, missing ones first, and those of one number by role and
    text.  A missing role or text counts as a space.  Rows without a conversation id
    form one conversation.  A conversation's turns are brought together as one byte each, as
    its audit is; no task holds all of its texts.
    """
    rows = _ordered(turns, conv_id, turn, role, text)
    visible = F.rtrim("text", F.lit(_SPACES))
    fault = F.when(visible == "", BLANK).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(NONE)
    speaker = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    rows = numbered(rows.select("conv", *_ORDER, fault.alias("fault"), speaker.alias("speaker")), ["conv", *_ORDER], "n")
    firsts = rows.groupBy("conv", "role", "digest").agg(F.min("n").alias("n")).select("n", F.lit(True).alias("new"))
    code = F.char(F.lit(ord("A")) + 4 * F.col("speaker") + F.when((F.col("fault") != BLANK) & F.col("new").isNull(), DUPLICATE)
                  .otherwise(F.col("fault")))

    def in_order(key: Column, codes: Column) -> Column:
        listed = F.sort_array(F.collect_list(F.struct(key.alias("at"), codes.alias("codes"))))
        return F.array_join(F.transform(listed, lambda x: x["codes"]), "").alias("codes")

    packs = rows.join(firsts, "n", "left").groupBy("conv", F.floor(F.col("n") / _PACK).alias("pack")).agg(
        in_order(F.col("n"), code))
    codes = packs.groupBy("conv").agg(in_order(F.col("pack"), F.col("codes")))
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def run(batches):
        for batch in batches:
            found = [(_short_report if len(c) < 64 else _report)(c) for c in batch.column("codes").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv"), *(
                pa.array([f[i] for f in found], pa.string() if n == "audit" else pa.int64()) for i, n in enumerate(names))],
                names=["conv", *names])

    schema = codes.select("conv").schema
    for n in names:
        schema = schema.add(n, "string" if n == "audit" else "long")
    numbers = rows.groupBy(F.struct("conv").alias("key")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return codes.mapInArrow(run, schema).join(numbers, F.struct("conv").eqNullSafe(F.col("key"))).select(
        F.col("conv").alias(conv_id), "gaps", *names)


def repair_conversations(turns: DataFrame, audits: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The turns of all conversations after the edits in ``audits`` (see ``inspect_conversations``).

    The columns are the conversation's id, ``place`` (from 1), ``role``, ``text`` and ``edit``,
    its letter.  The turns of a conversation follow each other in one partition; they
    stream through its task one by one.
    """
    rows = _ordered(turns, conv_id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select(F.col(conv_id).alias("conv"), "audit")
    both = rows.unionByName(plans, allowMissingColumns=True).withColumn("later", F.col("audit").isNull())
    both = both.repartition("conv").sortWithinPartitions("conv", "later", *_ORDER).select("conv", "audit", "role", "text")

    def run(batches):
        out, state = [], {}

        def add(letter, role, text):
            spoke = state["spoke"]
            if letter == "K":
                state["spoke"] = _KEPT_LIST[spoke]["sua".find(role[:1])]
            else:
                state["spoke"] = _NEXT_LIST[spoke]
                role = "user" if state["spoke"] == 2 else "assistant"
            state["place"] += 1
            out.append((state["conv"], state["place"], role, text, letter))

        def inserted():
            while state and state["audit"][state["at"]:state["at"] + 1] == "I":
                state["at"] += 1
                add("I", "", "")

        def batch(kind):
            arrays = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, (
                kind, pa.int64(), pa.string(), pa.string(), pa.string()))]
            out.clear()
            return pa.RecordBatch.from_arrays(arrays, names=[conv_id, "place", "role", "text", "edit"])

        kind = None
        for part in batches:
            kind = part.column("conv").type
            for conv, audit, role, text in zip(*(part.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
                if audit is not None:
                    inserted()  # at the end of the conversation before
                    state.update(conv=conv, audit=audit, at=0, spoke=0, place=0)
                    continue
                inserted()
                letter = state["audit"][state["at"]]
                state["at"] += 1
                if letter != "D":
                    add(letter, role, text)
            yield batch(kind)
        inserted()
        if out:
            yield batch(kind)

    schema = audits.select(conv_id).schema.add("place", "long").add("role", "string").add("text", "string").add("edit", "string")
    return both.mapInArrow(run, schema)


def conversation_digests(repaired: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, as ``sha256``, from the
    turns in the order in which ``repair_conversations`` gives them."""
    def run(batches):
        current, digest = None, None
        for part in batches:
            done = []
            for conv, place, role, text in zip(*(part.column(c).to_pylist() for c in (conv_id, "place", "role", "text"))):
                if place == 1:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            kind = part.column(conv_id).type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             names=[conv_id, "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=[conv_id, "sha256"])

    return repaired.mapInArrow(run, repaired.select(conv_id).schema.add("sha256", "string"))


def repaired_digests(turns: DataFrame) -> DataFrame:
    """Inspect and repair all conversations: the report on each, with ``repaired_sha256``."""
    audits = cut_lineage(inspect_conversations(turns))
    digests = conversation_digests(repair_conversations(turns, audits)).select(F.struct("conv_id").alias("key"), "sha256")
    return audits.join(digests, F.struct("conv_id").eqNullSafe(F.col("key")), "left").select(
        *audits.columns, F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
