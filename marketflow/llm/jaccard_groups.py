"""N-gram Jaccard join through a token-group matrix.

Documents with similar shingle sets are put into small groups.  The matrix
records which tokens (shingles) occur in which group, taken over all members.
Two groups can only hold a similar pair if they share enough of the tokens
that come first in a common order, rarest tokens first.  Only such pairs of
groups are opened, and their members compared exactly.

The bound loses nothing: sets with a Jaccard similarity of at least t share
t * n of their n tokens, so of the first (1 - t) * n + k tokens of each, at least
k are common.  Frequent tokens come last, so a set with fewer than k of them among
its first ones also shares a rarer token with every similar set.  Its frequent tokens
are left out and only credited, which keeps passages that very many documents have
from pairing them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.llm.shingles import mixed, shingle_sets
from marketflow.llm.tables import read_table, text_of
from marketflow.operators.components import connected_components
from marketflow.operators.iterative import cut_lineage

#: Tokens in more than one in so many documents come last in the common order.
COMMON = 20_000
#: Tokens that the members of a group hold together, about.
GROUP_TOKENS = 32_000
#: Bytes of text hashed at once.
SLICE = 1_500_000


def _sliced(batches, text: str):
    """Parts of the Arrow batches with about SLICE bytes of text each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
        part = np.cumsum(lengths.astype(np.int64)) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _set_id(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([mixed(tokens).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _needed(n: int, percent: int) -> int:
    """The least overlap of a set of ``n`` with one that is similar enough."""
    return -(-percent * n // 100)


def _shared_least(n: int) -> int:
    """How many of the first tokens of two similar sets must be common."""
    return 1 + n // 16


def profile(docs: DataFrame, width: int) -> DataFrame:
    """Per document (``_id``, ``_row``, ``_text``) its set's number ``set_id`` and size ``n``; and,
    in rows without a set, the tokens that many documents of a slice share, with
    their ``count``."""
    schema = docs.select("_id").schema
    for name in ("_row", "set_id", "n", "token", "count"):
        schema = schema.add(name, "long")

    def run(batches):
        for part in _sliced(batches, "_text"):
            sets = shingle_sets(part.column("_text"), width)
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > max(2, len(sets) // (2 * COMMON))
            found, counts, blank = found[often].view(np.int64), counts[often], [None] * int(often.sum())
            yield pa.RecordBatch.from_arrays([
                *(pa.concat_arrays([part.column(c), pa.nulls(len(blank), part.column(c).type)]) for c in ("_id", "_row")),
                pa.array([_set_id(s) if len(s) else None for s in sets] + blank, pa.int64()),
                pa.array([len(s) for s in sets] + blank, pa.int64()),
                pa.concat_arrays([pa.nulls(len(sets), pa.int64()), pa.array(found, pa.int64())]),
                pa.concat_arrays([pa.nulls(len(sets), pa.int64()), pa.array(counts, pa.int64())])], names=schema.names)

    return docs.mapInArrow(run, schema)


def first_tokens(docs: DataFrame, common: np.ndarray, width: int, percent: int, buckets: int) -> DataFrame:
    """The tokens that come early enough in each set, with the ``common`` ones last, packed by ``bucket`` with their
    sets and with how many common ones (``late``) the set has among them; too few to find a similar set are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def early(batches):
        last = shared.value
        for part in _sliced(batches, "_text"):
            sets = {s.tobytes(): s for s in shingle_sets(part.column("_text"), width) if len(s)}.values()
            firsts, late = [], []
            for s in sets:
                length = len(s) - _needed(len(s), percent) + _shared_least(len(s))
                is_common = last[np.minimum(np.searchsorted(last, s), len(last) - 1)] == s if len(last) else s < s
                rare = s[~is_common][:length]
                late.append(min(length - len(rare), int(is_common.sum())))
                kept = late[-1] if late[-1] >= _shared_least(_needed(len(s), percent)) else 0
                firsts.append(np.concatenate([rare, s[is_common][:kept]]))
            if not firsts:
                continue
            token = np.concatenate(firsts)
            lengths = [len(f) for f in firsts]
            owner = np.repeat(np.array([_set_id(s) for s in sets], np.int64), lengths)
            late = np.repeat(np.array(late, np.int32), lengths)
            bucket = (token % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            at = np.searchsorted(bucket[order], np.arange(buckets + 1))
            filled = [b for b in range(buckets) if at[b + 1] > at[b]]
            yield pa.RecordBatch.from_arrays([
                pa.array(filled, pa.int32()),
                pa.array([token[order[at[b]:at[b + 1]]].tobytes() for b in filled], pa.binary()),
                pa.array([owner[order[at[b]:at[b + 1]]].tobytes() for b in filled], pa.binary()),
                pa.array([late[order[at[b]:at[b + 1]]].tobytes() for b in filled], pa.binary())],
                names=["bucket", "tokens", "owners", "late"])

    return docs.mapInArrow(early, "bucket int, tokens binary, owners binary, late binary")


def token_counts(packed: DataFrame, least: int) -> DataFrame:
    """``token`` for every packed token that occurs more than ``least`` times."""
    def count(table: pa.Table) -> pa.Table:
        found, n = np.unique(np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.int64), return_counts=True)
        return pa.table({"token": found[n > least]})

    return packed.select("bucket", "tokens").groupBy("bucket").applyInArrow(count, "token long")


def shared_tokens(packed: DataFrame) -> DataFrame:
    """``token``, ``set_id`` and the set's ``late`` for every packed token that two or more different sets have."""
    def repeated(table: pa.Table) -> pa.Table:
        token = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.int64)
        owner = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
        late = np.frombuffer(b"".join(table.column("late").to_pylist()), np.int32)
        order = np.argsort(token, kind="stable")
        token, owner, late = token[order], owner[order], late[order]
        same = token[1:] == token[:-1]
        kept = np.append(same, False) | np.append(False, same)
        return pa.table({"token": token[kept], "set_id": owner[kept], "late": late[kept]})

    found = packed.groupBy("bucket").applyInArrow(repeated, "token long, set_id long, late int")
    return found.distinct()


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int):
    """Index pairs of sets whose Jaccard similarity reaches ``percent``; within
    ``left`` if ``right`` is missing.  A set is compared with the members of the other
    group only if it shares enough tokens with all of them taken together."""
    other = left if right is None else right
    flat = np.concatenate(other)
    union, column = np.unique(flat, return_inverse=True)
    member = np.repeat(np.arange(len(other)), [len(s) for s in other])
    order = np.argsort(column, kind="stable")
    member, starts = member[order], np.searchsorted(column[order], np.arange(len(union) + 1))
    sizes = np.array([len(s) for s in other])
    for i, s in enumerate(left):
        at = np.minimum(np.searchsorted(union, s), len(union) - 1)
        at = at[union[at] == s]
        if len(at) < _needed(len(s), percent):
            continue
        lengths = starts[at + 1] - starts[at]
        places = np.repeat(starts[at] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        common = np.bincount(member[places], minlength=len(other))
        for j in np.flatnonzero(100 * common >= percent * (len(s) + sizes - common)).tolist():
            if right is not None or j > i:
                yield i, j


def _links(pairs: DataFrame, percent: int) -> DataFrame:
    """Open pairs of groups and link their similar members; links that others already imply are left out."""

    def run(batches):
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                sides = []
                for name in ("x", "y"):
                    members = batch.column(name)[row].as_py()
                    sides.append(members and ([m["set_id"] for m in members],
                                              [np.frombuffer(m["tokens"], np.uint64) for m in members]))
                (ids, left), (other, right) = sides[0], sides[1] or (sides[0][0], None)
                root = {k: k for k in (*ids, *other)}

                def top(k):
                    while root[k] != k:
                        k = root[k]
                    return k

                for i, j in similar_pairs(left, right, percent):
                    a, b = top(ids[i]), top(other[j])
                    if a != b:
                        root[max(a, b)] = min(a, b)
                        found.append((ids[i], other[j]))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 75) -> DataFrame:
    """Join documents whose ``width``-word shingle sets have a Jaccard similarity of
    at least ``percent`` hundredths, and follow the links.

    Returns one row per input row: the id, ``n_shingles``, and ``component_id``, the
    smallest id that can be reached by links, its own included.

    A text with fewer words than ``width`` is one shingle.  Missing texts and texts
    without words have no shingles and are linked with nothing.  Rows with equal
    texts are always linked.  A missing id never becomes a component's id unless
    all ids of the component are missing.
    """
    # Ids can be missing, so texts are found again by a key of their own.
    source = docs.select(F.col(doc_id).alias("_id"), text_of(text).alias("_text")).withColumn(
        "_row", F.xxhash64("_id", "_text"))
    rows = cut_lineage(profile(source, width))
    profiles = rows.where("token IS NULL")
    n_docs, n_tokens = profiles.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, n_tokens // 4_000_000)

    least = max(20, n_docs // COMMON)

    def values(tokens: DataFrame) -> np.ndarray:
        # At most COMMON times the mean size of a set.
        return tokens.toPandas()["token"].to_numpy(np.int64).view(np.uint64)

    # What is common within slices is known by now.  Tokens that are rare in each slice but stand in many are
    # counted among the first tokens of all sets; these are put in order anew with them at the end.
    common = np.sort(values(rows.where("token IS NOT NULL").groupBy("token").agg(F.sum("count").alias("n")).where(
        F.col("n") > least).select("token")))
    spread = values(token_counts(first_tokens(source, common, width, percent, buckets), least))
    matrix = cut_lineage(shared_tokens(first_tokens(source, np.union1d(common, spread), width, percent, buckets)))

    # Sets gather around one that shares enough tokens, best one with many common tokens, since all variants of a text
    # share these; large families are split into groups.
    sets = profiles.where("n > 0").groupBy("set_id").agg(
        F.min("_id").alias("_id"), F.min("_row").alias("_row"), F.first("n").alias("n"))
    leaders = matrix.groupBy("token").agg(F.max(F.struct("late", "set_id"))["set_id"].alias("leader"))
    near = matrix.join(leaders, "token").groupBy("set_id", "late", "leader").agg(F.count(F.lit(1)).alias("shared"))
    # A variant with few common tokens left may have some of them from elsewhere; half are enough to place it.
    enough = (1 + F.floor(F.col("n") / 16)) / F.when(F.col("late") > F.col("n") / 16, 2).otherwise(1)
    families = near.join(sets, "set_id").groupBy("set_id", "_row", "n").agg(F.coalesce(
        F.min(F.when(F.col("shared") >= enough, F.struct(-F.col("shared"), "leader")))["leader"], "set_id").alias("family"))
    parts = families.groupBy("family").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("parts"))
    grouped = cut_lineage(families.join(parts, "family").withColumn(
        "grp", F.xxhash64("family", F.pmod("set_id", F.col("parts")))).drop("family", "parts"))

    # Common tokens that were left out may be shared as well.
    credit = F.when(F.col("late") < 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 16), F.col("late")).otherwise(0)
    cells = matrix.join(grouped, "set_id").groupBy("token", "grp").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max(credit).alias("credit"))
    cells = cut_lineage(cells)
    x, y = (cells.select("token", *[F.col(c).alias(f"{c}_{s}") for c in ("grp", "least", "most", "credit")]) for s in "xy")
    # Similar sets have similar sizes, so members holding a token must come close enough to each other.
    near_sizes = (F.col("most_x") * 100 >= F.col("least_y") * percent) & (F.col("most_y") * 100 >= F.col("least_x") * percent)
    pairs = x.join(y, "token").where(F.col("grp_x") < F.col("grp_y")).where(near_sizes).groupBy("grp_x", "grp_y").agg(
        (F.count(F.lit(1)) + F.max(F.greatest("credit_x", "credit_y"))).alias("shared"),
        F.min(F.least("least_x", "least_y")).alias("least"))
    pairs = pairs.where(F.col("shared") >= 1 + F.floor(F.col("least") / 16)).select("grp_x", "grp_y")
    own = grouped.groupBy("grp").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select(
        F.col("grp").alias("grp_x"), F.lit(None).cast("long").alias("grp_y"))
    pairs = cut_lineage(pairs.unionByName(own))

    opened = pairs.select(F.explode(F.array("grp_x", "grp_y")).alias("grp")).where("grp IS NOT NULL").distinct()
    members = cut_lineage(_contents(source, grouped.join(opened, "grp", "left_semi"), width))
    groups = members.groupBy("grp").agg(F.collect_list(F.struct("set_id", "tokens")).alias("members"))
    both = pairs.join(groups.select(F.col("grp").alias("grp_x"), F.col("members").alias("x")), "grp_x").join(
        groups.select(F.col("grp").alias("grp_y"), F.col("members").alias("y")), "grp_y", "left")
    labels = connected_components(_links(both.select("x", "y"), percent))

    named = sets.select("set_id", "_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "_id", F.coalesce("component", "set_id").alias("component"))
    names = named.groupBy("component").agg(F.min("_id").alias("component_id"))
    named = named.join(names, "component").select("set_id", "component_id")
    return profiles.join(named, "set_id", "left").select(
        F.col("_id").alias(doc_id), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("_id")).alias("component_id"))


def _contents(source: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """The tokens of the given sets, from the text of one document of each."""
    rows = source.join(sets.select("_row", "set_id", "grp"), "_row")

    def run(batches):
        seen = set()
        for part in _sliced(batches, "_text"):
            found = shingle_sets(part.column("_text"), width)
            ids = part.column("set_id").to_pylist()
            # Rows that repeat id and text share a key; one of them is enough.
            right = [k for k, s in enumerate(found) if len(s) and _set_id(s) == ids[k]
                     and not (ids[k] in seen or seen.add(ids[k]))]
            yield pa.RecordBatch.from_arrays([
                part.column("grp").take(pa.array(right, pa.int64())), pa.array([ids[k] for k in right], pa.int64()),
                pa.array([found[k].tobytes() for k in right], pa.binary())], names=["grp", "set_id", "tokens"])

    return rows.mapInArrow(run, "grp long, set_id long, tokens binary")


def similar_corpus_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the near-duplicate class it belongs to."""
    return similar_documents(read_table(spark, source_dir, "documents"))
