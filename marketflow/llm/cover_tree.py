"""Exact top-k search by inner product with two cover trees.

Queries and data are packed into blocks of bounded size, and every block of
queries meets every block of data.  Inside a pair of blocks both sides are
indexed by a cover tree: nodes of nearby vectors, each with a centre and the
radius that covers its members.  For two nodes, the centres' product and the
radii bound the score of any pair of members.  If the bound is below the worst
k-th score found so far in the query node, the pair of nodes is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketflow.llm.tables import read_table
from marketflow.llm.vectors import as_matrix, usable

#: Vectors in a block, and in a leaf of its tree.
BLOCK, LEAF = 4096, 64


@dataclass
class Node:
    """A cover-tree node: its members' row numbers, their centre and covering radius."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A cover tree over the rows of ``points``.

    Each node's members are covered greedily by balls of half its radius, whose
    centres are members.  Balls with few members are gathered into one leaf.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(distance.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    rest, scattered = np.arange(len(rows)), []
    while len(rest):
        apart = np.sqrt(((own[rest] - own[rest[0]]) ** 2).sum(axis=1))
        inside = apart <= node.radius / 2
        if inside.sum() >= LEAF // 4 and inside.sum() < len(rows):
            node.children.append(build_tree(points, rows[rest[inside]]))
        else:
            scattered.append(rest[inside])
        rest = rest[~inside]
    if scattered:
        # Vectors without near neighbours: leaves in the order of their distance from the centre.
        loose = np.concatenate(scattered)
        loose = loose[np.argsort(distance[loose], kind="stable")]
        for k in range(0, len(loose), LEAF):
            part = own[loose[k:k + LEAF]]
            middle = part.mean(axis=0)
            node.children.append(Node(rows[loose[k:k + LEAF]], middle,
                                      float(np.sqrt(((part - middle) ** 2).sum(axis=1).max()))))
    return node


def top_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query and their ids, ties to smaller ids.

    Both matrices hold integers.  A row with the query's own id is no candidate.
    Places without a candidate have the id -1 and the lowest possible score.
    """
    lowest = np.iinfo(np.int64).min
    score = np.full((len(queries), k), lowest)
    ids = np.full((len(queries), k), -1)
    # Products of doubles are exact up to 2^53, and faster; above, integers are multiplied.
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
    q, p = (queries.astype(float), data.astype(float)) if largest < 2 ** 53 else (queries, data)
    stack = [(build_tree(queries.astype(float)), build_tree(data.astype(float)))]
    while stack:
        a, b = stack.pop()
        worst = score[a.rows, -1].min()
        size_a, size_b = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        bound = a.centre @ b.centre + a.radius * size_b + b.radius * size_a + a.radius * b.radius
        if worst > lowest and bound * (1 + 1e-9) + 1 < worst:
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            stack.extend((child, b) for child in a.children)
        elif b.children:
            # The most promising child comes off the stack first and raises the k-th scores.
            stack.extend((a, child) for child in sorted(b.children, key=lambda c: a.centre @ c.centre))
        else:
            found = (q[a.rows] @ p[b.rows].T).astype(np.int64)
            other = np.broadcast_to(data_ids[b.rows], found.shape)
            same = other == query_ids[a.rows][:, None]
            found = np.concatenate([score[a.rows], np.where(same, lowest, found)], axis=1)
            other = np.concatenate([ids[a.rows], np.where(same, -1, other)], axis=1)
            order = np.lexsort((other, -found.astype(float) if largest < 2 ** 53 else ~found))[:, :k]
            score[a.rows], ids[a.rows] = np.take_along_axis(found, order, 1), np.take_along_axis(other, order, 1)
    return score, ids


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``_id`` and ``_vector`` in rows of up to BLOCK vectors."""

    def pack(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def block():
            ids, rows = (np.concatenate(x) for x in zip(*held))
            return pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary()),
                                               pa.array([rows.tobytes()], pa.binary())], names=["ids", "rows"])

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                if held and sum(len(i) for i, _ in held) + part.num_rows > BLOCK:
                    yield block()
                    held.clear()
                held.append((part.column("_id").to_numpy(), as_matrix(part.column("_vector"), width, np.int64)))
        if held:
            yield block()

    return vectors.mapInArrow(pack, "ids binary, rows binary")


def top_k_by_product(queries: DataFrame, data: DataFrame, k: int = 20, *, vec_id: str = "vec_id",
                     vector: str = "vector") -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query.

    Both tables hold integer ids and arrays of whole numbers; a query is never its
    own answer.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id, and queries with fewer candidates get them all.

    Rows with a missing id or vector, or a missing component, take no part.
    A shorter vector counts as filled up with zeros.  Scores must fit into 64 bits.
    """
    whole = lambda t: t.where(F.col(vec_id).isNotNull() & usable(vector)).select(
        F.col(vec_id).cast("long").alias("_id"), F.col(vector).cast("array<long>").alias("_vector"))
    queries, data = whole(queries), whole(data)
    width = max(t.agg(F.max(F.size("_vector"))).first()[0] or 1 for t in (queries, data))
    # A few hundred query vectors or many: Spark sends the blocks around or pairs up partitions, by their size.
    asked = _blocks(queries, width).withColumnsRenamed({"ids": "query_ids", "rows": "queries"})

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, other = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                q, p = (np.frombuffer(row[c], np.int64).reshape(-1, width) for c in ("queries", "rows"))
                score, found = top_products(q, ids, p, other, k)
                real = found != -1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, real.sum(axis=1))), pa.array(found[real]), pa.array(score[real])],
                    names=["query_id", "vec_id", "score"])

    found = _blocks(data, width).crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    # At most k rows for each query and block of data.
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_corpus_vectors(spark: SparkSession, source_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """For one in ``every`` embeddings, the ``k`` others with the highest product of components in 64ths."""
    table = read_table(spark, source_dir, "embeddings").where(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_k_by_product(table.where(F.col("vec_id") % every == 0), table, k)
