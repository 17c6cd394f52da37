"""Near-duplicate vectors through a graph of verified links.

Every vector is compared with all others that can be near it.  The table is cut
into portions of bounded size, and each portion is sent to all tasks, which
hold it against their own rows.  No task ever gets a region of the space to
itself, so dense groups cost no more than other rows.

Within a portion, vectors are sorted into cells around centres drawn from the
data.  A row skips the cells that lie too far beyond the plane between its own
centre and theirs to hold a near vector, which loses nothing.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.llm.tables import read_table
from marketflow.llm.vectors import as_matrix, usable
from marketflow.operators.components import connected_components
from marketflow.operators.iterative import cut_lineage

#: Components of vectors in a portion, which bounds what the driver and each task hold.
PORTION = 4_000_000
#: Vectors of a portion for each centre.
PER_CENTRE = 500
#: Rows compared with a cell at once.
ROWS = 2048


def near_matrix(left: np.ndarray, right: np.ndarray, left_short: np.ndarray, right_short: np.ndarray,
                cosine: float) -> np.ndarray | None:
    """Which unit vectors of ``left`` and ``right`` have at least the given cosine; None if no two do.

    Products of the vectors in single precision decide the clear cases, and those in
    double precision the rest."""
    margin = (left.shape[1] + 4) * 2.0 ** -23
    product = left_short @ right_short.T
    near = product >= np.float32(cosine - margin)
    if not near.any():
        return None
    i, j = np.nonzero(near & (product <= np.float32(cosine + margin)))
    for start in range(0, len(i), 65536):
        a, b = i[start:start + 65536], j[start:start + 65536]
        near[a, b] = np.einsum("nd,nd->n", left[a], right[b]) >= cosine
    return near


def spanning_pairs(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, column) of ``near`` that connect the same rows and columns as all
    its pairs do.  Dense parts are settled by stars, so the pairs stay few."""
    near, rows, columns = near.copy(), [], []
    degree = near.sum(axis=1)
    while degree.sum() > 4 * sum(near.shape):
        hub = int(degree.argmax())
        star = np.flatnonzero(near[hub])
        # One pair joins each other row to the star, whose columns are then settled.
        part = near[:, star]
        others = np.flatnonzero(part.any(axis=1))
        rows += [np.full(len(star), hub), others]
        columns += [star, star[part[others].argmax(axis=1)]]
        near[:, star] = False
        degree -= part.sum(axis=1)
    i, j = np.nonzero(near)
    return np.concatenate([*rows, i]), np.concatenate([*columns, j])


def _united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest known member of each node's component, after linking ``a`` with ``b``."""
    while True:
        a, b = root[a], root[b]
        differ = a != b
        a, b = a[differ], b[differ]
        if not len(a):
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _links(units: DataFrame, portion: DataFrame, centres: np.ndarray, cosine: float, width: int) -> DataFrame:
    """The number of near vectors in the portion for each row of ``units`` that has any, as
    ``links``; and, as pairs of ``_key`` and ``hub``, enough links to find the components."""
    held = portion.select("_key", "copies", "_unit").toArrow().combine_chunks()
    points = as_matrix(held.column("_unit").combine_chunks(), width, float)
    cell = (points @ centres.T).argmax(axis=1)
    order = np.argsort(cell, kind="stable")
    starts = np.searchsorted(cell[order], np.arange(len(centres) + 1))
    shared = units.sparkSession.sparkContext.broadcast((
        held.column("_key").to_numpy()[order], held.column("copies").to_numpy()[order], points[order], starts, centres))

    def run(batches):
        keys, copies, points, starts, centres = shared.value
        short = points.astype(np.float32)
        # Vectors at least this near are at most ``reach`` apart.
        reach = np.sqrt(max(0.0, 2 - 2 * cosine))
        apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) * reach + 1e-6
        root = np.arange(len(keys))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                own, rows = part.column("_key").to_numpy(), as_matrix(part.column("_unit"), width, float)
                rows_short = rows.astype(np.float32)
                to_centre = rows @ centres.T
                nearest = to_centre.argmax(axis=1)
                open_ = to_centre.max(axis=1)[:, None] - to_centre <= apart[nearest]
                links, first = np.zeros(len(own), np.int64), np.full(len(own), -1)
                for c in np.flatnonzero(np.diff(starts)):
                    asked = np.flatnonzero(open_[:, c])
                    for start in range(starts[c], starts[c + 1], ROWS):
                        stop = min(start + ROWS, starts[c + 1])
                        near = near_matrix(rows[asked], points[start:stop], rows_short[asked], short[start:stop], cosine)
                        if near is None:
                            continue
                        near &= own[asked][:, None] != keys[start:stop]
                        links[asked] += (near.astype(float) @ copies[start:stop]).astype(np.int64)
                        i, j = spanning_pairs(near)
                        i, j = asked[i], j + start
                        # A row's first near vector stands for it in the portion.
                        new = first[i] < 0
                        first[i[new]] = j[new]
                        root = _united(root, first[i], j)
                linked = np.flatnonzero(links)
                yield _batch(own[linked], keys[first[linked]], links[linked])
        inner = np.flatnonzero(root != np.arange(len(root)))
        yield _batch(keys[inner], keys[root[inner]], np.zeros(len(inner), np.int64))

    return units.select("_key", "_unit").mapInArrow(run, "_key long, hub long, links long")


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["_key", "hub", "links"])


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.95, *, vec_id: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """Link vectors with at least the given cosine and follow the links.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links, its own included) and
    ``kept``, true for the row that stands for its component.

    All links are found.  Equal vectors are compared once and count as linked with
    each other.  Vectors that are missing, zero, or hold a missing or non-finite
    component link with nothing.  A shorter vector counts as filled up with zeros.
    Ids should be unique.  A missing id never names a component unless all its ids are missing.
    """
    rows = table.select(F.col(vec_id), F.when(usable(vector) & F.exists(vector, lambda x: x != 0),
                                              F.col(vector).cast("array<double>")).alias("_vector"))
    # Vectors have keys of their own, since ids can be missing.
    groups = cut_lineage(rows.where("_vector IS NOT NULL").groupBy("_vector").agg(
        F.min(vec_id).alias("_id"), F.count(F.lit(1)).alias("copies")).withColumn("_key", F.monotonically_increasing_id()))
    n, width = groups.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("_vector")), F.lit(1))).first()
    alone = F.lit(0).cast("long")
    if n == 0:
        return rows.select(vec_id, alone.alias("n_links"), F.col(vec_id).alias("component_id"), F.lit(True).alias("kept"))

    def unit(batches):
        for batch in batches:
            points = as_matrix(batch.column("_vector"), width, float)
            points /= np.abs(points).max(axis=1, keepdims=True)
            points /= np.sqrt((points ** 2).sum(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("copies"), pa.array(list(points))],
                                             names=["_key", "copies", "_unit"])

    # Many even files, so that the comparisons spread over all tasks.
    files = max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), n * width // 500_000)
    portions = -(-n * width // PORTION)
    units = cut_lineage(groups.repartition(files, "_key").mapInArrow(unit, "_key long, copies long, _unit array<double>")
                        .withColumn("portion", F.pmod(F.xxhash64("_key"), F.lit(portions))))
    drawn = units.orderBy(F.xxhash64("_key", F.lit(1))).limit(max(1, n // portions // PER_CENTRE)).select("_unit").toPandas()
    centres = np.stack(drawn["_unit"])
    found = [cut_lineage(_links(units, units.where(F.col("portion") == p), centres, cosine, width)) for p in range(portions)]
    found = functools.reduce(DataFrame.unionByName, found)

    labels = connected_components(found.select(F.col("_key").alias("a"), F.col("hub").alias("b")))
    links = found.groupBy("_key").agg(F.sum("links").alias("links"))
    named = groups.join(links, "_key", "left").join(labels.withColumnRenamed("node", "_key"), "_key", "left").select(
        "_vector", "_id", "copies", F.coalesce("links", alone).alias("links"), F.coalesce("component", "_key").alias("component"))
    names = named.groupBy("component").agg(F.min("_id").alias("_component"))
    result = rows.join(named.join(names, "component").select("_vector", "links", "copies", "_component"), "_vector", "left")
    component = F.coalesce("_component", F.col(vec_id))
    return result.select(vec_id, F.coalesce(F.col("links") + F.col("copies") - 1, alone).alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col(vec_id)).alias("kept"))


def near_duplicate_corpus_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its class."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
