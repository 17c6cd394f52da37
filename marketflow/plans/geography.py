"""Location analytics: robust town centres and typo-tolerant town names.

Both work per zip prefix with ordinary aggregations.  The number of zip
prefixes is bounded by the prefix format (five digits), so per-zip state
tables are small enough to broadcast, while the raw rows, of which one zip
may hold a large share, are only ever scanned and combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketflow.functions import haversine_km
from marketflow.operators import first_per_group, nulls_last
from marketflow.operators.components import connected_components
from marketflow.operators.iterative import cut_lineage
from marketflow.plans.silver import location_groups, normalized_geolocation

ZIP = "geolocation_zip_code_prefix"


# ---------------------------------------------------------------------- robust centres

def winning_rows(geo: DataFrame) -> DataFrame:
    """Normalised rows of each zip's best-supported (city, state) group that
    have both coordinates."""
    groups = location_groups(geo)
    best = first_per_group(
        groups, [ZIP],
        order=[(-F.col("rows")).alias("neg_rows"), *nulls_last("geolocation_city", "city"),
               *nulls_last("geolocation_state", "state")],
        carry=["geolocation_city", "geolocation_state"])
    rows = normalized_geolocation(geo).where(
        F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
    return rows.join(best, [ZIP, "geolocation_city", "geolocation_state"], "left_semi").select(
        F.col(ZIP).alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))


def robust_centroids(geo: DataFrame, radius_km: float = 50.0, max_steps: int = 20) -> DataFrame:
    """Per zip: start from the mean of the winning group's rows, then
    repeatedly keep the rows within ``radius_km`` of the current centre and
    move the centre to their mean.  Stop when the kept set no longer
    changes, when a step keeps nothing (the previous centre stays), or
    after ``max_steps``.

    Each step is one scan of the rows joined to the state of the zips
    still moving; kept-set changes are detected by counting rows whose
    membership differs between the current and the previous centre.
    """
    rows = cut_lineage(winning_rows(geo))
    state = rows.groupBy("zip").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"), F.count(F.lit(1)).alias("kept"))
    state = cut_lineage(state.select(
        "zip", "lat", "lng", F.lit(None).cast("double").alias("prev_lat"),
        F.lit(None).cast("double").alias("prev_lng"), "kept", F.lit(0).alias("iterations"),
        F.lit(False).alias("done")))
    for _ in range(max_steps):
        active = state.where(~F.col("done"))
        if active.isEmpty():
            break
        near = haversine_km(F.col("r.lat"), F.col("r.lng"), F.col("s.lat"), F.col("s.lng")) <= radius_km
        near_prev = F.when(F.col("s.prev_lat").isNull(), F.lit(True)).otherwise(
            haversine_km(F.col("r.lat"), F.col("r.lng"), F.col("s.prev_lat"), F.col("s.prev_lng")) <= radius_km)
        # No broadcast hint: the state has a row per zip, so adaptive
        # execution broadcasts it only when its measured size is small and
        # otherwise shuffles both sides, splitting a skewed zip's partition.
        step = rows.alias("r").join(active.alias("s"), F.col("r.zip") == F.col("s.zip")).groupBy(
            F.col("r.zip").alias("zip")).agg(
            F.count_if(near).alias("k"),
            F.avg(F.when(near, F.col("r.lat"))).alias("m_lat"),
            F.avg(F.when(near, F.col("r.lng"))).alias("m_lng"),
            F.count_if(near != near_prev).alias("changed"))
        s = state.join(step, "zip", "left")
        moving = ~F.col("done")
        empty = moving & (F.col("k") == 0)
        settled = moving & (F.col("k") > 0) & (F.col("changed") == 0)
        advance = moving & (F.col("k") > 0)
        iters = F.when(moving, F.col("iterations") + 1).otherwise(F.col("iterations"))
        state = cut_lineage(s.select(
            "zip",
            F.when(advance, F.col("m_lat")).otherwise(F.col("lat")).alias("lat"),
            F.when(advance, F.col("m_lng")).otherwise(F.col("lng")).alias("lng"),
            F.when(advance, F.col("lat")).otherwise(F.col("prev_lat")).alias("prev_lat"),
            F.when(advance, F.col("lng")).otherwise(F.col("prev_lng")).alias("prev_lng"),
            F.when(advance, F.col("k")).otherwise(F.col("kept")).alias("kept"),
            iters.alias("iterations"),
            (F.col("done") | empty | settled | (iters >= max_steps)).alias("done"),
        ))
    return state.select("zip", "lat", "lng", F.col("kept").cast("bigint").alias("rows_kept"),
                        F.col("iterations").cast("int").alias("iterations"))


# ---------------------------------------------------------------------- typo-tolerant names

def _variants(city: Column) -> Column:
    """(position, text) for the city itself (position 0) and for the city
    with each single character removed (positions 1..n)."""
    n = F.length(city)
    dropped = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.struct(i.alias("pos"), F.concat(F.substring(city, 1, i - 1),
                                                   F.substring(city, i + 1, 1 << 30)).alias("key")))
    whole = F.array(F.struct(F.lit(0).alias("pos"), city.alias("key")))
    return F.when(n > 0, F.concat(whole, dropped)).otherwise(whole)


def one_edit_links(groups: DataFrame) -> DataFrame:
    """Pairs of spellings in one (zip, state) that differ by exactly one
    insertion, deletion, substitution or swap of adjacent characters.

    Candidates come from a join on the single-deletion neighbourhood
    (spellings one edit apart always share a variant), so only spellings
    that share a variant are ever paired; each candidate is then checked
    exactly from the deletion positions.
    """
    v = groups.select(ZIP, "geolocation_state", "geolocation_city",
                      F.explode(_variants(F.col("geolocation_city"))).alias("v")).select(
        ZIP, "geolocation_state", "geolocation_city", "v.pos", "v.key")
    a = v.select(ZIP, "geolocation_state", "key", F.col("geolocation_city").alias("a"), F.col("pos").alias("pa"))
    b = v.select(ZIP, "geolocation_state", "key", F.col("geolocation_city").alias("b"), F.col("pos").alias("pb"))
    pairs = a.join(b, [ZIP, "geolocation_state", "key"]).where(F.col("a") < F.col("b"))
    same_len = F.length("a") == F.length("b")
    swap = (F.abs(F.col("pa") - F.col("pb")) == 1) & (
        F.substring("a", F.col("pa"), 1) == F.substring("b", F.col("pb"), 1))
    one_edit = (((F.col("pa") == 0) & (F.col("pb") > 0)) | ((F.col("pb") == 0) & (F.col("pa") > 0))
                | ((F.col("pa") > 0) & (F.col("pb") > 0) & same_len & ((F.col("pa") == F.col("pb")) | swap)))
    return pairs.where(one_edit).select(ZIP, "geolocation_state", "a", "b").distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame, keys: list[str], node: str) -> DataFrame:
    """Label every node (``n``) with the smallest node name in its component
    (``label``), following the links ``a``-``b`` within equal ``keys`` to their end."""
    named = edges.select(*[F.struct(*keys, F.col(c).alias("n")).alias(c) for c in ("a", "b")])
    found = connected_components(named).select("node.*", F.col("component.n").alias("label"))
    return nodes.select(*keys, F.col(node).alias("n")).join(found, [*keys, "n"], "left").withColumn(
        "label", F.coalesce("label", "n"))


def city_typo_merge(geo: DataFrame) -> DataFrame:
    """Per normalised (zip, city, state): its rows, the canonical city of
    its one-edit component (most rows, ties to the smallest city) and the
    component's total rows."""
    groups = location_groups(geo).select(ZIP, "geolocation_city", "geolocation_state", "rows")
    links = one_edit_links(groups)
    labels = connected_labels(groups, links, [ZIP, "geolocation_state"], "geolocation_city")
    g = groups.join(labels.select(ZIP, "geolocation_state", F.col("n").alias("geolocation_city"), "label"),
                    [ZIP, "geolocation_state", "geolocation_city"])
    comp = g.groupBy(ZIP, "geolocation_state", "label").agg(
        F.min(F.struct((-F.col("rows")).alias("neg"), F.col("geolocation_city").alias("c"))).getField("c")
        .alias("canonical_city"),
        F.sum("rows").alias("component_rows"))
    return g.join(comp, [ZIP, "geolocation_state", "label"]).select(
        F.col(ZIP).alias("zip"), F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"),
        "rows", "canonical_city", "component_rows")
