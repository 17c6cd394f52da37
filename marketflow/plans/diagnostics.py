"""Data investigations: where rows are gained or lost, and why values
disagree.  Each returns a small report DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from marketflow.functions import BRAZIL_BOX, inside_box, normalize_city, normalize_state
from marketflow.plans import gold
from marketflow.plans.warehouse import Warehouse


def join_audit(w: Warehouse) -> DataFrame:
    """Row count after each join of the fact build, with the change from
    the step before, from one pass over the items.

    Each inner join keeps an item when its key is found, so the count after
    it is a conditional count over presence flags.  Each left join
    multiplies an item by the number of rows its order has on the right
    (at least one), so the count after it is a sum of per-order row counts.
    No step's rows, and no unreduced fan-out, is ever materialised.
    """
    s = w.silver

    def present(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    def rows_per_order(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))

    orders = s["orders"].select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("_day"),
                                F.lit(True).alias("_o"))
    j = (s["order_items"].select("order_id", "seller_id", "product_id")
         .join(orders, "order_id", "left")
         .join(present(w.dim_customer.select(F.col("CustomerId").alias("customer_id")), "customer_id", "_c"),
               "customer_id", "left")
         .join(present(w.dim_seller.select(F.col("SellerId").alias("seller_id")), "seller_id", "_s"), "seller_id", "left")
         .join(present(w.dim_product.select(F.col("ProductId").alias("product_id")), "product_id", "_p"),
               "product_id", "left")
         .join(F.broadcast(present(w.dim_date.select(F.col("Date").alias("_day")), "_day", "_d")), "_day", "left")
         .join(rows_per_order(gold.latest_review_per_order(s["reviews"]), "_rl"), "order_id", "left")
         .join(rows_per_order(gold.order_payment_summary(s["payments"]), "_pl"), "order_id", "left")
         .join(rows_per_order(s["reviews"], "_ra"), "order_id", "left"))
    kept = [F.coalesce(F.col(f), F.lit(False)) for f in ("_o", "_c", "_s", "_p", "_d")]
    inner = [kept[0]]
    for k in kept[1:]:
        inner.append(inner[-1] & k)
    latest = F.coalesce("_rl", F.lit(1))
    paid = latest * F.coalesce("_pl", F.lit(1))
    every = paid * F.coalesce("_ra", F.lit(1))
    counts = j.agg(
        F.count(F.lit(1)).alias("s0"),
        *[F.count_if(c).alias(f"s{i + 1}") for i, c in enumerate(inner)],
        F.sum(F.when(inner[-1], latest).otherwise(0)).alias("s6"),
        F.sum(F.when(inner[-1], paid).otherwise(0)).alias("s7"),
        F.sum(F.when(inner[-1], every).otherwise(0)).alias("s8"),
    )
    names = ["start", "orders", "customer", "seller", "product", "date", "latest_review", "payments", "all_reviews"]
    steps = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(n).alias("join_name"), F.col(f"s{i}").cast("bigint").alias("rows"))
        for i, n in enumerate(names)])).alias("x")).select("x.*")
    ordered = Window.orderBy("step")
    return steps.select("step", "join_name", "rows",
                        (F.col("rows") - F.coalesce(F.lag("rows").over(ordered), F.col("rows"))).alias("delta"))


def review_fanout_breakdown(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Extra rows from joining items to unreduced reviews: a plain part
    Σ(r-1) and a multiplicative part Σ(l-1)(r-1) over orders in both."""
    l = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("l"))
    r = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("r"))
    both = l.join(r, "order_id")
    return both.agg(
        F.count(F.lit(1)).alias("matched_orders"),
        F.count_if(F.col("r") > 1).alias("orders_multi_review"),
        F.count_if((F.col("l") > 1) & (F.col("r") > 1)).alias("orders_multi_both"),
        F.coalesce(F.sum(F.col("r") - 1), F.lit(0)).cast("bigint").alias("plain_extra"),
        F.coalesce(F.sum((F.col("l") - 1) * (F.col("r") - 1)), F.lit(0)).cast("bigint").alias("multiplicative_extra"),
        F.coalesce(F.sum(F.col("l") * F.col("r") - F.col("l")), F.lit(0)).cast("bigint").alias("total_extra"),
    )


def payment_gap_causes(w: Warehouse, tolerance: float = 0.01) -> DataFrame:
    """Each order whose items and payments disagree, with its likely cause."""
    per = w.fact.groupBy("OrderId").agg(
        F.sum(F.col("Price") + F.col("FreightValue")).cast("decimal(28,2)").alias("items_total"),
        F.max("TotalPaymentValue").alias("paid_total"),
        F.max("MaxInstallments").alias("_inst"),
    ).where(F.col("paid_total").isNotNull())
    gaps = per.where(F.abs(F.col("items_total") - F.col("paid_total")) > F.lit(tolerance))
    types = w.silver["payments"].groupBy(F.col("order_id").alias("OrderId")).agg(
        F.count_distinct("payment_type").alias("_types"))
    j = gaps.join(types, "OrderId", "left")
    cause = (F.when((F.col("paid_total") > F.col("items_total")) & (F.col("_inst") > 1), "interest")
             .when(F.col("_types") > 1, "several_types").otherwise("unexplained"))
    return j.select("OrderId", "items_total", "paid_total",
                    (F.col("paid_total") - F.col("items_total")).cast("decimal(29,2)").alias("difference"), cause.alias("cause"))


def location_conflicts(geo: DataFrame) -> DataFrame:
    """Zip prefixes with several (city, state) spellings after each
    normalisation stage; all three stages in one aggregation pass."""
    city, state = F.col("geolocation_city"), F.col("geolocation_state")
    staged = geo.select(
        "geolocation_zip_code_prefix",
        F.struct(city, state).alias("raw"),
        F.struct(F.trim(F.lower(city)), F.trim(F.upper(state))).alias("case_space"),
        F.struct(normalize_city(city), normalize_state(state)).alias("accents"),
    )
    per_zip = staged.groupBy("geolocation_zip_code_prefix").agg(
        *[F.count_distinct(s).alias(s) for s in ("raw", "case_space", "accents")])
    totals = per_zip.agg(F.count(F.lit(1)).alias("zips"),
                         *[F.count_if(F.col(s) > 1).alias(s) for s in ("raw", "case_space", "accents")])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col("zips").alias("zips"), F.col(s).alias("ambiguous_zips"))
        for s in ("raw", "case_space", "accents")])).alias("x")).select("x.*")


def ambiguous_cities(geo: DataFrame) -> DataFrame:
    """Normalised city names found in more than one normalised state."""
    g = geo.select(normalize_city("geolocation_city").alias("city"),
                   normalize_state("geolocation_state").alias("state"), "geolocation_zip_code_prefix")
    per = g.groupBy("city").agg(
        F.count_distinct("state").alias("states"),
        F.array_sort(F.collect_set("state")).alias("state_list"),
        F.count_distinct("geolocation_zip_code_prefix").alias("zips"),
    )
    return per.where(F.col("states") > 1)


def coverage_gaps(customers: DataFrame, sellers: DataFrame, locations: DataFrame) -> DataFrame:
    """Zip prefixes used by customers or sellers with no resolved location."""
    known = locations.select(F.col("geolocation_zip_code_prefix").alias("zip"))

    def one(df: DataFrame, entity: str, zip_col: str) -> DataFrame:
        per = df.groupBy(F.col(zip_col).alias("zip")).agg(F.count(F.lit(1)).alias("entities"))
        total = df.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
        missing = per.join(known, "zip", "left_anti").withColumn("_one", F.lit(1))
        return missing.join(F.broadcast(total), "_one").select(
            F.lit(entity).alias("entity"), "zip", "entities",
            (F.col("entities") / F.col("_total")).alias("share"))

    return one(customers, "customer", "customer_zip_code_prefix").unionByName(
        one(sellers, "seller", "seller_zip_code_prefix"))


def bad_coordinates_trace(w: Warehouse, box=BRAZIL_BOX) -> DataFrame:
    """Out-of-range customers and sellers with their raw geolocation rows."""
    raw = w.raw["geolocation"]
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    per_zip = raw.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(lat.isNotNull() & lng.isNotNull() & ~inside_box(lat, lng, box)).alias("raw_outside"))

    def one(dim: DataFrame, entity: str, role: str) -> DataFrame:
        la, ln = F.col(f"{role}Latitude"), F.col(f"{role}Longitude")
        bad = dim.where(la.isNotNull() & ln.isNotNull() & ~inside_box(la, ln, box)).select(
            F.lit(entity).alias("entity"), F.col(f"{role}Id").alias("entity_id"),
            F.col(f"{role}ZipCodePrefix").alias("zip"), la.alias("latitude"), ln.alias("longitude"))
        return bad.join(per_zip, "zip", "left").select(
            "entity", "entity_id", "zip", "latitude", "longitude",
            F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
            F.coalesce("raw_outside", F.lit(0)).alias("raw_outside"),
            F.when(inside_box(-F.col("latitude"), F.col("longitude"), box), 1).otherwise(0).alias("sign_flip_fixes"))

    return one(w.dim_customer, "customer", "Customer").unionByName(one(w.dim_seller, "seller", "Seller"))


def csv_roundtrip(spark, df: DataFrame, path: str, group_col: str) -> DataFrame:
    """Write ``df`` as quoted multi-line CSV to ``path``, read it back with
    the same schema and compare.  Per value of ``group_col`` (NULL included):
    rows in and rows out; ``same`` is 1 on every row when the two multisets
    of full rows are equal.  Empty text and NULL count as the same value,
    as CSV cannot tell them apart."""
    from marketflow.sources.csv import read_csv, write_csv

    write_csv(df, path)
    back = read_csv(spark, path, df.schema)

    def canon(x: DataFrame) -> DataFrame:
        return x.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                          if f.dataType.typeName() == "string" else F.col(f.name) for f in df.schema.fields])

    a, b = canon(df), canon(back)
    diff = a.exceptAll(b).unionByName(b.exceptAll(a)).agg(F.count(F.lit(1)).alias("_diff"))
    counts_in = a.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows_in"))
    counts_out = b.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows_out"))
    per = counts_in.join(counts_out, counts_in[group_col].eqNullSafe(counts_out[group_col]), "full").select(
        F.coalesce(counts_in[group_col], counts_out[group_col]).alias(group_col),
        F.coalesce("rows_in", F.lit(0)).alias("rows_in"), F.coalesce("rows_out", F.lit(0)).alias("rows_out"))
    return per.withColumn("_one", F.lit(1)).join(F.broadcast(diff.withColumn("_one", F.lit(1))), "_one").select(
        group_col, "rows_in", "rows_out", F.when(F.col("_diff") == 0, 1).otherwise(0).alias("same"))


def load_audit(originals: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Per table the rows loaded, and whether they are the same rows as in the
    original, copies counted (``same`` = 1).  Empty text counts as missing."""
    audits = []
    for name, original in originals.items():
        sides = [df.replace("", None).withColumn("_side", F.lit(side)) for df, side in ((original, 0), (loaded[name], 1))]
        rows = sides[0].unionByName(sides[1]).groupBy(*original.columns).agg(
            F.count_if(F.col("_side") == 0).alias("_expected"), F.sum("_side").alias("_found"))
        audits.append(rows.agg(F.coalesce(F.sum("_found"), F.lit(0)).alias("rows"),
                               (F.count_if(F.col("_expected") != F.col("_found")) == 0).cast("int").alias("same")
                               ).select(F.lit(name.lower()).alias("table_name"), "rows", "same"))
    return reduce(DataFrame.unionByName, audits)
