"""Named business measures evaluated at any grain under per-column filters.

A measure is a post-aggregation expression over one or more *base
aggregates*.  Each base aggregate says how it treats the filter context:

* ``keep``: a predicate intersected with the current filters (it only
  narrows the rows the aggregate sees);
* ``override``: ``{column: predicate}`` replaces any filter *and* any
  grouping on that column with the predicate;
* ``remove``: columns whose filter and grouping are ignored.

``evaluate`` groups the base aggregates by the set of columns they ignore.
Aggregates that ignore nothing are computed in one pass over the filtered
rows; each other set is aggregated at the coarser grain (the ignored columns
dropped from the grouping and the filters) and joined back null-safely.  In
the common case no column is ignored and the whole evaluation is one
``groupBy``.  Ratios and distinct counts are recomputed at each grain, never
summed from finer ones.  Counts over no rows are NULL, as are sums.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from marketflow.functions import complement_rate, ratio, sentence_case


@dataclass(frozen=True)
class Aggregate:
    """A base aggregate and its filter-context rules.

    ``expr`` builds the aggregate column, optionally restricted to rows
    satisfying a predicate; rule predicates are built lazily because a
    Column needs an active session.
    """

    expr: Callable[[Column | None], Column]
    keep: Callable[[], Column] | None = None
    override: tuple[tuple[str, Callable[[], Column]], ...] = ()
    remove: tuple[str, ...] = ()

    def ignored(self) -> frozenset[str]:
        return frozenset([c for c, _ in self.override] + list(self.remove))


def rows_where(predicate: Column | None = None) -> Column:
    """COUNTROWS: rows (satisfying ``predicate``), NULL when there are none."""
    n = F.count(F.lit(1)) if predicate is None else F.count_if(predicate)
    return F.nullif(n, F.lit(0))


_count_rows = rows_where  # the COUNTROWS builder used by the measures below


def _sum(col: str):
    def build(predicate: Column | None = None) -> Column:
        c = F.col(col) if predicate is None else F.when(predicate, F.col(col))
        return F.sum(c)
    return build


def _avg(col: str):
    def build(predicate: Column | None = None) -> Column:
        c = F.col(col) if predicate is None else F.when(predicate, F.col(col))
        return F.avg(c.cast("double"))
    return build


def _distinct(col: str):
    def build(predicate: Column | None = None) -> Column:
        c = F.col(col) if predicate is None else F.when(predicate, F.col(col))
        return F.nullif(F.count_distinct(c), F.lit(0))
    return build


def _count(col: str):
    def build(predicate: Column | None = None) -> Column:
        c = F.col(col) if predicate is None else F.when(predicate, F.col(col))
        return F.count(c)
    return build


@dataclass(frozen=True)
class Measure:
    """A named measure: base aggregates and how to combine them."""

    name: str
    parts: Mapping[str, Aggregate]
    combine: Callable[[Mapping[str, Column]], Column] = field(default=lambda p: p["value"])
    description: str = ""


def simple(name: str, expr, description: str = "", **rules) -> Measure:
    return Measure(name, {"value": Aggregate(expr, **rules)}, description=description)


@dataclass(frozen=True)
class RankedMeasure:
    """A measure that groups the rows of each group once more, to pick from the
    parts.  ``build(rows, by)`` returns the columns ``by`` and one named like the
    measure, for rows to which the filters have been applied."""

    name: str
    build: Callable[[DataFrame, list[str]], DataFrame]
    description: str = ""


def top_city(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group the seller city with the highest revenue (empty on a tie) and the
    summed revenue of the tied cities.  Cities are told apart by lower-case name."""
    cities = rows.groupBy(*by, F.lower("SellerCity").alias("_city")).agg(F.sum("Price").alias("_revenue"))
    tied = cities.groupBy(*by, "_revenue").agg(F.count(F.lit(1)).alias("_n"), F.min("_city").alias("_city"))
    best = tied.groupBy(*by).agg(F.max(F.struct("_revenue", "_n", "_city")).alias("_top"))
    return best.select(
        *by, F.when(F.col("_top._n") == 1, sentence_case(F.col("_top._city"))).otherwise(F.lit("")).alias("top_city"),
        (F.col("_top._revenue") * F.col("_top._n")).cast("decimal(28,2)").alias("top_city_revenue"))


# ---------------------------------------------------------------------- the measure library

TOTAL_REVENUE = simple("total_revenue", _sum("Price"), "Item prices, freight excluded, all statuses")
TOTAL_ORDERS = simple("total_orders", _distinct("OrderId"), "Orders with at least one item")
AVERAGE_ORDER_VALUE = Measure(
    "avg_order_value",
    {"revenue": Aggregate(_sum("Price")), "orders": Aggregate(_distinct("OrderId"))},
    lambda p: ratio(p["revenue"], p["orders"]),
    "Revenue per order",
)
TOTAL_ITEMS = simple("total_items", _count_rows, "Fact rows (items sold)")
AVERAGE_ITEM_PRICE = Measure(
    "avg_item_price",
    {"sum": Aggregate(_sum("Price")), "n": Aggregate(_count("Price"))},
    lambda p: ratio(p["sum"], p["n"]),
    "Mean item price",
)
AVERAGE_DELIVERY_DAYS = simple("avg_delivery_days", _avg("DeliveryDays"), "Mean over delivered items")
LATE_DELIVERY_RATE = Measure(
    "late_rate",
    {
        "late": Aggregate(_count_rows, override=(("IsLateDelivery", lambda: F.col("IsLateDelivery") == 1),)),
        "delivered": Aggregate(_count_rows, override=(("IsDelivered", lambda: F.col("IsDelivered") == 1),)),
    },
    lambda p: ratio(p["late"], p["delivered"]),
    "Late items over delivered items",
)
ON_TIME_RATE = Measure(
    "on_time_rate", LATE_DELIVERY_RATE.parts,
    lambda p: complement_rate(LATE_DELIVERY_RATE.combine(p)),
    "1 - late rate, where a missing late rate counts as 0",
)
FREIGHT_RATIO = Measure(
    "freight_ratio",
    {"freight": Aggregate(_sum("FreightValue")), "price": Aggregate(_sum("Price"))},
    lambda p: ratio(p["freight"], p["price"] + p["freight"]),
    "Freight over price plus freight",
)
DELIVERED_ITEMS = simple("delivered_items", _count_rows,
                         "Items with delivery days", keep=lambda: F.col("DeliveryDays").isNotNull())
TOTAL_DELIVERED = simple("total_delivered", _count_rows, "Items flagged delivered",
                         override=(("IsDelivered", lambda: F.col("IsDelivered") == 1),))
AVERAGE_ESTIMATE_ACCURACY = simple("avg_estimate_accuracy", _avg("EstimateAccuracyDays"), "Mean days early")
TOTAL_CUSTOMERS = simple("total_customers", _distinct("CustomerKey"), "Distinct customer keys")
AVERAGE_REVIEW_SCORE = simple("avg_review_score", _avg("ReviewScore"), "Item-weighted mean score")
REVIEWED_ITEMS = simple("reviewed_items", _count_rows, "Items with a score",
                        keep=lambda: F.col("ReviewScore").isNotNull())
REVIEWED_DELIVERED_ITEMS = simple(
    "reviewed_delivered_items", _count_rows, "Items with a score and delivery days",
    keep=lambda: F.col("ReviewScore").isNotNull() & F.col("DeliveryDays").isNotNull(),
)
REVIEW_SCORE_SHARE = Measure(
    "review_share",
    {
        "reviewed": Aggregate(_count_rows, keep=lambda: F.col("ReviewScore").isNotNull()),
        "all_reviewed": Aggregate(_count_rows, override=(("ReviewScore", lambda: F.col("ReviewScore").isNotNull()),)),
    },
    lambda p: ratio(p["reviewed"], p["all_reviewed"]),
    "Reviewed items over reviewed items of all scores",
)

CATEGORY_REVENUE_SHARE = Measure(
    "category_revenue_share",
    {"revenue": Aggregate(_sum("Price")), "all": Aggregate(_sum("Price"), remove=("ProductCategory",))},
    lambda p: ratio(p["revenue"], p["all"]),
    "Revenue over the revenue of all categories",
)
TOP_CITY = RankedMeasure("top_city", lambda rows, by: top_city(rows, by).drop("top_city_revenue"),
                         "Seller city with the highest revenue, empty on a tie")
TOP_CITY_REVENUE = RankedMeasure("top_city_revenue", lambda rows, by: top_city(rows, by).drop("top_city"),
                                 "Revenue of the top seller city, or of all that tie")

MEASURES: dict[str, Measure | RankedMeasure] = {m.name: m for m in [
    TOTAL_REVENUE, TOTAL_ORDERS, AVERAGE_ORDER_VALUE, TOTAL_ITEMS, AVERAGE_ITEM_PRICE,
    AVERAGE_DELIVERY_DAYS, LATE_DELIVERY_RATE, ON_TIME_RATE, FREIGHT_RATIO, DELIVERED_ITEMS,
    TOTAL_DELIVERED, AVERAGE_ESTIMATE_ACCURACY, TOTAL_CUSTOMERS, AVERAGE_REVIEW_SCORE,
    REVIEWED_ITEMS, REVIEWED_DELIVERED_ITEMS, REVIEW_SCORE_SHARE, CATEGORY_REVENUE_SHARE,
    TOP_CITY, TOP_CITY_REVENUE,
]}


# ---------------------------------------------------------------------- evaluation

def _where(preds: Sequence[Column]) -> Column | None:
    return reduce(lambda a, b: a & b, preds) if preds else None


def _attach(main: DataFrame, side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``side`` to the groups of ``main``; a missing key matches a missing one."""
    if not keys:
        # A global aggregate has exactly one row, so broadcasting it is safe.
        one = F.lit(1).alias("_one")
        return main.select("*", one).join(F.broadcast(side.select("*", one)), "_one").drop("_one")
    renamed = side.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                          *[c for c in side.columns if c not in keys])
    cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    return main.join(renamed, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])


def evaluate(rows: DataFrame, measures: Sequence[Measure | RankedMeasure | str], by: Sequence[str] = (),
             where: Mapping[str, Column] | None = None) -> DataFrame:
    """Evaluate ``measures`` per group of ``by`` over ``rows`` filtered by
    ``where`` ({column: predicate}).  Returns only groups that have rows
    under the filters (one row when ``by`` is empty)."""
    where = dict(where or {})
    by = list(by)
    in_context = set(by) | set(where)
    ms = [MEASURES[m] if isinstance(m, str) else m for m in measures]

    # Each distinct base aggregate gets an alias.  An override or removal
    # only changes the result when its column is grouped or filtered; when
    # it is not, the override predicate simply narrows the aggregate and it
    # joins the main pass as a conditional aggregate.
    passes: dict[tuple, list[tuple[str, Column]]] = {(): []}
    aliases: dict[int, str] = {}
    for m in ms:
        for part in m.parts.values() if isinstance(m, Measure) else ():
            if id(part) in aliases:
                continue
            alias = f"_p{len(aliases)}"
            aliases[id(part)] = alias
            ignored = part.ignored() & in_context
            inside = [part.keep()] if part.keep else []
            if not ignored:
                inside += [pred() for _, pred in part.override]
                pred = _where(inside)
                passes[()].append((alias, part.expr(pred) if pred is not None else part.expr()))
            else:
                key = (tuple(sorted(ignored)), part.override)
                col = part.expr(_where(inside)) if inside else part.expr()
                passes.setdefault(key, []).append((alias, col))

    def aggregate(ignored: tuple[str, ...], overrides, cols: list[tuple[str, Column]]) -> DataFrame:
        preds = [p for c, p in where.items() if c not in ignored] + [pred() for _, pred in overrides]
        src = rows.filter(_where(preds)) if preds else rows
        keys = [b for b in by if b not in ignored]
        aggs = [c.alias(a) for a, c in cols] or [F.count(F.lit(1)).alias("_rows")]
        return src.groupBy(*keys).agg(*aggs)

    main = aggregate((), (), passes.pop(()))
    for (ignored, overrides), cols in passes.items():
        side = aggregate(ignored, overrides, cols)
        main = _attach(main, side, [b for b in by if b not in ignored])
    filtered = rows.filter(_where(list(where.values()))) if where else rows
    out = [F.col(b) for b in by]
    for m in ms:
        if isinstance(m, RankedMeasure):
            main = _attach(main, m.build(filtered, by), by)
            out.append(F.col(m.name))
            continue
        cols = {k: F.col(aliases[id(p)]) for k, p in m.parts.items()}
        out.append(m.combine(cols).alias(m.name))
    return main.select(*out)
