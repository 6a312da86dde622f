"""Dashboard measures evaluated under a filter context.

A filter context is a set of per-column filters (``{column: value}`` or ``{column: predicate}``)
and a grouping (``by``). Order-level attributes (buyer state and region, purchase year, month,
date and status) reach every fact through the order. Line-level attributes (category, seller,
product) reach the lines directly and the other facts through the orders that hold such a line.
A fact's own columns (a review score, a payment type) filter that fact alone. The customer
dimension is never filtered by its surroundings, so city and state counts stay whole. A measure
may fix a column (``with_value``), which replaces the outer filter on that column and drops it
from the grouping for that measure only; its result is joined back on the remaining group columns.

Each fact is aggregated once per distinct context with ``groupBy().agg()``; the small results
are joined null-safely on the group columns, so the NULL group stays whole and facts of
different grains are never multiplied against each other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import (
    blank_add,
    count_distinct_with_null,
    money,
    raw_divide,
    safe_divide,
)
from vitrine.operators.joins import attach_orders, join_null_safe, order_context, star_join
from vitrine.operators.star import Star

ORDER_ATTRIBUTES = ("customer_state", "customer_region", "purchase_year", "year_month",
                    "purchase_date", "order_status")
PRODUCT_ATTRIBUTES = ("category", "category_english")
SELLER_ATTRIBUTES = ("seller_state", "seller_region")
ITEM_ATTRIBUTES = (*PRODUCT_ATTRIBUTES, *SELLER_ATTRIBUTES, "product_id", "seller_id")
TABLES = {"orders": "f_orders", "items": "f_items", "reviews": "f_reviews",
          "payments": "f_payments", "customers": "d_customers"}


@dataclass(frozen=True)
class Measure:
    """A named aggregate over one fact, or an expression over other measures.

    ``fact`` is one of the names in ``TABLES``; ``aggregate`` builds the aggregate column. A derived measure has ``inputs`` and ``combine`` instead.
    ``fixed`` holds the filters this measure imposes in place of the outer ones.
    """

    name: str
    fact: str | None = None
    aggregate: Callable[[], Column] | None = None
    inputs: tuple["Measure", ...] = ()
    combine: Callable[..., Column] | None = None
    fixed: tuple[tuple[str, object], ...] = field(default=())

    def alias(self, name: str) -> "Measure":
        return Measure(name, self.fact, self.aggregate, self.inputs, self.combine, self.fixed)


def with_value(measure: Measure, column: str, value, name: str | None = None) -> Measure:
    """``CALCULATE(measure, column = value)``: replace the outer filter on ``column``."""
    fixed = tuple((c, v) for c, v in measure.fixed if c != column) + ((column, value),)
    inputs = tuple(with_value(m, column, value) for m in measure.inputs)
    return Measure(name or f"{measure.name}_{column}_{value}", measure.fact, measure.aggregate,
                   inputs, measure.combine, fixed)


def with_minimum(measure: Measure, column: str, bound, name: str | None = None) -> Measure:
    """``CALCULATE(measure, column >= bound)``: replace the outer filter on ``column``."""
    return with_value(measure, column, lambda c: c >= F.lit(bound),
                      name or f"{measure.name}_{column}_min_{bound}")


def sum_of(fact: str, column: str, name: str | None = None) -> Measure:
    """``SUM`` of a fact column, skipping NULL."""
    return Measure(name or f"sum_{column}", fact, lambda: F.sum(column))


def count_of(fact: str, column: str, name: str | None = None) -> Measure:
    """``COUNT`` of non-NULL values; a count over no rows is blank (NULL)."""
    return Measure(name or f"count_{column}", fact, lambda: F.nullif(F.count(column), F.lit(0)))


def distinct_count_of(fact: str, column: str, name: str | None = None) -> Measure:
    """Exact ``DISTINCTCOUNT``: NULL counts as a value; over no rows it is blank."""
    return Measure(name or f"distinct_{column}", fact,
                   lambda: F.nullif(count_distinct_with_null(column), F.lit(0)))


def average_of(fact: str, column: str, name: str | None = None) -> Measure:
    """``AVERAGE`` of a fact column, skipping NULL."""
    return Measure(name or f"average_{column}", fact, lambda: F.avg(column))


def derived(name: str, combine: Callable[..., Column], *inputs: Measure) -> Measure:
    """A measure computed from other measures' values, like ``[A] / [B]`` or VAR/RETURN."""
    return Measure(name, inputs=tuple(inputs), combine=combine)


# --- the nine dashboard measures ------------------------------------------------------------

REVENUE = Measure("revenue", "items",
                  lambda: money(blank_add(F.sum("price"), F.sum("freight_value"))))
ORDER_COUNT = Measure("order_count", "orders", lambda: F.count(F.lit(1)))
AVERAGE_TICKET = derived("average_ticket", lambda r, n: safe_divide(r, n, 0.0),
                         REVENUE, ORDER_COUNT)
SP_REVENUE_SHARE = derived("sp_revenue_share", lambda sp, r: raw_divide(sp, r),
                           with_value(REVENUE, "customer_state", "SP", "sp_revenue"), REVENUE)
CITY_COUNT = Measure("cities", "customers",
                     lambda: count_distinct_with_null("customer_city"))
STATE_COUNT = Measure("states", "customers",
                      lambda: count_distinct_with_null("customer_state"))
AVERAGE_REVIEW = Measure("average_review", "reviews", lambda: F.avg("review_score"))
POSITIVE_REVIEW_RATE = Measure(
    "positive_review_rate", "reviews",
    lambda: safe_divide(F.count(F.when(F.col("review_score") >= 4, F.lit(1))),
                        F.count(F.lit(1)), 0.0))
AVERAGE_DELIVERY_DAYS = Measure("average_delivery_days", "orders",
                                lambda: F.avg("delivery_days"))

DASHBOARD_MEASURES = (REVENUE, ORDER_COUNT, AVERAGE_TICKET, SP_REVENUE_SHARE, CITY_COUNT,
                      STATE_COUNT, AVERAGE_REVIEW, POSITIVE_REVIEW_RATE,
                      AVERAGE_DELIVERY_DAYS)


def _test(value: Column, test) -> Column:
    return test(value) if callable(test) else value.eqNullSafe(F.lit(test))


def _all(filters: dict, value: Callable[[str], Column] = F.col) -> Column:
    """Whether all filters hold; a filter that gives NULL does not."""
    return F.coalesce(reduce(lambda a, b: a & b, [_test(value(c), t) for c, t in filters.items()],
                             F.lit(True)), F.lit(False))


def _reaches(star: Star, fact: str, column: str) -> bool:
    """Whether a fact can be filtered and grouped by a column."""
    if fact not in TABLES:
        raise ValueError(f"unknown fact {fact}")
    shared = fact != "customers" and column in (*ORDER_ATTRIBUTES, *ITEM_ATTRIBUTES)
    return shared or column in getattr(star, TABLES[fact]).columns


def _check_columns(star: Star, columns) -> None:
    unknown = [c for c in columns if not any(_reaches(star, fact, c) for fact in TABLES)]
    if unknown:
        raise ValueError(f"no filter path for {sorted(unknown)}")


def _through_lines(star: Star, frame: DataFrame, by: list[str], filters: dict) -> DataFrame:
    """An order-level fact's rows, once per distinct ``by`` among the order's lines that pass
    the line-level ``filters``. An order without lines has NULL attributes."""
    dimensions = [c for c in dict.fromkeys([*by, *filters]) if c not in ("product_id", "seller_id")]
    held = star_join(star, star.f_items, dimensions).groupBy("order_id", *by) \
        .agg(F.max(_all(filters)).alias("_held"))
    without = _all(filters, lambda c: F.lit(None).cast("string"))
    return frame.join(held, "order_id", "left").where(F.coalesce("_held", without)).drop("_held")


def slice_fact(star: Star, fact: str, filters: dict | None = None, by=()) -> DataFrame:
    """A fact with all its columns, restricted by ``filters``, with the ``by`` columns attached.

    Rows whose order, product or seller is unknown have NULL attributes and stay if the filters
    accept NULL. Columns that come from an order's lines give an order once per distinct value.
    """
    filters = dict(filters or {})
    frame = getattr(star, TABLES[fact])
    used = dict.fromkeys([*by, *filters])
    if fact != "customers":
        order_level = [c for c in used if c in ORDER_ATTRIBUTES]
        if fact == "orders":
            own = [c for c in frame.columns if c != "order_id"]
            frame = order_context(star, dict.fromkeys([*own, *order_level]))
        elif order_level:
            frame = attach_orders(frame, star, order_level)
        if fact == "items":
            frame = star_join(star, frame, [c for c in used if c in PRODUCT_ATTRIBUTES + SELLER_ATTRIBUTES])
        elif any(c in ITEM_ATTRIBUTES for c in used):
            on_lines = {c: t for c, t in filters.items() if c in ITEM_ATTRIBUTES}
            frame = _through_lines(star, frame, [c for c in by if c in ITEM_ATTRIBUTES], on_lines)
            filters = {c: t for c, t in filters.items() if c not in on_lines}
    return frame.where(_all(filters)) if filters else frame


def _leaves(measure: Measure) -> list[Measure]:
    if measure.aggregate is not None:
        return [measure]
    return [leaf for m in measure.inputs for leaf in _leaves(m)]


def _leaf_key(m: Measure) -> str:
    return f"_{hash((m.name, m.fact, m.aggregate, m.fixed)) % 2**64}"


def _group_values(star: Star, facts: list[str], by: tuple[str, ...], filters: dict) -> DataFrame:
    """The distinct ``by`` values in the outer context, from the first fact that has them all."""
    for fact in [*facts, *TABLES]:
        if all(_reaches(star, fact, c) for c in by):
            reached = {c: t for c, t in filters.items() if _reaches(star, fact, c)}
            return slice_fact(star, fact, reached, by).select(*by).distinct()
    raise ValueError(f"no table can be grouped by all of {list(by)}")


def evaluate(star: Star, measures, by=(), filters: dict | None = None) -> DataFrame:
    """Measures side by side: one row per group present in any input aggregate (one row
    without ``by``), with one column per measure."""
    by = tuple(by)
    filters = dict(filters or {})
    leaves = {_leaf_key(leaf): leaf for m in measures for leaf in _leaves(m)}
    _check_columns(star, [*by, *filters, *(c for leaf in leaves.values() for c, _ in leaf.fixed)])
    # Group leaves by (fact, effective context): each group is one groupBy().agg().
    groups: dict[tuple, list[tuple]] = {}
    for key, leaf in leaves.items():
        fixed = dict(leaf.fixed)
        outer = {c: t for c, t in filters.items() if leaf.fact != "customers" or c not in ORDER_ATTRIBUTES}
        eff = {c: t for c, t in {**outer, **fixed}.items() if _reaches(star, leaf.fact, c)}
        eff_by = tuple(c for c in by if c not in fixed and _reaches(star, leaf.fact, c))
        ctx_key = (leaf.fact, eff_by, tuple(sorted((c, repr(t)) for c, t in eff.items())))
        groups.setdefault(ctx_key, []).append((key, leaf, eff, eff_by))
    parts = []
    for (fact, eff_by, _), members in groups.items():
        eff = members[0][2]
        frame = slice_fact(star, fact, eff, eff_by)
        aggs = [leaf.aggregate().alias(key) for key, leaf, _, _ in members]
        agg = frame.groupBy(*eff_by).agg(*aggs) if eff_by else frame.agg(*aggs)
        parts.append((eff_by, agg))
    full = [agg for eff_by, agg in parts if eff_by == by]
    partial = [(eff_by, agg) for eff_by, agg in parts if eff_by != by]
    if not by:
        out = reduce(lambda a, b: a.crossJoin(b), [agg for _, agg in parts])
    else:
        if full:
            out = reduce(lambda a, b: join_null_safe(a, b, list(by), "full"), full)
        else:
            out = _group_values(star, [leaf.fact for leaf in leaves.values()], by, filters)
        for eff_by, agg in partial:
            out = join_null_safe(out, agg, list(eff_by), "left") if eff_by else out.crossJoin(agg)

    def value(m: Measure) -> Column:
        if m.aggregate is not None:
            return F.col(_leaf_key(m))
        return m.combine(*[value(i) for i in m.inputs])

    return out.select(*by, *[value(m).alias(m.name) for m in measures])


def slice_star(star: Star, filters: dict | None) -> Star:
    """The star restricted to a selection, the way a report page's filters flow through the
    model (see ``slice_fact``). Dimensions are never filtered. The result has no extracts, so a
    job that reads them raises an error instead of ignoring the filters."""
    filters = dict(filters or {})
    if not filters:
        return star
    _check_columns(star, filters)
    tables = star.tables()
    for fact, name in TABLES.items():
        if fact != "customers":
            reached = {c: t for c, t in filters.items() if _reaches(star, fact, c)}
            tables[name] = slice_fact(star, fact, reached).select(*tables[name].columns)
    return Star(**tables)
