"""Joins along the star's many-to-one paths.

Facts are never joined to each other row by row: item lines are first reduced to one row per
order (combined map-side, then shuffled on order_id), and only that reduced frame meets the
order fact, which is hash-partitioned on order_id too, so the join adds no exchange of its
own. The buyer dimension is joined afterwards, on the narrower joined rows. Dimensions that grow with the data are joined without hints and left
to adaptive execution, which broadcasts a side only when its measured size is below the
threshold; only the fixed lookups carry a broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import blank_add, money
from vitrine.functions.columns import year_month
from vitrine.operators.star import Star

ORDER_COLUMNS = ("customer_id", "order_status", "purchase_ts", "approved_ts", "carrier_ts",
                 "delivered_ts", "estimated_ts", "purchase_date", "delivery_days", "is_late",
                 "updated_at")
BUYER_COLUMNS = ("customer_unique_id", "customer_city", "customer_state", "customer_region",
                 "zip_code_prefix")
PRODUCT_COLUMNS = ("category", "category_english", "product_weight_g")
SELLER_COLUMNS = ("seller_state", "seller_region", "seller_city")


def with_periods(orders: DataFrame, columns) -> DataFrame:
    """The order fact with ``purchase_year`` and ``year_month`` if ``columns`` ask for them. A stored
    fact has its year already, as the partition it lies in, so filters on it skip other years."""
    if "purchase_year" in columns and "purchase_year" not in orders.columns:
        orders = orders.withColumn("purchase_year", F.year("purchase_date"))
    return orders.withColumn("year_month", year_month("purchase_date")) if "year_month" in columns else orders


def order_context(star: Star, columns=("order_status", "purchase_date", "customer_state")
                  ) -> DataFrame:
    """One row per current order: its order_id plus ``columns`` from the order fact and the
    buyer dimension (buyer columns are NULL for an unknown customer_id). ``purchase_year``
    and ``year_month`` are derived from the purchase date."""
    cols = list(columns)
    orders = with_periods(star.f_orders, cols)
    buyer_cols = [c for c in cols if c in BUYER_COLUMNS]
    order_cols = [c for c in cols if c not in BUYER_COLUMNS]
    if not buyer_cols:
        return orders.select("order_id", *order_cols)
    buyers = star.d_customers.select("customer_id", *buyer_cols)
    return orders.join(buyers, "customer_id", "left").select("order_id", *order_cols,
                                                              *buyer_cols)


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (group keys that include the NULL group);
    the result keeps one copy of each key, taken from the left side (or the right side when
    the left is missing in an outer join)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    rest = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    if how not in ("left_semi", "semi", "left_anti", "anti"):
        rest += [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)


def attach_orders(fact: DataFrame, star: Star, columns, how: str = "left") -> DataFrame:
    """Join a fact keyed by order_id to its current order, then to the buyer.

    The order fact comes out of its aggregation hash-partitioned on order_id, so a fact that
    was itself reduced per order joins it without another exchange; only the joined rows
    move again, on customer_id, when buyer columns are asked for. The column ``is_order`` is
    true for rows of current orders and NULL for others."""
    cols = list(columns)
    orders = with_periods(star.f_orders, cols)
    if "is_order" in cols:
        orders = orders.withColumn("is_order", F.lit(True))
    buyer_cols = [c for c in cols if c in BUYER_COLUMNS]
    order_cols = [c for c in cols if c not in BUYER_COLUMNS]
    keep = ["order_id", *order_cols] + (["customer_id"] if buyer_cols and
                                         "customer_id" not in order_cols else [])
    out = fact.join(orders.select(*keep), "order_id", how)
    if buyer_cols:
        buyers = star.d_customers.select("customer_id", *buyer_cols)
        out = out.join(buyers, "customer_id", "left")
        if "customer_id" not in order_cols:
            out = out.drop("customer_id")
    return out


def order_line_totals(star: Star) -> DataFrame:
    """Item lines reduced to one row per order_id: price and freight sums (NULL when the
    order has no such value) and the line count."""
    return star.f_items.groupBy("order_id").agg(
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.count(F.lit(1)).alias("lines"),
    )


def lines_with_orders(star: Star, columns, keep_unknown: bool = True, keep_empty: bool = False) -> DataFrame:
    """Per-order line totals with order and buyer ``columns``.

    ``keep_unknown`` keeps totals of orders missing from the order fact, with NULL attributes;
    ``keep_empty`` adds the current orders without lines, with NULL totals.
    """
    how = {(True, True): "full", (True, False): "left", (False, True): "right", (False, False): "inner"}
    return attach_orders(order_line_totals(star), star, columns, how[keep_unknown, keep_empty])


def orders_with_line_totals(star: Star, columns, keep_unknown_lines: bool = False) -> DataFrame:
    """Current orders side by side with their line totals, one row per order_id, plus order
    and buyer ``columns``. ``is_order`` marks rows of current orders; ``keep_unknown_lines``
    adds the totals of orders missing from the order fact (with NULL attributes).

    Both inputs come out of aggregations on order_id, so they join without another exchange,
    and order counts and line revenue come out of one aggregation over this frame instead of
    two aggregations joined afterwards."""
    rows = lines_with_orders(star, [*columns, "is_order"], keep_unknown_lines, keep_empty=True)
    return rows.withColumn("is_order", F.coalesce("is_order", F.lit(False)))


def items_with_products(star: Star, columns=("category",)) -> DataFrame:
    """Item fact with product ``columns``; unknown products give NULL attributes."""
    products = star.d_products.select("product_id", *columns)
    return star.f_items.join(products, "product_id", "left")


def items_with_sellers(star: Star, columns=("seller_state",)) -> DataFrame:
    """Item fact with seller ``columns``; NULL or unknown seller_id gives NULL attributes."""
    sellers = star.d_sellers.select("seller_id", *columns)
    return star.f_items.join(sellers, "seller_id", "left")


def category_bridge(star: Star) -> DataFrame:
    """One row per distinct (order_id, category) among the item lines, NULL category included,
    with the number of lines and their revenue. Attributes order-level facts to categories
    once per order and category, however many lines carry it."""
    items = items_with_products(star, ("category",))
    return items.groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        money(blank_add(F.sum("price"), F.sum("freight_value"))).alias("category_revenue"),
    )


def enrich_items(star: Star) -> DataFrame:
    """Each item line with order, buyer, product and seller attributes; exactly one row per
    line, NULL attributes for any missing match."""
    products = star.d_products.select("product_id", "category")
    sellers = star.d_sellers.select("seller_id", "seller_state")
    ctx = ("order_status", "purchase_date", "customer_state", "customer_region")
    return (attach_orders(star.f_items, star, ctx, "left")
            .join(products, "product_id", "left")
            .join(sellers, "seller_id", "left")
            .select("order_id", "order_item_id", "order_status", "purchase_date",
                    "customer_state", "customer_region", "category", "seller_state",
                    "price", "freight_value"))


def star_join(star: Star, fact: DataFrame, columns) -> DataFrame:
    """Attach dimension ``columns`` to a fact along its many-to-one paths (order, buyer,
    product, seller), joining only the tables the columns need; the row count is kept.
    Raises an error for a column that the fact can't reach."""
    wanted = [c for c in columns if c not in fact.columns]
    order_cols = [c for c in wanted if c in (*ORDER_COLUMNS, *BUYER_COLUMNS, "purchase_year", "year_month")]
    product_cols = [c for c in wanted if c in PRODUCT_COLUMNS]
    seller_cols = [c for c in wanted if c in SELLER_COLUMNS]
    reached = [c for key, found in (("order_id", order_cols), ("product_id", product_cols), ("seller_id", seller_cols))
               if key in fact.columns for c in found]
    unreached = sorted(set(wanted) - set(reached))
    if unreached:
        raise ValueError(f"no path from the fact to {unreached}")
    out = attach_orders(fact, star, order_cols, "left") if order_cols else fact
    if product_cols:
        out = out.join(star.d_products.select("product_id", *product_cols), "product_id", "left")
    if seller_cols:
        out = out.join(star.d_sellers.select("seller_id", *seller_cols), "seller_id", "left")
    return out
