"""Geographic analyses: revenue, orders, payments, delivery and flows by buyer and seller state.

A buyer's state is the cleaned state of the order's customer_id; lines and orders with no
known order or buyer are reported under the NULL state unless a job says otherwise. State
groups are few, so the windows over the aggregated rows (shares, ranks, maxima) run on tiny
inputs after the heavy aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import (
    blank_add,
    count_distinct_with_null,
    money,
    raw_divide,
    safe_divide,
)
from vitrine.functions.columns import day_count
from vitrine.operators.joins import (
    attach_orders,
    category_bridge,
    join_null_safe,
    lines_with_orders,
    order_context,
    orders_with_line_totals,
)
from vitrine.operators.star import Star
from vitrine.plans.base import dimension_job, star_job, with_blank_row
from vitrine.plans.dashboard import revenue_from_totals
from vitrine.plans.sql_fragments import CTES


@star_job
def revenue_orders_ticket_by_state(star: Star) -> DataFrame:
    """Revenue (from the item fact), order count (from the order fact) and average ticket per
    buyer state. Line totals per order and current orders meet on order_id (a full join,
    since lines of unknown orders count under the NULL state) and one aggregation yields
    both measures."""
    both = orders_with_line_totals(star, ("customer_state",), keep_unknown_lines=True).groupBy(
        "customer_state").agg(revenue_from_totals().alias("revenue"),
                              F.count(F.when(F.col("is_order"), F.lit(1))).alias("order_count"))
    return both.select("customer_state", "revenue", "order_count",
                       safe_divide("revenue", "order_count", 0.0).alias("average_ticket"))


REVENUE_ORDERS_TICKET_BY_STATE_SQL = CTES + """
, sr AS (SELECT b.customer_state, coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS revenue
         FROM lines l LEFT JOIN cur_b b USING (order_id) GROUP BY 1),
so AS (SELECT customer_state, count(*) AS n FROM cur_b GROUP BY 1),
k AS (SELECT customer_state FROM sr UNION SELECT customer_state FROM so)
SELECT k.customer_state, CAST(sr.revenue AS DECIMAL(18,2)) AS revenue, coalesce(so.n, 0) AS order_count,
       CASE WHEN coalesce(so.n, 0) = 0 THEN 0.0 ELSE CAST(sr.revenue AS DOUBLE) / so.n END AS average_ticket
FROM k LEFT JOIN sr ON sr.customer_state IS NOT DISTINCT FROM k.customer_state
       LEFT JOIN so ON so.customer_state IS NOT DISTINCT FROM k.customer_state
"""


@star_job
def revenue_concentration_by_state(star: Star, by: str = "customer_state") -> DataFrame:
    """Share and cumulative share of revenue by buyer state (or another order or buyer
    attribute ``by``), largest first. The windows run over the aggregated groups only."""
    per_group = lines_with_orders(star, (by,), keep_unknown=True).groupBy(by).agg(
        revenue_from_totals().alias("revenue"))
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last(by)]
    share = safe_divide("revenue", F.sum("revenue").over(Window.partitionBy()))
    ranked = per_group.select(by, "revenue", share.alias("share"),
                              F.row_number().over(Window.orderBy(*order)).cast("int")
                              .alias("position"))
    running = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.select(by, "revenue", "share", "position",
                         F.sum("share").over(running).alias("cumulative_share"))


REVENUE_CONCENTRATION_BY_STATE_SQL = CTES + """
, sr AS (SELECT b.customer_state, CAST(coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS DECIMAL(18,2)) AS revenue
         FROM lines l LEFT JOIN cur_b b USING (order_id) GROUP BY 1),
t AS (SELECT customer_state, revenue, CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS share,
             CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_state ASC NULLS LAST) AS INTEGER) AS position FROM sr)
SELECT customer_state, revenue, share, position, sum(share) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share FROM t
"""


@star_job
def dominant_payment_type_by_state(star: Star, by: str = "customer_state") -> DataFrame:
    """Per buyer state (or another order or buyer attribute ``by``), the most used payment
    type (ties to the smaller name) and its share of the group's payments."""
    pays = attach_orders(star.f_payments.select("order_id", "payment_type"), star,
                         (by,), "left")
    per_type = pays.groupBy(by, "payment_type").agg(F.count(F.lit(1)).alias("payments"))
    # Per group, rows are already one per payment type, so the window sorts few rows.
    w = Window.partitionBy(by)
    pick = Window.partitionBy(by).orderBy(F.desc("payments"), F.asc_nulls_last("payment_type"))
    ranked = per_type.select("*", F.sum("payments").over(w).alias("group_payments"),
                             F.row_number().over(pick).alias("rn"))
    return ranked.where("rn = 1").select(
        by, "payment_type", "payments", safe_divide("payments", "group_payments").alias("share"))


DOMINANT_PAYMENT_TYPE_BY_STATE_SQL = CTES + """
, t AS (SELECT b.customer_state, p.payment_type, count(*) AS payments
        FROM pays p LEFT JOIN cur_b b USING (order_id) GROUP BY 1, 2),
r AS (SELECT *, sum(payments) OVER (PARTITION BY customer_state) AS tot,
             row_number() OVER (PARTITION BY customer_state ORDER BY payments DESC, payment_type ASC NULLS LAST) AS rn FROM t)
SELECT customer_state, payment_type, payments, payments / tot AS share FROM r WHERE rn = 1
"""


@star_job
def late_delivery_by_state(star: Star) -> DataFrame:
    """Share of delivered orders that arrived after the promised date, per buyer state, with
    mean days late over the late ones."""
    ctx = order_context(star, ("delivery_days", "delivered_ts", "estimated_ts",
                               "customer_state"))
    delivered = ctx.where(F.col("delivery_days").isNotNull())
    days_late = day_count("estimated_ts", "delivered_ts")
    late = days_late > 0
    per_state = delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.avg(F.when(late, days_late)).alias("average_days_late"))
    return per_state.select("customer_state", "delivered", "late",
                            safe_divide("late", "delivered").alias("late_share"),
                            "average_days_late")


LATE_DELIVERY_BY_STATE_SQL = CTES + """
, d AS (SELECT customer_state, date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS dl
        FROM cur_b WHERE delivery_days IS NOT NULL)
SELECT customer_state, count(*) AS delivered, count(*) FILTER (WHERE dl > 0) AS late,
       count(*) FILTER (WHERE dl > 0) / count(*) AS late_share, avg(dl) FILTER (WHERE dl > 0) AS average_days_late
FROM d GROUP BY 1
"""


@star_job
def freight_to_price_ratio_by_state(star: Star) -> DataFrame:
    """Freight over price per buyer state with plain division: infinity for a zero or empty
    price total, NaN for zero over zero."""
    t = lines_with_orders(star, ("customer_state",), keep_unknown=True).groupBy(
        "customer_state").agg(money(F.sum("freight_sum")).alias("freight"),
                              money(F.sum("price_sum")).alias("price"))
    return t.select("customer_state", "freight", "price",
                    raw_divide("freight", "price").alias("ratio"))


FREIGHT_TO_PRICE_RATIO_BY_STATE_SQL = CTES + """
, t AS (SELECT b.customer_state, CAST(sum(l.freight_value) AS DECIMAL(18,2)) AS freight, CAST(sum(l.price) AS DECIMAL(18,2)) AS price
        FROM lines l LEFT JOIN cur_b b USING (order_id) GROUP BY 1)
SELECT customer_state, freight, price,
       CASE WHEN freight IS NULL THEN NULL
            WHEN price IS NULL OR price = 0 THEN CASE WHEN freight > 0 THEN 'Infinity'::DOUBLE WHEN freight < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
            ELSE CAST(freight AS DOUBLE) / CAST(price AS DOUBLE) END AS ratio
FROM t
"""


@star_job
def sp_revenue_share_by_month(star: Star, state: str = "SP") -> DataFrame:
    """Per purchase month, revenue from buyers of one state over all revenue of the month."""
    t = lines_with_orders(star, ("year_month", "customer_state"), keep_unknown=False)
    in_state = F.upper(F.col("customer_state")) == F.lit(state.upper())
    per_month = t.groupBy("year_month").agg(
        revenue_from_totals().alias("revenue"),
        money(blank_add(F.sum(F.when(in_state, F.col("price_sum"))),
                        F.sum(F.when(in_state, F.col("freight_sum"))))).alias("sp_revenue"))
    return per_month.select("year_month", "revenue", "sp_revenue",
                            F.when(F.col("sp_revenue").isNotNull(),
                                   raw_divide("sp_revenue", "revenue")).alias("sp_share"))


SP_REVENUE_SHARE_BY_MONTH_SQL = CTES + """
, t AS (SELECT strftime(b.purchase_date, '%Y-%m') AS year_month,
               coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS revenue,
               coalesce(sum(l.price) FILTER (WHERE upper(b.customer_state) = 'SP') + sum(l.freight_value) FILTER (WHERE upper(b.customer_state) = 'SP'),
                        sum(l.price) FILTER (WHERE upper(b.customer_state) = 'SP'), sum(l.freight_value) FILTER (WHERE upper(b.customer_state) = 'SP')) AS sp
        FROM lines l JOIN cur_b b USING (order_id) GROUP BY 1)
SELECT year_month, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(sp AS DECIMAL(18,2)) AS sp_revenue,
       CASE WHEN sp IS NULL THEN NULL ELSE CAST(sp AS DOUBLE) / CAST(revenue AS DOUBLE) END AS sp_share
FROM t
"""


@star_job
def sp_revenue_by_region_and_state(star: Star, state: str = "SP") -> DataFrame:
    """Per (region, buyer state): revenue, and revenue with the state fixed to ``state``.

    Fixing the state replaces the row's state filter but keeps its region, so the fixed
    revenue is computed per region alone and joined back to every state of the region.
    """
    ctx = order_context(star, ("customer_region", "customer_state"))
    pairs = ctx.select("customer_region", "customer_state").distinct()
    t = lines_with_orders(star, ("customer_region", "customer_state"), keep_unknown=False)
    revenue = t.groupBy("customer_region", "customer_state").agg(
        revenue_from_totals().alias("revenue"))
    fixed = t.where(F.col("customer_state") == F.lit(state)).groupBy("customer_region").agg(
        revenue_from_totals().alias("sp_revenue"))
    out = join_null_safe(pairs, revenue, ["customer_region", "customer_state"], "left")
    return join_null_safe(out, fixed, "customer_region", "left").select(
        "customer_region", "customer_state", "revenue", "sp_revenue")


SP_REVENUE_BY_REGION_AND_STATE_SQL = CTES + """
, pairs AS (SELECT DISTINCT customer_region, customer_state FROM cur_b),
t AS (SELECT b.customer_region, b.customer_state, l.price, l.freight_value FROM lines l JOIN cur_b b USING (order_id)),
r AS (SELECT customer_region, customer_state, coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS revenue FROM t GROUP BY 1, 2),
s AS (SELECT customer_region, coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS sp FROM t WHERE customer_state = 'SP' GROUP BY 1)
SELECT p.customer_region, p.customer_state, CAST(r.revenue AS DECIMAL(18,2)) AS revenue, CAST(s.sp AS DECIMAL(18,2)) AS sp_revenue
FROM pairs p LEFT JOIN r ON r.customer_region IS NOT DISTINCT FROM p.customer_region AND r.customer_state IS NOT DISTINCT FROM p.customer_state
LEFT JOIN s ON s.customer_region IS NOT DISTINCT FROM p.customer_region
"""


@dimension_job
def city_state_counts_by_region(star: Star) -> DataFrame:
    """Distinct buyer cities (a name once across states) and states per region, NULL counted
    as a value, with distinct buyer records."""
    return star.d_customers.groupBy("customer_region").agg(
        count_distinct_with_null("customer_city").alias("cities"),
        count_distinct_with_null("customer_state").alias("states"),
        F.count("customer_id").alias("buyers"))  # one row per customer_id


CITY_STATE_COUNTS_BY_REGION_SQL = CTES + """
SELECT customer_region, count(DISTINCT coalesce(customer_city, '<null>')) AS cities,
       count(DISTINCT coalesce(customer_state, '<null>')) AS states, count(DISTINCT customer_id) AS buyers
FROM buyer_r GROUP BY 1
"""


@star_job
def category_mix_by_state(star: Star) -> DataFrame:
    """Each product category's share of revenue within each buyer state."""
    ctx = order_context(star, ("customer_state",))
    bridge = category_bridge(star)
    # Lines reduced to (order, category) first; the order join then carries one row per
    # order and category instead of one per line.
    t = bridge.join(ctx, "order_id", "left").groupBy("customer_state", "category").agg(
        money(F.sum("category_revenue")).alias("revenue"))
    return t.select("customer_state", "category", "revenue",
                    safe_divide("revenue", F.sum("revenue").over(
                        Window.partitionBy("customer_state"))).alias("state_share"))


CATEGORY_MIX_BY_STATE_SQL = CTES + """
, t AS (SELECT b.customer_state, p.category, coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS revenue
        FROM lines l LEFT JOIN cur_b b USING (order_id) LEFT JOIN prod p USING (product_id) GROUP BY 1, 2)
SELECT customer_state, category, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY customer_state) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY customer_state) AS DOUBLE) END AS state_share
FROM t
"""


@star_job
def seller_customer_state_flows(star: Star) -> DataFrame:
    """Origin-destination matrix from seller state to buyer state: items, revenue, freight
    share and mean delivery days (each order once per pair)."""
    sellers = star.d_sellers.select("seller_id", "seller_state")
    # Lines reduced to (order, seller state) before meeting the order context.
    per_order = star.f_items.join(sellers, "seller_id", "left").groupBy(
        "order_id", "seller_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"))
    t = attach_orders(per_order, star, ("customer_state", "delivery_days"), "inner")
    flows = t.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"),
        revenue_from_totals().alias("revenue"),
        F.sum("freight_sum").alias("freight"),
        F.avg("delivery_days").alias("average_delivery_days"))
    return flows.select("seller_state", "customer_state", "items", "revenue",
                        safe_divide("freight", "revenue").alias("freight_share"),
                        "average_delivery_days")


SELLER_CUSTOMER_STATE_FLOWS_SQL = CTES + """
, t AS (SELECT s.seller_state, b.customer_state, l.order_id, l.price, l.freight_value, b.delivery_days
        FROM lines l JOIN cur_b b USING (order_id) LEFT JOIN sell s USING (seller_id)),
a AS (SELECT seller_state, customer_state, count(*) AS items,
             coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS rev, sum(freight_value) AS fr
      FROM t GROUP BY 1, 2),
d AS (SELECT seller_state, customer_state, avg(delivery_days) AS add
      FROM (SELECT DISTINCT seller_state, customer_state, order_id, delivery_days FROM t) GROUP BY 1, 2)
SELECT a.seller_state, a.customer_state, a.items, CAST(a.rev AS DECIMAL(18,2)) AS revenue,
       CASE WHEN a.rev IS NULL OR a.rev = 0 THEN NULL ELSE CAST(a.fr AS DOUBLE) / CAST(a.rev AS DOUBLE) END AS freight_share,
       d.add AS average_delivery_days
FROM a JOIN d ON a.seller_state IS NOT DISTINCT FROM d.seller_state AND a.customer_state IS NOT DISTINCT FROM d.customer_state
"""


def route_type(a_state, b_state, a_region, b_region) -> F.Column:
    return (F.when(F.col(a_state) == F.col(b_state), F.lit("same_state"))
            .when(F.col(a_region) == F.col(b_region), F.lit("same_region"))
            .otherwise(F.lit("cross_region")))


@star_job
def freight_per_kg_by_route_type(star: Star) -> DataFrame:
    """Freight per kilogram for shipments within a state, within a region and across regions.
    Lines lacking a state, region, known order or product, a positive weight or a freight
    value are left out."""
    ctx = order_context(star, ("customer_state", "customer_region"))
    products = star.d_products.select("product_id", "product_weight_g")
    sellers = star.d_sellers.select("seller_id", "seller_state", "seller_region")
    t = (star.f_items.where(F.col("freight_value").isNotNull())
         .join(products, "product_id", "inner")
         .where(F.col("product_weight_g") > 0)
         .join(sellers, "seller_id", "inner")
         .join(ctx, "order_id", "inner")
         .where(F.col("customer_state").isNotNull() & F.col("seller_state").isNotNull()
                & F.col("customer_region").isNotNull() & F.col("seller_region").isNotNull()))
    t = t.withColumn("route_type", route_type("seller_state", "customer_state",
                                              "seller_region", "customer_region"))
    per_route = t.groupBy("route_type").agg(
        F.count(F.lit(1)).alias("lines"),
        money(F.sum("freight_value")).alias("freight"),
        (F.sum("product_weight_g").cast("double") / F.lit(1000.0)).alias("kilograms"))
    return per_route.select("route_type", "lines", "freight", "kilograms",
                            safe_divide("freight", "kilograms").alias("freight_per_kg"))


FREIGHT_PER_KG_BY_ROUTE_TYPE_SQL = CTES + """
, sr AS (SELECT s.seller_id, s.seller_state, r.region AS seller_region FROM sell s LEFT JOIN state_regions r ON r.state_code = s.seller_state),
t AS (SELECT CASE WHEN sr.seller_state = b.customer_state THEN 'same_state'
                  WHEN sr.seller_region = b.customer_region THEN 'same_region' ELSE 'cross_region' END AS route_type,
             l.freight_value, p.weight_g
      FROM lines l JOIN prod p USING (product_id) JOIN sr USING (seller_id) JOIN cur_b b USING (order_id)
      WHERE l.freight_value IS NOT NULL AND p.weight_g > 0 AND b.customer_state IS NOT NULL AND sr.seller_state IS NOT NULL
        AND b.customer_region IS NOT NULL AND sr.seller_region IS NOT NULL)
SELECT route_type, count(*) AS lines, CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight,
       sum(weight_g) / 1000.0 AS kilograms, CAST(sum(freight_value) AS DOUBLE) / (sum(weight_g) / 1000.0) AS freight_per_kg
FROM t GROUP BY 1
"""


@star_job
def revenue_rollup_region_state_category(star: Star) -> DataFrame:
    """Revenue with subtotals by region, state and category plus a grand total; ``level``
    tells subtotal rows from NULLs that come from the data."""
    ctx = order_context(star, ("customer_region", "customer_state"))
    bridge = category_bridge(star)
    t = bridge.join(ctx, "order_id", "left")
    rolled = with_blank_row(t).rollup("customer_region", "customer_state", "category").agg(
        money(F.sum("category_revenue")).alias("revenue"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.grouping_id().alias("gid")).where("lines > 0 OR gid = 7")
    level = (F.when(F.col("gid") == 0, F.lit("category")).when(F.col("gid") == 1, F.lit("state"))
             .when(F.col("gid") == 3, F.lit("region")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "customer_region", "customer_state", "category",
                         "revenue", "lines")


REVENUE_ROLLUP_REGION_STATE_CATEGORY_SQL = CTES + """
, t AS (SELECT b.customer_region, b.customer_state, p.category, l.price, l.freight_value
        FROM lines l LEFT JOIN cur_b b USING (order_id) LEFT JOIN prod p USING (product_id))
SELECT CASE grouping(customer_region, customer_state, category) WHEN 0 THEN 'category' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       customer_region, customer_state, category,
       CAST(coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS DECIMAL(18,2)) AS revenue, count(*) AS lines
FROM t GROUP BY ROLLUP (customer_region, customer_state, category)
"""
