"""The eleven report tables behind the three dashboard pages.

Page 1 (sales): executive KPIs, sales over time, payment mix, order status mix.
Page 2 (geography): state heat map, state ranking, customer concentration by region.
Page 3 (satisfaction): satisfaction KPIs, delivery time bands, best and worst categories.

Revenue is always the exact decimal sum of non-NULL prices plus the sum of non-NULL freight,
NULL only when both are empty, and every order status counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import (
    blank_add,
    count_distinct_with_null,
    money,
    revenue_of,
    safe_divide,
)
from vitrine.functions.columns import year_month
from vitrine.operators.joins import (
    category_bridge,
    lines_with_orders,
    orders_with_line_totals,
)
from vitrine.operators.measures import DASHBOARD_MEASURES, evaluate
from vitrine.operators.star import Star
from vitrine.plans.base import dimension_job, one_row, ranked_top, star_job
from vitrine.plans.sql_fragments import CTES


def revenue_from_totals() -> F.Column:
    """Revenue over per-order totals, the same value as over the lines themselves."""
    return money(blank_add(F.sum("price_sum"), F.sum("freight_sum")))


def sales_by_day_and_state(star: Star) -> DataFrame:
    """Orders and line totals summed up per purchase date and buyer state. Lines of unknown
    orders are in the row that is not ``is_order``."""
    return orders_with_line_totals(star, ("purchase_date", "customer_state"), keep_unknown_lines=True).groupBy(
        "is_order", "purchase_date", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
        F.sum("price_sum").alias("price_sum"), F.sum("freight_sum").alias("freight_sum"))


def order_sales(star: Star, column: str) -> DataFrame:
    """Rows with ``column`` over which ``orders``, ``lines``, ``price_sum`` and ``freight_sum`` add
    up to the sales of current orders: the star's shared sums, or else one row per order."""
    if "sales" in star.shared:
        return star.shared["sales"].where("is_order")
    return orders_with_line_totals(star, (column,)).withColumn("orders", F.lit(1))


# --- page 1 -------------------------------------------------------------------------------


@star_job
def executive_kpis(star: Star) -> DataFrame:
    """One row: revenue over all item lines, the number of orders and the average ticket."""
    revenue = star.f_items.agg(revenue_of().alias("revenue"))
    orders = star.f_orders.agg(F.count(F.lit(1)).alias("order_count"))
    return one_row(revenue, orders).select(
        "revenue", "order_count",
        safe_divide("revenue", "order_count", 0.0).alias("average_ticket"))


EXECUTIVE_KPIS_SQL = CTES + """
SELECT (SELECT CAST(sum(price) + sum(freight_value) AS DECIMAL(18,2)) FROM lines) AS revenue,
       (SELECT count(*) FROM cur) AS order_count,
       CASE WHEN (SELECT count(*) FROM cur) = 0 THEN 0.0
            ELSE CAST((SELECT coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) FROM lines) AS DOUBLE)
                 / (SELECT count(*) FROM cur) END AS average_ticket
"""


PERIODS = {
    # grain: (truncation unit, step between periods)
    "day": ("day", "INTERVAL 1 DAY"),
    "month": ("month", "INTERVAL 1 MONTH"),
    "quarter": ("quarter", "INTERVAL 3 MONTH"),
    "year": ("year", "INTERVAL 1 YEAR"),
}


def period_start(date_col, grain: str) -> F.Column:
    """First day of the period of ``grain`` holding a date."""
    unit = PERIODS[grain][0]
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return d if unit == "day" else F.trunc(d, unit)


def period_label(start, grain: str) -> F.Column:
    """'yyyy-MM-dd', 'yyyy-MM', 'yyyy-Qn' or 'yyyy' for a period's first day."""
    s = F.col(start) if isinstance(start, str) else start
    if grain == "day":
        return F.date_format(s, "yyyy-MM-dd")
    if grain == "month":
        return year_month(s)
    if grain == "quarter":
        return F.concat(F.year(s).cast("string"), F.lit("-Q"), F.quarter(s).cast("string"))
    return F.year(s).cast("string")


def period_series(star: Star, grain: str = "month", label: str = "period") -> DataFrame:
    """Revenue and current orders per period of ``grain``, every period from the first to the
    last purchase of current orders; empty periods have 0. Lines of unknown orders are left
    out."""
    step = PERIODS[grain][1]
    sales = order_sales(star, "purchase_date")
    bounds = (sales if "sales" in star.shared else star.f_orders).agg(
        F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        period_start("lo", grain), period_start("hi", grain), F.expr(step))).alias("start"))
    per = sales.groupBy(
        period_start("purchase_date", grain).alias("start")).agg(
        revenue_from_totals().alias("revenue"), F.sum("lines").alias("lines"),
        F.sum("orders").alias("order_count"))
    series = spine.join(per, "start", "left")
    return series.select(
        period_label("start", grain).alias(label),
        F.when(F.col("lines").isNull(), F.lit(0).cast("decimal(18,2)"))
         .otherwise(F.col("revenue")).alias("revenue"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
    )


def monthly_series(star: Star) -> DataFrame:
    """Revenue and orders for every month of the purchase span ('yyyy-MM'), empty months 0."""
    return period_series(star, "month", "year_month")


@star_job
def sales_over_time(star: Star, grain: str = "month") -> DataFrame:
    """Revenue, orders and average ticket per period, every period of the span, empty periods
    0. Months are labelled 'yyyy-MM' in ``year_month``; other grains ('day', 'quarter',
    'year') in ``period``."""
    label = "year_month" if grain == "month" else "period"
    return period_series(star, grain, label).select(
        label, "revenue", "order_count",
        safe_divide("revenue", "order_count", 0.0).alias("average_ticket"))


SALES_OVER_TIME_SQL = CTES + """
, span AS (SELECT date_trunc('month', min(purchase_date)) lo, date_trunc('month', max(purchase_date)) hi FROM cur),
months AS (SELECT strftime(m, '%Y-%m') AS year_month FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) g(m)),
lm AS (SELECT strftime(c.purchase_date, '%Y-%m') ym, sum(l.price) p, sum(l.freight_value) f, count(*) n
       FROM lines l JOIN cur c USING (order_id) GROUP BY 1),
om AS (SELECT strftime(purchase_date, '%Y-%m') ym, count(*) n FROM cur GROUP BY 1)
SELECT m.year_month,
       CASE WHEN lm.n IS NULL THEN 0 ELSE CAST(coalesce(lm.p + lm.f, lm.p, lm.f) AS DECIMAL(18,2)) END AS revenue,
       coalesce(om.n, 0) AS order_count,
       CASE WHEN coalesce(om.n, 0) = 0 THEN 0.0
            ELSE CAST(CASE WHEN lm.n IS NULL THEN 0 ELSE coalesce(lm.p + lm.f, lm.p, lm.f) END AS DOUBLE) / om.n END AS average_ticket
FROM months m LEFT JOIN lm ON lm.ym = m.year_month LEFT JOIN om ON om.ym = m.year_month
"""


@star_job
def payment_mix(star: Star) -> DataFrame:
    """Per payment type: payments, distinct orders, value, and shares of count and value."""
    per_type = star.f_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(18,2)").alias("value"))
    everything = Window.partitionBy()
    return per_type.select(
        "payment_type", "payments", "orders", "value",
        safe_divide("payments", F.sum("payments").over(everything)).alias("count_share"),
        safe_divide("value", F.sum("value").over(everything), 0.0).alias("value_share"))


PAYMENT_MIX_SQL = CTES + """
, t AS (SELECT payment_type, count(*) payments, count(DISTINCT order_id) orders,
               CAST(sum(payment_value) AS DECIMAL(18,2)) AS value FROM pays GROUP BY 1)
SELECT payment_type, payments, orders, value,
       payments / sum(payments) OVER () AS count_share,
       CASE WHEN sum(value) OVER () = 0 THEN 0.0 ELSE CAST(value AS DOUBLE) / CAST(sum(value) OVER () AS DOUBLE) END AS value_share
FROM t
"""


@star_job
def order_status_mix(star: Star) -> DataFrame:
    """Current orders per status and each status's share of all current orders."""
    per_status = star.f_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return per_status.select(
        "order_status", "orders",
        safe_divide("orders", F.sum("orders").over(Window.partitionBy())).alias("share"))


ORDER_STATUS_MIX_SQL = CTES + """
SELECT order_status, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY order_status
"""


# --- page 2 -------------------------------------------------------------------------------


def revenue_by_state(star: Star) -> DataFrame:
    """Revenue per buyer state over all lines; lines of unknown orders or buyers fall in the
    NULL state."""
    lines = star.shared["sales"].where("lines IS NOT NULL") if "sales" in star.shared \
        else lines_with_orders(star, ("customer_state",), keep_unknown=True)
    return lines.groupBy("customer_state").agg(revenue_from_totals().alias("revenue"))


STATE_REVENUE_CTE = """
, sr AS (SELECT b.customer_state, CAST(coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS DECIMAL(18,2)) AS revenue
         FROM lines l LEFT JOIN cur_b b USING (order_id) GROUP BY 1)
"""


@star_job
def state_heatmap(star: Star, measure: str = "revenue") -> DataFrame:
    """A measure per buyer state and its ratio to the largest state's value: the data behind
    the state heat map. Revenue by default; any dashboard measure by name."""
    if measure == "revenue":
        per_state = revenue_by_state(star)
    else:
        chosen = {m.name: m for m in DASHBOARD_MEASURES}[measure]
        per_state = evaluate(star, [chosen], by=["customer_state"])
    return per_state.select(
        "customer_state", measure,
        safe_divide(measure, F.max(measure).over(Window.partitionBy())).alias("ratio_to_max"))


STATE_HEATMAP_SQL = CTES + STATE_REVENUE_CTE + """
SELECT customer_state, revenue, CAST(revenue AS DOUBLE) / max(CAST(revenue AS DOUBLE)) OVER () AS ratio_to_max FROM sr
"""


@star_job
def state_revenue_ranking(star: Star) -> DataFrame:
    """Buyer states of current orders ranked by revenue; equal revenues share a rank."""
    rows = order_sales(star, "customer_state").where(
        F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.sum("orders").alias("orders"),
        revenue_from_totals().alias("revenue"), F.sum("lines").alias("lines")).select(
        "customer_state",
        F.when(F.col("lines").isNull(), F.lit(0).cast("decimal(18,2)"))
         .otherwise(F.col("revenue")).alias("revenue"),
        "orders")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("revenue"))).cast("int")
    return rows.select("customer_state", "revenue", "orders", rank.alias("revenue_rank"))


STATE_REVENUE_RANKING_SQL = CTES + """
, o AS (SELECT customer_state, count(*) orders FROM cur_b WHERE customer_state IS NOT NULL GROUP BY 1),
r AS (SELECT b.customer_state, coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS rev, count(*) n
      FROM lines l JOIN cur_b b USING (order_id) WHERE b.customer_state IS NOT NULL GROUP BY 1),
t AS (SELECT o.customer_state, CAST(CASE WHEN r.n IS NULL THEN 0 ELSE r.rev END AS DECIMAL(18,2)) AS revenue, o.orders
      FROM o LEFT JOIN r USING (customer_state))
SELECT customer_state, revenue, orders, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM t
"""


@dimension_job
def customer_concentration_by_region(star: Star) -> DataFrame:
    """Per region: distinct persons and their share, distinct cities and states."""
    c = star.d_customers
    per_region = c.groupBy("customer_region").agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        count_distinct_with_null("customer_city").alias("cities"),
        count_distinct_with_null("customer_state").alias("states"))
    overall = c.agg(F.count_distinct("customer_unique_id").alias("all_customers"))
    return per_region.crossJoin(overall).select(
        "customer_region", "customers",
        safe_divide("customers", "all_customers").alias("customer_share"),
        "cities", "states")


CUSTOMER_CONCENTRATION_BY_REGION_SQL = CTES + """
, bp AS (SELECT customer_id, max(customer_unique_id) AS person FROM buyers GROUP BY 1),
b AS (SELECT r.*, bp.person AS uid FROM buyer_r r JOIN bp USING (customer_id))
SELECT customer_region, count(DISTINCT uid) AS customers,
       count(DISTINCT uid) / (SELECT count(DISTINCT uid) FROM b) AS customer_share,
       count(DISTINCT coalesce(customer_city, '<null>')) AS cities,
       count(DISTINCT coalesce(customer_state, '<null>')) AS states
FROM b GROUP BY customer_region
"""


# --- page 3 -------------------------------------------------------------------------------


def review_summary(reviews: DataFrame) -> list:
    """Aggregates of review rows: mean score, and the share of rows scoring 4 or more among
    all rows (NULL scores stay in the denominator), 0 without rows."""
    return [
        F.avg("review_score").alias("average_review"),
        safe_divide(F.count(F.when(F.col("review_score") >= 4, F.lit(1))),
                    F.count(F.lit(1)), 0.0).alias("positive_review_rate"),
    ]


@star_job
def satisfaction_kpis(star: Star) -> DataFrame:
    """One row: average review score, positive-review rate and average delivery days."""
    reviews = star.f_reviews.agg(*review_summary(star.f_reviews))
    delivery = star.f_orders.agg(F.avg("delivery_days").alias("average_delivery_days"))
    return one_row(reviews, delivery).select(
        "average_review", "positive_review_rate", "average_delivery_days")


SATISFACTION_KPIS_SQL = CTES + """
SELECT (SELECT avg(review_score) FROM revs) AS average_review,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE review_score >= 4) / count(*) END FROM revs) AS positive_review_rate,
       (SELECT avg(delivery_days) FROM cur) AS average_delivery_days
"""

DELIVERY_BANDS = (("0-7", 0, 7), ("8-14", 8, 14), ("15-21", 15, 21), ("22-30", 22, 30),
                  ("31+", 31, None))


def delivery_band(days="delivery_days", bands=DELIVERY_BANDS) -> "F.Column":
    """Band label of a delivery-day count; upper bounds inclusive, NULL is 'undelivered'."""
    d = F.col(days) if isinstance(days, str) else days
    expr = F.when(d.isNull(), F.lit("undelivered"))
    for label, lo, hi in bands:
        expr = expr.when(d <= hi, F.lit(label)) if hi is not None else expr.otherwise(F.lit(label))
    return expr


def bands_from_bounds(bounds) -> tuple:
    """Bands for inclusive upper ``bounds``, e.g. (7, 14) gives '0-7', '8-14', '15+'."""
    out, lo = [], 0
    for hi in bounds:
        out.append((f"{lo}-{hi}", lo, hi))
        lo = hi + 1
    out.append((f"{lo}+", lo, None))
    return tuple(out)


@star_job
def delivery_time_bands(star: Star, bounds=(7, 14, 21, 30)) -> DataFrame:
    """Orders, review scores and delivery days per band of delivery time (upper bounds
    inclusive), undelivered orders as their own band; every band appears."""
    spark = star.spark
    bands = bands_from_bounds(bounds)
    labels = [b[0] for b in bands] + ["undelivered"]
    spine = spark.createDataFrame([(label, i) for i, label in enumerate(labels)],
                                  "band string, band_order int")
    orders = star.f_orders.select("order_id", "delivery_days",
                                  delivery_band(bands=bands).alias("band"))
    per_band = orders.groupBy("band").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_days").alias("average_delivery_days"))
    reviews = star.f_reviews.join(orders.select("order_id", "band"), "order_id").groupBy(
        "band").agg(*review_summary(star.f_reviews))
    return (F.broadcast(spine).join(per_band, "band", "left").join(reviews, "band", "left")
            .select("band", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "average_review",
                    F.coalesce("positive_review_rate", F.lit(0.0)).alias("positive_review_rate"),
                    "average_delivery_days"))


DELIVERY_TIME_BANDS_SQL = CTES + """
, bands(band) AS (VALUES ('0-7'), ('8-14'), ('15-21'), ('22-30'), ('31+'), ('undelivered')),
o AS (SELECT order_id, delivery_days,
             CASE WHEN delivery_days IS NULL THEN 'undelivered' WHEN delivery_days <= 7 THEN '0-7'
                  WHEN delivery_days <= 14 THEN '8-14' WHEN delivery_days <= 21 THEN '15-21'
                  WHEN delivery_days <= 30 THEN '22-30' ELSE '31+' END AS band FROM cur),
ob AS (SELECT band, count(*) orders, avg(delivery_days) add FROM o GROUP BY 1),
rb AS (SELECT o.band, avg(r.review_score) ar, count(*) FILTER (WHERE r.review_score >= 4) / count(*) pr
       FROM revs r JOIN o USING (order_id) GROUP BY 1)
SELECT bands.band, coalesce(ob.orders, 0) AS orders, rb.ar AS average_review,
       coalesce(rb.pr, 0.0) AS positive_review_rate, ob.add AS average_delivery_days
FROM bands LEFT JOIN ob USING (band) LEFT JOIN rb USING (band)
"""


def category_review_scores(star: Star, keep_null_category: bool = False) -> DataFrame:
    """Per category: review rows attributed through the order-category bridge (once per
    category of the order), scored rows, mean score and positive-review rate."""
    bridge = category_bridge(star).select("order_id", "category")
    if not keep_null_category:
        bridge = bridge.where(F.col("category").isNotNull())
    joined = star.f_reviews.select("order_id", "review_score").join(bridge, "order_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_score").alias("reviews"),
        *review_summary(joined))


def _category_ranking(star: Star, n: int, best: bool, min_reviews: int = 1) -> DataFrame:
    scores = star.shared["category_scores"] if "category_scores" in star.shared else category_review_scores(star)
    scores = scores.where(F.col("reviews") >= max(1, min_reviews))
    first = F.desc("average_review") if best else F.asc("average_review")
    top = ranked_top(scores, n, [first, F.desc("reviews"), F.asc("category")])
    return top.select("position", "category", "average_review", "reviews")


@star_job
def top_categories_by_review(star: Star, n: int = 10, min_reviews: int = 1) -> DataFrame:
    """The ``n`` categories with the best average review among those with ``min_reviews``
    scored reviews; ties to more reviews, then name."""
    return _category_ranking(star, n, best=True, min_reviews=min_reviews)


@star_job
def bottom_categories_by_review(star: Star, n: int = 10, min_reviews: int = 1) -> DataFrame:
    """The ``n`` categories with the worst average review among those with ``min_reviews``
    scored reviews; ties to more reviews, then name."""
    return _category_ranking(star, n, best=False, min_reviews=min_reviews)


CATEGORY_SCORES_CTE = """
, bridge AS (SELECT DISTINCT l.order_id, p.category FROM lines l LEFT JOIN prod p USING (product_id)),
cs AS (SELECT b.category, count(r.review_score) AS reviews, avg(r.review_score) AS average_review
       FROM revs r JOIN bridge b USING (order_id) WHERE b.category IS NOT NULL GROUP BY 1 HAVING count(r.review_score) >= 1)
"""

TOP_CATEGORIES_BY_REVIEW_SQL = CTES + CATEGORY_SCORES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY average_review DESC, reviews DESC, category) AS INTEGER) AS position,
       category, average_review, reviews
FROM cs ORDER BY average_review DESC, reviews DESC, category LIMIT 10
"""

BOTTOM_CATEGORIES_BY_REVIEW_SQL = CTES + CATEGORY_SCORES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY average_review ASC, reviews DESC, category) AS INTEGER) AS position,
       category, average_review, reviews
FROM cs ORDER BY average_review ASC, reviews DESC, category LIMIT 10
"""

# Steps that several reports have in common, by the name under which a star shares their results.
SHARED_STEPS = {"sales": sales_by_day_and_state, "category_scores": category_review_scores}

# The report tables of the three pages, in page order.
DASHBOARD_REPORTS = {
    "executive_kpis": (1, executive_kpis),
    "sales_over_time": (1, sales_over_time),
    "payment_mix": (1, payment_mix),
    "order_status_mix": (1, order_status_mix),
    "state_heatmap": (2, state_heatmap),
    "state_revenue_ranking": (2, state_revenue_ranking),
    "customer_concentration_by_region": (2, customer_concentration_by_region),
    "satisfaction_kpis": (3, satisfaction_kpis),
    "delivery_time_bands": (3, delivery_time_bands),
    "top_categories_by_review": (3, top_categories_by_review),
    "bottom_categories_by_review": (3, bottom_categories_by_review),
}
