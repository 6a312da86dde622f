"""Order lifecycle, delivery and time-series analyses.

Per-order and per-line work is reduced by aggregation before any window runs; the windows
that remain order a handful of rows per group (months, days, score values, delivery-day
histograms), never the raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import (
    blank_add,
    count_distinct_with_null,
    money,
    null_if_zero,
    safe_divide,
)
from vitrine.functions.columns import hours_between, iso_weekday, lower_code, year_month
from vitrine.operators.joins import (
    attach_orders,
    join_null_safe,
    lines_with_orders,
    order_context,
    order_line_totals,
    orders_with_line_totals,
)
from vitrine.operators.star import Star
from vitrine.plans.base import star_job, with_blank_row
from vitrine.plans.dashboard import monthly_series, period_series, revenue_from_totals
from vitrine.plans.sql_fragments import CTES


def _zero_money():
    return F.lit(0).cast("decimal(18,2)")


@star_job
def order_stage_durations(star: Star) -> DataFrame:
    """Mean hours from purchase to approval, approval to carrier and carrier to buyer, per
    purchase month; a negative stage is left out of that stage only."""
    o = star.f_orders

    def stage(start, end):
        h = hours_between(start, end)
        return F.avg(F.when(F.col(end) >= F.col(start), h))

    return o.groupBy(year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        stage("purchase_ts", "approved_ts").alias("approval_hours"),
        stage("approved_ts", "carrier_ts").alias("handling_hours"),
        stage("carrier_ts", "delivered_ts").alias("transit_hours"))


ORDER_STAGE_DURATIONS_SQL = CTES + """
SELECT strftime(purchase_date, '%Y-%m') AS year_month, count(*) AS orders,
       avg(epoch_us(approved_ts) - epoch_us(purchase_ts)) FILTER (WHERE approved_ts >= purchase_ts) / 3600000000.0 AS approval_hours,
       avg(epoch_us(carrier_ts) - epoch_us(approved_ts)) FILTER (WHERE carrier_ts >= approved_ts) / 3600000000.0 AS handling_hours,
       avg(epoch_us(delivered_ts) - epoch_us(carrier_ts)) FILTER (WHERE delivered_ts >= carrier_ts) / 3600000000.0 AS transit_hours
FROM cur GROUP BY 1
"""


@star_job
def status_transition_counts(star: Star) -> DataFrame:
    """How orders move between statuses across successive distinct snapshots."""
    snaps = (star.raw.shop_orders.where(F.col("order_id").isNotNull())
             .dropDuplicates(["order_id", "updated_at"])
             .select("order_id", "updated_at", lower_code("order_status").alias("status")))
    w = Window.partitionBy("order_id").orderBy("updated_at")
    pairs = snaps.select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("updated_at").over(w).alias("from_ts"),
        "updated_at").where(F.col("from_ts").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg(hours_between("from_ts", "updated_at")).alias("average_hours"))


STATUS_TRANSITION_COUNTS_SQL = r"""
WITH s AS (SELECT DISTINCT ON (order_id, updated_at) order_id, updated_at,
                  nullif(lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')), '') AS status
           FROM shop_orders WHERE order_id IS NOT NULL),
p AS (SELECT lag(status) OVER w AS from_status, status AS to_status, lag(updated_at) OVER w AS from_ts, updated_at
      FROM s WINDOW w AS (PARTITION BY order_id ORDER BY updated_at))
SELECT from_status, to_status, count(*) AS transitions,
       avg(epoch_us(updated_at) - epoch_us(from_ts)) / 3600000000.0 AS average_hours
FROM p WHERE from_ts IS NOT NULL GROUP BY 1, 2
"""


@star_job
def delivery_days_counts_by_status(star: Star) -> DataFrame:
    """Per status: current orders, orders with a delivery time, and distinct delivery times
    (NULL counted as one value); counts of nothing are NULL."""
    return star.f_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        null_if_zero(F.count("delivery_days")).alias("with_days"),
        null_if_zero(count_distinct_with_null("delivery_days")).alias("distinct_days"))


DELIVERY_DAYS_COUNTS_BY_STATUS_SQL = CTES + """
SELECT order_status, count(*) AS orders, nullif(count(delivery_days), 0) AS with_days,
       nullif(count(DISTINCT coalesce(delivery_days, -999999)), 0) AS distinct_days
FROM cur GROUP BY 1
"""


@star_job
def revenue_per_delivered_order_by_status(star: Star) -> DataFrame:
    """Per status: revenue of its orders' lines over its delivered orders, 0 without any."""
    t = orders_with_line_totals(star, ("order_status", "delivery_days")).groupBy(
        "order_status").agg(revenue_from_totals().alias("revenue"),
                            F.count("delivery_days").alias("delivered_orders"))
    return t.select("order_status", "revenue", "delivered_orders",
                    safe_divide("revenue", "delivered_orders", 0.0)
                    .alias("revenue_per_delivered"))


REVENUE_PER_DELIVERED_ORDER_BY_STATUS_SQL = CTES + """
, r AS (SELECT c.order_status, coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS rev
        FROM lines l JOIN cur c USING (order_id) GROUP BY 1),
d AS (SELECT order_status, count(delivery_days) AS n FROM cur GROUP BY 1)
SELECT d.order_status, CAST(r.rev AS DECIMAL(18,2)) AS revenue, d.n AS delivered_orders,
       CASE WHEN d.n = 0 THEN 0.0 ELSE CAST(r.rev AS DOUBLE) / d.n END AS revenue_per_delivered
FROM d LEFT JOIN r ON r.order_status IS NOT DISTINCT FROM d.order_status
"""


@star_job
def delivery_days_by_seller_state(star: Star) -> DataFrame:
    """Average delivery days per seller state, each current order counted once per state it
    ships from."""
    sellers = star.d_sellers.select("seller_id", "seller_state")
    order_states = star.f_items.select("order_id", "seller_id").join(
        sellers, "seller_id", "left").select("order_id", "seller_state").distinct()
    t = order_states.join(star.f_orders.select("order_id", "delivery_days"), "order_id")
    return t.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_days").alias("delivered_orders"),
        F.avg("delivery_days").alias("average_delivery_days"))


DELIVERY_DAYS_BY_SELLER_STATE_SQL = CTES + """
, os AS (SELECT DISTINCT l.order_id, s.seller_state FROM lines l LEFT JOIN sell s USING (seller_id))
SELECT os.seller_state, count(*) AS orders, count(c.delivery_days) AS delivered_orders, avg(c.delivery_days) AS average_delivery_days
FROM os JOIN cur c USING (order_id) GROUP BY 1
"""


def delivery_day_histogram(star: Star, by: str = "customer_state") -> DataFrame:
    """Counts of each delivery-day value per group: a small histogram that exact percentiles
    are read from without sorting the orders themselves."""
    ctx = order_context(star, ("delivery_days", by)).where(F.col("delivery_days").isNotNull())
    return ctx.groupBy(by, "delivery_days").agg(F.count(F.lit(1)).alias("n"))


def exact_percentiles(hist: DataFrame, by: str, value: str, weights: str,
                      fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Per group, for each ``name: (num, den)``, the smallest ``value`` whose cumulative
    weight reaches ``num/den`` of the group's total, in exact integer arithmetic."""
    w_all = Window.partitionBy(by)
    w_cum = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(by, value, F.sum(weights).over(w_cum).alias("cum"),
                      F.sum(weights).over(w_all).alias("total"))
    aggs = [F.min(F.when(F.col("cum") * den >= F.col("total") * num, F.col(value)))
            .cast("int").alias(name) for name, (num, den) in fractions.items()]
    return cum.groupBy(by).agg(F.max("total").cast("bigint").alias("delivered_orders"), *aggs)


@star_job
def delivery_days_percentiles_by_state(star: Star) -> DataFrame:
    """Exact median and 90th percentile of delivery days per buyer state."""
    hist = delivery_day_histogram(star)
    return exact_percentiles(hist, "customer_state", "delivery_days", "n",
                             {"median_days": (1, 2), "p90_days": (9, 10)})


DELIVERY_DAYS_PERCENTILES_BY_STATE_SQL = CTES + """
SELECT customer_state, count(*) AS delivered_orders,
       CAST(quantile_disc(delivery_days, 0.5) AS INTEGER) AS median_days,
       CAST(quantile_disc(delivery_days, 0.9) AS INTEGER) AS p90_days
FROM cur_b WHERE delivery_days IS NOT NULL GROUP BY 1
"""


def delivery_score_pairs(star: Star, by: str = "customer_state") -> DataFrame:
    """Review rows with a score whose current order has delivery days, with the order or
    buyer attribute ``by``."""
    reviews = star.f_reviews.where(F.col("review_score").isNotNull()).select(
        "order_id", "review_score")
    return attach_orders(reviews, star, ("delivery_days", by), "inner").where(
        F.col("delivery_days").isNotNull())


def _by_group_and_overall(pairs: DataFrame, by: str, *aggs) -> DataFrame:
    """One row per value of ``by`` (scope 'state' for buyer states, else 'group') plus one
    overall row (scope 'all', ``by`` NULL), from a single rollup."""
    rolled = with_blank_row(pairs).rollup(by).agg(F.grouping_id().alias("gid"), *aggs) \
        .where("pairs > 0 OR gid = 1")
    label = "state" if by == "customer_state" else "group"
    scope = F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.lit(label))
    return rolled.withColumn("scope", scope)


@star_job
def delivery_review_correlation(star: Star, by: str = "customer_state") -> DataFrame:
    """Population Pearson correlation of delivery days and review score, per buyer state (or
    order or buyer attribute ``by``) and overall; NULL for fewer than two pairs or a
    constant variable."""
    x, y = F.col("delivery_days").cast("double"), F.col("review_score").cast("double")
    t = _by_group_and_overall(
        delivery_score_pairs(star, by), by,
        F.count("delivery_days").alias("pairs"),
        F.covar_pop(x, y).alias("cov"), F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"))
    ok = (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return t.select("scope", by, "pairs",
                    F.when(ok, F.col("cov") / (F.col("sx") * F.col("sy"))).alias("correlation"))


DELIVERY_REVIEW_CORRELATION_SQL = CTES + """
, p AS (SELECT b.customer_state, CAST(b.delivery_days AS DOUBLE) x, CAST(r.review_score AS DOUBLE) y
        FROM revs r JOIN cur_b b USING (order_id) WHERE b.delivery_days IS NOT NULL AND r.review_score IS NOT NULL),
g AS (SELECT CASE WHEN grouping(customer_state) = 1 THEN 'all' ELSE 'state' END AS scope, customer_state,
             count(*) AS pairs, covar_pop(x, y) cv, stddev_pop(x) sx, stddev_pop(y) sy
      FROM p GROUP BY ROLLUP (customer_state))
SELECT scope, customer_state, pairs, CASE WHEN pairs >= 2 AND sx > 0 AND sy > 0 THEN cv / (sx * sy) END AS correlation FROM g
"""


@star_job
def score_delivery_regression(star: Star, by: str = "customer_state") -> DataFrame:
    """Least-squares line of review score on delivery days, per buyer state (or order or
    buyer attribute ``by``) and overall."""
    x, y = F.col("delivery_days").cast("double"), F.col("review_score").cast("double")
    t = _by_group_and_overall(
        delivery_score_pairs(star, by), by,
        F.count("delivery_days").alias("pairs"),
        F.covar_pop(x, y).alias("cov"), F.var_pop(x).alias("vx"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = (F.col("pairs") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cov") / F.col("vx"))
    return t.select("scope", by, "pairs", slope.alias("slope"),
                    F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"))


SCORE_DELIVERY_REGRESSION_SQL = CTES + """
, p AS (SELECT b.customer_state, CAST(b.delivery_days AS DOUBLE) x, CAST(r.review_score AS DOUBLE) y
        FROM revs r JOIN cur_b b USING (order_id) WHERE b.delivery_days IS NOT NULL AND r.review_score IS NOT NULL),
g AS (SELECT CASE WHEN grouping(customer_state) = 1 THEN 'all' ELSE 'state' END AS scope, customer_state,
             count(*) AS pairs, covar_pop(x, y) cv, var_pop(x) vx, avg(x) mx, avg(y) my
      FROM p GROUP BY ROLLUP (customer_state))
SELECT scope, customer_state, pairs,
       CASE WHEN pairs >= 2 AND vx > 0 THEN cv / vx END AS slope,
       CASE WHEN pairs >= 2 AND vx > 0 THEN my - (cv / vx) * mx END AS intercept FROM g
"""

VALUE_BANDS = (("0-50", 50), ("50-100", 100), ("100-200", 200), ("200-500", 500),
               ("500-1000", 1000), ("1000+", None))


@star_job
def order_value_bands(star: Star) -> DataFrame:
    """Current orders by total value band (lower bounds inclusive): orders, revenue and mean
    review score; all six bands appear."""
    totals = order_line_totals(star).select(
        "order_id", blank_add("price_sum", "freight_sum").alias("total"))
    orders = star.f_orders.select("order_id").join(totals, "order_id", "left").select(
        "order_id", money(F.coalesce("total", F.lit(0))).alias("total"))
    band = None
    for label, upper in VALUE_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            cond = F.col("total") < upper
            band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    banded = orders.withColumn("band", band)
    per_band = banded.groupBy("band").agg(F.count(F.lit(1)).alias("orders"),
                                          money(F.sum("total")).alias("revenue"))
    reviews = star.f_reviews.select("order_id", "review_score").join(
        banded.select("order_id", "band"), "order_id").groupBy("band").agg(
        F.avg("review_score").alias("average_review"))
    spine = star.spark.createDataFrame([(label, i) for i, (label, _) in enumerate(VALUE_BANDS)],
                                       "band string, band_order int")
    return (F.broadcast(spine).join(per_band, "band", "left").join(reviews, "band", "left")
            .select("band", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", _zero_money()).alias("revenue"), "average_review"))


ORDER_VALUE_BANDS_SQL = CTES + """
, bands(band) AS (VALUES ('0-50'), ('50-100'), ('100-200'), ('200-500'), ('500-1000'), ('1000+')),
t AS (SELECT order_id, coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS total FROM lines GROUP BY 1),
o AS (SELECT c.order_id, coalesce(t.total, 0) AS total FROM cur c LEFT JOIN t USING (order_id)),
ob AS (SELECT *, CASE WHEN total < 50 THEN '0-50' WHEN total < 100 THEN '50-100' WHEN total < 200 THEN '100-200'
                      WHEN total < 500 THEN '200-500' WHEN total < 1000 THEN '500-1000' ELSE '1000+' END AS band FROM o),
a AS (SELECT band, count(*) n, sum(total) rev FROM ob GROUP BY 1),
r AS (SELECT ob.band, avg(r.review_score) ar FROM revs r JOIN ob USING (order_id) GROUP BY 1)
SELECT bands.band, coalesce(a.n, 0) AS orders, CAST(coalesce(a.rev, 0) AS DECIMAL(18,2)) AS revenue, r.ar AS average_review
FROM bands LEFT JOIN a USING (band) LEFT JOIN r USING (band)
"""


@star_job
def purchase_weekday_hour_grid(star: Star) -> DataFrame:
    """Orders and revenue for each of the 168 (ISO weekday, hour) cells of purchase time."""
    orders = star.f_orders.select(
        "order_id", iso_weekday("purchase_ts").alias("iso_weekday"),
        F.hour("purchase_ts").alias("hour"))
    totals = order_line_totals(star)
    t = orders.join(totals, "order_id", "left")
    cells = t.groupBy("iso_weekday", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        revenue_from_totals().alias("revenue"),
        F.sum("lines").alias("lines"))
    grid = star.spark.range(1, 8).select(F.col("id").cast("int").alias("iso_weekday")).select(
        "iso_weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (F.broadcast(grid).join(cells, ["iso_weekday", "hour"], "left")
            .select("iso_weekday", "hour",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.when(F.col("lines").isNull(), _zero_money()).otherwise(F.col("revenue"))
                    .alias("revenue")))


PURCHASE_WEEKDAY_HOUR_GRID_SQL = CTES + """
, grid AS (SELECT d AS iso_weekday, h AS hour FROM range(1, 8) a(d), range(0, 24) b(h)),
o AS (SELECT c.order_id, isodow(c.purchase_ts) AS iso_weekday, hour(c.purchase_ts) AS hour FROM cur c),
t AS (SELECT order_id, sum(price) p, sum(freight_value) f, count(*) n FROM lines GROUP BY 1),
a AS (SELECT iso_weekday, hour, count(*) AS orders, coalesce(sum(p) + sum(f), sum(p), sum(f)) AS rev, sum(n) AS n
      FROM o LEFT JOIN t USING (order_id) GROUP BY 1, 2)
SELECT CAST(grid.iso_weekday AS INTEGER) AS iso_weekday, CAST(grid.hour AS INTEGER) AS hour, coalesce(a.orders, 0) AS orders,
       CAST(CASE WHEN a.n IS NULL THEN 0 ELSE a.rev END AS DECIMAL(18,2)) AS revenue
FROM grid LEFT JOIN a USING (iso_weekday, hour)
"""


def daily_series(star: Star) -> DataFrame:
    """Revenue of every day from the first to the last purchase date of current orders, 0 for
    days without lines; lines of unknown orders are left out."""
    bounds = star.f_orders.agg(F.min("purchase_date").alias("lo"),
                               F.max("purchase_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("purchase_date"))
    per_day = lines_with_orders(star, ("purchase_date",), keep_unknown=False).groupBy(
        "purchase_date").agg(revenue_from_totals().alias("revenue"),
                             F.sum("lines").alias("lines"))
    return days.join(per_day, "purchase_date", "left").select(
        "purchase_date",
        F.when(F.col("lines").isNull(), _zero_money()).otherwise(F.col("revenue"))
        .alias("revenue"))


@star_job
def daily_sales_peaks(star: Star, z: float = 2.0, grain: str = "day") -> DataFrame:
    """Periods (days by default) whose revenue is at least ``z`` population standard
    deviations above the mean of all periods of the purchase span, empty periods 0."""
    if grain == "day":
        days = daily_series(star)
    else:
        days = period_series(star, grain, "purchase_date").select("purchase_date", "revenue")
    stats = days.agg(F.avg(F.col("revenue").cast("double")).alias("mean"),
                     F.stddev_pop(F.col("revenue").cast("double")).alias("sd"))
    score = (F.col("revenue").cast("double") - F.col("mean")) / F.col("sd")
    return (days.crossJoin(stats)
            .where((F.col("sd") > 0) &
                   (F.col("revenue").cast("double") >= F.col("mean") + F.lit(z) * F.col("sd")))
            .select("purchase_date", "revenue", score.alias("z")))


DAILY_SALES_PEAKS_SQL = CTES + """
, span AS (SELECT min(purchase_date) lo, max(purchase_date) hi FROM cur),
days AS (SELECT CAST(d AS DATE) AS purchase_date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
pd AS (SELECT c.purchase_date, coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) rev, count(*) n
       FROM lines l JOIN cur c USING (order_id) GROUP BY 1),
s AS (SELECT days.purchase_date, CAST(CASE WHEN pd.n IS NULL THEN 0 ELSE pd.rev END AS DECIMAL(18,2)) AS revenue
      FROM days LEFT JOIN pd USING (purchase_date)),
st AS (SELECT avg(CAST(revenue AS DOUBLE)) m, stddev_pop(CAST(revenue AS DOUBLE)) sd FROM s)
SELECT purchase_date, revenue, (CAST(revenue AS DOUBLE) - m) / sd AS z
FROM s, st WHERE sd > 0 AND CAST(revenue AS DOUBLE) >= m + 2 * sd
"""

MONTH_SERIES_CTE = """
, span AS (SELECT date_trunc('month', min(purchase_date)) lo, date_trunc('month', max(purchase_date)) hi FROM cur),
months AS (SELECT strftime(m, '%Y-%m') AS year_month, month(m) AS month FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) g(m)),
lm AS (SELECT strftime(c.purchase_date, '%Y-%m') ym, coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) rev, count(*) n
       FROM lines l JOIN cur c USING (order_id) GROUP BY 1),
ms AS (SELECT m.year_month, m.month, CAST(CASE WHEN lm.n IS NULL THEN 0 ELSE lm.rev END AS DECIMAL(18,2)) AS revenue
       FROM months m LEFT JOIN lm ON lm.ym = m.year_month)
"""


@star_job
def monthly_seasonality_index(star: Star) -> DataFrame:
    """For each calendar month, its mean monthly revenue over the mean of all months."""
    s = monthly_series(star).withColumn("month", F.substring("year_month", 6, 2).cast("int"))
    overall = s.agg(F.avg(F.col("revenue").cast("double")).alias("overall"))
    per_month = s.groupBy("month").agg(F.count(F.lit(1)).alias("months"),
                                       F.avg(F.col("revenue").cast("double"))
                                       .alias("average_revenue"))
    return per_month.crossJoin(overall).select(
        "month", "months", "average_revenue",
        safe_divide("average_revenue", "overall").alias("seasonal_index"))


MONTHLY_SEASONALITY_INDEX_SQL = CTES + MONTH_SERIES_CTE + """
, o AS (SELECT avg(CAST(revenue AS DOUBLE)) ov FROM ms)
SELECT CAST(month AS INTEGER) AS month, count(*) AS months, avg(CAST(revenue AS DOUBLE)) AS average_revenue,
       CASE WHEN o.ov = 0 THEN NULL ELSE avg(CAST(revenue AS DOUBLE)) / o.ov END AS seasonal_index
FROM ms, o GROUP BY month, o.ov
"""


@star_job
def monthly_sales_trend(star: Star, periods: int = 3, grain: str = "month") -> DataFrame:
    """Revenue per period (months by default) with growth on the previous period, running
    total and the moving average of the last ``periods`` periods. The window orders the
    series of periods, one row per period of the span."""
    label = "year_month" if grain == "month" else "period"
    s = period_series(star, grain, label)
    w = Window.orderBy(label)
    prev = F.lag("revenue").over(w)
    running = F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
    moving = F.avg(F.col("revenue").cast("double")).over(w.rowsBetween(1 - periods, 0))
    return s.select(label, "revenue",
                    F.when(prev != 0, F.col("revenue").cast("double") / prev.cast("double")
                           - F.lit(1.0)).alias("growth"),
                    money(running).alias("running_revenue"),
                    moving.alias("moving_average"))


MONTHLY_SALES_TREND_SQL = CTES + MONTH_SERIES_CTE + """
SELECT year_month, revenue,
       CASE WHEN lag(revenue) OVER w <> 0 THEN CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER w AS DOUBLE) - 1 END AS growth,
       CAST(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_average
FROM ms WINDOW w AS (ORDER BY year_month)
"""


@star_job
def freight_per_order_by_year(star: Star) -> DataFrame:
    """Freight per order per purchase year: a measure built from two other measures."""
    t = orders_with_line_totals(star, ("purchase_year",)).groupBy("purchase_year").agg(
        money(F.sum("freight_sum")).alias("freight"), F.count(F.lit(1)).alias("orders"))
    return t.select(
        F.col("purchase_year").cast("int").alias("purchase_year"), "freight", "orders",
        safe_divide("freight", "orders", 0.0).alias("freight_per_order"))


FREIGHT_PER_ORDER_BY_YEAR_SQL = CTES + """
, f AS (SELECT year(c.purchase_date) y, sum(l.freight_value) fr FROM lines l JOIN cur c USING (order_id) GROUP BY 1),
o AS (SELECT year(purchase_date) y, count(*) n FROM cur GROUP BY 1)
SELECT CAST(o.y AS INTEGER) AS purchase_year, CAST(f.fr AS DECIMAL(18,2)) AS freight, o.n AS orders,
       CASE WHEN o.n = 0 THEN 0.0 ELSE CAST(f.fr AS DOUBLE) / o.n END AS freight_per_order
FROM o LEFT JOIN f USING (y)
"""


@star_job
def category_yoy_growth(star: Star) -> DataFrame:
    """Revenue per product category and purchase year, with growth over the previous year;
    every year of the purchase span appears for every category, 0 where no lines."""
    products = star.d_products.select("product_id", "category")
    orders = star.f_orders.select("order_id", F.year("purchase_date").alias("purchase_year"))
    # Reduced per product first, so a popular one is a row a year when it meets its category.
    per_product = star.f_items.join(orders, "order_id").groupBy("product_id", "purchase_year").agg(
        F.sum("price").alias("p"), F.sum("freight_value").alias("f"), F.count(F.lit(1)).alias("n"))
    per = per_product.join(products, "product_id", "left").groupBy("category", "purchase_year").agg(
        F.sum("p").alias("p"), F.sum("f").alias("f"), F.sum("n").alias("n"))
    bounds = orders.agg(F.min("purchase_year").alias("y1"), F.max("purchase_year").alias("y2"))
    categories = per.select("category").distinct()
    # Each category row gains the one-row year bounds, then one row per year of the span.
    grid = categories.crossJoin(bounds).select(
        "category", F.explode(F.sequence("y1", "y2")).alias("purchase_year"))
    t = join_null_safe(grid, per, ["category", "purchase_year"], "left")
    revenue = F.when(F.col("n").isNull(), _zero_money()).otherwise(
        money(blank_add("p", "f")))
    t = t.select("category", "purchase_year", revenue.alias("revenue"))
    prev = F.lag("revenue").over(Window.partitionBy("category").orderBy("purchase_year"))
    return t.select("category", F.col("purchase_year").cast("int").alias("purchase_year"),
                    "revenue", prev.alias("previous_revenue"),
                    F.when(prev != 0, F.col("revenue").cast("double") / prev.cast("double")
                           - F.lit(1.0)).alias("growth"))


CATEGORY_YOY_GROWTH_SQL = CTES + """
, t AS (SELECT p.category, year(c.purchase_date) AS y, sum(l.price) pr, sum(l.freight_value) fr, count(*) n
        FROM lines l JOIN cur c USING (order_id) LEFT JOIN prod p USING (product_id) GROUP BY 1, 2),
yrs AS (SELECT y FROM (SELECT min(year(purchase_date)) a, max(year(purchase_date)) b FROM cur), range(a, b + 1) g(y)),
grid AS (SELECT DISTINCT t.category, yrs.y FROM (SELECT DISTINCT category FROM t) t, yrs),
g AS (SELECT grid.category, grid.y, CAST(CASE WHEN t.n IS NULL THEN 0 ELSE coalesce(t.pr + t.fr, t.pr, t.fr) END AS DECIMAL(18,2)) AS revenue
      FROM grid LEFT JOIN t ON t.category IS NOT DISTINCT FROM grid.category AND t.y = grid.y)
SELECT category, CAST(y AS INTEGER) AS purchase_year, revenue, lag(revenue) OVER w AS previous_revenue,
       CASE WHEN lag(revenue) OVER w <> 0 THEN CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER w AS DOUBLE) - 1 END AS growth
FROM g WINDOW w AS (PARTITION BY category ORDER BY y)
"""


@star_job
def top_sellers_per_month(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` sellers with the highest revenue in each purchase month, with their share of
    the month's revenue from lines with a seller."""
    orders = order_context(star, ("year_month",))
    lines = star.f_items.where(F.col("seller_id").isNotNull()).join(orders, "order_id")
    per = lines.groupBy("year_month", "seller_id").agg(revenue_of_lines().alias("revenue"))
    totals = per.groupBy("year_month").agg(F.sum("revenue").alias("month_revenue"))
    # The ranking window stands alone so Spark keeps only the first n rows per month in each
    # task before the shuffle (a window group limit); month totals come from their own
    # aggregation.
    pick = Window.partitionBy("year_month").orderBy(F.desc_nulls_last("revenue"),
                                                    F.asc("seller_id"))
    ranked = per.withColumn("position", F.row_number().over(pick).cast("int")).where(
        F.col("position") <= n)
    return ranked.join(totals, "year_month").select(
        "year_month", "position", "seller_id", "revenue",
        safe_divide("revenue", "month_revenue").alias("month_share"))


def revenue_of_lines() -> F.Column:
    return money(blank_add(F.sum("price"), F.sum("freight_value")))


TOP_SELLERS_PER_MONTH_SQL = CTES + """
, t AS (SELECT strftime(c.purchase_date, '%Y-%m') AS year_month, l.seller_id,
               coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS rev
        FROM lines l JOIN cur c USING (order_id) WHERE l.seller_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY rev DESC NULLS LAST, seller_id) AS INTEGER) AS position,
             sum(rev) OVER (PARTITION BY year_month) AS mrev FROM t)
SELECT year_month, position, seller_id, CAST(rev AS DECIMAL(18,2)) AS revenue,
       CASE WHEN mrev = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / CAST(mrev AS DOUBLE) END AS month_share
FROM r WHERE position <= 5
"""


@star_job
def seller_scorecard(star: Star) -> DataFrame:
    """Per seller found in the lines: revenue, items, orders, and over its current orders the
    mean delivery days, late share and mean review score (each review once per seller)."""
    # One row per (seller, order): the hot seller is reduced map-side before the shuffle.
    per_order = star.f_items.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight_value"))
    scores = star.f_reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scores"))
    delivery = star.f_orders.select("order_id", "delivery_days", "delivered_ts", "is_late")
    return per_order.join(delivery, "order_id", "left").join(scores, "order_id", "left") \
        .groupBy("seller_id").agg(
            F.sum("lines").alias("items"), revenue_of_lines().alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.avg("delivery_days").alias("average_delivery_days"),
            safe_divide(F.count(F.when(F.col("is_late"), F.lit(1))),
                        F.count("delivered_ts")).alias("late_share"),
            safe_divide(F.sum("score_sum"), F.sum("scores")).alias("average_review"))


SELLER_SCORECARD_SQL = CTES + """
, l AS (SELECT * FROM lines WHERE seller_id IS NOT NULL),
a AS (SELECT seller_id, count(*) items, CAST(coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS DECIMAL(18,2)) revenue,
             count(DISTINCT order_id) orders FROM l GROUP BY 1),
so AS (SELECT DISTINCT seller_id, order_id FROM l),
d AS (SELECT so.seller_id, avg(c.delivery_days) add,
             CASE WHEN count(c.delivered_ts) = 0 THEN NULL
                  ELSE count(*) FILTER (WHERE CAST(c.delivered_ts AS DATE) > CAST(c.estimated_ts AS DATE)) / count(c.delivered_ts) END AS ls
      FROM so JOIN cur c USING (order_id) GROUP BY 1),
r AS (SELECT so.seller_id, avg(r.review_score) ar FROM so JOIN revs r USING (order_id) GROUP BY 1)
SELECT a.seller_id, a.items, a.revenue, a.orders, d.add AS average_delivery_days, d.ls AS late_share, r.ar AS average_review
FROM a LEFT JOIN d USING (seller_id) LEFT JOIN r USING (seller_id)
"""


@star_job
def seller_late_share_by_month(star: Star) -> DataFrame:
    """Per seller and purchase month: delivered orders (a delivery date not before the
    purchase), those delivered after the promised date, and the late share; each order counts
    once per seller however many of its lines the seller shipped."""
    seller_orders = star.f_items.where(F.col("seller_id").isNotNull()).select(
        "seller_id", "order_id").distinct()
    t = attach_orders(seller_orders, star, ("year_month", "delivery_days", "is_late"), "inner")
    delivered = t.where(F.col("delivery_days").isNotNull())
    per = delivered.groupBy("seller_id", "year_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("is_late"), F.lit(1))).alias("late_orders"))
    return per.select("seller_id", "year_month", "delivered_orders", "late_orders",
                      safe_divide("late_orders", "delivered_orders").alias("late_share"))


SELLER_LATE_SHARE_BY_MONTH_SQL = CTES + """
, so AS (SELECT DISTINCT seller_id, order_id FROM lines WHERE seller_id IS NOT NULL)
SELECT so.seller_id, strftime(c.purchase_date, '%Y-%m') AS year_month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE CAST(c.delivered_ts AS DATE) > CAST(c.estimated_ts AS DATE)) AS late_orders,
       count(*) FILTER (WHERE CAST(c.delivered_ts AS DATE) > CAST(c.estimated_ts AS DATE)) / count(*) AS late_share
FROM so JOIN cur c USING (order_id) WHERE c.delivery_days IS NOT NULL GROUP BY 1, 2
"""


@star_job
def restated_monthly_figures(star: Star) -> DataFrame:
    """Orders and revenue per month and status, as known when the month closed and as known today."""
    snapshots = star.raw.shop_orders.where("order_id IS NOT NULL").groupBy("order_id", "updated_at").agg(
        F.max("order_purchase_timestamp").alias("purchase_ts"), F.max(lower_code("order_status")).alias("order_status"))
    later = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    closed = F.add_months(F.trunc("purchase_ts", "month"), 1).cast("timestamp_ntz")
    # A snapshot is what the month's report showed if it is the last one before the month closed.
    sides = snapshots.withColumn("later", later).select("order_id", "purchase_ts", "order_status", F.inline(F.array(
        F.struct(F.lit("published").alias("as_of"), ((F.col("updated_at") < closed) & (F.col("later").isNull() | (F.col("later") >= closed))).alias("counts")),
        F.struct(F.lit("current").alias("as_of"), F.col("later").isNull().alias("counts"))))).where("counts")
    worth = order_line_totals(star).select("order_id", blank_add("price_sum", "freight_sum").alias("worth"))
    sums = [(f"{side}_{name}", F.coalesce(F.sum(F.when(F.col("as_of") == side, value)), F.lit(0)).cast(kind))
            for name, value, kind in (("orders", F.lit(1), "bigint"), ("revenue", F.col("worth"), "decimal(18,2)"))
            for side in ("published", "current")]
    return sides.join(worth, "order_id", "left").groupBy(year_month("purchase_ts").alias("year_month"), "order_status") \
        .agg(*[total.alias(name) for name, total in sums])


RESTATED_MONTHLY_FIGURES_SQL = CTES + r"""
, s AS (SELECT DISTINCT order_id, updated_at, strftime(order_purchase_timestamp, '%Y-%m') AS ym, date_trunc('month', order_purchase_timestamp) + INTERVAL 1 MONTH AS closed,
               nullif(lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')), '') AS st FROM shop_orders WHERE order_id IS NOT NULL),
p AS (SELECT a.order_id, m.ym, arg_max(a.ym, a.updated_at) AS own, arg_max(a.st, a.updated_at) AS st
      FROM s a JOIN (SELECT DISTINCT order_id, ym, closed FROM s) m ON a.order_id = m.order_id AND a.updated_at < m.closed GROUP BY 1, 2),
w AS (SELECT order_id, coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS worth FROM lines GROUP BY 1),
x AS (SELECT order_id, ym, st, 1 AS p, 0 AS c FROM p WHERE own = ym UNION ALL SELECT order_id, strftime(purchase_date, '%Y-%m'), order_status, 0, 1 FROM cur)
SELECT ym AS year_month, st AS order_status, CAST(sum(p) AS BIGINT) AS published_orders, CAST(sum(c) AS BIGINT) AS current_orders,
       CAST(coalesce(sum(worth * p), 0) AS DECIMAL(18,2)) AS published_revenue, CAST(coalesce(sum(worth * c), 0) AS DECIMAL(18,2)) AS current_revenue
FROM x LEFT JOIN w USING (order_id) GROUP BY 1, 2
"""
