"""Shipments on their way, late deliveries and freight prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import safe_divide
from vitrine.functions.columns import day_count
from vitrine.operators.joins import order_context
from vitrine.operators.ranking import lower_medians
from vitrine.operators.star import Star
from vitrine.plans.base import every_day, star_job
from vitrine.plans.sql_fragments import CTES
from vitrine.session import ensure_checkpoint_dir


@star_job
def orders_in_transit_by_day(star: Star) -> DataFrame:
    """Orders on their way at the end of each day, with the day's handovers and deliveries.

    Each shipment is two events, and a running sum over the days gives the orders in transit, so no
    order is ever matched with the days it travels.
    """
    handed, delivered = F.to_date("carrier_ts"), F.to_date("delivered_ts")
    shipments = star.f_orders.where("carrier_ts IS NOT NULL AND NOT coalesce(delivered_ts < carrier_ts, false)")
    events = shipments.select(F.inline(F.array(
        F.struct(handed.alias("day"), F.lit(1).alias("in"), F.lit(0).alias("out")),
        F.struct(delivered.alias("day"), F.lit(0).alias("in"), F.lit(1).alias("out")))))
    per_day = events.where("day IS NOT NULL").groupBy("day").agg(F.sum("in").alias("in"), F.sum("out").alias("out"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return every_day(per_day).join(per_day, "day", "left").select(
        "day", F.coalesce("in", F.lit(0)).alias("handed_over"), F.coalesce("out", F.lit(0)).alias("delivered"),
        F.sum(F.coalesce("in", F.lit(0)) - F.coalesce("out", F.lit(0))).over(so_far).alias("in_transit"))


ORDERS_IN_TRANSIT_BY_DAY_SQL = CTES + """
, s AS (SELECT CAST(carrier_ts AS DATE) AS h, CAST(delivered_ts AS DATE) AS d FROM cur
        WHERE carrier_ts IS NOT NULL AND (delivered_ts IS NULL OR delivered_ts >= carrier_ts)),
days AS (SELECT CAST(g AS DATE) AS day FROM (SELECT min(h) AS lo, greatest(max(h), coalesce(max(d), max(h))) AS hi FROM s),
         generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g))
SELECT day, (SELECT count(*) FROM s WHERE h = day) AS handed_over, (SELECT count(*) FROM s WHERE d = day) AS delivered,
       (SELECT count(*) FROM s WHERE h <= day AND (d IS NULL OR d > day)) AS in_transit FROM days
"""


@star_job
def freight_outliers_by_route(star: Star, factor: float = 10.0) -> DataFrame:
    """Item lines whose freight per kilogram is over ``factor`` times the median of their route, from
    seller state to buyer state. Lines without a state, a weight or a freight value take no part."""
    ensure_checkpoint_dir(star.spark)
    route = ["seller_state", "customer_state"]
    lines = star.f_items.where("freight_value IS NOT NULL") \
        .join(star.d_products.select("product_id", "product_weight_g").where("product_weight_g > 0"), "product_id") \
        .join(star.d_sellers.select("seller_id", "seller_state"), "seller_id") \
        .join(order_context(star, ("customer_state",)), "order_id") \
        .where("seller_state IS NOT NULL AND customer_state IS NOT NULL") \
        .select("order_id", "order_item_id", *route, (F.col("freight_value").cast("double") / (F.col("product_weight_g") / 1000.0)).alias("freight_per_kg"))
    # Read three times below.
    lines = lines.checkpoint()
    # A row for each pair of states at most.
    medians = F.broadcast(lower_medians(lines, route, "freight_per_kg", "route_median").where("route_median > 0"))
    priced = lines.join(medians, route).withColumn("ratio", F.round(F.col("freight_per_kg") / F.col("route_median"), 6))
    return priced.where(F.col("ratio") > factor).select("order_id", "order_item_id", *route, "freight_per_kg", "route_median", "ratio")


FREIGHT_OUTLIERS_BY_ROUTE_SQL = CTES + """
, t AS (SELECT l.order_id, l.order_item_id, s.seller_state, b.customer_state, CAST(l.freight_value AS DOUBLE) / (p.weight_g / 1000.0) AS freight_per_kg
        FROM lines l JOIN prod p USING (product_id) JOIN sell s USING (seller_id) JOIN cur_b b USING (order_id)
        WHERE l.freight_value IS NOT NULL AND p.weight_g > 0 AND s.seller_state <> '' AND b.customer_state IS NOT NULL),
m AS (SELECT seller_state, customer_state, quantile_disc(freight_per_kg, 0.5) AS route_median FROM t GROUP BY ALL)
SELECT order_id, order_item_id, seller_state, customer_state, freight_per_kg, route_median, round(freight_per_kg / route_median, 6) AS ratio
FROM t JOIN m USING (seller_state, customer_state) WHERE route_median > 0 AND round(freight_per_kg / route_median, 6) > 10
"""


@star_job
def late_delivery_causes(star: Star) -> DataFrame:
    """Late deliveries by cause: handed over after the seller's deadline, delayed by the carrier, or
    unknown, with days late and review scores."""
    late = star.f_orders.where("is_late AND delivered_ts >= purchase_ts").select(
        "order_id", "carrier_ts", day_count("estimated_ts", "delivered_ts").alias("days_late"))
    deadline = star.f_items.groupBy("order_id").agg(F.max("shipping_limit_ts").alias("deadline"))
    scores = star.f_reviews.groupBy("order_id").agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scores"))
    after = F.col("carrier_ts") > F.col("deadline")
    cause = F.when(after, "seller").when(~after, "carrier").otherwise("unknown")
    causes = late.join(deadline, "order_id", "left").join(scores, "order_id", "left").groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("late_orders"), F.avg("days_late").alias("average_days_late"),
        F.sum("score_sum").alias("score_sum"), F.sum("scores").alias("scores"))
    return causes.select("cause", "late_orders", safe_divide("late_orders", F.sum("late_orders").over(Window.partitionBy())).alias("share"),
                         "average_days_late", safe_divide("score_sum", "scores").alias("average_review"))


LATE_DELIVERY_CAUSES_SQL = CTES + """
, d AS (SELECT order_id, max(shipping_limit_date) AS deadline FROM lines GROUP BY 1),
t AS (SELECT c.order_id, date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS late,
             CASE WHEN deadline IS NULL OR carrier_ts IS NULL THEN 'unknown' WHEN carrier_ts > deadline THEN 'seller' ELSE 'carrier' END AS cause
      FROM cur c LEFT JOIN d USING (order_id) WHERE CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE) AND delivered_ts >= purchase_ts)
SELECT cause, count(*) AS late_orders, count(*) / sum(count(*)) OVER () AS share, avg(late) AS average_days_late,
       (SELECT avg(review_score) FROM revs WHERE order_id IN (SELECT order_id FROM t u WHERE u.cause = t.cause)) AS average_review
FROM t GROUP BY cause
"""


@star_job
def delivery_waiting_curve(star: Star) -> DataFrame:
    """Chance that an order is still undelivered after each number of days, per buyer region. Orders
    still under way count as waiting for as long as they were seen (a Kaplan-Meier estimate)."""
    orders = order_context(star, ("purchase_ts", "delivered_ts", "updated_at", "customer_region"))
    until = F.coalesce("delivered_ts", "updated_at")
    per_day = orders.where(until >= F.col("purchase_ts")).groupBy(
        F.col("customer_region").alias("region"), day_count("purchase_ts", until).alias("days")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("delivered_ts").alias("delivered"))
    onwards = Window.partitionBy("region").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("region").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    risk = per_day.withColumn("at_risk", F.sum("orders").over(onwards)).where("delivered > 0")
    return risk.select("region", "days", "at_risk", "delivered",
                       F.product(1 - F.col("delivered") / F.col("at_risk")).over(so_far).alias("undelivered_share"))


DELIVERY_WAITING_CURVE_SQL = CTES + """
, t AS (SELECT customer_region AS region, date_diff('day', CAST(purchase_ts AS DATE), CAST(coalesce(delivered_ts, updated_at) AS DATE)) AS days,
               delivered_ts IS NOT NULL AS done FROM cur_b WHERE coalesce(delivered_ts, updated_at) >= purchase_ts),
d AS (SELECT region, days, count(*) AS delivered FROM t WHERE done GROUP BY ALL),
r AS (SELECT d.region, d.days, d.delivered, (SELECT count(*) FROM t WHERE t.region IS NOT DISTINCT FROM d.region AND t.days >= d.days) AS at_risk FROM d)
SELECT region, CAST(days AS INTEGER) AS days, at_risk, delivered,
       (SELECT product(1 - q.delivered / q.at_risk) FROM r q WHERE q.region IS NOT DISTINCT FROM r.region AND q.days <= r.days) AS undelivered_share
FROM r
"""
