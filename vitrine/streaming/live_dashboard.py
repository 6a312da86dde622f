"""The dashboard's monthly figures, kept current while orders, lines and reviews arrive as streams.

A line or review counts in the purchase month of its order, which may arrive later or change. So the
three streams are read as one: each micro-batch is stored, and only the orders that it touches are
looked at again. What they added to their month before is taken back, and what they add now is put in
its place. The figures are the sums of these corrections, a few rows per batch, and can be read at any
time while the stream runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import money, safe_divide
from vitrine.functions.columns import delivery_days, year_month
from vitrine.session import new_run_dir
from vitrine.sources.schemas import ORDER_LINES, ORDER_REVIEWS, SHOP_ORDERS
from vitrine.sources.tables import append_batch, read_batches
from vitrine.streaming.jobs import extract_stream_path, read_stream, run_to_end

#: What tells one arrived row from another; all other columns follow from these.
ROW_KEY = ("order_id", "updated_at", "order_item_id", "review_id")
ARRIVED = ("order_id string, updated_at timestamp_ntz, year_month string, days int, order_item_id int, "
           "worth decimal(18,2), review_id string, score int")
FIGURES = {"orders": "bigint", "revenue": "decimal(18,2)", "reviews": "bigint", "positive": "bigint", "scored": "bigint",
           "score_sum": "bigint", "delivered": "bigint", "days_sum": "bigint"}


def arrivals(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows of the three tables under one schema, each with the columns of its own kind filled.
    Rows without an order id are left out."""
    kinds = [
        orders.select("order_id", "updated_at", year_month("order_purchase_timestamp").alias("year_month"),
                      delivery_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days")),
        lines.select("order_id", "order_item_id",
                     money(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("worth")),
        reviews.select("order_id", "review_id", F.col("review_score").alias("score"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
    return rows.where("order_id IS NOT NULL")


def order_figures(counts: Column) -> Column:
    """Aggregate of one order's rows, of which those that ``counts`` holds for are known: its month
    and what it adds there; NULL while the order itself is unknown."""
    def known(value: Column | str) -> Column:
        return F.when(counts, F.col(value) if isinstance(value, str) else value)

    version, review = known("updated_at"), F.col("review_id").isNotNull()
    current = F.max_by(F.struct("year_month", "days"), version)
    adds = {"orders": F.lit(1), "revenue": F.coalesce(F.sum(known("worth")), F.lit(0)),
            "reviews": F.count(known(F.when(review, 1))), "positive": F.count(known(F.when(F.col("score") >= 4, 1))),
            "scored": F.count(known("score")), "score_sum": F.coalesce(F.sum(known("score")), F.lit(0)),
            "delivered": F.when(current["days"].isNotNull(), 1).otherwise(0), "days_sum": F.coalesce(current["days"], F.lit(0))}
    fields = [value.cast(FIGURES[name]).alias(name) for name, value in adds.items()]
    return F.when(F.max(version).isNotNull(), F.struct(current["year_month"].alias("year_month"), *fields))


def apply_arrivals(rows: DataFrame, root: str, batch: int) -> None:
    """Take ``rows`` into the figures below ``root`` as batch number ``batch``. Rows that arrived
    before, and a batch applied again, change nothing."""
    append_batch(rows.dropDuplicates(ROW_KEY), f"{root}/arrived", batch)
    stored = read_batches(rows.sparkSession, f"{root}/arrived", ARRIVED).where(F.col("batch") <= batch)
    touched = stored.where(F.col("batch") == batch).select("order_id").distinct()
    others = [c.split()[0] for c in ARRIVED.split(", ") if c.split()[0] not in ROW_KEY]
    once = stored.join(touched, "order_id", "left_semi").groupBy(*ROW_KEY).agg(
        F.min("batch").alias("since"), *[F.max(c).alias(c) for c in others])
    sides = once.groupBy("order_id").agg(order_figures(F.col("since") < batch).alias("before"),
                                         order_figures(F.lit(True)).alias("now"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("of")),
                     F.struct(F.lit(-1).alias("sign"), F.col("before").alias("of")))
    corrections = sides.where("NOT now <=> before").select(F.inline(signed)).where("of IS NOT NULL") \
        .groupBy("of.year_month").agg(*[F.sum(F.col("sign") * F.col(f"of.{name}")).cast(kind).alias(name)
                                        for name, kind in FIGURES.items()])
    append_batch(corrections, f"{root}/corrections", batch)


def read_figures(spark: SparkSession, root: str) -> DataFrame:
    """The monthly figures after all batches so far; also while the stream runs."""
    schema = "year_month string, " + ", ".join(f"{name} {kind}" for name, kind in FIGURES.items())
    months = read_batches(spark, f"{root}/corrections", schema).dropDuplicates(["batch", "year_month"]) \
        .groupBy("year_month").agg(*[F.sum(name).alias(name) for name in FIGURES]).where("orders > 0")
    return months.select(
        "year_month", F.col("orders").alias("order_count"), money("revenue").alias("revenue"),
        safe_divide("revenue", "orders").alias("average_ticket"), safe_divide("score_sum", "scored").alias("average_review"),
        safe_divide("positive", "reviews", 0.0).alias("positive_review_rate"),
        safe_divide("days_sum", "delivered").alias("average_delivery_days"))


def stream_live_dashboard(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per purchase month: orders, revenue, average ticket, review figures and delivery days, from the
    streams of orders, lines and reviews in any order of arrival. Restartable from ``run_dir``'s
    checkpoint; ``read_figures`` shows the state so far."""
    run = run_dir or new_run_dir(spark, "stream_live_dashboard")
    tables = {"shop_orders": SHOP_ORDERS, "order_lines": ORDER_LINES, "order_reviews": ORDER_REVIEWS}
    streams = [read_stream(spark, extract_stream_path(source_dir, name), schema, max_files_per_trigger)
               for name, schema in tables.items()]
    run_to_end(arrivals(*streams).writeStream.foreachBatch(lambda rows, batch: apply_arrivals(rows, run, batch)),
               f"{run}/checkpoint")
    return read_figures(spark, run)


STREAM_LIVE_DASHBOARD_SQL = r"""
WITH cur AS (SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
                    CASE WHEN order_delivered_customer_date >= order_purchase_timestamp
                         THEN date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) END AS days
             FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn
                   FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
l AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS worth FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
r AS (SELECT order_id, count(*) AS reviews, count(*) FILTER (WHERE review_score >= 4) AS positive, count(review_score) AS scored,
             sum(review_score) AS score_sum FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1)
SELECT year_month, count(*) AS order_count, CAST(coalesce(sum(worth), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(worth), 0) AS DOUBLE) / count(*) AS average_ticket, sum(score_sum) / nullif(sum(scored), 0) AS average_review,
       coalesce(sum(positive) / nullif(sum(reviews), 0), 0) AS positive_review_rate, avg(days) AS average_delivery_days
FROM cur LEFT JOIN l USING (order_id) LEFT JOIN r USING (order_id) GROUP BY 1
"""
