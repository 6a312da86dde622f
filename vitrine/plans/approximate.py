"""Approximate aggregates and sampling for fast dashboards over large data.

Sketches keep a fixed-size state per group (HyperLogLog for distinct counts, a quantile
summary for percentiles) and merge partial states map-side, so their cost does not grow
with the number of distinct values in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import year_month
from vitrine.operators.joins import order_context
from vitrine.operators.star import Star
from vitrine.plans.base import star_job

DISTINCT_LOG_REGISTERS = 14
"""Base-2 logarithm of a distinct-count sketch's registers; 14 gives errors of about 1 %."""

QUANTILE_ACCURACY = 10_000
"""Quantile summaries answer within a rank error of n / accuracy."""


@star_job
def approx_distinct_persons_by_state_month(star: Star, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Orders and an estimate of distinct persons per buyer state and purchase month, from one
    sketch per group. The sketch lists the values of a small group, so it counts those exactly."""
    ctx = order_context(star, ("customer_unique_id", "customer_state", "purchase_date")).where(
        F.col("customer_unique_id").isNotNull())
    return ctx.groupBy("customer_state", year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", log_registers)).cast("double").alias("approx_persons"))


@star_job
def approx_delivery_quantiles_by_state(star: Star,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per buyer state; the rank
    error is at most n / ``accuracy`` and both values occur in the data."""
    ctx = order_context(star, ("delivery_days", "customer_state")).where(
        F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    t = ctx.groupBy("customer_state").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                          q.alias("q"))
    return t.select("customer_state", "delivered_orders",
                    F.col("q")[0].cast("int").alias("median_days"),
                    F.col("q")[1].cast("int").alias("p90_days"))


@star_job
def approx_top_sellers_by_items(star: Star, support: float = 0.01) -> DataFrame:
    """Sellers holding at least ``support`` of all item lines with a seller.

    Line counts per seller are combined map-side before the shuffle, so every task sends at
    most one row per seller it saw and the counts are exact at the cost of a sketch; a
    seller holding a large share of lines is a single partial row per task.
    """
    lines = star.f_items.where(F.col("seller_id").isNotNull())
    per_seller = lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_items"))
    total = lines.agg(F.count(F.lit(1)).alias("n"))
    return (per_seller.crossJoin(total)
            .where(F.col("approx_items") >= F.lit(support) * F.col("n"))
            .select("seller_id", "approx_items",
                    (F.col("approx_items") / F.col("n")).alias("share")))


@star_job
def stratified_review_sample(star: Star, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """A ``fraction`` sample of distinct review rows within each score (NULL a stratum of its
    own), each row kept independently. The draw hashes the row key with ``seed``, so the
    sample is repeatable whatever the partitioning or the order of the input."""
    rows = star.raw.order_reviews.dropDuplicates(["review_id", "order_id"])
    draw = F.pmod(F.xxhash64(F.lit(seed), "review_id", "order_id"), F.lit(1_000_000))
    return rows.where(draw < F.lit(int(round(fraction * 1_000_000)))).select(
        "review_id", "order_id", "review_score", "review_comment_message",
        "review_creation_date")
