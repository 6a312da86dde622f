"""Exact ranks over a whole table without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. To count, for each
value, how many rows hold a strictly smaller value, the values are first reduced to a
histogram (one row per distinct value, so a value shared by a third of the rows is one row),
the histogram is cut into buckets at approximate quantiles, and the count below each value is
the exact total of the earlier buckets plus a running total inside its own bucket. Each
bucket is ordered in its own task; only the bucket totals (one row per bucket) meet in one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def below_counts(df: DataFrame, value: str, out: str = "below", buckets: int = 256,
                 descending: bool = False) -> DataFrame:
    """One row per distinct non-NULL ``value`` of ``df`` with ``out``: the number of rows whose
    value is strictly smaller (strictly larger with ``descending``). Join it back on
    ``value`` to rank rows."""
    key = F.col(value) if not descending else -F.col(value)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(F.col(value).alias(value)).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_k", key.cast("double")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = hist.agg(F.percentile_approx("_k", probs, 10000).alias("_bounds"))
    # The one-row bounds array is attached to every histogram row; the bucket is the number
    # of bounds not above the value, so buckets follow value order.
    bucketed = hist.crossJoin(bounds).select(
        value, "_k", "_n",
        F.size(F.filter("_bounds", lambda b: b <= F.col("_k"))).alias("_b"))
    totals = bucketed.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select("_b", F.sum("_bn").over(earlier).alias("_before_bucket"))
    inside = Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select(value, "_b", F.coalesce(F.sum("_n").over(inside), F.lit(0))
                             .alias("_before_in"))
    return ranked.join(prefix, "_b").select(
        value, (F.coalesce("_before_bucket", F.lit(0)) + F.col("_before_in")).alias(out))


def below_counts_many(df: DataFrame, specs: dict[str, tuple[str, bool]],
                      buckets: int = 256) -> DataFrame:
    """Rank several columns in one pass. ``specs`` maps an output name to (column,
    descending). Returns (``_metric``, ``_key``, ``below``) rows, where ``_key`` is the value as
    a double (negated when descending); join each metric back on ``rank_key``."""
    hists = [df.where(F.col(c).isNotNull()).groupBy(rank_key(c, desc).alias("_key"))
             .agg(F.count(F.lit(1)).alias("_n")).withColumn("_metric", F.lit(name))
             for name, (c, desc) in specs.items()]
    hist = reduce(DataFrame.unionByName, hists)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy("_metric").agg(
        F.percentile_approx("_key", probs, 10000).alias("_bounds"))
    # One bounds row per metric; the bucket is the number of bounds not above the value.
    bucketed = hist.join(F.broadcast(bounds), "_metric").select(
        "_metric", "_key", "_n",
        F.size(F.filter("_bounds", lambda b: b <= F.col("_key"))).alias("_b"))
    totals = bucketed.groupBy("_metric", "_b").agg(F.sum("_n").alias("_bn"))
    earlier = Window.partitionBy("_metric").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = totals.select("_metric", "_b", F.sum("_bn").over(earlier).alias("_before_bucket"))
    inside = Window.partitionBy("_metric", "_b").orderBy("_key").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = bucketed.select("_metric", "_key", "_b",
                             F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_in"))
    return ranked.join(prefix, ["_metric", "_b"]).select(
        "_metric", "_key", (F.coalesce("_before_bucket", F.lit(0)) + F.col("_in"))
        .alias("below"))


def rank_key(column: str, descending: bool = False) -> F.Column:
    """The ordering key ``below_counts_many`` uses for a column."""
    key = F.col(column).cast("double")
    return -key if descending else key


def quintile_score(below: str, total: str) -> F.Column:
    """1 + floor(5 * L / N) in exact integer arithmetic: 1 to 5 relative to all rows."""
    return (F.lit(1) + F.expr(f"({below} * 5) div {total}")).cast("int")


def lower_medians(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """The exact lower median of non-NULL ``value`` per group: the smallest value that at least half of
    the group's rows do not exceed.

    Sketches, combined map-side, narrow each median down to a thousandth of its group. Only the
    values in between are then sorted; those below are counted. So a group of any size is split
    over all tasks.
    """
    rows = df.where(F.col(value).isNotNull())
    # The sketch's ranks are off by a ten-thousandth at most.
    near = rows.groupBy(*groups).agg(F.percentile_approx(value, [0.4995, 0.5005], 10000).alias("_near"), F.count(F.lit(1)).alias("_all"))
    inside = F.when(F.col(value) >= F.col("_near")[0], F.col(value))
    counted = rows.join(near, groups).where(F.col(value) <= F.col("_near")[1]) \
        .groupBy(*groups, "_all", inside.alias(out)).agg(F.count(F.lit(1)).alias("_n"))
    so_far = Window.partitionBy(*groups).orderBy(F.asc_nulls_first(out)).rowsBetween(Window.unboundedPreceding, 0)
    reached = counted.withColumn("_upto", F.sum("_n").over(so_far)).where(F.col(out).isNotNull() & (2 * F.col("_upto") >= F.col("_all")))
    return reached.groupBy(*groups).agg(F.min(out).alias(out))
