"""Turning star-level operators into runnable jobs of ``(spark, source)``."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from vitrine.operators.measures import slice_star
from vitrine.operators.star import Star, build_star
from vitrine.sources.extracts import Extracts, as_extracts


def star_job(fn: Callable[[Star], DataFrame]) -> Callable[[SparkSession, "str | Extracts"], DataFrame]:
    """Wrap ``fn(star, **options)`` as ``job(spark, source, filters=None, **options)``, where
    ``source`` is a folder of extracts or an ``Extracts``. ``filters`` restricts the star's
    facts the way report filters flow through the model (``slice_star``); other options (a
    top-n, a state, a cutoff) pass through. The wrapped operator stays reachable as
    ``job.on_star``."""

    @functools.wraps(fn)
    def job(spark: SparkSession, source, filters: dict | None = None, **options) -> DataFrame:
        star = build_star(as_extracts(spark, source))
        return fn(slice_star(star, filters), **options)

    job.on_star = fn
    return job


def dimension_job(fn: Callable[[Star], DataFrame]) -> Callable[[SparkSession, "str | Extracts"], DataFrame]:
    """Like ``star_job`` for a job that reads only dimensions. Report filters never reach those,
    so the job takes none."""

    @functools.wraps(fn)
    def job(spark: SparkSession, source, **options) -> DataFrame:
        return fn(build_star(as_extracts(spark, source)), **options)

    job.on_star = fn
    return job


def with_blank_row(df: DataFrame) -> DataFrame:
    """``df`` and one row of NULLs. A rollup over it has its total row even if ``df`` is empty."""
    blank = df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema])
    return df.unionByName(blank)


def one_row(*frames: DataFrame) -> DataFrame:
    """Put single-row global aggregates side by side. Each input is a global aggregate, so it
    has exactly one row even on empty input, and the result has one row too."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.crossJoin(frame)
    return out


def every_day(days: DataFrame, day: str = "day") -> DataFrame:
    """The days from the first to the last of ``days``, a table with few rows per day."""
    bounds = days.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).where("lo IS NOT NULL")
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(day))


def ranked_top(df: DataFrame, n: int, order: list, position: str = "position") -> DataFrame:
    """The first ``n`` rows under a total ``order`` with a 1-based ``position``.

    ``limit`` after ``orderBy`` plans as a top-k (each task keeps n rows, one task merges
    them), so the window that numbers the rows sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
