"""Quality rules: fixed limits plus robust outlier detection per language and source.

Each text becomes a vector of transformed statistics. For each group of documents (language and
source) the minimum-covariance-determinant method estimates the centre and covariance of its
ordinary majority: starting from medians, it repeatedly keeps the half of the group nearest to
the current centre and re-estimates from that half, which never raises the determinant. A
document far from its group's centre by Mahalanobis distance is rejected.

Documents with equal statistics count once in the estimates, so that copies of one text can't
become the majority. Groups too small for an estimate of their own are judged by that of their
language.

All steps are column expressions and aggregations. The estimates are one row per group; the
covariance is factored by Cholesky's formulas written as columns.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_columns as tc
from vitrine.llm.storage import stored

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ"
MARKS = ".,;:!?"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Standard deviations below which a statistic's spread within a group is not trusted.
SPREAD_FLOOR = (0.08, 0.04, 0.12, 0.06, 0.06)
DIMENSIONS = len(SPREAD_FLOOR)
#: Different vectors that a group needs for an estimate of its own: ten for each dimension.
SMALLEST_GROUP = 10 * DIMENSIONS


def chi_square_quantile(dimensions: int, sigmas: float) -> float:
    """Wilson and Hilferty's approximation at the normal quantile ``sigmas``."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + sigmas * spread ** 0.5) ** 3


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (all input columns as one struct), the base statistics and the vector
    ``x0`` to ``x4``."""
    t = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(F.struct("*").alias("row"), t.alias("t")).select("row", "t", tc.words(F.col("t")).alias("w"))
    counted = base.select(
        "row",
        F.size("w").cast("long").alias("n_words"),
        tc.visible_length(F.col("w")).alias("word_chars"),
        tc.count_of(F.col("t"), SYMBOLS).alias("n_symbols"),
        tc.repeated_items(tc.lines(F.col("t"))).alias("n_dup_lines"),
        tc.repeated_words(F.col("w")).alias("n_repeat_words"),
        tc.count_of(F.col("t"), CAPITALS).alias("n_capitals"),
        tc.count_of(F.col("t"), MARKS).alias("n_marks"))

    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))

    vector = (F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
              share("n_symbols", "word_chars"), share("n_repeat_words", "n_words"),
              share("n_capitals", "word_chars"), share("n_marks", "word_chars"))
    failed = (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.select("*", failed.alias("base_failed"), *[x.alias(f"x{i}") for i, x in enumerate(vector)])


def _moments(points: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: the means and the Cholesky factor of the covariance, floors added."""
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i + 1)]
    sums = points.groupBy(*keys).agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(DIMENSIONS)],
        *[F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in pairs])
    factor = sums
    for i, j in pairs:
        covariance = F.col(f"s{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")
        done = reduce(add, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.lit(0.0))
        if i == j:
            floor = SPREAD_FLOOR[i] ** 2
            entry = F.sqrt(F.greatest(covariance, F.lit(0.0)) + floor - done)
            entry = F.when(entry > SPREAD_FLOOR[i] / 10, entry).otherwise(SPREAD_FLOOR[i] / 10)
        else:
            entry = (covariance - done) / F.col(f"l{j}{j}")
        factor = factor.withColumn(f"l{i}{j}", entry)
    log_volume = reduce(add, [F.log(f"l{i}{i}") for i in range(DIMENSIONS)])
    return factor.select(*keys, *[f"m{i}" for i in range(DIMENSIONS)], *[f"l{i}{j}" for i, j in pairs],
                         log_volume.alias("log_volume"))


def _same_group(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"e_{k}")) for k in keys], F.lit(True))


def _renamed(estimates: DataFrame, keys: list[str]) -> DataFrame:
    return estimates.withColumnsRenamed({k: f"e_{k}" for k in keys})


def _distances(points: DataFrame, estimates: DataFrame, keys: list[str], also: tuple[str, ...] = ()) -> DataFrame:
    """``points`` with ``d``, the squared Mahalanobis distance from its group's estimate, and
    the estimate's columns ``also``."""
    joined = points.join(_renamed(estimates, keys), _same_group(keys), "left")
    for i in range(DIMENSIONS):
        done = reduce(add, [F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)], F.lit(0.0))
        joined = joined.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - done) / F.col(f"l{i}{i}"))
    return joined.select(*points.columns, *also,
                         reduce(add, [F.col(f"z{i}") ** 2 for i in range(DIMENSIONS)]).alias("d"))


def robust_estimates(points: DataFrame, keys: list[str], core: float = 0.5, settled: float = 0.01) -> DataFrame:
    """Minimum-covariance-determinant estimates per group, with ``stretch``, the factor that
    makes distances comparable to a chi-square variable.

    ``core`` is the share of a group that the estimate rests on. Concentration steps go on until
    no group's log volume falls by more than ``settled``.
    """
    def nearest(measured: DataFrame) -> DataFrame:
        limits = measured.groupBy(*keys).agg(F.percentile_approx("d", core, 1000).alias("limit"))
        return measured.join(_renamed(limits, keys), _same_group(keys)) \
            .where(F.col("d") <= F.col("limit")).select(*points.columns)

    centres = points.groupBy(*keys).agg(
        *[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"c{i}") for i in range(DIMENSIONS)])
    first = points.join(_renamed(centres, keys), _same_group(keys)).select(*points.columns, reduce(add, [
        ((F.col(f"x{i}") - F.col(f"c{i}")) / SPREAD_FLOOR[i]) ** 2 for i in range(DIMENSIONS)]).alias("d"))
    estimates = stored(_moments(nearest(first), keys), "robust-estimates")
    fall = float("inf")
    while fall is not None and fall > settled:
        following = stored(_moments(nearest(_distances(points, estimates, keys)), keys), "robust-estimates")
        before = _renamed(estimates.select(*keys, F.col("log_volume").alias("before")), keys)
        fall = following.join(before, _same_group(keys)).agg(F.max(F.col("before") - F.col("log_volume"))).first()[0]
        estimates = following
    expected = chi_square_quantile(DIMENSIONS, NormalDist().inv_cdf(core))
    spread = _distances(points, estimates, keys).groupBy(*keys).agg(F.percentile_approx("d", core, 1000).alias("q"))
    stretch = spread.select(*keys, F.greatest(F.lit(1.0), F.col("q") / expected).alias("stretch"))
    return stored(estimates.join(_renamed(stretch, keys), _same_group(keys)).select(*estimates.columns, "stretch"),
                  "robust-estimates")


def estimates_by_group(points: DataFrame, group: list[str]) -> DataFrame:
    """The estimate that each group is judged by: its own, or for a small group that of all
    groups that differ from it in the last key only."""
    *wider, last = group
    points = stored(points.distinct(), "quality-vectors")
    axes = [c for c in points.columns if c not in group]
    sizes = stored(points.groupBy(*group).agg((F.count(F.lit(1)) < SMALLEST_GROUP).alias("pooled")), "group-sizes")
    own = points.join(_renamed(sizes.where("NOT pooled"), group), _same_group(group), "left_semi").withColumn("pooled", F.lit(False))
    needed = _renamed(sizes.where("pooled").select(*wider, "pooled").distinct(), wider)
    together = points.join(needed, _same_group(wider), "left_semi") \
        .select(*wider, F.lit(None).cast(points.schema[last].dataType).alias(last), *axes).distinct().withColumn("pooled", F.lit(True))
    keys = [*group, "pooled"]
    estimates = _renamed(robust_estimates(stored(own.unionByName(together), "quality-vectors"), keys), keys)
    wanted = sizes.withColumn("key", F.when(~F.col("pooled"), F.col(last)))
    same = _same_group([*wider, "pooled"]) & F.col("key").eqNullSafe(F.col(f"e_{last}"))
    return wanted.join(estimates, same).drop("key", "pooled", *[f"e_{k}" for k in keys])


def screen(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("lang", "source"),
           sigmas: float = 5.0, keep: list[str] | None = None) -> DataFrame:
    """Judge every document.

    Returns ``row`` (the input columns as a struct; only ``keep`` if given), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``distance`` (squared, null for texts that fail the fixed limits) and ``kept``.

    A null or empty text has no words and fails the fixed limits. Null languages or sources form
    groups of their own. Repeated rows are judged alike. An empty table gives an empty result.
    ``sigmas`` is the rejection limit as a normal quantile.
    """
    measured = with_statistics(docs, text)
    group = [f"g{i}" for i in range(len(keys))]
    row = F.struct(*[F.col(f"row.`{c}`").alias(c) for c in keep]) if keep else F.col("row")
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    axes = [f"x{i}" for i in range(DIMENSIONS)]
    table = stored(measured.select(row.alias("row"), *[F.col(f"row.`{k}`").alias(g) for k, g in zip(keys, group)],
                                   *numbers, *axes), "quality-statistics")
    estimates = estimates_by_group(table.where(~F.col("base_failed")).select(*group, *axes), group)
    judged = _distances(table, estimates, group, also=("stretch",))
    distance = F.when(~F.col("base_failed"), F.col("d") / F.col("stretch"))
    limit = chi_square_quantile(DIMENSIONS, sigmas)
    return judged.select("row", *numbers, distance.alias("distance"),
                         (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"))

