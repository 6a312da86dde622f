"""Measure arithmetic with the semantics the dashboard formulas rely on.

A blank (NULL) aggregate is not zero: adding a blank to a value gives the value, dividing
through ``safe_divide`` returns an alternate for a zero or blank denominator, and the plain
``raw_divide`` gives signed infinity or NaN instead of raising. Money is summed as decimal and
only turned into a double at the division.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from vitrine.sources.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_add(a, b) -> Column:
    """``a + b`` where a NULL side counts as absent; NULL only when both are NULL."""
    a, b = _col(a), _col(b)
    return F.coalesce(a + b, a, b)


def money(c) -> Column:
    """Cast to the star's exact money type."""
    return _col(c).cast(MONEY)


def revenue_of(price="price", freight="freight_value") -> Column:
    """Aggregate: sum of non-NULL prices plus sum of non-NULL freight, NULL when both are empty."""
    return money(blank_add(F.sum(_col(price)), F.sum(_col(freight))))


def safe_divide(numerator, denominator, alternate=None) -> Column:
    """``DIVIDE``: the quotient as a double, or ``alternate`` for a zero or NULL denominator."""
    n, d = _col(numerator), _col(denominator)
    alt = F.lit(alternate).cast("double") if not isinstance(alternate, Column) else alternate
    return F.when(d.isNull() | (d == 0), alt).otherwise(n.cast("double") / d.cast("double"))


def raw_divide(numerator, denominator) -> Column:
    """Plain ``/``: NULL numerator gives NULL; a zero or NULL denominator gives signed
    infinity, or NaN for a zero numerator."""
    n, d = _col(numerator).cast("double"), _col(denominator).cast("double")
    inf = F.lit(float("inf"))
    return (F.when(n.isNull(), F.lit(None).cast("double"))
            .when(d.isNull() | (d == 0),
                  F.when(n > 0, inf).when(n < 0, -inf).otherwise(F.lit(float("nan"))))
            .otherwise(n / d))


def null_if_zero(c) -> Column:
    """A count over no rows is blank."""
    return F.nullif(_col(c), F.lit(0))


def count_distinct_with_null(c) -> Column:
    """Exact distinct count where NULL counts as one value."""
    return F.count_distinct(F.struct(_col(c)))


def share_of_total(value, partition: list | None = None) -> Column:
    """``value`` over its sum across already aggregated rows (or within ``partition``). Use it
    on aggregated rows only: without a partition the window gathers all rows in one task."""
    w = Window.partitionBy(*(partition or []))
    return safe_divide(value, F.sum(_col(value)).over(w))
