"""Column expressions for cleaning raw text, codes and dates.

All are built-in Spark functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def squash_spaces(c) -> Column:
    """Strip, then make every inner run of white space one space; NULL when nothing remains."""
    return F.nullif(F.regexp_replace(strip(c), r"\s+", " "), F.lit(""))


def lower_code(c) -> Column:
    """Strip and lower-case a code; empty becomes NULL."""
    return F.nullif(F.lower(strip(c)), F.lit(""))


def upper_code(c) -> Column:
    """Strip and upper-case a code such as a state; empty becomes NULL."""
    return F.nullif(F.upper(strip(c)), F.lit(""))


def clean_name(c) -> Column:
    """A place name: white space squashed, Unicode lower case, accents kept; empty is NULL."""
    return F.lower(squash_spaces(c))


def zip_prefix(c) -> Column:
    """Five-digit postal prefix: digits only, left-padded with zeros when shorter."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) < 5, F.lpad(digits, 5, "0")).otherwise(digits)


def padded_code(c) -> Column:
    """Strip a code and left-pad it with zeros to five characters; empty becomes NULL."""
    code = F.nullif(strip(c), F.lit(""))
    return F.when(F.length(code) < 5, F.lpad(code, 5, "0")).otherwise(code)


def year_month(c) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def iso_weekday(c) -> Column:
    """Monday 1 to Sunday 7."""
    return ((F.dayofweek(_col(c)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def hours_between(start, end) -> Column:
    """Fractional hours on the clock from ``start`` to ``end`` (local timestamps), exact to the
    microsecond and the same in every session time zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")
    return seconds.cast("double") / F.lit(3_600.0)


def day_count(start_date, end_date) -> Column:
    """Calendar days from ``start_date`` to ``end_date``."""
    return F.datediff(F.to_date(_col(end_date)), F.to_date(_col(start_date)))


def delivery_days(purchase_ts, delivered_ts) -> Column:
    """Calendar days from purchase to delivery; NULL if undelivered or delivered before purchase."""
    p, d = _col(purchase_ts), _col(delivered_ts)
    return F.when(d >= p, day_count(p, d)).cast("int")
