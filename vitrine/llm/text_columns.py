"""Column expressions for statistics of a text, computed inside one row.

A word is a run of characters other than the space and the ASCII controls 9 to 13. A null text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
REPEAT_WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where inner lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def visible_length(words_column: Column) -> Column:
    """Characters (code points) of a text outside white space, from its words."""
    return F.length(F.array_join(words_column, "")).cast("long")


def count_of(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    # Other characters go in whole stretches: several times faster than F.translate, which looks up each one.
    others = "".join(f"\\x{{{ord(c):x}}}" for c in characters)
    return F.length(F.regexp_replace(text, f"[^{others}]+", "")).cast("long")


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_items(items: Column) -> Column:
    """Items equal to an earlier one."""
    return let(items, lambda a: (F.size(a) - F.size(F.array_distinct(a))).cast("long"))


def repeated_words(words_column: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text.

    Each window is reduced to a 64-bit hash. Only a text with a repeated window pays for
    sorting its windows to find where the repeats stand.
    """
    def window_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))

    def places(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, i: (F.get(s, i + 1)["h"] == e["h"]).eqNullSafe(True)
                     | (F.get(s, i - 1)["h"] == e["h"]).eqNullSafe(True)),
            lambda e: e["at"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def within(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")) \
            .otherwise(let(places(windows), covered))

    hashed = F.transform(words_column, lambda w: F.xxhash64(w))
    return F.when(F.size(words_column) <= window, F.lit(0).cast("long")) \
        .otherwise(let(let(hashed, window_hashes), within))
