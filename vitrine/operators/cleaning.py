"""Cleaning raw tables, and measuring what the cleaning changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vitrine.functions.columns import clean_name, lower_code, padded_code, squash_spaces, upper_code

Rules = dict[str, Callable[[Column], Column]]

#: How each text column of the raw extracts is cleaned. Ids stay as they are.
EXTRACT_RULES: dict[str, Rules] = {
    "shop_orders": {"order_status": lower_code},
    "order_lines": {},
    "order_payments": {"payment_type": lower_code},
    "order_reviews": {"review_comment_title": squash_spaces, "review_comment_message": squash_spaces},
    "buyers": {"customer_zip_code_prefix": padded_code, "customer_city": clean_name, "customer_state": upper_code},
    "products": {"product_category_name": lower_code},
    "sellers": {"seller_zip_code_prefix": padded_code, "seller_city": clean_name, "seller_state": upper_code},
}


def clean_table(df: DataFrame, schema: StructType, required=(), upper=(), lower=(), rules: Rules | None = None) -> DataFrame:
    """The columns of ``schema``, cleaned, without the rows that miss a ``required`` column.

    By default text loses surrounding and repeated white space, ``upper`` and ``lower`` columns take
    that case, other columns are cast to their type, and empty or malformed values become NULL.
    With ``rules``, the columns they name are cleaned by them and the others stay unchanged.
    """
    def cleaned(field) -> Column:
        c = F.col(field.name)
        if rules is not None:
            return rules[field.name](c) if field.name in rules else c
        if not isinstance(field.dataType, StringType):
            return squash_spaces(c.cast("string")).try_cast(field.dataType)
        text = squash_spaces(c)
        return F.upper(text) if field.name in upper else F.lower(text) if field.name in lower else text

    out = df.select(*[cleaned(f).alias(f.name) for f in schema.fields])
    return out.dropna(subset=list(required)) if required else out


def deduplicate(df: DataFrame, keys=None, order_by=None) -> DataFrame:
    """One row per ``keys`` (by default all columns): the one with the smallest ``order_by``, a column
    or a list of them, so the choice is the same in every run. Copies are combined before the
    shuffle, so a key that holds much of the table does no harm."""
    keys = [keys] if isinstance(keys, str) else list(keys or df.columns)
    if order_by is None:
        return df.dropDuplicates(keys)
    order = order_by if isinstance(order_by, (list, tuple)) else [order_by]
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.struct(*[F.col(c) if isinstance(c, str) else c for c in order], *rest))
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*").select(*df.columns)


def cleaning_changes(df: DataFrame, rules: Rules) -> DataFrame:
    """Per column that ``rules`` clean: ``row_count`` (distinct rows of ``df``), ``changed`` rows, and
    distinct values before and after. All columns are compared in one pass, as rows of their own."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("before"), rule(F.col(c)).alias("after"))
                      for c, rule in rules.items()])
    # Each distinct value becomes one row, so frequent values cost nothing in the shuffle.
    values = deduplicate(df).select(F.inline(pairs)).groupBy("column_name", "before", "after").agg(F.count(F.lit(1)).alias("n"))
    differs = ~F.col("before").eqNullSafe(F.col("after"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("changed"),
        F.count("before").alias("values_before"), F.count_distinct("after").alias("values_after"))
