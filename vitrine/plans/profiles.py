"""Cleaned copies of the raw extracts, and profiles of text and fact columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.cleaning import EXTRACT_RULES, clean_table, cleaning_changes, deduplicate
from vitrine.operators.star import Star, quarantined_orders
from vitrine.plans.base import star_job
from vitrine.plans.refresh import ORDER_FACT_COLUMNS, store_tables
from vitrine.plans.sql_fragments import CTES
from vitrine.sources.extracts import as_extracts
from vitrine.sources.schemas import EXTRACT_SCHEMAS


def clean_raw_extracts(spark: SparkSession, source) -> DataFrame:
    """Store cleaned copies of the seven growing extracts, each row once, with order snapshots that
    lack an id in a table of their own. Returns what the cleaning changed, per text column."""
    x = as_extracts(spark, source)
    tables = {name: deduplicate(clean_table(getattr(x, name), EXTRACT_SCHEMAS[name], rules=rules,
                                            required=["order_id"] if name == "shop_orders" else []))
              for name, rules in EXTRACT_RULES.items()}
    tables["quarantine_orders"] = quarantined_orders(x.shop_orders)
    tables["changes"] = reduce(DataFrame.unionByName, [
        cleaning_changes(getattr(x, name), rules).select(F.lit(name).alias("table_name"), "*")
        for name, rules in EXTRACT_RULES.items() if rules])
    return store_tables(spark, "clean_extracts", tables)["changes"]


def _changes_sql() -> str:
    strip, squash = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')", r"regexp_replace(regexp_replace({0}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')"
    zip_code = f"CASE WHEN length({strip}) BETWEEN 1 AND 4 THEN lpad({strip}, 5, '0') ELSE {strip} END"
    columns = [("shop_orders", "order_status", f"lower({strip})"), ("order_payments", "payment_type", f"lower({strip})"),
               ("products", "product_category_name", f"lower({strip})"), ("buyers", "customer_city", f"lower({squash})"),
               ("sellers", "seller_city", f"lower({squash})"), ("buyers", "customer_state", f"upper({strip})"),
               ("sellers", "seller_state", f"upper({strip})"), ("order_reviews", "review_comment_title", squash),
               ("order_reviews", "review_comment_message", squash), ("buyers", "customer_zip_code_prefix", zip_code),
               ("sellers", "seller_zip_code_prefix", zip_code)]
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE a IS DISTINCT FROM b) AS changed, "
        f"count(DISTINCT b) AS values_before, count(DISTINCT a) AS values_after "
        f"FROM (SELECT {c} AS b, nullif({rule.format(c)}, '') AS a FROM (SELECT DISTINCT * FROM {t}))" for t, c, rule in columns)


CLEAN_RAW_EXTRACTS_SQL = _changes_sql()

#: The number columns among the facts' columns; all others have no total.
NUMBERS = ("order_item_id", "payment_sequential", "payment_installments", "payment_value", "price", "freight_value",
           "review_score", "delivery_days")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, filled rows, exact distinct values (NULL is one) and, for number
    columns, sum and mean.

    The columns become rows of (name, value), counted per value. So a distinct count needs no copy of
    the whole table, and a value that fills much of a column is one row in the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    number = F.when(F.col("column_name").isin(*NUMBERS), F.col("value")).try_cast("decimal(18,2)")
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count(F.lit(1)).alias("distinct_values"), F.sum(number * F.col("n").cast("decimal(18,0)")).cast("decimal(28,2)").alias("total"))


@star_job
def profile_fact_columns(star: Star) -> DataFrame:
    """The profile of every column of the four facts. Columns of an empty fact have zero counts."""
    facts = {"f_orders": star.f_orders.select(*ORDER_FACT_COLUMNS), "f_items": star.f_items, "f_payments": star.f_payments,
             "f_reviews": star.f_reviews}
    found = reduce(DataFrame.unionByName, [column_profile(df).withColumn("table_name", F.lit(name)) for name, df in facts.items()])
    every = star.spark.createDataFrame([(name, c) for name, df in facts.items() for c in df.columns], "table_name string, column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "filled", "distinct_values")]
    return every.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *counts, "total", (F.col("total").cast("double") / F.nullif("filled", F.lit(0))).alias("average"))


def _profile_sql() -> str:
    facts = {"f_orders": ("(SELECT *, CASE WHEN delivered_ts IS NOT NULL THEN CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE) END AS is_late FROM cur)",
                          ORDER_FACT_COLUMNS),
             "f_items": ("(SELECT *, shipping_limit_date AS shipping_limit_ts FROM lines)",
                         ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_ts", "price", "freight_value")),
             "f_payments": ("pays", ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")),
             "f_reviews": (r"""(SELECT *, nullif(regexp_replace(regexp_replace(review_comment_title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS comment_title,
                nullif(regexp_replace(regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS comment_message,
                comment_message IS NOT NULL AS has_comment, CAST(review_creation_date AS DATE) AS created_date, review_answer_timestamp AS answer_ts FROM revs)""",
                           ("review_id", "order_id", "review_score", "comment_title", "comment_message", "has_comment", "created_date", "answer_ts"))}
    return CTES + " UNION ALL ".join(
        f"SELECT '{fact}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count({c}) AS filled, "
        f"count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS distinct_values, "
        + (f"CAST(sum({c}) AS DECIMAL(28,2)) AS total, CAST(sum({c}) AS DOUBLE) / count({c}) AS average" if c in NUMBERS else "NULL AS total, NULL AS average")
        + f" FROM {source}" for fact, (source, columns) in facts.items() for c in columns)


PROFILE_FACT_COLUMNS_SQL = _profile_sql()
