"""Reconciliation and data-quality jobs over the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import blank_add, money
from vitrine.functions.columns import lower_code
from vitrine.operators.joins import order_line_totals
from vitrine.operators.star import Star
from vitrine.plans.base import star_job
from vitrine.plans.sql_fragments import CTES
from vitrine.session import output_root
from vitrine.sources.extracts import Extracts, as_extracts
from vitrine.sources.schemas import ORDER_STATUSES
from vitrine.sources.tables import publish_tables


@star_job
def orders_without_lines(star: Star) -> DataFrame:
    """Current orders with no item line: they count as orders but carry no revenue."""
    return (star.f_orders.join(star.raw.order_lines.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "purchase_ts"))


ORDERS_WITHOUT_LINES_SQL = CTES + """
SELECT order_id, order_status, purchase_ts FROM cur WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
"""


@star_job
def lines_without_orders(star: Star) -> DataFrame:
    """Item lines whose order is missing from the order snapshots, with their money."""
    return (star.f_items.join(star.f_orders.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value"))


LINES_WITHOUT_ORDERS_SQL = CTES + """
SELECT order_id, order_item_id, product_id, seller_id, CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
FROM lines WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
"""


@star_job
def payment_reconciliation(star: Star) -> DataFrame:
    """Current orders whose payments differ from their billed item revenue."""
    paid = star.f_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_sum"), F.count(F.lit(1)).alias("payments"))
    billed = order_line_totals(star).select(
        "order_id", blank_add("price_sum", "freight_sum").alias("billed_sum"), "lines")
    t = (star.f_orders.select("order_id").join(paid, "order_id", "left")
         .join(billed, "order_id", "left"))
    t = t.select("order_id",
                 money(F.coalesce("paid_sum", F.lit(0))).alias("paid"),
                 money(F.coalesce("billed_sum", F.lit(0))).alias("billed"),
                 F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                 F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    return t.where(F.col("paid") != F.col("billed")).select(
        "order_id", "paid", "billed", money(F.col("paid") - F.col("billed")).alias("difference"),
        "payments", "lines")


PAYMENT_RECONCILIATION_SQL = CTES + """
, p AS (SELECT order_id, sum(payment_value) s, count(*) n FROM pays GROUP BY 1),
b AS (SELECT order_id, coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) s, count(*) n FROM lines GROUP BY 1),
t AS (SELECT c.order_id, CAST(coalesce(p.s, 0) AS DECIMAL(18,2)) paid, CAST(coalesce(b.s, 0) AS DECIMAL(18,2)) billed,
             coalesce(p.n, 0) payments, coalesce(b.n, 0) lines
      FROM cur c LEFT JOIN p USING (order_id) LEFT JOIN b USING (order_id))
SELECT order_id, paid, billed, CAST(paid - billed AS DECIMAL(18,2)) AS difference, payments, lines FROM t WHERE paid <> billed
"""


def _found(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` occurs among ``keys[key]``."""
    present = keys.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    present = present.withColumn(flag, F.lit(True))
    joined = df.join(present, df[column] == present["_key"], "left").drop("_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def quality_report(x: Extracts) -> DataFrame:
    """One row per (table_name, rule): rows read and rows breaking the rule."""
    orders, buyers = x.shop_orders, x.buyers
    rules: dict[str, tuple[DataFrame, dict[str, F.Column]]] = {}
    status = lower_code("order_status")
    so = _found(orders, "customer_id", buyers, "customer_id", "_cust")
    rules["shop_orders"] = (so, {
        "orphan_customer": F.col("customer_id").isNotNull() & ~F.col("_cust"),
        "delivered_before_purchase":
            F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
        "unknown_status": status.isNull() | ~status.isin(*ORDER_STATUSES),
    })
    ol = _found(x.order_lines, "order_id", orders, "order_id", "_ord")
    ol = _found(ol, "product_id", x.products, "product_id", "_prod")
    ol = _found(ol, "seller_id", x.sellers, "seller_id", "_sell")
    rules["order_lines"] = (ol, {
        "orphan_order": F.col("order_id").isNotNull() & ~F.col("_ord"),
        "orphan_product": F.col("product_id").isNotNull() & ~F.col("_prod"),
        "orphan_seller": F.col("seller_id").isNotNull() & ~F.col("_sell"),
        "negative_money": (F.col("price") < 0) | (F.col("freight_value") < 0),
    })
    op = _found(x.order_payments, "order_id", orders, "order_id", "_ord")
    rules["order_payments"] = (op, {
        "orphan_order": F.col("order_id").isNotNull() & ~F.col("_ord"),
        "negative_money": F.col("payment_value") < 0,
    })
    orv = _found(x.order_reviews, "order_id", orders, "order_id", "_ord")
    rules["order_reviews"] = (orv, {
        "orphan_order": F.col("order_id").isNotNull() & ~F.col("_ord"),
    })
    reports = []
    for name, raw in x.tables().items():
        flagged, extra = rules.get(name, (raw, {}))
        cols = raw.columns
        aggs = [F.count(F.lit(1)).alias("rows_read"),
                F.count(F.when(F.col(cols[0]).isNull(), F.lit(1))).alias("null_key"),
                (F.count(F.lit(1)) - F.count_distinct(F.struct(*cols))).alias("exact_repeat")]
        aggs += [F.count(F.when(cond, F.lit(1))).alias(rule) for rule, cond in extra.items()]
        counted = flagged.agg(*aggs)
        names = ["null_key", "exact_repeat", *extra]
        pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint")
                                   .alias("violations")) for r in names])
        reports.append(counted.select(F.lit(name).alias("table_name"), "rows_read",
                                      F.explode(pairs).alias("p"))
                       .select("table_name", "p.rule", "rows_read", "p.violations"))
    return reduce(DataFrame.unionByName, reports)


def load_validate_extracts(spark: SparkSession, source) -> DataFrame:
    """Read every extract under its declared schema (a mismatch stops the job), count rows
    breaking each data-quality rule, and publish the report as a table."""
    x = as_extracts(spark, source)
    report = quality_report(x)
    root = f"{output_root(spark)}/quality"
    stored = publish_tables(spark, root, {"extract_violations": report})
    return stored["extract_violations"].select("table_name", "rule", "rows_read", "violations")


LOAD_VALIDATE_EXTRACTS_SQL = r"""
WITH so AS (SELECT count(*) n, count(*) FILTER (WHERE order_id IS NULL) nk, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) rep,
                   count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) oc,
                   count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) dbp,
                   count(*) FILTER (WHERE lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) NOT IN ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved') OR order_status IS NULL) us
            FROM shop_orders),
ol AS (SELECT count(*) n, count(*) FILTER (WHERE order_id IS NULL) nk, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) rep,
              count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) oo,
              count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) op,
              count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) os,
              count(*) FILTER (WHERE price < 0 OR freight_value < 0) nm FROM order_lines),
op AS (SELECT count(*) n, count(*) FILTER (WHERE order_id IS NULL) nk, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) rep,
              count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) oo,
              count(*) FILTER (WHERE payment_value < 0) nm FROM order_payments),
orv AS (SELECT count(*) n, count(*) FILTER (WHERE review_id IS NULL) nk, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) rep,
               count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) oo FROM order_reviews),
simple AS (
  SELECT 'buyers' t, count(*) n, count(*) FILTER (WHERE customer_id IS NULL) nk, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) rep FROM buyers
  UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE product_id IS NULL), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) FROM products
  UNION ALL SELECT 'sellers', count(*), count(*) FILTER (WHERE seller_id IS NULL), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) FROM sellers
  UNION ALL SELECT 'category_names', count(*), count(*) FILTER (WHERE product_category_name IS NULL), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) FROM category_names
  UNION ALL SELECT 'state_regions', count(*), count(*) FILTER (WHERE state_code IS NULL), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM state_regions)) FROM state_regions)
SELECT 'shop_orders' AS table_name, r.rule, n AS rows_read, r.v AS violations FROM so,
  (VALUES ('null_key', 0), ('exact_repeat', 1), ('orphan_customer', 2), ('delivered_before_purchase', 3), ('unknown_status', 4)) r0(rule, i),
  LATERAL (SELECT r0.rule, CASE r0.i WHEN 0 THEN nk WHEN 1 THEN rep WHEN 2 THEN oc WHEN 3 THEN dbp ELSE us END AS v) r
UNION ALL
SELECT 'order_lines', r.rule, n, r.v FROM ol,
  (VALUES ('null_key', 0), ('exact_repeat', 1), ('orphan_order', 2), ('orphan_product', 3), ('orphan_seller', 4), ('negative_money', 5)) r0(rule, i),
  LATERAL (SELECT r0.rule, CASE r0.i WHEN 0 THEN nk WHEN 1 THEN rep WHEN 2 THEN oo WHEN 3 THEN op WHEN 4 THEN os ELSE nm END AS v) r
UNION ALL
SELECT 'order_payments', r.rule, n, r.v FROM op,
  (VALUES ('null_key', 0), ('exact_repeat', 1), ('orphan_order', 2), ('negative_money', 3)) r0(rule, i),
  LATERAL (SELECT r0.rule, CASE r0.i WHEN 0 THEN nk WHEN 1 THEN rep WHEN 2 THEN oo ELSE nm END AS v) r
UNION ALL
SELECT 'order_reviews', r.rule, n, r.v FROM orv,
  (VALUES ('null_key', 0), ('exact_repeat', 1), ('orphan_order', 2)) r0(rule, i),
  LATERAL (SELECT r0.rule, CASE r0.i WHEN 0 THEN nk WHEN 1 THEN rep ELSE oo END AS v) r
UNION ALL
SELECT t, 'null_key', n, nk FROM simple
UNION ALL
SELECT t, 'exact_repeat', n, rep FROM simple
"""
