"""Refresh jobs: building and storing the star schema, publishing the dashboard tables, and
merging later order snapshots into a stored order table.

Every job writes into a new folder, which readers see only once all its tables are written (see
``sources.tables``), so a rerun after a stop yields the same tables and a half-written run is
never visible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import blank_add, money
from vitrine.functions.columns import lower_code, year_month
from vitrine.operators.corrections import Summary
from vitrine.operators.joins import order_line_totals, with_periods
from vitrine.operators.star import (
    STAR_TABLES,
    Star,
    build_calendar,
    build_customers,
    build_items,
    build_orders,
    build_payments,
    build_products,
    build_reviews,
    build_sellers,
    build_star,
    latest_snapshots,
    quarantined_orders,
)
from vitrine.plans.dashboard import DASHBOARD_REPORTS, SHARED_STEPS
from vitrine.plans.sql_fragments import CTES
from vitrine.session import new_run_dir, output_root
from vitrine.sources.extracts import as_extracts
from vitrine.sources.schemas import SHOP_ORDERS
from vitrine.sources.tables import append_batch, publish_tables, read_batches

ORDER_FACT_COLUMNS = ("order_id", "customer_id", "order_status", "purchase_ts", "approved_ts",
                      "carrier_ts", "delivered_ts", "estimated_ts", "purchase_date",
                      "delivery_days", "is_late", "updated_at")


def store_tables(spark: SparkSession, dataset: str, tables: dict[str, DataFrame],
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Publish ``tables`` together as one set under the output root's ``dataset`` folder."""
    return publish_tables(spark, f"{output_root(spark)}/{dataset}", tables, partition_by)


def build_order_fact(spark: SparkSession, source) -> DataFrame:
    """Build and store the order fact (partitioned by purchase year) with the NULL-key rows in
    a quarantine table; return the stored fact."""
    x = as_extracts(spark, source)
    stored = store_tables(spark, "order_fact", {
        "f_orders": with_periods(build_orders(x.shop_orders), ["purchase_year"]),
        "quarantine_orders": quarantined_orders(x.shop_orders),
    }, {"f_orders": ["purchase_year"]})
    return stored["f_orders"].select(*ORDER_FACT_COLUMNS)


def _store_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    columns = df.columns
    return store_tables(spark, name, {name: df})[name].select(*columns)


def build_item_fact(spark: SparkSession, source) -> DataFrame:
    """Build and store the item fact: one row per sold item, money as exact decimals."""
    return _store_one(spark, "f_items", build_items(as_extracts(spark, source).order_lines))


def build_payment_fact(spark: SparkSession, source) -> DataFrame:
    """Build and store the payment fact: one row per payment, type normalised."""
    return _store_one(spark, "f_payments",
                      build_payments(as_extracts(spark, source).order_payments))


def build_review_fact(spark: SparkSession, source) -> DataFrame:
    """Build and store the review fact: one row per review of an order, comments cleaned."""
    return _store_one(spark, "f_reviews", build_reviews(as_extracts(spark, source).order_reviews))


def build_customer_dim(spark: SparkSession, source) -> DataFrame:
    """Build and store the customer dimension with city, state and region."""
    x = as_extracts(spark, source)
    return _store_one(spark, "d_customers", build_customers(x.buyers, x.state_regions))


def build_product_dim(spark: SparkSession, source) -> DataFrame:
    """Build and store the product dimension with category and English category name."""
    x = as_extracts(spark, source)
    return _store_one(spark, "d_products", build_products(x.products, x.category_names))


def build_seller_dim(spark: SparkSession, source) -> DataFrame:
    """Build and store the seller dimension with city, state and region."""
    x = as_extracts(spark, source)
    return _store_one(spark, "d_sellers", build_sellers(x.sellers, x.state_regions))


def build_calendar_dim(spark: SparkSession, source) -> DataFrame:
    """Build and store the calendar of every day of the purchase years."""
    return _store_one(spark, "d_calendar", build_calendar(as_extracts(spark, source).shop_orders))


BUILD_ORDER_FACT_SQL = CTES + r"""
SELECT order_id, customer_id, order_status, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts, purchase_date,
       CAST(delivery_days AS INTEGER) AS delivery_days,
       CASE WHEN delivered_ts IS NULL THEN NULL ELSE CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE) END AS is_late, updated_at
FROM cur
"""

BUILD_ITEM_FACT_SQL = """
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts,
       CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value FROM order_lines
"""

BUILD_PAYMENT_FACT_SQL = CTES + """
SELECT order_id, payment_sequential, payment_type, payment_installments, CAST(payment_value AS DECIMAL(18,2)) AS payment_value FROM pays
"""

BUILD_REVIEW_FACT_SQL = r"""
SELECT DISTINCT review_id, order_id, review_score,
       nullif(regexp_replace(regexp_replace(review_comment_title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS comment_title,
       nullif(regexp_replace(regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS comment_message,
       nullif(regexp_replace(regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') IS NOT NULL AS has_comment,
       CAST(review_creation_date AS DATE) AS created_date, review_answer_timestamp AS answer_ts
FROM order_reviews
"""

BUILD_CUSTOMER_DIM_SQL = r"""
WITH c AS (
  SELECT customer_id, customer_unique_id,
         CASE WHEN length(regexp_replace(customer_zip_code_prefix, '[^0-9]', '', 'g')) < 5
              THEN lpad(regexp_replace(customer_zip_code_prefix, '[^0-9]', '', 'g'), 5, '0')
              ELSE regexp_replace(customer_zip_code_prefix, '[^0-9]', '', 'g') END AS zip,
         nullif(lower(regexp_replace(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS city,
         nullif(upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')), '') AS state
  FROM buyers),
g AS (SELECT customer_id, max(customer_unique_id) u, max(zip) z, max(city) ci, max(state) st FROM c GROUP BY 1)
SELECT customer_id, u AS customer_unique_id, z AS zip_code_prefix, ci AS customer_city, st AS customer_state, r.region AS customer_region
FROM g LEFT JOIN state_regions r ON r.state_code = g.st
"""

BUILD_PRODUCT_DIM_SQL = r"""
WITH p AS (SELECT DISTINCT ON (product_id) * FROM products)
SELECT product_id, nullif(lower(regexp_replace(p.product_category_name, '^\s+|\s+$', '', 'g')), '') AS category,
       n.product_category_name_english AS category_english,
       product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM p LEFT JOIN category_names n ON n.product_category_name = nullif(lower(regexp_replace(p.product_category_name, '^\s+|\s+$', '', 'g')), '')
"""

BUILD_SELLER_DIM_SQL = r"""
WITH s AS (SELECT DISTINCT ON (seller_id) * FROM sellers)
SELECT seller_id,
       CASE WHEN length(regexp_replace(seller_zip_code_prefix, '[^0-9]', '', 'g')) < 5
            THEN lpad(regexp_replace(seller_zip_code_prefix, '[^0-9]', '', 'g'), 5, '0')
            ELSE regexp_replace(seller_zip_code_prefix, '[^0-9]', '', 'g') END AS zip_code_prefix,
       nullif(lower(regexp_replace(regexp_replace(seller_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS seller_city,
       upper(regexp_replace(seller_state, '^\s+|\s+$', '', 'g')) AS seller_state, r.region AS seller_region
FROM s LEFT JOIN state_regions r ON r.state_code = upper(regexp_replace(s.seller_state, '^\s+|\s+$', '', 'g'))
"""

BUILD_CALENDAR_DIM_SQL = """
WITH b AS (SELECT year(min(order_purchase_timestamp)) y1, year(max(order_purchase_timestamp)) y2 FROM shop_orders WHERE order_id IS NOT NULL),
d AS (SELECT CAST(g AS DATE) AS calendar_date FROM b, generate_series(make_date(y1, 1, 1), make_date(y2, 12, 31), INTERVAL 1 DAY) t(g))
SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, CAST(day(calendar_date) AS INTEGER) AS day,
       strftime(calendar_date, '%Y-%m') AS year_month, CAST(isodow(calendar_date) AS INTEGER) AS iso_weekday,
       isodow(calendar_date) IN (6, 7) AS is_weekend
FROM d
"""


def register_views(tables: "Star | dict[str, DataFrame]", prefix: str = "") -> None:
    """Make the star's tables queryable by name in Spark SQL (CTEs and windows included)."""
    items = tables.tables().items() if isinstance(tables, Star) else tables.items()
    for name, df in items:
        df.createOrReplaceTempView(f"{prefix}{name}")


def write_star(spark: SparkSession, star: Star, dataset: str = "star") -> dict[str, DataFrame]:
    """Store the eight star tables plus the order quarantine as one published set; the order
    fact is partitioned by purchase year, which stays a column of it. Returns the stored tables."""
    tables = dict(star.tables())
    tables["f_orders"] = with_periods(tables["f_orders"], ["purchase_year"])
    tables["quarantine_orders"] = quarantined_orders(star.raw.shop_orders)
    return store_tables(spark, dataset, tables, {"f_orders": ["purchase_year"]})


def run_pipeline(spark: SparkSession, source, store: bool = True) -> Star:
    """The whole refresh: read and check the extracts, clean them, build the star and, with
    ``store``, publish it. Returns the star backed by the stored files when stored."""
    x = as_extracts(spark, source)
    star = build_star(x)
    if not store:
        return star
    stored = write_star(spark, star)
    return Star(**{name: stored[name] for name in STAR_TABLES}, raw=x)


def refresh_star_schema(spark: SparkSession, source) -> DataFrame:
    """Run the refresh from raw extracts to the stored star, register the eight tables as SQL
    views, and report each table's stored row count and quarantined rows."""
    x = as_extracts(spark, source)
    stored = write_star(spark, build_star(x))
    register_views({name: stored[name] for name in STAR_TABLES})
    quarantined = stored["quarantine_orders"].agg(F.count(F.lit(1)).alias("q"))
    counts = [stored[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in STAR_TABLES]
    report = reduce(DataFrame.unionByName, counts).crossJoin(quarantined)
    return report.select("table_name", "row_count",
                         F.when(F.col("table_name") == "f_orders", F.col("q"))
                         .otherwise(F.lit(0)).cast("bigint").alias("quarantined"))


REFRESH_STAR_SCHEMA_SQL = """
SELECT 'f_orders' AS table_name, (SELECT count(DISTINCT order_id) FROM shop_orders) AS row_count, (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS quarantined
UNION ALL SELECT 'f_items', (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_lines)), 0
UNION ALL SELECT 'f_payments', (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)), 0
UNION ALL SELECT 'f_reviews', (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews)), 0
UNION ALL SELECT 'd_customers', (SELECT count(DISTINCT customer_id) FROM buyers), 0
UNION ALL SELECT 'd_products', (SELECT count(DISTINCT product_id) FROM products), 0
UNION ALL SELECT 'd_sellers', (SELECT count(DISTINCT seller_id) FROM sellers), 0
UNION ALL SELECT 'd_calendar', (SELECT date_diff('day', make_date(year(min(order_purchase_timestamp)), 1, 1), make_date(year(max(order_purchase_timestamp)), 12, 31)) + 1
                                FROM shop_orders WHERE order_id IS NOT NULL), 0
"""


def refresh_dashboard_tables(spark: SparkSession, source) -> DataFrame:
    """Recompute the eleven report tables of the three dashboard pages, publish them together
    once all are written, and report each table's page and row count.

    The reports are separate write jobs; they read the star stored once by the refresh, so
    the facts (latest snapshots, deduplicated lines) are built once rather than per report.
    So are the sums that several reports start from."""
    star = run_pipeline(spark, source)
    star = star.sharing(store_tables(spark, "dashboard_steps", {name: step(star) for name, step in SHARED_STEPS.items()}))
    reports = {name: job.on_star(star) for name, (_, job) in DASHBOARD_REPORTS.items()}
    stored = store_tables(spark, "dashboard", reports)
    counts = [stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("report_name"), F.lit(page).alias("page"), "row_count")
        for name, (page, _) in DASHBOARD_REPORTS.items()]
    return reduce(DataFrame.unionByName, counts)


def merge_order_snapshots(snapshots: DataFrame, path: str, batch: int) -> None:
    """Take order snapshots into the stored order table at ``path`` as batch number ``batch``. Only the
    newest snapshot of each order in the batch is stored; a repeated merge changes nothing."""
    append_batch(latest_snapshots(snapshots), path, batch)


def merged_orders(spark: SparkSession, path: str) -> DataFrame:
    """The order table at ``path`` after all merges: each order's snapshot with the largest
    ``updated_at``, whichever batch brought it."""
    return latest_snapshots(read_batches(spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SHOP_ORDERS)))


def incremental_order_merge(spark: SparkSession, source, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Store the orders snapshotted before ``cutoff``, then merge the later snapshots into the
    stored table; return the table."""
    orders = as_extracts(spark, source).shop_orders
    later = F.col("updated_at") >= F.to_timestamp_ntz(F.lit(cutoff))
    path = new_run_dir(spark, "order_merge")
    merge_order_snapshots(orders.where(~later), path, 0)
    merge_order_snapshots(orders.where(later), path, 1)
    return merged_orders(spark, path).select("order_id", lower_code("order_status").alias("order_status"), "updated_at",
                                             F.col("order_delivered_customer_date").alias("delivered_ts"))


INCREMENTAL_ORDER_MERGE_SQL = CTES + """
SELECT order_id, order_status, updated_at, delivered_ts FROM cur
"""


def incremental_sales_summary(spark: SparkSession, source,
                              cutoffs=("2024-01-01 00:00:00", "2024-07-01 00:00:00")) -> DataFrame:
    """Keep a stored summary of orders and revenue per purchase month and status current while order
    snapshots arrive in batches, split at ``cutoffs``. An order whose status changes moves from its
    old row to the new one; nothing else is computed again."""
    star = build_star(as_extracts(spark, source))
    root = new_run_dir(spark, "sales_summary")
    order_line_totals(star).select("order_id", money(blank_add("price_sum", "freight_sum")).alias("revenue")) \
        .write.parquet(f"{root}/order_revenue")
    worth = spark.read.schema("order_id string, revenue decimal(18,2)").parquet(f"{root}/order_revenue")
    summary = Summary(root, "order_id", "updated_at", "year_month string, order_status string", "orders bigint, revenue decimal(18,2)")
    bounds = [None, *[F.to_timestamp_ntz(F.lit(c)) for c in cutoffs], None]
    for batch, (since, before) in enumerate(zip(bounds, bounds[1:])):
        snapshots = star.raw.shop_orders
        snapshots = snapshots if since is None else snapshots.where(F.col("updated_at") >= since)
        snapshots = snapshots if before is None else snapshots.where(F.col("updated_at") < before)
        summary.apply(latest_snapshots(snapshots).join(worth, "order_id", "left").select(
            "order_id", "updated_at", year_month("order_purchase_timestamp").alias("year_month"),
            lower_code("order_status").alias("order_status"), F.lit(1).alias("orders"),
            F.coalesce("revenue", F.lit(0)).alias("revenue")), batch)
    return summary.read(spark).where("orders > 0")


INCREMENTAL_SALES_SUMMARY_SQL = CTES + """
, w AS (SELECT order_id, coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS worth FROM lines GROUP BY 1)
SELECT strftime(purchase_date, '%Y-%m') AS year_month, order_status, count(*) AS orders, CAST(coalesce(sum(worth), 0) AS DECIMAL(18,2)) AS revenue
FROM cur LEFT JOIN w USING (order_id) GROUP BY 1, 2
"""

DEFAULT_ANALYTICAL_SQL = """
WITH monthly AS (
  SELECT c.customer_region, c.customer_state, date_format(o.purchase_date, 'yyyy-MM') AS year_month,
         SUM(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS revenue,
         COUNT(DISTINCT o.order_id) AS orders
  FROM f_items i
  JOIN f_orders o ON o.order_id = i.order_id
  LEFT JOIN d_customers c ON c.customer_id = o.customer_id
  GROUP BY c.customer_region, c.customer_state, date_format(o.purchase_date, 'yyyy-MM')
)
SELECT customer_region, customer_state, year_month, revenue, orders,
       RANK() OVER (PARTITION BY customer_region, year_month ORDER BY revenue DESC) AS rank_in_region,
       SUM(revenue) OVER (PARTITION BY customer_state ORDER BY year_month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       try_divide(revenue, SUM(revenue) OVER (PARTITION BY customer_region, year_month)) AS share_of_region
FROM monthly
"""


def advanced_sql_on_views(spark: SparkSession, source, sql: str = DEFAULT_ANALYTICAL_SQL,
                          prefix: str = "") -> DataFrame:
    """Register the star's tables as views and answer analytical SQL over them. The default
    statement ranks buyer states within their region per month, with a running revenue
    total per state and each state's share of its region's month."""
    star = build_star(as_extracts(spark, source))
    register_views(star, prefix)
    return spark.sql(sql)
