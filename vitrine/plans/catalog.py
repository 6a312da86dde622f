"""Product, category, seller and payment analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import money, revenue_of, safe_divide
from vitrine.operators.joins import attach_orders, category_bridge, enrich_items, items_with_products
from vitrine.operators.star import Star
from vitrine.plans.base import ranked_top, star_job
from vitrine.plans.orders import revenue_of_lines
from vitrine.plans.sql_fragments import CTES


def product_totals(star: Star, columns: tuple[str, ...]) -> DataFrame:
    """Lines, priced lines, price and freight per product, with product ``columns``. A popular
    product is a single row before it meets the product dimension."""
    per_product = star.f_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("price").alias("priced_lines"),
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value"))
    return per_product.join(star.d_products.select("product_id", *columns), "product_id", "left")


@star_job
def average_price_by_category(star: Star) -> DataFrame:
    """Item lines, priced lines and mean price per product category, NULL category included."""
    priced = F.sum("priced_lines")
    return product_totals(star, ("category",)).groupBy("category").agg(
        F.sum("lines").alias("lines"),
        priced.alias("priced_lines"),
        safe_divide(F.sum("price"), priced).alias("average_price"))


AVERAGE_PRICE_BY_CATEGORY_SQL = CTES + """
SELECT p.category, count(*) AS lines, count(l.price) AS priced_lines, avg(CAST(l.price AS DOUBLE)) AS average_price
FROM lines l LEFT JOIN prod p USING (product_id) GROUP BY 1
"""


@star_job
def revenue_by_english_category(star: Star) -> DataFrame:
    """Revenue and lines per category under its English name; untranslated categories keep
    their own code."""
    t = product_totals(star, ("category", "category_english"))
    label = F.coalesce("category_english", "category")
    return t.groupBy(label.alias("category_label")).agg(
        F.max(F.col("category_english").isNotNull()).alias("translated"),
        revenue_of_lines().alias("revenue"),
        F.sum("lines").alias("lines"))


REVENUE_BY_ENGLISH_CATEGORY_SQL = CTES + """
, t AS (SELECT coalesce(n.product_category_name_english, p.category) AS label, n.product_category_name_english IS NOT NULL AS tr, l.price, l.freight_value
        FROM lines l LEFT JOIN prod p USING (product_id) LEFT JOIN category_names n ON n.product_category_name = p.category)
SELECT label AS category_label, bool_or(tr) AS translated,
       CAST(coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS DECIMAL(18,2)) AS revenue, count(*) AS lines
FROM t GROUP BY 1
"""


@star_job
def top_products_by_revenue(star: Star, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest revenue, with category, items and sellers."""
    lines = star.f_items.where(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(
        revenue_of_lines().alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"))
    top = ranked_top(per_product, n, [F.desc_nulls_last("revenue"), F.desc("items"),
                                      F.asc("product_id")])
    products = star.d_products.select("product_id", "category")
    return top.join(products, "product_id", "left").select(
        "position", "product_id", "category", "revenue", "items", "sellers")


TOP_PRODUCTS_BY_REVENUE_SQL = CTES + """
, t AS (SELECT product_id, CAST(coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value)) AS DECIMAL(18,2)) AS revenue,
               count(*) AS items, count(DISTINCT seller_id) AS sellers FROM lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, items DESC, product_id) AS INTEGER) AS position,
       t.product_id, p.category, revenue, items, sellers
FROM t LEFT JOIN prod p USING (product_id) ORDER BY position LIMIT 20
"""


@star_job
def category_order_bridge(star: Star) -> DataFrame:
    """Each order mapped to the distinct categories among its lines, with lines and revenue."""
    return category_bridge(star).select("order_id", "category", "lines", "category_revenue")


CATEGORY_ORDER_BRIDGE_SQL = CTES + """
SELECT l.order_id, p.category, count(*) AS lines,
       CAST(coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS DECIMAL(18,2)) AS category_revenue
FROM lines l LEFT JOIN prod p USING (product_id) GROUP BY 1, 2
"""


@star_job
def category_pair_affinity(star: Star) -> DataFrame:
    """Support, confidence and lift of every pair of categories bought in one order.

    Orders are first reduced to their sorted set of categories, and identical sets are
    counted together, so a popular basket shape is one weighted row whatever its number of
    orders. Pairs are then formed once per distinct set; their number per set is bounded by
    the size of the category catalogue, not by the data.
    """
    bridge = category_bridge(star).where(F.col("category").isNotNull()).select(
        "order_id", "category")
    baskets = bridge.groupBy("order_id").agg(
        F.array_sort(F.collect_list("category")).alias("basket"))
    shapes = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("weight"))
    n_baskets = shapes.agg(F.sum("weight").alias("n"))
    singles = shapes.select(F.explode("basket").alias("category"), "weight").groupBy(
        "category").agg(F.sum("weight").alias("baskets"))
    a = shapes.select("weight", "basket", F.posexplode("basket").alias("i", "category_a"))
    pairs = a.select("weight", "i", "category_a",
                     F.posexplode("basket").alias("j", "category_b")).where("i < j")
    together = pairs.groupBy("category_a", "category_b").agg(
        F.sum("weight").alias("together"))
    sa = singles.select(F.col("category").alias("category_a"), F.col("baskets").alias("na"))
    sb = singles.select(F.col("category").alias("category_b"), F.col("baskets").alias("nb"))
    t = together.join(sa, "category_a").join(sb, "category_b").crossJoin(n_baskets)
    support = F.col("together") / F.col("n")
    return t.select(
        "category_a", "category_b", "together", support.alias("support"),
        (F.col("together") / F.col("na")).alias("confidence_a_b"),
        (F.col("together") / F.col("nb")).alias("confidence_b_a"),
        (support / ((F.col("na") / F.col("n")) * (F.col("nb") / F.col("n")))).alias("lift"))


CATEGORY_PAIR_AFFINITY_SQL = CTES + """
, b AS (SELECT DISTINCT l.order_id, p.category FROM lines l JOIN prod p USING (product_id) WHERE p.category IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT category, count(*) AS c FROM b GROUP BY 1),
t AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category GROUP BY 1, 2)
SELECT t.category_a, t.category_b, t.together, t.together / n.n AS support,
       t.together / sa.c AS confidence_a_b, t.together / sb.c AS confidence_b_a,
       (t.together / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM t JOIN s sa ON sa.category = t.category_a JOIN s sb ON sb.category = t.category_b, n
"""


@star_job
def freight_by_seller_state(star: Star) -> DataFrame:
    """Total freight and item lines per seller state."""
    # Lines are reduced per seller first; a seller holding a large share of lines is then a
    # single row before it meets the seller dimension.
    per_seller = star.f_items.groupBy("seller_id").agg(
        F.sum("freight_value").alias("freight"), F.count(F.lit(1)).alias("lines"))
    sellers = star.d_sellers.select("seller_id", "seller_state")
    return per_seller.join(sellers, "seller_id", "left").groupBy("seller_state").agg(
        money(F.sum("freight")).alias("freight"), F.sum("lines").alias("lines"))


FREIGHT_BY_SELLER_STATE_SQL = CTES + """
SELECT s.seller_state, CAST(sum(l.freight_value) AS DECIMAL(18,2)) AS freight, count(*) AS lines
FROM lines l LEFT JOIN sell s USING (seller_id) GROUP BY 1
"""


@star_job
def installment_profile_by_payment_type(star: Star) -> DataFrame:
    """Per payment type: payments, mean and largest installments, share paid at once, and
    mean value."""
    p = star.f_payments
    return p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("payment_installments").alias("average_installments"),
        F.max("payment_installments").alias("max_installments"),
        safe_divide(F.count(F.when(F.col("payment_installments") <= 1, F.lit(1))),
                    F.count(F.lit(1))).alias("single_share"),
        F.avg(F.col("payment_value").cast("double")).alias("average_value"))


INSTALLMENT_PROFILE_BY_PAYMENT_TYPE_SQL = CTES + """
SELECT payment_type, count(*) AS payments, avg(payment_installments) AS average_installments,
       max(payment_installments) AS max_installments,
       count(*) FILTER (WHERE payment_installments <= 1) / count(*) AS single_share,
       avg(CAST(payment_value AS DOUBLE)) AS average_value
FROM pays GROUP BY 1
"""


@star_job
def enrich_items_wide(star: Star) -> DataFrame:
    """Every item line with order, buyer, product and seller attributes, one row per line."""
    return enrich_items(star)


ENRICH_ITEMS_WIDE_SQL = CTES + """
SELECT l.order_id, l.order_item_id, b.order_status, b.purchase_date, b.customer_state, b.customer_region,
       p.category, s.seller_state, CAST(l.price AS DECIMAL(18,2)) AS price, CAST(l.freight_value AS DECIMAL(18,2)) AS freight_value
FROM lines l LEFT JOIN cur_b b USING (order_id) LEFT JOIN prod p USING (product_id) LEFT JOIN sell s USING (seller_id)
"""


@star_job
def basket_size_distribution(star: Star) -> DataFrame:
    """Current orders by basket size: number of item lines (0 without lines) and of distinct
    product categories, with orders, revenue and revenue per order."""
    per_order = items_with_products(star).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("category").alias("categories"),
        revenue_of_lines().alias("revenue"))
    orders = star.f_orders.select("order_id").join(per_order, "order_id", "left")
    sized = orders.select(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                          F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
                          "revenue")
    return sized.groupBy("lines", "categories").agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("revenue")).alias("revenue"),
        F.avg(F.coalesce(F.col("revenue"), F.lit(0)).cast("double")).alias("revenue_per_order"))


BASKET_SIZE_DISTRIBUTION_SQL = CTES + """
, b AS (SELECT l.order_id, count(*) AS n, count(DISTINCT p.category) AS k,
               coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS rev
        FROM lines l LEFT JOIN prod p USING (product_id) GROUP BY 1),
o AS (SELECT coalesce(b.n, 0) AS lines, coalesce(b.k, 0) AS categories, b.rev FROM cur c LEFT JOIN b USING (order_id))
SELECT lines, categories, count(*) AS orders, CAST(sum(rev) AS DECIMAL(18,2)) AS revenue, avg(CAST(coalesce(rev, 0) AS DOUBLE)) AS revenue_per_order
FROM o GROUP BY 1, 2
"""


@star_job
def revenue_change_drivers(star: Star) -> DataFrame:
    """Each category's revenue change on the previous year, split into the effects of the number of
    items sold (at an unchanged mix), of the mix of categories, and of the price per item."""
    sold = attach_orders(star.f_items, star, ("purchase_year",), "inner") \
        .join(star.d_products.select("product_id", "category"), "product_id", "left").groupBy("purchase_year", "category").agg(
        revenue_of().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    # Every row counts for its own year and as the year before the next.
    sides = F.array(F.struct(F.col("purchase_year").alias("year"), F.lit(0).alias("ago")),
                    F.struct((F.col("purchase_year") + 1).alias("year"), F.lit(1).alias("ago")))

    def of(column: str, ago: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("ago") == ago, F.col(column))), F.lit(0))

    years = sold.select("category", "revenue", "lines", F.inline(sides)).groupBy("year", "category").agg(
        money(of("revenue", 0)).alias("revenue"), money(of("revenue", 1)).alias("previous_revenue"),
        of("lines", 0).alias("lines"), of("lines", 1).alias("previous_lines"))
    all_of_year = Window.partitionBy("year")
    t = years.withColumn("all_lines", F.sum("lines").over(all_of_year)).withColumn("all_previous", F.sum("previous_lines").over(all_of_year)) \
        .where("all_lines > 0 AND all_previous > 0")
    now, before = F.col("revenue").cast("double"), F.col("previous_revenue").cast("double")
    volume = before * (F.col("all_lines") / F.col("all_previous") - 1)
    price = F.when(F.col("previous_lines") == 0, 0.0).otherwise(now - F.col("lines") * before / F.nullif("previous_lines", F.lit(0)))
    return t.select(F.col("year").alias("purchase_year"), "category", "revenue", "previous_revenue", F.round(volume, 6).alias("volume_effect"),
                    F.round(now - before - volume - price, 6).alias("mix_effect"), F.round(price, 6).alias("price_effect"))


REVENUE_CHANGE_DRIVERS_SQL = CTES + """
, s AS (SELECT CAST(year(c.purchase_date) AS INTEGER) AS y, p.category, CAST(coalesce(sum(price) + sum(freight_value), sum(price), sum(freight_value), 0) AS DOUBLE) AS r, count(*) AS n
        FROM lines JOIN cur c USING (order_id) LEFT JOIN prod p USING (product_id) GROUP BY 1, 2),
t AS (SELECT y, sum(n) AS n FROM s GROUP BY 1),
k AS (SELECT y, category FROM s UNION SELECT y + 1, category FROM s),
j AS (SELECT k.y, k.category, coalesce(a.r, 0) AS r, coalesce(b.r, 0) AS r0, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS n0, ta.n AS tn, tb.n AS tn0
      FROM k JOIN t ta ON ta.y = k.y JOIN t tb ON tb.y = k.y - 1
      LEFT JOIN s a ON a.y = k.y AND a.category IS NOT DISTINCT FROM k.category
      LEFT JOIN s b ON b.y = k.y - 1 AND b.category IS NOT DISTINCT FROM k.category),
e AS (SELECT *, r0 * (tn / tn0 - 1) AS v, CASE WHEN n0 = 0 THEN 0 ELSE r - n * r0 / n0 END AS p FROM j)
SELECT CAST(y AS INTEGER) AS purchase_year, category, CAST(r AS DECIMAL(18,2)) AS revenue, CAST(r0 AS DECIMAL(18,2)) AS previous_revenue,
       round(v, 6) AS volume_effect, round(r - r0 - v - p, 6) AS mix_effect, round(p, 6) AS price_effect FROM e
"""


@star_job
def payment_value_by_category(star: Star) -> DataFrame:
    """Which payment types pay for which categories: every payment is split over the lines of its
    order by their worth, or evenly if they are worth nothing. Payments of orders without lines
    go to the NULL category."""
    worth = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    held = items_with_products(star).groupBy("order_id", "category").agg(F.sum(worth).alias("worth"), F.count(F.lit(1)).alias("lines"))
    order = Window.partitionBy("order_id")
    all_worth = F.sum("worth").over(order)
    parts = held.select("order_id", "category", F.when(all_worth == 0, F.col("lines") / F.sum("lines").over(order))
                        .otherwise(F.col("worth").cast("double") / F.nullif(all_worth.cast("double"), F.lit(0.0))).alias("part"))
    paid = star.f_payments.groupBy("order_id", "payment_type").agg(F.sum("payment_value").cast("double").alias("value"))
    met = paid.join(parts, "order_id", "left").groupBy("payment_type", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("value") * F.coalesce("part", F.lit(1.0))).alias("paid_value"))
    return met.withColumn("share_of_category", safe_divide("paid_value", F.sum("paid_value").over(Window.partitionBy("category")), 0.0))


PAYMENT_VALUE_BY_CATEGORY_SQL = CTES + """
, li AS (SELECT l.order_id, p.category, CAST(coalesce(price, 0) + coalesce(freight_value, 0) AS DOUBLE) AS w FROM lines l LEFT JOIN prod p USING (product_id)),
o AS (SELECT order_id, sum(w) AS w, count(*) AS n FROM li GROUP BY 1),
x AS (SELECT pays.order_id, payment_type, category, CAST(payment_value AS DOUBLE) * CASE WHEN o.n IS NULL THEN 1 WHEN o.w = 0 THEN 1 / o.n ELSE li.w / o.w END AS v
      FROM pays LEFT JOIN o USING (order_id) LEFT JOIN li USING (order_id)),
t AS (SELECT payment_type, category, count(DISTINCT order_id) AS orders, sum(v) AS paid_value FROM x GROUP BY 1, 2)
SELECT *, CASE WHEN sum(paid_value) OVER (PARTITION BY category) = 0 THEN 0 ELSE paid_value / sum(paid_value) OVER (PARTITION BY category) END AS share_of_category FROM t
"""
