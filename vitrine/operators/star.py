"""The star schema: four facts and four dimensions built from the raw extracts.

Each builder is a lazy plan. Exact repeats are removed with aggregations that combine rows
map-side before any shuffle, so even a key whose copies make up a large share of a table
reaches the exchange as one row per task. The order fact keeps the latest snapshot per order
the same way, and dimensions deduplicate per key with aggregations rather than sort-based
windows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import money
from vitrine.functions.columns import (
    clean_name,
    delivery_days,
    iso_weekday,
    lower_code,
    squash_spaces,
    strip,
    upper_code,
    year_month,
    zip_prefix,
)
from vitrine.sources.extracts import Extracts

ORDER_SNAPSHOT_FIELDS = (
    "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def latest_snapshots(shop_orders: DataFrame) -> DataFrame:
    """Per non-NULL order_id, the snapshot row with the largest ``updated_at``.

    One aggregation, combined map-side, so all copies of an order leave a task as one row. Each
    column is its own aggregate: a job that reads three columns of the order fact scans only
    those. Rows arriving late in the file land where their ``updated_at`` puts them.
    """
    current = shop_orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("updated_at").alias("updated_at"),
        *(F.max_by(c, "updated_at").alias(c) for c in ORDER_SNAPSHOT_FIELDS))
    return current.where(F.col("updated_at").isNotNull())


def quarantined_orders(shop_orders: DataFrame) -> DataFrame:
    """Snapshot rows whose order_id is NULL, unchanged."""
    return shop_orders.where(F.col("order_id").isNull())


def build_orders(shop_orders: DataFrame) -> DataFrame:
    """Order fact: the current state of every order, with purchase date, delivery days and
    lateness. All statuses are kept; the status is stripped and lower-cased."""
    cur = latest_snapshots(shop_orders)
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return cur.select(
        "order_id",
        "customer_id",
        lower_code("order_status").alias("order_status"),
        F.col("order_purchase_timestamp").alias("purchase_ts"),
        F.col("order_approved_at").alias("approved_ts"),
        F.col("order_delivered_carrier_date").alias("carrier_ts"),
        delivered.alias("delivered_ts"),
        estimated.alias("estimated_ts"),
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        delivery_days("order_purchase_timestamp", delivered).alias("delivery_days"),
        F.when(delivered.isNotNull(), F.to_date(delivered) > F.to_date(estimated))
         .alias("is_late"),
        "updated_at",
    )


def build_items(order_lines: DataFrame) -> DataFrame:
    """Item fact: one row per (order_id, order_item_id); exact repeats count once."""
    return order_lines.dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_ts"),
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
    )


def build_payments(order_payments: DataFrame) -> DataFrame:
    """Payment fact: one row per (order_id, payment_sequential), type normalised."""
    return order_payments.dropDuplicates(["order_id", "payment_sequential"]).select(
        "order_id", "payment_sequential",
        lower_code("payment_type").alias("payment_type"),
        "payment_installments",
        money("payment_value").alias("payment_value"),
    )


def build_reviews(order_reviews: DataFrame) -> DataFrame:
    """Review fact: one row per (review_id, order_id); repeated ids and NULL scores kept."""
    message = squash_spaces("review_comment_message")
    return order_reviews.dropDuplicates(["review_id", "order_id"]).select(
        "review_id", "order_id", "review_score",
        squash_spaces("review_comment_title").alias("comment_title"),
        message.alias("comment_message"),
        message.isNotNull().alias("has_comment"),
        F.to_date("review_creation_date").alias("created_date"),
        F.col("review_answer_timestamp").alias("answer_ts"),
    )


def _regions(state_regions: DataFrame, state_col: str, region_col: str) -> DataFrame:
    # The state lookup is fixed at one row per state (27), so broadcasting it is bounded.
    return F.broadcast(state_regions.select(F.col("state_code").alias(state_col),
                                            F.col("region").alias(region_col)))


def build_customers(buyers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Customer dimension: one cleaned row per customer_id, with region.

    Rows of one customer_id that still differ after cleaning take, per column, the largest
    non-NULL value in code-point order.
    """
    cleaned = buyers.select(
        "customer_id", "customer_unique_id",
        zip_prefix("customer_zip_code_prefix").alias("zip_code_prefix"),
        clean_name("customer_city").alias("customer_city"),
        upper_code("customer_state").alias("customer_state"),
    )
    per_id = cleaned.groupBy("customer_id").agg(
        *(F.max(c).alias(c) for c in ("customer_unique_id", "zip_code_prefix", "customer_city",
                                      "customer_state")))
    return per_id.join(_regions(state_regions, "customer_state", "customer_region"),
                       "customer_state", "left").select(
        "customer_id", "customer_unique_id", "zip_code_prefix", "customer_city",
        "customer_state", "customer_region")


PRODUCT_MEASURES = ("product_name_length", "product_description_length", "product_photos_qty",
                    "product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm")


def build_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Product dimension: cleaned category, its English name and package data."""
    names = F.broadcast(category_names.select(
        F.col("product_category_name").alias("category"),
        F.col("product_category_name_english").alias("category_english")))
    base = products.dropDuplicates(["product_id"]).select(
        "product_id", lower_code("product_category_name").alias("category"), *PRODUCT_MEASURES)
    return base.join(names, "category", "left").select(
        "product_id", "category", "category_english", *PRODUCT_MEASURES)


def build_sellers(sellers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Seller dimension: cleaned city and state, with region; sellers without sales kept."""
    base = sellers.dropDuplicates(["seller_id"]).select(
        "seller_id",
        zip_prefix("seller_zip_code_prefix").alias("zip_code_prefix"),
        clean_name("seller_city").alias("seller_city"),
        F.upper(strip("seller_state")).alias("seller_state"),
    )
    return base.join(_regions(state_regions, "seller_state", "seller_region"),
                     "seller_state", "left").select(
        "seller_id", "zip_code_prefix", "seller_city", "seller_state", "seller_region")


def build_calendar(shop_orders: DataFrame) -> DataFrame:
    """Every day of the years the purchases span, with its date parts.

    The bounds come from one global min/max aggregate (a single row); the days are generated
    by ``sequence`` and ``explode``, a few thousand rows at most per century.
    """
    bounds = shop_orders.where(F.col("order_id").isNotNull()).agg(
        F.year(F.min("order_purchase_timestamp")).alias("y1"),
        F.year(F.max("order_purchase_timestamp")).alias("y2"))
    days = bounds.where(F.col("y1").isNotNull()).select(F.explode(F.sequence(
        F.make_date("y1", F.lit(1), F.lit(1)), F.make_date("y2", F.lit(12), F.lit(31)),
        F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        year_month(d).alias("year_month"),
        iso_weekday(d).alias("iso_weekday"),
        (F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
    )


class _StarTable:
    """A star table built from the extracts on first use and kept for the star's lifetime."""

    def __init__(self, build):
        self.build = build

    def __set_name__(self, owner, name):
        self.name = name

    def __get__(self, star, owner=None):
        if star is None:
            return self
        if self.name not in star._tables:
            star._tables[self.name] = self.build(star.raw)
        return star._tables[self.name]


class Star:
    """Four facts and four dimensions, plus the extracts they came from.

    Tables are lazy plans built on first access, so a job pays only for the tables it uses;
    tables given to the constructor (for example read back from storage) are used as they
    are. ``shared`` holds stored results of steps that several reports have in common.
    """

    f_orders = _StarTable(lambda x: build_orders(x.shop_orders))
    f_items = _StarTable(lambda x: build_items(x.order_lines))
    f_payments = _StarTable(lambda x: build_payments(x.order_payments))
    f_reviews = _StarTable(lambda x: build_reviews(x.order_reviews))
    d_customers = _StarTable(lambda x: build_customers(x.buyers, x.state_regions))
    d_products = _StarTable(lambda x: build_products(x.products, x.category_names))
    d_sellers = _StarTable(lambda x: build_sellers(x.sellers, x.state_regions))
    d_calendar = _StarTable(lambda x: build_calendar(x.shop_orders))

    def __init__(self, raw: Extracts | None = None, shared: dict[str, DataFrame] | None = None,
                 **tables: DataFrame):
        unknown = set(tables) - set(STAR_TABLES)
        if unknown:
            raise TypeError(f"not star tables: {sorted(unknown)}")
        if raw is None and set(tables) != set(STAR_TABLES):
            raise TypeError("a star without extracts needs all eight tables")
        self._raw = raw
        self._tables = dict(tables)
        self.shared = dict(shared or {})

    @property
    def raw(self) -> Extracts:
        """The extracts behind the star; stored and filtered stars have none."""
        if self._raw is None:
            raise ValueError("this needs the whole extracts, which a stored or filtered star lacks")
        return self._raw

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def sharing(self, results: dict[str, DataFrame]) -> Star:
        """This star with stored ``results`` for its reports to start from."""
        return Star(self._raw, results, **self.tables())

    @property
    def spark(self):
        return self._raw.spark if self._raw is not None else self.f_orders.sparkSession


STAR_TABLES = ("f_orders", "f_items", "f_payments", "f_reviews",
               "d_customers", "d_products", "d_sellers", "d_calendar")


def build_star(x: Extracts) -> Star:
    """The whole model as lazy plans over the extracts."""
    return Star(raw=x)
