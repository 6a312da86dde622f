"""Structured Streaming jobs over arriving extract files.

Each job reads its table as a file stream under the declared schema and keeps its progress in a
checkpoint. Every micro-batch is added to stored Parquet tables under its number, and results count a
batch once however often it was written, so a job stopped at any point and restarted from its
checkpoint neither loses nor counts any row twice.

No watermark drops late rows: a snapshot can arrive days after newer ones. Where Spark keeps state
(the line and review keys seen), the RocksDB state store provider holds it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.arithmetic import blank_add, money, safe_divide
from vitrine.functions.columns import lower_code
from vitrine.operators.corrections import Summary
from vitrine.operators.star import latest_snapshots
from vitrine.session import new_run_dir
from vitrine.sources.extracts import ingest_table
from vitrine.sources.schemas import ORDER_LINES, ORDER_REVIEWS, SHOP_ORDERS
from vitrine.sources.tables import append_batch, read_batches


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``path`` (a folder or a glob) under ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def extract_stream_path(source_dir: str, name: str) -> str:
    """The stream path of extract ``name``: its file, or a folder of files, in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet*"


def run_to_end(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


# --- daily order intake --------------------------------------------------------------------


def stream_daily_order_intake(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Count orders and delivered orders per purchase day from the order snapshot stream, each order
    once, on the day of its current snapshot. A batch only corrects the days whose orders it
    changes. Restartable from ``run_dir``'s checkpoint."""
    run = run_dir or new_run_dir(spark, "stream_daily_order_intake")
    stream = read_stream(spark, extract_stream_path(source_dir, "shop_orders"), SHOP_ORDERS, max_files_per_trigger)
    rows = stream.select("order_id", "updated_at", F.to_date("order_purchase_timestamp").alias("purchase_date"),
                         F.lit(1).alias("orders"), lower_code("order_status").eqNullSafe("delivered").cast("int")
                         .alias("delivered_orders"))
    intake = Summary(f"{run}/out", "order_id", "updated_at", "purchase_date date", "orders bigint, delivered_orders bigint")
    run_to_end(rows.writeStream.foreachBatch(intake.apply), f"{run}/checkpoint")
    return intake.read(spark).where("orders > 0")


# --- daily revenue from streamed lines -----------------------------------------------------


def stream_daily_revenue(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order lines and keep the revenue of each order, then report it per purchase day. The day
    is looked up when reporting, so an order that arrives or changes after its lines still puts
    them on the right day. Restartable from ``run_dir``'s checkpoint."""
    run = run_dir or new_run_dir(spark, "stream_daily_revenue")
    lines = read_stream(spark, extract_stream_path(source_dir, "order_lines"), ORDER_LINES, max_files_per_trigger)

    def keep(batch: DataFrame, number: int) -> None:
        append_batch(batch.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("lines"), money(F.sum("price")).alias("price"),
            money(F.sum("freight_value")).alias("freight_value")), f"{run}/out", number)

    run_to_end(lines.dropDuplicates(["order_id", "order_item_id"]).writeStream.foreachBatch(keep), f"{run}/checkpoint")
    kept = read_batches(spark, f"{run}/out", "order_id string, lines bigint, price decimal(18,2), freight_value decimal(18,2)")
    orders = ingest_table(spark, f"{source_dir.rstrip('/')}/shop_orders.parquet", SHOP_ORDERS)
    days = latest_snapshots(orders).select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    return kept.dropDuplicates(["batch", "order_id"]).join(days, "order_id", "left").groupBy("purchase_date").agg(
        F.sum("lines").alias("lines"), money(blank_add(F.sum("price"), F.sum("freight_value"))).alias("revenue"))


# --- review scores by survey day -----------------------------------------------------------


def review_scores_stream(reviews: DataFrame) -> DataFrame:
    """Streaming review rows (each (review_id, order_id) once) per creation day."""
    unique = reviews.dropDuplicates(["review_id", "order_id"])
    return unique.groupBy(F.window("review_creation_date", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("average_score"),
        F.count(F.when(F.col("review_score") >= 4, F.lit(1))).alias("positive"))


def stream_review_scores_by_day(spark: SparkSession, source_dir: str,
                                run_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per survey day: reviews, mean score and positive share, from the review stream."""
    run = run_dir or new_run_dir(spark, "stream_review_scores_by_day")
    reviews = read_stream(spark, extract_stream_path(source_dir, "order_reviews"), ORDER_REVIEWS, max_files_per_trigger)

    def publish(batch: DataFrame, number: int) -> None:
        append_batch(batch.select(F.to_date(F.col("w.start")).alias("created_date"), "reviews", "average_score",
                                  safe_divide("positive", "reviews", 0.0).alias("positive_rate")), f"{run}/out", number)

    run_to_end(review_scores_stream(reviews).writeStream.outputMode("complete").foreachBatch(publish), f"{run}/checkpoint")
    figures = ("reviews", "average_score", "positive_rate")
    published = read_batches(spark, f"{run}/out", "created_date date, reviews bigint, average_score double, positive_rate double")
    return published.groupBy("created_date").agg(*[F.max_by(c, "batch").alias(c) for c in figures])


# --- current-state upsert of order snapshots -----------------------------------------------


def stream_order_snapshot_upsert(spark: SparkSession, source_dir: str,
                                 run_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read order snapshots as a stream into a table of order states, with NULL-key rows in a
    quarantine table; return the current state per order and how many snapshots it had."""
    run = run_dir or new_run_dir(spark, "stream_order_snapshot_upsert")
    stream = read_stream(spark, extract_stream_path(source_dir, "shop_orders"), SHOP_ORDERS, max_files_per_trigger)
    quarantine = stream.where(F.col("order_id").isNull()).writeStream.format("parquet").option("path", f"{run}/quarantine")
    run_to_end(quarantine, f"{run}/checkpoint-quarantine")

    def upsert(batch: DataFrame, number: int) -> None:
        append_batch(batch.groupBy("order_id", "updated_at").agg(F.max("order_status").alias("order_status")),
                     f"{run}/out", number)

    keyed = stream.where(F.col("order_id").isNotNull()).select("order_id", lower_code("order_status").alias("order_status"), "updated_at")
    run_to_end(keyed.writeStream.foreachBatch(upsert), f"{run}/checkpoint")
    states = read_batches(spark, f"{run}/out", "order_id string, order_status string, updated_at timestamp_ntz")
    return states.groupBy("order_id", "updated_at").agg(F.max("order_status").alias("order_status")).groupBy("order_id").agg(
        F.max_by("order_status", "updated_at").alias("order_status"), F.max("updated_at").alias("updated_at"),
        F.count("updated_at").alias("snapshots"))


# --- reference SQL over the whole tables, the results the streams must reach ---------------

STREAM_DAILY_ORDER_INTAKE_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn
                            FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'delivered') AS delivered_orders
FROM cur GROUP BY 1
"""

STREAM_DAILY_REVENUE_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn
                            FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(c.order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS lines,
       CAST(coalesce(sum(l.price) + sum(l.freight_value), sum(l.price), sum(l.freight_value)) AS DECIMAL(18,2)) AS revenue
FROM l LEFT JOIN cur c USING (order_id) GROUP BY 1
"""

STREAM_ORDER_SNAPSHOT_UPSERT_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn
                            FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
n AS (SELECT order_id, count(DISTINCT updated_at) AS snapshots FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1)
SELECT order_id, nullif(lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')), '') AS order_status, updated_at, snapshots
FROM cur JOIN n USING (order_id)
"""

STREAM_REVIEW_SCORES_BY_DAY_SQL = r"""
WITH r AS (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews)
SELECT CAST(review_creation_date AS DATE) AS created_date, count(*) AS reviews, avg(review_score) AS average_score,
       count(*) FILTER (WHERE review_score >= 4) / count(*) AS positive_rate
FROM r GROUP BY 1
"""
