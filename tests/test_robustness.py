"""Results that must not depend on the session's time zone or on a storage fault."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions.columns import hours_between
from vitrine.operators import corrections
from vitrine.operators.star import latest_snapshots


def test_hours_across_a_clock_change_are_clock_hours(spark):
    times = spark.sql("SELECT timestamp_ntz'2024-03-10 00:00:00' AS a, timestamp_ntz'2024-03-10 12:00:00' AS b")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        zoned = times.select(F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b"))
        for frame in (times, zoned):
            assert frame.select(hours_between("a", "b")).first()[0] == 12.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_storage_fault_half_way_through_a_batch_counts_nothing_twice(spark, tmp_path, monkeypatch):
    summary = corrections.Summary(str(tmp_path), "id", "ts", "state string", "n bigint")
    rows = spark.createDataFrame([(f"o{i}", dt.datetime(2024, 1, 1), "new", 1) for i in range(3)], "id string, ts timestamp_ntz, state string, n int")
    summary.apply(rows, 0)
    whole = corrections.append_batch

    def fails(frame, path, batch):
        if path.endswith("corrections"):
            raise TimeoutError("storage")
        whole(frame, path, batch)

    later = rows.where("id <> 'o0'").withColumns({"ts": F.lit(dt.datetime(2024, 2, 1)).cast("timestamp_ntz"), "state": F.lit("done")})
    with monkeypatch.context() as fault:
        fault.setattr(corrections, "append_batch", fails)
        with pytest.raises(TimeoutError):
            summary.apply(later, 1)
    summary.apply(later, 1)
    assert {r.state: r.n for r in summary.read(spark).collect()} == {"new": 1, "done": 2}


def test_a_heavily_copied_order_gives_its_latest_row(spark):
    names = ("customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date", "order_estimated_delivery_date")
    day = dt.datetime(2024, 1, 1)
    copies = spark.range(20_000).select(
        F.lit("hot").alias("order_id"), *[F.when(F.col("id") % 2 == 0, F.lit(n)).alias(n) for n in names],
        (F.lit(day) + F.make_dt_interval((F.col("id") % 3).cast("int"))).alias("updated_at"))
    final = copies.where("false").unionByName(copies).unionByName(
        copies.limit(1).withColumn("updated_at", F.lit(day + dt.timedelta(9))).withColumn("order_status", F.lit("last")))
    assert [r.order_status for r in latest_snapshots(final).collect()] == ["last"]
