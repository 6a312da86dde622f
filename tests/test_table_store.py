"""Publishing sets of tables, tables that grow by batches, and summaries corrected by batches."""

from __future__ import annotations

from datetime import datetime as dt

import pytest

from vitrine.operators.corrections import Summary
from vitrine.operators.star import build_orders
from vitrine.plans.refresh import incremental_order_merge, merge_order_snapshots, merged_orders
from vitrine.sources.extracts import load_extracts
from vitrine.sources.tables import append_batch, publish_tables, read_batches, read_published


def test_a_set_is_visible_only_once_fully_published(spark, tmp_path):
    root = str(tmp_path / "set")
    publish_tables(spark, root, {"a": spark.range(3), "b": spark.range(5)})
    # A run that wrote a table but never published leaves the previous set in force.
    spark.range(100).write.parquet(f"{root}/run-99999999999999-stopped/a")
    assert read_published(spark, root, "a").count() == 3
    publish_tables(spark, root, {"a": spark.range(7), "b": spark.range(1)})
    assert read_published(spark, root, "a").count() == 7
    assert read_published(spark, root, "b").count() == 1


def test_nothing_published_is_an_error_and_no_batches_are_an_empty_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "none"), "a")
    assert read_batches(spark, str(tmp_path / "none"), "id bigint").count() == 0


def test_batches_without_rows_leave_a_readable_table(spark, tmp_path):
    path = str(tmp_path / "t")
    append_batch(spark.range(0), path, 0)
    assert read_batches(spark, path, "id bigint").count() == 0
    append_batch(spark.range(2), path, 1)
    assert sorted(map(tuple, read_batches(spark, path, "id bigint").collect())) == [(0, 1), (1, 1)]


def test_incremental_merge_equals_the_current_rows(spark, small):
    merged = incremental_order_merge(spark, small)
    current = build_orders(load_extracts(spark, small).shop_orders).select(
        "order_id", "order_status", "updated_at", "delivered_ts")
    assert merged.count() == current.count() == merged.select("order_id").distinct().count()
    assert merged.exceptAll(current).count() == 0


def test_a_repeated_merge_changes_nothing(spark, small, tmp_path):
    path = str(tmp_path / "orders")
    orders = load_extracts(spark, small).shop_orders
    merge_order_snapshots(orders, path, 0)
    before = sorted(map(repr, merged_orders(spark, path).collect()))
    merge_order_snapshots(orders, path, 0)
    merge_order_snapshots(orders, path, 1)
    assert sorted(map(repr, merged_orders(spark, path).collect())) == before


def test_a_summary_follows_moved_late_and_repeated_rows(spark, tmp_path):
    # Made-up orders moving between states of delivery.
    schema = "id string, ts timestamp_ntz, state string, n int, worth decimal(18,2)"
    batches = [[("a", dt(2024, 1, 1), "new", 1, 5), ("b", dt(2024, 1, 5), "new", 1, 7), (None, dt(2024, 1, 1), "new", 1, 9)],
               [("a", dt(2024, 2, 1), "done", 1, 6), ("b", dt(2023, 1, 1), "late", 1, 8), ("c", dt(2024, 1, 1), None, 1, None)],
               [("a", dt(2024, 2, 1), "done", 1, 6)]]
    summary = Summary(str(tmp_path / "s"), "id", "ts", "state string", "n bigint, worth decimal(18,2)")
    assert summary.read(spark).count() == 0
    for number, rows in enumerate(batches):
        for _ in range(2):  # every batch is applied twice
            summary.apply(spark.createDataFrame([(*r[:4], r[4]) for r in rows], schema.replace("decimal(18,2)", "int")), number)
    got = {r.state: (r.n, r.worth) for r in summary.read(spark).where("n > 0").collect()}
    assert got == {"done": (1, 6), "new": (1, 7), None: (1, None)}
    summary.apply(spark.createDataFrame(batches[0][:2], schema.replace("decimal(18,2)", "int")), 1)
    assert {r.state: (r.n, r.worth) for r in summary.read(spark).where("n > 0").collect()} == got
