"""Streaming jobs stopped part-way and restarted from their checkpoint reach the same final
tables as one uninterrupted read, with no row counted twice."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import compare, duckdb_rows
from vitrine.streaming import jobs, live_dashboard


def _split_into_files(source: str, name: str, target: str, parts: int) -> list[str]:
    """Write extract ``name`` as ``parts`` files in file order, returned in arrival order."""
    table = pq.read_table(f"{source}/{name}.parquet")
    folder = f"{target}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = f"{target}/staged-{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def _arrive(path: str, folder: str) -> None:
    os.replace(path, f"{folder}/{os.path.basename(path)}")


@pytest.mark.parametrize("extracts", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,table", [
    ("stream_order_snapshot_upsert", "shop_orders"),
    ("stream_daily_order_intake", "shop_orders"),
    ("stream_daily_revenue", "order_lines"),
    ("stream_review_scores_by_day", "order_reviews"),
])
def test_restart_gives_the_same_result(spark, data_dir, tmp_path, extracts, name, table):
    small = f"{data_dir}/{extracts}"
    source = str(tmp_path / "source")
    os.makedirs(source)
    staged = _split_into_files(small, table, source, 4)
    if table == "order_lines":
        # The static side of the join: the order snapshots as a plain extract.
        pq.write_table(pq.read_table(f"{small}/shop_orders.parquet"),
                       f"{source}/shop_orders.parquet")
    folder = f"{source}/{table}.parquet"
    run = str(tmp_path / "run")
    job = getattr(jobs, name)
    for path in staged[:2]:
        _arrive(path, folder)
    job(spark, source, run_dir=run, max_files_per_trigger=1)
    for path in staged[2:]:
        _arrive(path, folder)
    df = job(spark, source, run_dir=run, max_files_per_trigger=1)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(small, getattr(jobs, f"{name.upper()}_SQL"))
    problems = compare(rows, df.columns, cols, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("extracts", ["sf0.001", "odd"])
def test_live_figures_are_right_whatever_arrives_first(spark, data_dir, tmp_path, extracts):
    given = f"{data_dir}/{extracts}"
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    os.makedirs(source)
    staged = {name: _split_into_files(given, name, source, 3) for name in ("shop_orders", "order_lines", "order_reviews")}

    def arrive(name, path):
        _arrive(path, f"{source}/{name}.parquet")

    # Lines come before any order, reviews last. A repeated file brings rows that have arrived before.
    for path in staged["order_lines"][:2] + staged["shop_orders"][:1]:
        arrive("order_lines" if "order_lines" in path else "shop_orders", path)
    pq.write_table(pq.read_table(f"{source}/shop_orders.parquet"), f"{source}/again.parquet")
    half = live_dashboard.stream_live_dashboard(spark, source, run_dir=run, max_files_per_trigger=1)
    assert half.count() > 0
    arrive("shop_orders", f"{source}/again.parquet")
    for name, paths in staged.items():
        for path in paths:
            if os.path.exists(path):
                arrive(name, path)
    df = live_dashboard.stream_live_dashboard(spark, source, run_dir=run, max_files_per_trigger=1)
    cols, expected = duckdb_rows(given, live_dashboard.STREAM_LIVE_DASHBOARD_SQL)
    problems = compare([tuple(r) for r in df.collect()], df.columns, cols, expected)
    assert not problems, "\n".join(problems)


def test_a_repeated_batch_changes_no_figure(spark, small, tmp_path):
    orders, lines, reviews = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("shop_orders", "order_lines", "order_reviews"))
    rows, root = live_dashboard.arrivals(orders, lines, reviews), str(tmp_path)
    live_dashboard.apply_arrivals(rows.where("order_id < '8'"), root, 0)
    live_dashboard.apply_arrivals(rows, root, 1)
    once = sorted(live_dashboard.read_figures(spark, root).collect())
    live_dashboard.apply_arrivals(rows, root, 1)
    live_dashboard.apply_arrivals(rows, root, 2)
    assert sorted(live_dashboard.read_figures(spark, root).collect()) == once
