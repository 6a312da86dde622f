"""The whole refresh: reading extracts in other formats, storing the star and reading it back."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_extracts
from vitrine.operators.measures import REVENUE, evaluate, slice_fact
from vitrine.operators.star import STAR_TABLES, build_star
from vitrine.plans.dashboard import DASHBOARD_REPORTS, SHARED_STEPS
from vitrine.plans.refresh import register_views, run_pipeline, store_tables
from vitrine.sources.extracts import SchemaMismatch, ingest_table, load_extracts
from vitrine.sources.schemas import ORDER_PAYMENTS


def test_stored_star_equals_the_lazy_star(spark, small):
    lazy = build_star(load_extracts(spark, small))
    stored = run_pipeline(spark, small)
    for name in STAR_TABLES:
        a, b = getattr(lazy, name), getattr(stored, name)
        rows_a = sorted(map(repr, map(tuple, a.collect())))
        rows_b = sorted(map(repr, map(tuple, b.select(*a.columns).collect())))
        assert rows_a == rows_b, name
    register_views(stored, prefix="t_")
    n = spark.sql("SELECT count(*) FROM t_f_orders o JOIN t_d_customers c USING (customer_id)")
    assert n.first()[0] <= stored.f_orders.count()


def test_csv_extracts_read_under_the_declared_schema(spark, small, tmp_path):
    path = str(tmp_path / "order_payments.csv")
    src = load_extracts(spark, small).order_payments
    src.coalesce(1).write.option("header", "true").csv(path)
    back = ingest_table(spark, path, ORDER_PAYMENTS, fmt="csv")
    assert back.schema == ORDER_PAYMENTS
    assert sorted(map(repr, map(tuple, back.collect()))) == \
        sorted(map(repr, map(tuple, src.collect())))


def test_year_filters_read_only_that_years_files(spark, small):
    stored = run_pipeline(spark, small)
    orders = slice_fact(stored, "orders", {"purchase_year": 2023})
    count = orders.count()
    assert count == build_star(load_extracts(spark, small)).f_orders.where(F.year("purchase_date") == 2023).count() > 0
    for frame in (orders, evaluate(stored, [REVENUE], by=["customer_region"], filters={"purchase_year": 2023})):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "purchase_year" in line]
        assert scans and all("PartitionFilters: []" not in line and "purchase_year" in line.split("PartitionFilters:")[1].split("]")[0] for line in scans)


def test_every_file_of_an_extract_is_checked(spark, tmp_path):
    # Made-up payments: the second file lacks a column, the third holds it as text.
    path = str(tmp_path / "order_payments")
    rows = spark.createDataFrame([("o1", 1, "boleto", 1, None)], ORDER_PAYMENTS)
    rows.write.parquet(path)
    assert ingest_table(spark, path, ORDER_PAYMENTS).count() == 1
    rows.drop("payment_value").write.mode("append").parquet(path)
    rows.withColumn("payment_installments", F.lit("1")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch) as raised:
        ingest_table(spark, path, ORDER_PAYMENTS)
    assert "payment_installments is string" in str(raised.value)
    assert "missing column payment_value" in str(raised.value)


def test_validation_job_stops_on_a_wrongly_typed_extract(spark, small, tmp_path):
    import shutil

    from vitrine.plans.quality import load_validate_extracts
    from vitrine.sources.schemas import EXTRACT_SCHEMAS
    source = tmp_path / "extracts"
    source.mkdir()
    for name in EXTRACT_SCHEMAS:
        if name != "order_payments":
            shutil.copy(f"{small}/{name}.parquet", source / f"{name}.parquet")
    # Made-up payments whose value arrives as text instead of money.
    bad = spark.createDataFrame([("o1", 1, "boleto", 1, "10.00")],
                                "order_id string, payment_sequential int, payment_type string, "
                                "payment_installments int, payment_value string")
    bad.write.parquet(str(source / "order_payments.parquet"))
    with pytest.raises(SchemaMismatch):
        load_validate_extracts(spark, str(source)).collect()


def test_dashboard_reports_start_from_shared_sums(spark):
    # Made-up rows: an unknown order, an order without lines, missing buyers, prices and dates, repeated rows.
    day = dt.datetime(2023, 1, 31, 12)
    orders = [{"order_id": o, "customer_id": c, "order_status": "delivered", "order_purchase_timestamp": d, "updated_at": day}
              for o, c, d in (("a", "x", day), ("a", "x", day), ("b", "y", dt.datetime(2023, 4, 1)), ("c", None, day),
                              ("d", "x", None), (None, "x", day), ("e", "z", day))]
    lines = [{"order_id": o, "order_item_id": 1, "product_id": p, "price": v and Decimal(v), "freight_value": w and Decimal(w)}
             for o, p, v, w in (("a", "p", "5.10", "1.00"), ("a", "p", "5.10", "1.00"), ("b", "q", None, None), ("c", "p", "2.00", None),
                                ("d", None, "3.00", "0.50"), ("unknown", "q", "7.00", None), (None, "p", "1.00", None))]
    buyers = [{"customer_id": c, "customer_unique_id": c, "customer_state": s} for c, s in (("x", "SP"), ("y", "RJ"), ("z", None))]
    products = [{"product_id": "p", "product_category_name": "toys"}, {"product_id": "q", "product_category_name": None}]
    reviews = [{"review_id": r, "order_id": o, "review_score": n} for r, o, n in (("1", "a", 5), ("1", "a", 5), ("2", "c", None), ("3", "b", 1))]
    full = make_extracts(spark, shop_orders=orders, order_lines=lines, buyers=buyers, products=products, order_reviews=reviews)
    for source in (full, make_extracts(spark, shop_orders=orders)):
        star = run_pipeline(spark, source)
        shared = star.sharing(store_tables(spark, "dashboard_steps", {name: step(star) for name, step in SHARED_STEPS.items()}))
        for name, (_, job) in DASHBOARD_REPORTS.items():
            report = job.on_star(shared)
            assert sorted(map(repr, report.collect())) == sorted(map(repr, job.on_star(star).collect())), name
            assert report.dtypes == job.on_star(star).dtypes, name
            if name in ("sales_over_time", "state_heatmap", "state_revenue_ranking", "top_categories_by_review", "bottom_categories_by_review"):
                assert all("/dashboard_steps/" in file for file in report.inputFiles()), name
