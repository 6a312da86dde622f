"""Physical plans: filters and column pruning reach the scans, and relational jobs run
without Python evaluation."""

from __future__ import annotations

from vitrine.plans import dashboard


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_reads_only_the_money_columns_of_the_lines(spark, small):
    plan = _plan(dashboard.executive_kpis(spark, small))
    scans = [line for line in plan.splitlines() if "order_lines" in line and "ReadSchema" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema:")[1]
        assert "product_id" not in schema and "shipping_limit_date" not in schema


def test_order_filters_reach_the_snapshot_scan(spark, small):
    plan = _plan(dashboard.order_status_mix(spark, small))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_order_fact_scans_read_only_the_columns_used(spark, small):
    df = dashboard.order_status_mix(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("ReadSchema:")[1] for line in plan.splitlines()
             if "shop_orders" in line and "ReadSchema" in line]
    assert scans
    for schema in scans:
        assert "customer_id" not in schema and "order_approved_at" not in schema
