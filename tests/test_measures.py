"""Measures over every fact column, grouped and filtered through the whole model."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine.operators.measures import (
    CITY_COUNT, ORDER_COUNT, REVENUE, Measure, average_of, count_of, distinct_count_of, evaluate,
    sum_of, with_minimum, with_value)
from vitrine.operators.star import build_star
from vitrine.plans import dashboard, geography, reviews
from vitrine.plans.sql_fragments import CTES
from vitrine.sources.extracts import load_extracts

TABLES = ("shop_orders", "order_lines", "order_payments", "order_reviews", "buyers", "products",
          "sellers", "category_names", "state_regions")


@pytest.fixture(scope="module")
def star(spark, medium):
    return build_star(load_extracts(spark, medium))


@pytest.fixture(scope="module")
def sql(medium):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{medium}/{name}.parquet'")
    return lambda query: con.execute(CTES + query).fetchall()


def agree(frame, expected):
    def plain(rows):
        return sorted((tuple(round(float(v), 6) if isinstance(v, float) or hasattr(v, "as_tuple") else v for v in r)
                       for r in rows), key=repr)
    assert plain(map(tuple, frame.collect())) == plain(expected)


def test_line_columns_by_seller_state_and_category(star, sql):
    agree(evaluate(star, [sum_of("items", "freight_value")], by=["seller_state"]), sql("""
        SELECT upper(trim(s.seller_state)), sum(freight_value) FROM lines l
        LEFT JOIN (SELECT DISTINCT ON (seller_id) * FROM sellers) s USING (seller_id) GROUP BY 1"""))
    agree(evaluate(star, [average_of("items", "price")], by=["category"]), sql("""
        SELECT p.category, avg(price) FROM lines l LEFT JOIN prod p USING (product_id) GROUP BY 1"""))


def test_order_columns(star, sql):
    measures = [count_of("orders", "delivery_days"), distinct_count_of("orders", "customer_id")]
    agree(evaluate(star, measures, by=["order_status"]), sql("""
        SELECT order_status, nullif(count(delivery_days), 0), count(DISTINCT coalesce(customer_id, '<null>'))
        FROM cur_b GROUP BY 1"""))


def test_orders_count_once_in_each_category_they_hold(star, sql):
    agree(evaluate(star, [ORDER_COUNT], by=["category"]), sql("""
        SELECT category, count(*) FROM (
            SELECT DISTINCT c.order_id, p.category FROM cur c LEFT JOIN lines l USING (order_id)
            LEFT JOIN prod p USING (product_id)) GROUP BY 1"""))
    agree(evaluate(star, [ORDER_COUNT], filters={"category": "moveis_decoracao"}), sql("""
        SELECT count(DISTINCT order_id) FROM cur JOIN lines USING (order_id) JOIN prod USING (product_id)
        WHERE category = 'moveis_decoracao'"""))


def test_a_fixed_state_reaches_the_customer_table(star, sql):
    fixed = with_value(CITY_COUNT, "customer_state", "RJ", "rj_cities")
    agree(evaluate(star, [fixed, CITY_COUNT], filters={"customer_state": "SP"}), sql("""
        SELECT count(DISTINCT coalesce(customer_city, '<null>')) FILTER (WHERE customer_state = 'RJ'),
               count(DISTINCT coalesce(customer_city, '<null>')) FROM buyer"""))


def test_grouping_by_the_replaced_column_repeats_the_value(star, sql):
    positive = with_minimum(count_of("reviews", "review_id", "n"), "review_score", 4, "positive")
    agree(evaluate(star, [positive], by=["review_score"]), sql("""
        SELECT s.review_score, n FROM (SELECT DISTINCT review_score FROM revs) s,
        (SELECT count(review_id) n FROM revs WHERE review_score >= 4)"""))


def test_measures_of_one_name_keep_their_own_aggregates(star):
    low, high = (Measure("price", "items", f) for f in (lambda: F.min("price"), lambda: F.max("price")))
    row = evaluate(star, [low.alias("price"), high.alias("price")]).first()
    assert row[0] < row[1]


def test_filters_that_accept_everything_change_nothing(spark, medium):
    whole = dashboard.executive_kpis(spark, medium).collect()
    for column in ("category", "seller_state", "customer_state", "order_status"):
        kept = dashboard.executive_kpis(spark, medium, filters={column: lambda c: F.lit(True)})
        assert kept.collect() == whole, column


def test_a_fact_column_filters_its_own_fact(spark, medium, sql):
    mix = dashboard.payment_mix(spark, medium, filters={"payment_type": "boleto"})
    assert [r["payment_type"] for r in mix.collect()] == ["boleto"]


def test_jobs_that_cannot_be_filtered_say_so(spark, medium):
    chosen = {"customer_state": "RJ"}
    with pytest.raises(ValueError, match="whole extracts"):
        reviews.shared_review_ids(spark, medium, filters=chosen)
    for job in (geography.city_state_counts_by_region, dashboard.customer_concentration_by_region):
        with pytest.raises(TypeError):
            job(spark, medium, filters=chosen)
    with pytest.raises(ValueError, match="no filter path"):
        dashboard.executive_kpis(spark, medium, filters={"colour": "red"})
