"""Cleaning rules and measure semantics on small hand-made rows.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_extracts
from vitrine.operators.star import build_star, quarantined_orders
from vitrine.plans import catalog, dashboard, geography, orders, reviews
from vitrine.sources.extracts import SchemaMismatch, ingest_table
from vitrine.sources.schemas import SHOP_ORDERS

REGIONS = [{"state_code": "SP", "state_name": "Sao Paulo", "region": "Sudeste"},
           {"state_code": "RJ", "state_name": "Rio de Janeiro", "region": "Sudeste"},
           {"state_code": "BA", "state_name": "Bahia", "region": "Nordeste"}]


def order(oid, cid="c1", status="delivered", bought=dt(2023, 3, 1, 10), delivered=None,
          estimated=dt(2023, 3, 20), updated=dt(2023, 3, 2)):
    return {"order_id": oid, "customer_id": cid, "order_status": status,
            "order_purchase_timestamp": bought, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated, "updated_at": updated}


def line(oid, item=1, product="p1", seller="s1", price="10.00", freight="2.00"):
    return {"order_id": oid, "order_item_id": item, "product_id": product, "seller_id": seller,
            "shipping_limit_date": dt(2023, 3, 3),
            "price": None if price is None else Decimal(price),
            "freight_value": None if freight is None else Decimal(freight)}


def test_current_order_is_the_latest_snapshot_whatever_the_file_order(spark):
    x = make_extracts(spark, shop_orders=[
        order("o1", status=" DELIVERED", updated=dt(2023, 3, 9), delivered=dt(2023, 3, 8, 9)),
        order("o1", status="shipped", updated=dt(2023, 3, 4)),      # older, arrives later
        order("o1", status="shipped", updated=dt(2023, 3, 4)),      # exact repeat
        order(None, status="created"),                              # no key: quarantined
    ])
    star = build_star(x)
    rows = star.f_orders.collect()
    assert len(rows) == 1
    assert rows[0]["order_status"] == "delivered"
    assert rows[0]["delivery_days"] == 7
    assert rows[0]["is_late"] is False
    assert quarantined_orders(x.shop_orders).count() == 1


def test_delivery_before_purchase_has_no_delivery_days(spark):
    x = make_extracts(spark, shop_orders=[
        order("o1", bought=dt(2023, 3, 5, 12), delivered=dt(2023, 3, 5, 8))])
    row = build_star(x).f_orders.first()
    assert row["delivery_days"] is None
    assert row["is_late"] is False


def test_revenue_adds_blank_sums_and_counts_every_status(spark):
    x = make_extracts(
        spark,
        shop_orders=[order("o1", status="canceled"), order("o2")],
        order_lines=[line("o1", 1, price="10.00", freight=None),
                     line("o1", 2, price=None, freight="5.00"),
                     line("o1", 2, price=None, freight="5.00"),     # exact repeat
                     line("o9", 1, price="1.00", freight="0.00")])  # unknown order
    row = dashboard.executive_kpis(spark, x).first()
    assert row["revenue"] == Decimal("16.00")
    assert row["order_count"] == 2
    assert row["average_ticket"] == pytest.approx(8.0)


def test_executive_kpis_has_one_row_on_empty_input(spark):
    rows = dashboard.executive_kpis(spark, make_extracts(spark)).collect()
    assert len(rows) == 1
    assert rows[0]["revenue"] is None and rows[0]["order_count"] == 0
    assert rows[0]["average_ticket"] == 0.0


def test_freight_over_price_uses_plain_division(spark):
    x = make_extracts(
        spark,
        shop_orders=[order("o1", cid="c1"), order("o2", cid="c2"), order("o3", cid="c3")],
        buyers=[{"customer_id": "c1", "customer_unique_id": "u1",
                 "customer_zip_code_prefix": "1000", "customer_state": "sp"},
                {"customer_id": "c2", "customer_unique_id": "u2",
                 "customer_zip_code_prefix": "01000", "customer_state": " RJ "},
                {"customer_id": "c3", "customer_unique_id": "u3",
                 "customer_zip_code_prefix": "02000", "customer_state": "BA"}],
        order_lines=[line("o1", price="0.00", freight="5.00"),
                     line("o2", price="0.00", freight="0.00"),
                     line("o3", price="4.00", freight=None)],
        state_regions=REGIONS)
    got = {r["customer_state"]: r["ratio"]
           for r in geography.freight_to_price_ratio_by_state(spark, x).collect()}
    assert got["SP"] == math.inf
    assert math.isnan(got["RJ"])
    assert got["BA"] is None


def test_buyer_rows_are_cleaned_and_merged_per_customer(spark):
    x = make_extracts(
        spark,
        buyers=[{"customer_id": "c1", "customer_unique_id": "u1",
                 "customer_zip_code_prefix": "1310", "customer_city": "  SÃO   paulo ",
                 "customer_state": "sp"},
                {"customer_id": "c1", "customer_unique_id": "u1",
                 "customer_zip_code_prefix": "01310", "customer_city": "são paulo",
                 "customer_state": "SP"}],
        state_regions=REGIONS)
    rows = build_star(x).d_customers.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["zip_code_prefix"], r["customer_city"], r["customer_state"],
            r["customer_region"]) == ("01310", "são paulo", "SP", "Sudeste")


def test_review_counts_once_per_category_of_its_order(spark):
    x = make_extracts(
        spark,
        shop_orders=[order("o1"), order("o2")],
        order_lines=[line("o1", 1, product="p1"), line("o1", 2, product="p1"),
                     line("o1", 3, product="p2"), line("o2", 1, product="p1")],
        products=[{"product_id": "p1", "product_category_name": " Moveis "},
                  {"product_id": "p2", "product_category_name": "cama"}],
        order_reviews=[{"review_id": "r1", "order_id": "o1", "review_score": 5,
                        "review_creation_date": dt(2023, 3, 10)},
                       {"review_id": "r1", "order_id": "o2", "review_score": 1,
                        "review_creation_date": dt(2023, 3, 10)}])
    got = {r["category"]: (r["reviews"], r["average_review"])
           for r in dashboard.top_categories_by_review(spark, x).collect()}
    assert got == {"moveis": (2, 3.0), "cama": (1, 5.0)}


def test_shares_sum_to_one_and_states_sum_to_total(spark, medium):
    mix = geography.revenue_concentration_by_state(spark, medium).collect()
    assert sum(r["share"] for r in mix) == pytest.approx(1.0)
    assert max(r["cumulative_share"] for r in mix) == pytest.approx(1.0)
    total = dashboard.executive_kpis(spark, medium).first()["revenue"]
    assert sum(r["revenue"] for r in mix if r["revenue"] is not None) == total
    pay = dashboard.payment_mix(spark, medium).collect()
    assert sum(r["count_share"] for r in pay) == pytest.approx(1.0)
    assert sum(r["value_share"] for r in pay) == pytest.approx(1.0)


def test_repartitioning_the_input_changes_nothing(spark, medium):
    from vitrine.sources.extracts import load_extracts
    x = load_extracts(spark, medium)
    shuffled = type(x)(**{k: v.repartition(3) for k, v in x.tables().items()})
    a = sorted(map(tuple, orders.seller_scorecard(spark, x).collect()))
    b = sorted(map(tuple, orders.seller_scorecard(spark, shuffled).collect()))
    assert a == b


def test_positive_rate_by_score_keeps_the_whole_table_in_every_row(spark):
    x = make_extracts(spark, order_reviews=[
        {"review_id": f"r{i}", "order_id": f"o{i}", "review_score": s,
         "review_creation_date": dt(2023, 1, 1)} for i, s in enumerate([5, 4, 1, None])])
    got = {r["review_score"]: (r["positive_rows"], r["positive_rate"])
           for r in reviews.positive_reviews_by_score(spark, x).collect()}
    assert got[1] == (2, 2.0) and got[None] == (2, 2.0)


def test_a_wrongly_typed_extract_stops_the_read(spark, tmp_path):
    bad = spark.createDataFrame([("o1", "c1", "1")], "order_id string, customer_id string, "
                                                     "updated_at string")
    path = str(tmp_path / "shop_orders.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        ingest_table(spark, path, SHOP_ORDERS, name="shop_orders")


def test_category_pairs_match_brute_force(spark, medium):
    import duckdb
    rows = catalog.category_pair_affinity(spark, medium).collect()
    assert all(r["category_a"] < r["category_b"] for r in rows)
    con = duckdb.connect()
    together = con.execute(f"""
        WITH p AS (SELECT product_id, max(nullif(lower(trim(product_category_name)), '')) c
                   FROM '{medium}/products.parquet' GROUP BY 1),
        b AS (SELECT DISTINCT order_id, c FROM '{medium}/order_lines.parquet' JOIN p USING (product_id)
              WHERE c IS NOT NULL)
        SELECT x.c, y.c, count(*) FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c
        GROUP BY 1, 2""").fetchall()
    assert {(a, b): n for a, b, n in together} == {
        (r["category_a"], r["category_b"]): r["together"] for r in rows}


def test_clean_table_and_deduplicate(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    from vitrine.operators.cleaning import clean_table, deduplicate
    raw = spark.createDataFrame([("  a  b ", " 7 "), ("", "x"), ("c", None)], "k string, n string")
    schema = StructType([StructField("k", StringType()), StructField("n", IntegerType())])
    rows = clean_table(raw, schema, required=["k"], upper=["k"]).collect()
    assert [tuple(r) for r in rows] == [("A B", 7), ("C", None)]
    d = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2)], "k string, v int")
    assert sorted(tuple(r) for r in deduplicate(d, "k", -F.col("v")).collect()) == [
        ("a", 3), ("b", 2)]


def test_star_join_keeps_the_row_count(spark, medium):
    from vitrine.operators.joins import star_join
    from vitrine.sources.extracts import load_extracts
    star = build_star(load_extracts(spark, medium))
    wide = star_join(star, star.f_items, ["customer_state", "category", "seller_state"])
    assert wide.count() == star.f_items.count()


def test_measure_with_minimum_replaces_the_score_filter(spark, medium):
    from vitrine.operators.measures import count_of, derived, evaluate, with_minimum
    from vitrine.functions.arithmetic import safe_divide
    from vitrine.sources.extracts import load_extracts
    star = build_star(load_extracts(spark, medium))
    rows = count_of("reviews", "review_id", "rows")
    rate = derived("rate", lambda p, n: safe_divide(p, n, 0.0),
                   with_minimum(rows, "review_score", 4, "positive"), rows)
    out = evaluate(star, [rows, rate], filters={"order_status": "delivered"}).first()
    assert 0 < out["rate"] <= 1


def test_heavily_copied_rows_and_a_hot_seller(spark):
    # Made-up skew: one line copied 300 times and one seller holding most lines.
    lines = [line("o1", 1, seller="hot", price="10.00", freight="1.00")] * 300
    lines += [line(f"o{i}", 1, seller="hot" if i % 4 else "cold", price="5.00", freight="0.50")
              for i in range(2, 42)]
    x = make_extracts(
        spark,
        shop_orders=[order(f"o{i}") for i in range(1, 42)],
        order_lines=lines,
        sellers=[{"seller_id": "hot", "seller_zip_code_prefix": "01000", "seller_city": "x",
                  "seller_state": "sp"},
                 {"seller_id": "cold", "seller_zip_code_prefix": "02000", "seller_city": "y",
                  "seller_state": "RJ"}],
        state_regions=REGIONS)
    kpis = dashboard.executive_kpis(spark, x).first()
    assert kpis["revenue"] == Decimal("11.00") + 40 * Decimal("5.50")
    got = {r["seller_state"]: (r["freight"], r["lines"])
           for r in catalog.freight_by_seller_state(spark, x).collect()}
    assert got == {"SP": (Decimal("1.00") + 30 * Decimal("0.50"), 31),
                   "RJ": (10 * Decimal("0.50"), 10)}
    score = {r["seller_id"]: (r["items"], r["orders"])
             for r in orders.seller_scorecard(spark, x).collect()}
    assert score == {"hot": (31, 31), "cold": (10, 10)}


def test_job_options_pass_through(spark, medium):
    top = dashboard.top_categories_by_review(spark, medium, n=3).collect()
    assert [r["position"] for r in top] == [1, 2, 3]


def test_report_filters_follow_the_model(spark, medium):
    import duckdb
    from vitrine.operators.measures import ORDER_COUNT, REVENUE, evaluate
    from vitrine.sources.extracts import load_extracts
    kpis = dashboard.executive_kpis(spark, medium, filters={"customer_state": "RJ",
                                                            "purchase_year": 2023}).first()
    star = build_star(load_extracts(spark, medium))
    measured = evaluate(star, [REVENUE, ORDER_COUNT],
                        filters={"customer_state": "RJ", "purchase_year": 2023}).first()
    assert (kpis["revenue"], kpis["order_count"]) == (measured["revenue"],
                                                      measured["order_count"])
    by_category = dashboard.executive_kpis(spark, medium, filters={"category": "moveis_decoracao"})
    row = by_category.first()
    from vitrine.plans.sql_fragments import CTES
    con = duckdb.connect()
    for name in ("shop_orders", "order_lines", "buyers", "products", "state_regions",
                 "order_payments", "order_reviews", "sellers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{medium}/{name}.parquet'")
    expected = con.execute(CTES + """
        , m AS (SELECT l.* FROM lines l JOIN prod p USING (product_id) JOIN cur c USING (order_id)
                WHERE p.category = 'moveis_decoracao')
        SELECT CAST(sum(price) + sum(freight_value) AS DECIMAL(18,2)), count(DISTINCT order_id) FROM m""").fetchone()
    assert (row["revenue"], row["order_count"]) == (expected[0], expected[1])


@pytest.mark.parametrize("grain,label", [("day", "period"), ("quarter", "period"),
                                         ("year", "period"), ("month", "year_month")])
def test_sales_over_time_grains_cover_the_same_revenue(spark, medium, grain, label):
    rows = dashboard.sales_over_time(spark, medium, grain=grain).collect()
    monthly = dashboard.sales_over_time(spark, medium).collect()
    assert sum(r["revenue"] for r in rows) == sum(r["revenue"] for r in monthly)
    assert sum(r["order_count"] for r in rows) == sum(r["order_count"] for r in monthly)
    labels = [r[label] for r in rows]
    assert len(labels) == len(set(labels))
    if grain == "year":
        assert labels and all(len(x) == 4 for x in labels)


def test_delivery_bands_from_custom_bounds(spark, medium):
    rows = dashboard.delivery_time_bands(spark, medium, bounds=(10, 20)).collect()
    assert sorted(r["band"] for r in rows) == sorted(["0-10", "11-20", "21+", "undelivered"])
    total = dashboard.executive_kpis(spark, medium).first()["order_count"]
    assert sum(r["orders"] for r in rows) == total


def test_heatmap_of_another_measure(spark, medium):
    rows = dashboard.state_heatmap(spark, medium, measure="order_count").collect()
    assert max(r["ratio_to_max"] for r in rows) == 1.0
    total = dashboard.executive_kpis(spark, medium).first()["order_count"]
    assert sum(r["order_count"] or 0 for r in rows) == total


def test_analyses_by_other_groupings(spark, medium):
    region = geography.revenue_concentration_by_state(spark, medium, by="customer_region").collect()
    assert sum(r["share"] for r in region) == pytest.approx(1.0)
    status = geography.dominant_payment_type_by_state(spark, medium, by="order_status").collect()
    assert all(0 < r["share"] <= 1 for r in status)
    yearly = orders.monthly_sales_trend(spark, medium, grain="year").collect()
    assert [r["period"] for r in yearly] == sorted(r["period"] for r in yearly)
    peaks = orders.daily_sales_peaks(spark, medium, grain="month").collect()
    assert all(r["z"] >= 2.0 for r in peaks)


def test_correlation_by_another_attribute(spark, medium):
    rows = orders.delivery_review_correlation(spark, medium, by="customer_region").collect()
    scopes = {r["scope"] for r in rows}
    assert scopes == {"all", "group"}
    overall = [r for r in rows if r["scope"] == "all"][0]
    assert overall["pairs"] == sum(r["pairs"] for r in rows if r["scope"] == "group")


def test_total_rows_exist_without_any_input(spark):
    from vitrine.plans import geography, orders
    x = make_extracts(spark)
    assert [tuple(r) for r in orders.delivery_review_correlation(spark, x).collect()] == [("all", None, 0, None)]
    assert [tuple(r) for r in orders.score_delivery_regression(spark, x).collect()] == [("all", None, 0, None, None)]
    assert [tuple(r) for r in geography.revenue_rollup_region_state_category(spark, x).collect()] == \
        [("total", None, None, None, None, 0)]


def test_seller_scorecard_reads_the_lines_once(spark, small):
    from vitrine.plans import orders
    plan = orders.seller_scorecard(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in part and "order_item_id" in part for part in plan.splitlines()) == 1
