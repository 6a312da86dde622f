"""Approximate jobs against exact brute-force answers within their stated error bounds."""

from __future__ import annotations

import duckdb
import pytest

from vitrine.plans import approximate
from tests.oracle import duckdb_rows
from vitrine.plans.sql_fragments import CTES


@pytest.fixture(params=["sf0.01", "odd"])
def medium(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_persons_within_five_percent(spark, medium):
    got = {(r["customer_state"], r["year_month"]): (r["orders"], r["approx_persons"])
           for r in approximate.approx_distinct_persons_by_state_month(spark, medium).collect()}
    _, exact = duckdb_rows(medium, CTES + """
        SELECT customer_state, strftime(purchase_date, '%Y-%m'), count(*), count(DISTINCT person)
        FROM cur_b WHERE person IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for state, month, orders, persons in exact:
        n, approx = got[(state, month)]
        assert n == orders
        assert abs(approx - persons) <= 0.05 * persons


def test_delivery_quantiles_within_rank_error(spark, medium):
    got = {r["customer_state"]: r for r in
           approximate.approx_delivery_quantiles_by_state(spark, medium).collect()}
    _, rows = duckdb_rows(medium, CTES + """
        SELECT customer_state, list(delivery_days ORDER BY delivery_days)
        FROM cur_b WHERE delivery_days IS NOT NULL GROUP BY 1""")
    assert len(got) == len(rows)
    for state, values in rows:
        n = len(values)
        r = got[state]
        assert r["delivered_orders"] == n
        for value, target in ((r["median_days"], 0.5 * n), (r["p90_days"], 0.9 * n)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "the estimate must occur in the data"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_respect_the_support_bounds(spark, medium):
    got = {r["seller_id"]: r["approx_items"]
           for r in approximate.approx_top_sellers_by_items(spark, medium).collect()}
    con = duckdb.connect()
    counts = dict(con.execute(f"""SELECT seller_id, count(*) FROM
        (SELECT DISTINCT * FROM '{medium}/order_lines.parquet') WHERE seller_id IS NOT NULL
        GROUP BY 1""").fetchall())
    n = sum(counts.values())
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_stratified_sample_sizes_and_repeatability(spark, medium):
    sample = approximate.stratified_review_sample(spark, medium)
    again = approximate.stratified_review_sample(spark, medium)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    kept = dict(((r[0],), r[1]) for r in sample.groupBy("review_score").count().collect())
    _, strata = duckdb_rows(medium, CTES + "SELECT review_score, count(*) FROM revs GROUP BY 1")
    for score, n in strata:
        k = kept.get((score,), 0)
        assert abs(k - 0.1 * n) <= 3 * (0.09 * n) ** 0.5 + 1
    assert sample.count() == sample.dropDuplicates(["review_id", "order_id"]).count()
