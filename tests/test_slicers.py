"""Slicer lookups, one search for a page's orders, exact medians and cleaned copies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_extracts
from vitrine.operators.cleaning import EXTRACT_RULES, clean_table, cleaning_changes
from vitrine.operators.joins import star_join
from vitrine.operators.ranking import lower_medians
from vitrine.operators.star import build_star
from vitrine.plans import logistics, profiles
from vitrine.sources.extracts import load_extracts
from vitrine.sources.schemas import EXTRACT_SCHEMAS


def test_lower_medians_are_exact(spark):
    draw = random.Random(1)
    rows = [("big", draw.random()) for _ in range(20001)] + [("tied", draw.choice([0.0, 1.0, 2.0])) for _ in range(500)]
    rows += [("two", 2.0), ("two", 1.0), ("one", 5.0), ("one", None), ("none", None)]
    got = {r.g: r.median for r in lower_medians(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v").collect()}
    for group in ("big", "tied", "two", "one"):
        values = sorted(v for g, v in rows if g == group and v is not None)
        assert got.pop(group) == values[(len(values) - 1) // 2]
    assert not got


def test_cleaning_a_cleaned_copy_changes_nothing(spark, data_dir):
    x = load_extracts(spark, f"{data_dir}/odd")
    for name, rules in EXTRACT_RULES.items():
        if rules:
            once = clean_table(getattr(x, name), EXTRACT_SCHEMAS[name], rules=rules)
            assert [r.changed for r in cleaning_changes(once, rules).collect()] == [0] * len(rules)


def test_columns_of_empty_facts_have_a_profile(spark):
    profile = profiles.profile_fact_columns.on_star(build_star(make_extracts(spark))).collect()
    assert len(profile) == 32 and {tuple(r)[2:] for r in profile} == {(0, 0, 0, None, None)}
    assert logistics.orders_in_transit_by_day.on_star(build_star(make_extracts(spark))).count() == 0


def test_a_column_without_a_path_raises(spark, small):
    star = build_star(load_extracts(spark, small))
    with pytest.raises(ValueError, match="nowhere"):
        star_join(star, star.f_items, ["category", "nowhere"])
    with pytest.raises(ValueError, match="category"):
        star_join(star, star.f_reviews.where(F.lit(True)), ["category"])
