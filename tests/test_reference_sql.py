"""Every table job equals its reference SQL (DuckDB), on the small tables and on the odd ones.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_for, duck_rows, same_rows, spark_rows
from panelcast.plans import jobs, refresh
from panelcast.plans.reference_sql import REFERENCE_SQL


def job(name):
    return getattr(jobs, name, None) or getattr(refresh, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small_tables(spark, sf_small, name):
    cols, got = spark_rows(job(name)(spark, sf_small))
    ref_cols, want = duck_rows(duck_for(sf_small), REFERENCE_SQL[name])
    assert cols == ref_cols
    assert same_rows(got, want), diff(got, want)


ODD = [
    "product_name_attributes",
    "product_info",
    "depot_town_ids",
    "town_client_counts",
    "pair_week_aggregates",
    "training_set",
    "scoring_features_week11_feedback",
    "mean_forecast",
    "backtest_mean_forecast",
    "feature_stats",
    "series_feature_table",
    "series_price",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, odd_dir, name):
    cols, got = spark_rows(job(name)(spark, odd_dir))
    ref_cols, want = duck_rows(duck_for(odd_dir), REFERENCE_SQL[name])
    assert cols == ref_cols
    assert same_rows(got, want), diff(got, want)
