"""Hand-sized cases with values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions.numeric import rmsle, round_demand
from panelcast.operators import attributes, history, scaling
from panelcast.operators import features as feat
from panelcast.plans.models import blend
from panelcast.sources.tables import CATALOG_SCHEMA, DEPOTS_SCHEMA, HISTORY_SCHEMA

NAMES = [
    # name, weight, pieces, brand, final weight, final weight per piece (mean weight 349.5)
    ("Pan Blanco 640g ACM 1", 640, None, "ACM", 640, 640),
    ("Rollo 6p 1Kg SOL 2", 1000, 6, "SOL", 1000, 167),
    ("Jugo Naranja 250ml RIO 3", 250, None, "RIO", 250, 250),
    ("Galleta 2p 125g ACM 4", 125, 2, "ACM", 125, 62),
    ("Harina 1.5kg SOL 5", None, None, "SOL", 350, 350),
    ("Omlet Mix 80g 200g RIO 6", 80, None, "RIO", 80, 80),
    ("Caja 3KG ACM 7", None, None, "ACM", 350, 350),
    ("Torta 2kkg SOL 8", 2, None, "SOL", 2, 2),
    ("500g Surtido 9", None, None, "Surtido", 350, 350),
    ("Solo", None, None, None, 350, 350),
]


def test_product_names(spark):
    catalog = spark.createDataFrame([(i + 1, n[0]) for i, n in enumerate(NAMES)], CATALOG_SCHEMA)
    got = {r["product_id"]: r for r in attributes.product_name_attributes(catalog).collect()}
    for i, (_, _, pieces, brand, weight, wpp) in enumerate(NAMES):
        r = got[i + 1]
        assert r["weight"] == weight
        assert r["pieces"] == (pieces or 1)
        assert r["weight_per_piece"] == wpp
        assert r["brand"] == brand


PANEL = [
    (3, 1, 1, 10, 100, 1, 2, 20.0, 2),
    (5, 1, 1, 10, 100, 1, 4, 40.0, 4),
    (6, 1, 1, 10, 100, 1, 1, 12.0, 1),
    (6, 2, 1, 11, 100, 1, 8, 80.0, 8),
    (6, 3, 1, 12, 300, 3, 6, 30.0, 6),
    (7, 1, 1, 10, 100, 1, 5, 50.0, 5),
    (7, 2, 1, 11, 100, 1, 3, 30.0, 3),
    (7, 1, 2, 10, 200, 2, 0, 0.0, 0),
    (7, 9, 1, 13, 300, 3, 7, 35.0, 7),
]


@pytest.fixture(scope="module")
def panel(spark):
    rows = [(w, d, c, r, cl, p, u, a, 0, 0.0, float(dm), None) for w, d, c, r, cl, p, u, a, dm in PANEL]
    hist = spark.createDataFrame(rows, HISTORY_SCHEMA)
    depots = spark.createDataFrame(
        [(1, "2001 AG. NORTE", None), (2, "2001 AG. NORTE", None), (3, "2002 AG. SUR", None)], DEPOTS_SCHEMA
    )
    catalog = spark.createDataFrame(
        [(1, "Pan 640g ACM 1"), (2, "Bollo 2p 100g SOL 2"), (3, "Dona 90g RIO 3")], CATALOG_SCHEMA
    )
    return hist, depots, catalog


def _pair(df, product, client):
    return [r for r in df.collect() if r["product_id"] == product and r["client_id"] == client][0]


def test_lags_priors_and_frequency(panel):
    hist, _, _ = panel
    r = _pair(history.target_pair_features(hist, 7), 1, 100)
    assert (r["lag1"], r["lag2"], r["lag3"], r["lag4"]) == (4.5, 4.0, 0.0, 2.0)
    assert r["sum_of_lag_features"] == 10.5
    assert r["sum_of_prior_demand"] == 15.0
    assert r["mean_of_prior_demand"] == 3.75
    assert r["product_client_pairs_freq"] == 2
    two = _pair(history.target_pair_features(hist, 7, lag_start=2), 1, 100)
    assert "lag1" not in two.asDict()
    assert (two["lag2"], two["lag3"], two["lag4"], two["sum_of_lag_features"]) == (4.0, 0.0, 2.0, 6.0)
    assert (two["sum_of_prior_demand"], two["mean_of_prior_demand"]) == (6.0, 3.0)
    logged = _pair(history.target_pair_features(hist, 7, log_mode=True), 1, 100)
    assert logged["lag1"] == pytest.approx(1.445186, abs=1e-6)
    empty = _pair(history.target_pair_features(hist, 7), 2, 200)
    assert empty["sum_of_lag_features"] == 0 and empty["sum_of_prior_demand"] == 0
    assert empty["product_client_pairs_freq"] == 1


def test_period_features_drop_unknown_depot(panel):
    hist, depots, catalog = panel
    rows = feat.period_features(hist, depots, catalog, [7]).collect()
    assert len(rows) == 3
    assert all(r["depot_id"] != 9 for r in rows)


def test_town_counts_count_rows(panel):
    hist, depots, _ = panel
    got = {r["depot_id"]: r["client_count"] for r in attributes.town_client_counts(hist, depots).collect()}
    assert got == {1: 7, 2: 7, 3: 1}


def test_prices(panel):
    hist, _, catalog = panel
    got = {r["product_id"]: r["price"] for r in attributes.product_info(catalog, hist).collect()}
    assert got[1] == pytest.approx(10.333333, abs=1e-6)
    assert got[3] == pytest.approx(5.0)
    assert got[2] == pytest.approx(7.666667, abs=1e-6)


def test_unknown_product_keeps_row(spark, panel):
    hist, depots, catalog = panel
    extra = spark.createDataFrame([(7, 1, 1, 10, 100, 99, 1, 1.0, 0, 0.0, 1.0, None)], HISTORY_SCHEMA)
    rows = feat.period_features(hist.unionByName(extra), depots, catalog, [7]).collect()
    r = [r for r in rows if r["product_id"] == 99][0]
    assert all(r[c] is None for c in ("price", "weight", "pieces", "weight_per_piece", "brand"))


def test_numbers(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_demand(F.col("x"))).collect()] == [0, 2, 2]
    pa = spark.createDataFrame([(0.0, 0.0), (1.0, 3.0), (3.0, 1.0)], "p double, a double")
    assert pa.agg(rmsle(F.col("p"), F.col("a"))).collect()[0][0] == pytest.approx(0.565952, abs=1e-6)
    x = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    stats = scaling.feature_stats(x, ["x"])
    z = [r[0] for r in scaling.standardize(x, stats, []).collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    a = spark.createDataFrame([(1, 2.0), (2, 4.0)], "id long, demand double")
    b = spark.createDataFrame([(2, 8.0), (1, 0.0)], "id long, demand double")
    assert {r["id"]: r["demand"] for r in blend(a, b, a).collect()} == {1: 1.0, 2: 6.0}


def test_blend_rejects_missing_ids(spark):
    a = spark.createDataFrame([(1, 2.0), (2, 4.0)], "id long, demand double")
    b = spark.createDataFrame([(1, 0.0)], "id long, demand double")
    with pytest.raises(ValueError):
        blend(a, b, a)
    with pytest.raises(ValueError):
        blend(b, b, a)  # missing from both forecasts
