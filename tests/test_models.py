"""Jobs without a closed-form SQL statement, checked by their laws.

Sketches are compared with exact counts, PCA and k-means with a NumPy
computation over the same rows, samples and splits with exact multiset
round trips, and the learners by held-out error against a constant
forecast.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
import xxhash
from compare import duck_for
from pyspark.sql import functions as F
from panelcast.plans import jobs, models
from panelcast.plans.reference_sql import REFERENCE_SQL
from panelcast.plans.tables import load_inputs

FEATURES = [
    "client_count", "lag1", "lag2", "lag3", "lag4", "sum_of_lag_features", "sum_of_prior_demand",
    "mean_of_prior_demand", "product_client_pairs_freq", "price", "weight", "pieces", "weight_per_piece",
]
KEYS = ["depot_id", "channel_id", "route_id", "client_id", "product_id"]


# ---------------------------------------------------------------- hashing


def _signed(h: int) -> int:
    return h - (1 << 64) if h >= 1 << 63 else h


def _hash_text(text: str, seed: int = 42) -> int:
    return _signed(xxhash.xxh64(text.encode("utf-8"), seed=seed).intdigest())


def _hash_longs(values: list[int], seed: int = 42) -> int:
    h = seed
    for v in values:
        h = _signed(xxhash.xxh64(int(v).to_bytes(8, "little", signed=True), seed=h & ((1 << 64) - 1)).intdigest())
    return h


# --------------------------------------------------------------- sketches


def _within(est: dict, exact: dict) -> None:
    assert set(est) == set(exact)
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert all(est[k] >= 1 for k in est)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_product_reach(spark, sf_mid):
    est = {r["product_id"]: r for r in jobs.approx_product_reach(spark, sf_mid).collect()}
    exact = duck_for(sf_mid).execute(
        "SELECT product_id, count(DISTINCT depot_id), count(DISTINCT route_id), count(DISTINCT client_id) "
        "FROM demand_history GROUP BY 1"
    ).fetchall()
    for i, col in enumerate(["depot_count", "route_count", "client_count"]):
        _within({k: v[col] for k, v in est.items()}, {r[0]: r[i + 1] for r in exact})


def test_approx_town_distinct_clients(spark, sf_mid):
    est = {r["town_id"]: r["distinct_clients"] for r in jobs.approx_town_distinct_clients(spark, sf_mid).collect()}
    exact = dict(
        duck_for(sf_mid).execute(
            f"WITH t AS ({REFERENCE_SQL['depot_town_ids']}) "
            "SELECT t.town_id, count(DISTINCT h.client_id) FROM demand_history h JOIN t USING (depot_id) "
            "WHERE t.town_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    _within(est, exact)


def test_approx_pair_period_median_rank_error(spark, sf_mid):
    got = jobs.approx_pair_period_median(spark, sf_mid).toPandas()
    con = duck_for(sf_mid)
    con.register("got", got)
    bad = con.execute(
        """
        WITH v AS (SELECT product_id, client_id, week, demand FROM demand_history WHERE demand IS NOT NULL),
        r AS (
          SELECT g.product_id, g.client_id, g.week, g.median_demand AS m, count(*) AS n,
                 count(*) FILTER (WHERE v.demand < g.median_demand) AS lo,
                 count(*) FILTER (WHERE v.demand > g.median_demand) AS hi,
                 count(*) FILTER (WHERE v.demand = g.median_demand) AS eq
          FROM got g JOIN v USING (product_id, client_id, week) GROUP BY 1, 2, 3, 4)
        SELECT count(*) FILTER (WHERE eq = 0 OR lo > n / 2 + 0.01 * n OR hi > n / 2 + 0.01 * n) AS bad,
               count(*) AS groups
        FROM r
        """
    ).fetchone()
    groups = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT product_id, client_id, week FROM demand_history WHERE demand IS NOT NULL)"
    ).fetchone()[0]
    assert bad[0] == 0
    assert bad[1] == groups == len(got)


# ----------------------------------------------------- samples and splits


def test_sample_is_exact_size_and_a_sub_multiset(spark, sf_mid):
    train = jobs.training_set(spark, sf_mid)
    n = train.count()
    a = models.sample_training_rows(spark, sf_mid, seed=3)
    b = models.sample_training_rows(spark, sf_mid, seed=3)
    c = models.sample_training_rows(spark, sf_mid, seed=4)
    assert a.columns == train.columns
    assert a.count() == n // 10
    assert a.exceptAll(train).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0


def test_split_keeps_every_row_once(spark, sf_mid):
    train = jobs.training_set(spark, sf_mid)
    split = models.split_random(spark, sf_mid, seed=5)
    assert split.columns == [*train.columns, "holdout"]
    rows = split.drop("holdout")
    assert rows.exceptAll(train).count() == 0 and train.exceptAll(rows).count() == 0
    total = split.count()
    assert total >= 10_000
    share = split.filter("holdout").count() / total
    assert 0.185 <= share <= 0.215
    again = models.split_random(spark, sf_mid, seed=5)
    assert split.exceptAll(again).count() == 0


# ----------------------------------------------------- PCA and segments


def _z_matrix(spark, data_dir: str) -> np.ndarray:
    pdf = jobs.standardize_training(spark, data_dir).select(*["z_" + f for f in FEATURES]).toPandas()
    return pdf.to_numpy(dtype=float)


def _brute_pca(z: np.ndarray):
    cov = np.cov(z, rowvar=False, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def test_pca_matches_numpy(spark, sf_small):
    z = _z_matrix(spark, sf_small)
    vals, vecs = _brute_pca(z)
    got = sorted(models.pca_by_variance(spark, sf_small).collect(), key=lambda r: r["component"])
    assert [r["component"] for r in got] == list(range(1, 14))
    ratios = vals / vals.sum()
    cum = np.cumsum(ratios)
    m = int(np.argmax(cum >= 0.9 - 1e-12)) + 1
    for j, r in enumerate(got):
        assert r["explained_variance_ratio"] == pytest.approx(ratios[j], abs=1e-9)
        assert r["cumulative_ratio"] == pytest.approx(cum[j], abs=1e-9)
        assert r["kept"] == (j < m)
        distinct = all(abs(vals[j] - vals[i]) > 1e-6 * vals[0] for i in range(13) if i != j)
        if distinct:
            assert np.allclose(r["loadings"], vecs[:, j], atol=1e-6)


def test_pca_fixed_k_law(spark, sf_small):
    got = models.pca_fixed_k(spark, sf_small).toPandas()
    z = _z_matrix(spark, sf_small)
    vals, _ = _brute_pca(z)
    assert len(got) == len(z)
    for k in range(5):
        col = got[f"pc{k + 1}"].to_numpy()
        assert abs(col.mean()) < 1e-9
        assert col.var() / vals.sum() == pytest.approx(vals[k] / vals.sum(), abs=1e-9)


def _kept_points(spark, data_dir: str) -> np.ndarray:
    comps = sorted(models.pca_by_variance(spark, data_dir).collect(), key=lambda r: r["component"])
    basis = np.array([r["loadings"] for r in comps if r["kept"]]).T
    return _z_matrix(spark, data_dir) @ basis


def test_kmeans_is_converged(spark, sf_small):
    got = sorted(models.kmeans_segments(spark, sf_small).collect(), key=lambda r: r["cluster"])
    assert [r["cluster"] for r in got] == [0, 1, 2]
    cent = np.array([r["centroid"] for r in got])
    assert list(cent[:, 0]) == sorted(cent[:, 0])
    pts = _kept_points(spark, sf_small)
    d = ((pts[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    own = np.argmin(d, axis=1)
    for r in got:
        members = pts[own == r["cluster"]]
        assert len(members) == r["rows"] > 0
        assert np.allclose(members.mean(axis=0), cent[r["cluster"]], atol=1e-4)
        assert r["within_ss"] == pytest.approx(((members - cent[r["cluster"]]) ** 2).sum(), rel=1e-6)
    assert sum(r["rows"] for r in got) == len(pts)


def test_scoring_clusters_are_nearest(spark, sf_small):
    comps = sorted(models.pca_by_variance(spark, sf_small).collect(), key=lambda r: r["component"])
    basis = np.array([r["loadings"] for r in comps if r["kept"]]).T
    cent = np.array([r["centroid"] for r in sorted(models.kmeans_segments(spark, sf_small).collect(), key=lambda r: r["cluster"])])
    z = jobs.standardize_scoring(spark, sf_small).toPandas().sort_values("id")
    pts = z[["z_" + f for f in FEATURES]].to_numpy(dtype=float) @ basis
    want = np.argmin(((pts[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2), axis=1)
    got = models.assign_scoring_clusters(spark, sf_small).toPandas().sort_values("id")
    assert list(got["id"]) == list(z["id"])
    assert list(got["cluster"]) == list(want)


# ---------------------------------------------------------- boosted trees


def _label_spread(spark, data_dir: str) -> float:
    lab = jobs.training_set(spark, data_dir).filter(F.col("demand").isNotNull()).select(F.log1p("demand").alias("y"))
    return lab.agg(F.stddev_pop("y")).first()[0]


def test_gbt_fit_beats_constant(spark, sf_small):
    rep = sorted(models.gbt_fit(spark, sf_small).collect(), key=lambda r: r["round"])
    assert rep[0]["round"] == 1 and len(rep) <= 40
    best = [r for r in rep if r["best"]]
    assert len(best) == 1
    assert best[0]["validation_rmsle"] == min(r["validation_rmsle"] for r in rep)
    assert len(rep) - best[0]["round"] <= 5
    assert best[0]["validation_rmsle"] < _label_spread(spark, sf_small)


def test_gbt_per_cluster_beats_cluster_mean(spark, sf_small):
    got = models.gbt_fit_per_cluster(spark, sf_small).collect()
    seg = {r["cluster"]: r["rows"] for r in models.kmeans_segments(spark, sf_small).collect()}
    assert sorted(r["cluster"] for r in got) == sorted(seg)
    for r in got:
        assert r["train_rows"] <= seg[r["cluster"]]
        if r["train_rows"] >= 1000:
            assert r["validation_rmsle"] < r["constant_rmsle"]


def test_cross_validate_and_grid(spark, sf_small):
    cv = sorted(models.cross_validate(spark, sf_small).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in cv] == list(range(1, 11))
    assert cv[-1]["train_rmse_mean"] < cv[0]["train_rmse_mean"]
    assert cv[-1]["test_rmse_mean"] < cv[0]["test_rmse_mean"]
    assert all(r["test_rmse_std"] >= 0 for r in cv)
    grid = models.grid_search(spark, sf_small).collect()
    assert sorted((r["max_depth"], r["min_child_weight"]) for r in grid) == [
        (d, w) for d in (6, 10, 20) for w in (1, 2, 4)
    ]
    for a in grid:
        assert a["rank"] == 1 + sum(1 for b in grid if b["mean_score"] > a["mean_score"])


# -------------------------------------------------------------- forecasts


def _requests(spark, data_dir: str):
    return spark.read.parquet(f"{data_dir}/forecast_requests.parquet")


def _check_forecast(spark, data_dir: str, fc, keys=("id",)):
    assert fc.count() == fc.select(*keys).distinct().count()
    ids = {r["id"] for r in _requests(spark, data_dir).select("id").collect()}
    got = fc.collect()
    assert {r["id"] for r in got} == ids
    assert all(r["demand"] is not None and math.isfinite(r["demand"]) and r["demand"] >= 0 for r in got)
    return got


def test_recursive_and_cluster_forecasts(spark, sf_small):
    _check_forecast(spark, sf_small, models.recursive_forecast(spark, sf_small))
    cl = _check_forecast(spark, sf_small, models.cluster_forecast(spark, sf_small))
    fl = {r["id"]: r["demand"] for r in _check_forecast(spark, sf_small, jobs.ftrl_forecast(spark, sf_small))}
    ens = _check_forecast(spark, sf_small, models.ensemble_forecast(spark, sf_small))
    cd = {r["id"]: r["demand"] for r in cl}
    for r in ens:
        lo, hi = sorted((cd[r["id"]], fl[r["id"]]))
        assert lo - 1e-9 <= r["demand"] <= hi + 1e-9
        assert r["demand"] == pytest.approx(0.5 * cd[r["id"]] + 0.5 * fl[r["id"]], abs=1e-9)


def test_per_week_forecast(spark, sf_small):
    fc = models.per_week_forecast(spark, sf_small)
    n = _requests(spark, sf_small).count()
    assert fc.count() == 3 * n
    assert sorted(r[0] for r in fc.select("train_week").distinct().collect()) == [7, 8, 9]
    for w in (7, 8, 9):
        _check_forecast(spark, sf_small, fc.filter(F.col("train_week") == w))


# ------------------------------------------------------------------- FTRL


def test_ftrl_fit_beats_constant(spark, sf_small):
    rep = sorted(jobs.ftrl_fit(spark, sf_small).collect(), key=lambda r: r["epoch"])
    assert [r["epoch"] for r in rep] == [1, 2, 3]
    const, rows = duck_for(sf_small).execute(
        """
        WITH m AS (SELECT avg(ln(1 + demand)) AS c FROM demand_history WHERE week <= 8 AND demand IS NOT NULL)
        SELECT sqrt(avg(power(m.c - ln(1 + demand), 2))), count(*)
        FROM demand_history, m WHERE week = 9 AND demand IS NOT NULL
        """
    ).fetchone()
    assert all(r["holdout_rows"] == rows for r in rep)
    assert rep[2]["holdout_rmsle"] < const


def test_ftrl_forecast_equal_keys_equal_demand(spark, sf_small):
    fc = jobs.ftrl_forecast(spark, sf_small)
    keyed = fc.join(_requests(spark, sf_small), "id")
    spread = keyed.groupBy(*KEYS).agg((F.max("demand") - F.min("demand")).alias("d")).agg(F.max("d")).first()[0]
    assert spread == 0
    assert all(round(r["demand"], 3) == r["demand"] for r in fc.limit(200).collect())


def test_inputs_load(spark, sf_small):
    inp = load_inputs(spark, sf_small)
    assert inp.history.count() > 0 and inp.requests.count() > 0
