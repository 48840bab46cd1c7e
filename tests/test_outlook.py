"""Changed features, coming deliveries and new pairs: small worked cases and checks on the held-out week."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import drift, outlook as operators
from panelcast.plans import outlook
from panelcast.plans.tables import load_inputs
from panelcast.spec import FEATURES


def _largest_gap(a: list, b: list) -> float | None:
    a, b = ([x for x in side if x is not None] for side in (a, b))
    if not a or not b:
        return None
    return max(abs(np.mean([x <= v for x in a]) - np.mean([x <= v for x in b])) for v in a + b)


def test_drift_equals_a_plain_computation(spark):
    draw = np.random.default_rng(3)
    training = [(float(draw.normal()), float(draw.integers(-3, 4)) if i % 5 else None, None) for i in range(200)]
    requests = [(10 + i % 2, float(draw.normal(i % 2)), float(draw.integers(-3, 5)), 1.0) for i in range(150)]
    names = ["a", "b", "empty"]
    frames = (
        spark.createDataFrame(training, "a double, b double, empty double"),
        spark.createDataFrame(requests, "week int, a double, b double, empty double"),
    )
    found = {(r["week"], r["feature"]): r for r in drift.feature_drift(*frames, (10, 11, 12), names).collect()}
    assert len(found) == 9
    for (week, name), row in found.items():
        at = names.index(name)
        here = [r[at + 1] for r in requests if r[0] == week]
        assert row["distance"] == pytest.approx(_largest_gap([r[at] for r in training], here))
        assert row["training_null_share"] == pytest.approx([0, 0.2, 1][at])
        assert row["request_null_share"] == (None if week == 12 else 0)


def test_drift_of_requests(spark, sf_small):
    rows = outlook.feature_drift(spark, sf_small).collect()
    assert sorted((r["week"], r["feature"]) for r in rows) == sorted((w, f) for w in (10, 11) for f in FEATURES)
    assert all(0 <= r["distance"] <= 1 for r in rows)


def test_coming_deliveries_on_the_held_out_week(spark, sf_mid):
    history = load_inputs(spark, sf_mid).history
    keys = ["depot_id", "channel_id", "route_id", "client_id", "product_id"]
    served = history.filter("week = 9").select(*keys).distinct().withColumn("served", F.lit(1))
    chances = operators.delivery_chances(history, (9,))
    rows = chances.join(served, keys, "left").fillna(0, ["served"]).toPandas()
    assert len(rows) == history.filter("week < 9").select(*keys).distinct().count()
    assert rows.probability.between(0, 1, inclusive="neither").all()
    loss = -np.log(np.where(rows.served == 1, rows.probability, 1 - rows.probability)).mean()
    usual = rows.served.mean()
    assert loss < -(usual * np.log(usual) + (1 - usual) * np.log(1 - usual))
    assert rows.probability.sum() == pytest.approx(rows.served.sum(), rel=0.05)
    unseen = operators.delivery_chances(history.filter("week < 9"), (9,))
    assert chances.exceptAll(unseen).isEmpty() and unseen.exceptAll(chances).isEmpty()


def test_new_pairs_on_the_held_out_week(spark, sf_mid):
    inp = load_inputs(spark, sf_mid)
    pair = ["product_id", "client_id"]
    found = outlook.new_pair_forecast(spark, sf_mid).toPandas()
    assert not found.duplicated(["week", *pair]).any() and np.isfinite(found.demand).all() and (found.demand >= 0).all()
    before = inp.history.filter("week < 9").toPandas()
    after = inp.history.filter("week = 9").toPandas()
    known = set(zip(before.product_id, before.client_id))
    new = after[[p not in known for p in zip(after.product_id, after.client_id)]]
    assert set(zip(new.product_id, new.client_id)) == set(zip(*(found[found.week == 9][c] for c in pair)))
    scored = new.dropna(subset=["demand"]).merge(found[found.week == 9], on=pair, suffixes=("", "_forecast"))
    logs = np.log1p(before.demand)
    usual = scored.client_id.map(logs.groupby(before.client_id).mean()).fillna(logs.mean())
    error = np.sqrt(((np.log1p(scored.demand_forecast) - np.log1p(scored.demand)) ** 2).mean())
    assert error < np.sqrt(((usual - np.log1p(scored.demand)) ** 2).mean())


def test_new_pair_of_unknown_client_and_product(spark):
    history = spark.createDataFrame([(8, 1, 1, 3.0), (8, 2, 1, None)], "week int, product_id long, client_id long, demand double")
    pairs = spark.createDataFrame([(1, 1), (2, 1), (9, 9), (9, 9)], "product_id long, client_id long")
    assert [tuple(r) for r in operators.new_pair_forecast(history, pairs).collect()] == [(9, 9, pytest.approx(3.0))]
    assert operators.new_pair_forecast(history.limit(0), pairs).agg(F.count("*"), F.max("demand")).first() == (3, 0.0)
