"""Backtests and feature importance by the laws that hold for any data."""

from __future__ import annotations

import pytest
from panelcast.plans import models
from panelcast.spec import FEATURES


def test_feature_importance_ranks_all_features(spark, sf_small):
    rows = models.feature_importance(spark, sf_small).collect()
    assert sorted(r["feature"] for r in rows) == sorted(FEATURES)
    assert all(r["rank"] == 1 + sum(other["importance"] > r["importance"] for other in rows) for r in rows)
    assert max(r["importance"] for r in rows) > 0
