"""Stored state: corrected loads, rejected requests, small segments, and converged clusters."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from panelcast.plans.refresh import rewrite_changed_weeks
from panelcast.sources.tables import HISTORY_SCHEMA


def _delivery(week, demand):
    loaded = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    values = {"week": week, "units_sold": 4, "units_returned": 0, "sales_amount": 8.0, "returns_amount": 0.0, "demand": demand, "loaded_at": loaded}
    return tuple(values.get(f.name, 1) for f in HISTORY_SCHEMA)


def test_small_changes_rewrite_only_their_week(spark, tmp_path):
    path = f"{tmp_path}/training"
    rows = [(7, 1.0), (8, 2.0)]
    assert rewrite_changed_weeks(spark.createDataFrame(rows, "week int, x double"), path, spark) == [7, 8]
    untouched = {p.name for p in (tmp_path / "training" / "week=7").iterdir()}
    rows[1] = (8, 2.0 + 1e-12)
    assert rewrite_changed_weeks(spark.createDataFrame(rows, "week int, x double"), path, spark) == [8]
    assert {p.name for p in (tmp_path / "training" / "week=7").iterdir()} == untouched
