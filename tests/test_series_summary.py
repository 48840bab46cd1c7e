"""Merged series summaries against hand-worked cases and a plain reading of every series. All values are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelcast.operators import series_summary as ss


def summaries(observations):
    """observations: (series, week, load, demand, units, amount)"""
    columns = list(zip(*observations))
    rows = {k: np.zeros(len(observations), np.int64) for k in ss.KEYS} | {"key2": np.array(columns[0], np.int64)}
    kinds = {"long": np.int64, "double": np.float64}
    return ss.from_observations(rows | {c: np.array(v, kinds[kind]) for (c, kind), v in zip(ss.LAST.items(), columns[1:])})


def of_series(merged, series):
    at = merged["key2"].tolist().index(series)
    return {c: v[at].item() for c, v in merged.items()}


def test_hand_worked_series():
    # Series 1 ends with two copies of one row: one is the target, the other counts as an earlier row.
    rows = [(1, 5, 0, 4.0, 2, 8.0), (1, 7, 0, 6.0, 3, 9.0), (1, 7, 0, 6.0, 3, 9.0), (2, 5, 0, 1.0, 0, 3.0), (2, 6, 1, 2.0, 1, 1.0), (2, 6, 0, 9.0, 1, -np.inf)]
    merged = ss.merge(summaries(rows))
    one, two = of_series(merged, 1), of_series(merged, 2)
    assert (one["n"], one["least"], one["most"], one["mean"], one["squares"]) == (2, 4.0, 6.0, 5.0, 2.0)
    assert (one["last_demand"], one["prev_demand"], one["first_demand"], one["prices"], one["voids"]) == (6.0, 6.0, 4.0, 7.0, 0)
    # Series 2: load time decides within week 6; no units and no amount both leave the price open.
    assert (two["last_demand"], two["prev_demand"], two["first_demand"], two["least"], two["most"], two["voids"]) == (2.0, 9.0, 1.0, 1.0, 9.0, 2)


@pytest.mark.parametrize("seed", range(5))
def test_any_order_of_merging_gives_the_same_summary(seed):
    pick = random.Random(seed)
    rows = [(pick.randint(1, 4), pick.randint(5, 9), pick.randint(0, 2), float(pick.randint(0, 5)), pick.randint(0, 3), pick.choice([-np.inf, 2.0, 5.0])) for _ in range(80)]
    whole = ss.merge(summaries(rows))
    parts = [ss.merge(summaries(rows[at : at + 7])) for at in range(0, len(rows), 7)]
    pick.shuffle(parts)
    while len(parts) > 1:
        one, two = parts.pop(), parts.pop(0)
        parts.append(ss.merge({c: np.concatenate([one[c], two[c]]) for c in one}))
    assert all(np.allclose(parts[0][c], whole[c]) for c in whole)
    for series in set(r[0] for r in rows):
        ordered = sorted(r[1:] for r in rows if r[0] == series)
        got, earlier = of_series(whole, series), [r[2] for r in ordered[:-1]]
        if earlier:
            assert (got["prev_demand"], got["first_demand"], got["n"]) == (earlier[-1], earlier[0], len(earlier))
            assert np.allclose([got["mean"], got["squares"] / got["n"]], [np.mean(earlier), np.var(earlier)])


def test_a_series_longer_than_a_batch(spark):
    columns = [f"CAST({i} AS LONG) AS {k}" for i, k in enumerate(ss.KEYS)]
    rows = spark.range(40_000).selectExpr(*columns, "id % 5 AS last_week", "id AS last_load", "CAST(id % 7 AS DOUBLE) AS last_demand", "id % 3 + 1 AS last_units", "1D AS last_amount")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    try:
        (row,) = ss.summarise_series(rows.repartition(3)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (row["n"], row["last_week"], row["last_load"], row["prev_demand"], row["voids"]) == (39_999, 4, 39_999, float(39_994 % 7), 0)
