"""CSV import, the delivery plan, the learner's backtest and what request features are made from."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators import features
from panelcast.operators.history import pair_week_aggregates
from panelcast.plans import jobs
from panelcast.plans.tables import load_inputs
from panelcast.sources.tables import read_catalog, read_csv_table, read_history

# Invented tables; the columns are not in declared order.
HISTORY = """demand,week,depot_id,channel_id,route_id,client_id,product_id,units_sold,sales_amount,units_returned,returns_amount,loaded_at
4.0,5,1,2,3,4,5,4,0.1,0,,2025-02-03 04:05:06.789012
,5,1,2,3,4,5,4,0.1,0,,2025-02-03 04:05:06.789012
,5,1,2,3,4,5,4,0.1,0,,2025-02-03 04:05:06.789012
"""
CATALOG = 'product_name,product_id\n" Pan ""Ñ"", 2  kg\nrojo ",7\n"",8\n'


def _write(folder, history=HISTORY):
    folder.mkdir()
    (folder / "demand_history.csv").write_text(history)
    (folder / "product_catalog.csv").write_text(CATALOG)
    (folder / "depot_towns.csv").write_text("state,depot_id,town\n,1,2013 A\n")
    (folder / "forecast_requests.csv").write_text("id,week,depot_id,channel_id,route_id,client_id,product_id\n1,10,1,2,3,4,5\n")
    return str(folder)


def test_csv_import_fails_on_missing_columns_and_wrong_values(spark, tmp_path):
    with pytest.raises(ValueError, match="units_sold"):
        read_csv_table(spark, _write(tmp_path / "a", HISTORY.replace("units_sold", "sold")), "demand_history")
    for i, (old, new) in enumerate([("4.0,5,", "4.0,x,"), ("4.0,5,", "4.0,5.5,"), ("4.0,5,", "4.0,9999999999,"), ("2025-02-03", "someday")]):
        with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
            read_csv_table(spark, _write(tmp_path / f"b{i}", HISTORY.replace(old, new, 1)), "demand_history").collect()


def test_learner_beats_the_constant_on_the_holdout_week(spark, sf_small):
    row = jobs.backtest_ftrl_forecast(spark, sf_small).first()
    assert row["rows"] == read_history(spark, sf_small).where("week = 9 and demand is not null").count()
    assert row["rmsle"] < row["constant_rmsle"]


def test_fed_back_rows_join_the_aggregated_history(spark):
    names = "week int, depot_id long, channel_id int, route_id int, client_id long, product_id long, demand double"
    known = spark.createDataFrame([(9, 1, 1, 1, 1, 7, 2.0), (10, 1, 1, 1, 1, 7, 4.0), (10, 1, 1, 1, 2, 7, None)], names)
    fed = spark.createDataFrame([(10, 2, 1, 1, 1, 7, 6.0), (10, 1, 1, 1, 3, 7, 1.0)], names)
    extended = features.extend_pair_weeks(pair_week_aggregates(known), known, fed, 10)
    whole = pair_week_aggregates(features.extend_history(known, fed))
    assert sorted(map(str, extended.collect())) == sorted(map(str, whole.collect()))


def test_request_features_start_from_the_stored_aggregate(spark, sf_small):
    read = jobs.week10_features(load_inputs(spark, sf_small)).inputFiles()
    assert read and not any("demand_history" in file for file in read)
