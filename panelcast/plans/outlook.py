"""Jobs that look at the coming weeks: changed inputs, deliveries nobody asked for yet, and new pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import drift, outlook
from panelcast.plans import jobs
from panelcast.plans.tables import load_inputs
from panelcast.spec import DEFAULT_SPEC, FEATURES

S = DEFAULT_SPEC


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features look different in the requests of weeks 10 and 11 than in training.

    A large distance, or a share of nulls unlike that of training, points to broken
    or stale inputs before forecasts go out.
    """
    columns = [S.period, *FEATURES]
    requests = jobs.scoring_features_week10(spark, data_dir).select(*columns)
    requests = requests.union(jobs.scoring_features_week11_feedback(spark, data_dir).select(*columns))
    return drift.feature_drift(jobs.training_set(spark, data_dir), requests, (10, 11))


def next_week_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each known delivery series is served in the coming week, and in week 9 as a check on known data.

    Forecast requests can be drawn up from it for weeks that come without any.
    """
    return outlook.delivery_chances(load_inputs(spark, data_dir).history, (9, 10))


def new_pair_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of products that a client has never bought, for all requests, and for week 9 as a check on known data.

    A week's forecasts use only the weeks of history before it.
    """
    inp = load_inputs(spark, data_dir)
    period = F.col(S.period)
    wanted = {9: inp.history, 10: inp.requests, 11: inp.requests}
    return reduce(DataFrame.union, [
        outlook.new_pair_forecast(inp.history.filter(period < week), rows.filter(period == week)).select(F.lit(week).alias(S.period), *S.pair, S.target)
        for week, rows in wanted.items()
    ])
