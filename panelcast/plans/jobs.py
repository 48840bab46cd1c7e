"""Jobs over a data folder: each reads the input tables and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``demand_history``, ``forecast_requests``, ``product_catalog`` and
``depot_towns`` as Parquet. Jobs that store tables write them to the table
store (see :mod:`panelcast.sources.store`) and return the stored copy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import attributes, baseline, history, scaling, series
from panelcast.operators import features as feat
from panelcast.plans.tables import Inputs, load_inputs, stored_pair_weeks, stored_product_info, stored_town_counts
from panelcast.sources import ingest
from panelcast.sources.store import Store, fingerprint
from panelcast.sources.tables import HISTORY_COLUMNS
from panelcast.spec import DEFAULT_SPEC, TRAINING_WEEKS

S = DEFAULT_SPEC
ROW_KEEP = [S.period, *S.keys, S.target]


def _source_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


# ---------------------------------------------------------------- ingest


def history_locations(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Stored history and quarantine folders for a source folder."""
    root = Store(spark).location("history", _source_key(data_dir))
    return f"{root}/valid", f"{root}/quarantine"


def ingest_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery records with the declared schema and store them by week.

    Rows without demand go to the quarantine table with their reason. Exact
    copies, late rows, zero units and unknown keys are all kept. Only the
    week partitions present in the input are overwritten.
    """
    inp = load_inputs(spark, data_dir)
    hist_path, q_path = history_locations(spark, data_dir)
    ingest.append_history(inp.history, hist_path, q_path, load_batch="bulk")
    return ingest.read_stored_history(spark, hist_path)


def ingest_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and check the forecast requests (unique ids, no nulls) and store them."""
    inp = load_inputs(spark, data_dir)
    path = Store(spark).location("requests", _source_key(data_dir))
    ingest.ingest_requests(inp.requests, path)
    return spark.read.parquet(path)


# ------------------------------------------------------ product and town


def product_name_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return attributes.product_name_attributes(inp.catalog).drop("product_name")


def product_info(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return stored_product_info(inp).select(
        "product_id", "product_name", "weight", "pieces", "weight_per_piece", "brand", "price"
    )


def mean_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributes.mean_price_by_product(load_inputs(spark, data_dir).history)


def depot_town_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributes.depot_town_ids(load_inputs(spark, data_dir).depots)


def town_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return stored_town_counts(inp).select("depot_id", "town_id", "client_count")


def approx_town_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return attributes.approx_town_distinct_clients(inp.history, inp.depots)


def product_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.product_means(load_inputs(spark, data_dir).history)


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.product_reach(load_inputs(spark, data_dir).history)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.approx_product_reach(load_inputs(spark, data_dir).history)


# ------------------------------------------------------- pair history


def pair_week_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = history.pair_week_aggregates(load_inputs(spark, data_dir).history)
    return agg.select(
        "product_id", "client_id", "week", "rows", "demand_rows", "demand_sum", "demand_median", "log_demand_mean"
    )


def approx_pair_period_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.approx_pair_week_median(load_inputs(spark, data_dir).history)


def lag_features(spark: SparkSession, data_dir: str, target_week: int = 9) -> DataFrame:
    """Weekly medians one to four weeks before the target week, for the pairs sold in it."""
    f = history.target_pair_features(load_inputs(spark, data_dir).history, target_week)
    return f.select("product_id", "client_id", "lag1", "lag2", "lag3", "lag4", "sum_of_lag_features")


def prior_demand(spark: SparkSession, data_dir: str, target_week: int = 9) -> DataFrame:
    """Total and per-row mean of all earlier demand, for the pairs sold in the target week."""
    f = history.target_pair_features(load_inputs(spark, data_dir).history, target_week)
    return f.select("product_id", "client_id", "sum_of_prior_demand", "mean_of_prior_demand")


def pair_frequency(spark: SparkSession, data_dir: str, weeks=TRAINING_WEEKS) -> DataFrame:
    hist = load_inputs(spark, data_dir).history.filter(F.col("week").isin(list(weeks)))
    return hist.groupBy("product_id", "client_id", "week").agg(
        F.count(F.lit(1)).alias("product_client_pairs_freq")
    )


def rolling_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, prior and frequency features for every pair in every history week."""
    return history.pair_features(load_inputs(spark, data_dir).history)


# ---------------------------------------------------------- feature rows


def period_features(spark: SparkSession, data_dir: str, target_week: int = 9) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return feat.period_features(
        inp.history, inp.depots, inp.catalog, [target_week],
        counts=stored_town_counts(inp), info=stored_product_info(inp),
    )


def period_features_log(spark: SparkSession, data_dir: str, target_week: int = 9) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return feat.period_features(
        inp.history, inp.depots, inp.catalog, [target_week], log_mode=True,
        counts=stored_town_counts(inp), info=stored_product_info(inp),
    )


def build_training_table(
    inp: Inputs, weeks=TRAINING_WEEKS, lag_start: int = 1, log_mode: bool = False, reuse: bool = True
) -> DataFrame:
    """The training table, stored partitioned by target week.

    Product info and town counts are stored alongside. With ``reuse`` a
    table already stored for the same inputs and settings is returned as is.
    """
    spark = inp.spark
    counts = stored_town_counts(inp)
    info = stored_product_info(inp)
    params = {"weeks": list(weeks), "lag_start": lag_start, "log_mode": log_mode}
    if inp.known_until is not None:
        params["known_until"] = inp.known_until
    key = fingerprint(spark, inp.paths("demand_history", "depot_towns", "product_catalog"), params)
    store = Store(spark)

    def build():
        return feat.training_set(
            inp.history, inp.depots, inp.catalog, weeks, lag_start, log_mode, counts=counts, info=info,
            pair_weeks=stored_pair_weeks(inp),
        )

    if reuse:
        table = store.materialize("training_set", key, build, partition_by=["week"])
    else:
        table = store.replace("training_set", key, build(), partition_by=["week"])
    return table.select(*ROW_KEEP, *feat.feature_row_columns(lag_start))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of weeks 7, 8 and 9 stacked, stored by target week."""
    return build_training_table(load_inputs(spark, data_dir))


def training_set_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table in log mode: lags and priors from ln(1 + demand); the label stays raw."""
    return build_training_table(load_inputs(spark, data_dir), log_mode=True)


def training_set_two_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table from history two or more weeks old (lag start 2)."""
    return build_training_table(load_inputs(spark, data_dir), lag_start=2)


# ------------------------------------------------------ scoring features


def _scoring_store(spark: SparkSession, inp: Inputs, name: str, df: DataFrame, params: dict) -> DataFrame:
    key = fingerprint(
        spark, inp.paths("forecast_requests", "demand_history", "depot_towns", "product_catalog"), params
    )
    return Store(spark).replace(name, key, df)


def week10_features(inp: Inputs) -> DataFrame:
    return feat.scoring_features(
        inp.requests, stored_pair_weeks(inp), stored_town_counts(inp), stored_product_info(inp), week=10
    )


def scoring_features_week10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of every week-10 request, from the whole history; stored."""
    inp = load_inputs(spark, data_dir)
    out = _scoring_store(spark, inp, "scoring_features", week10_features(inp), {"week": 10})
    return out.select("id", "week", *S.keys, *feat.feature_row_columns(1))


def scoring_features_week11(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-11 request features without feedback: lags start two weeks back."""
    inp = load_inputs(spark, data_dir)
    df = feat.scoring_features(
        inp.requests, stored_pair_weeks(inp), stored_town_counts(inp), stored_product_info(inp), week=11, lag_start=2
    )
    out = _scoring_store(spark, inp, "scoring_features", df, {"week": 11, "lag_start": 2})
    return out.select("id", "week", *S.keys, *feat.feature_row_columns(2))


def mean_forecast_table(inp: Inputs) -> DataFrame:
    """Hierarchical-mean forecast of every request, from stored mean tables."""
    means = stored_hierarchy_means(inp)
    return baseline.mean_forecast(inp.requests, means)


def scoring_features_week11_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-11 request features after feeding back the week-10 mean forecasts as history."""
    inp = load_inputs(spark, data_dir)
    store = Store(spark)
    key = fingerprint(spark, inp.paths("forecast_requests", "demand_history"), {"feedback": "mean"})
    fed = store.replace("fed_back_week10", key, feat.forecasts_as_history(inp.requests, mean_forecast_table(inp), 10))
    extended = feat.extend_pair_weeks(stored_pair_weeks(inp), inp.history, fed, 10)
    df = feat.scoring_features(inp.requests, extended, stored_town_counts(inp), stored_product_info(inp), week=11)
    out = _scoring_store(spark, inp, "scoring_features", df, {"week": 11, "feedback": "mean"})
    return out.select("id", "week", *S.keys, *feat.feature_row_columns(1))


# ----------------------------------------------------- hierarchical means


def stored_hierarchy_means(inp: Inputs) -> DataFrame:
    spark = inp.spark
    key = fingerprint(spark, inp.paths("demand_history"), {})
    return Store(spark).materialize("hierarchy_means", key, lambda: baseline.hierarchy_means(inp.history))


def hierarchy_means(spark: SparkSession, data_dir: str) -> DataFrame:
    means = stored_hierarchy_means(load_inputs(spark, data_dir))
    return means.select("level", *S.keys, "mean_demand", "demand_rows")


def mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number forecast per request from hierarchical means; written as a sorted CSV."""
    inp = load_inputs(spark, data_dir)
    store = Store(spark)
    key = fingerprint(spark, inp.paths("forecast_requests", "demand_history"), {})
    attempt, path = store.new_attempt("mean_forecast", key)
    ingest.write_forecast_csv(mean_forecast_table(inp), path)
    return ingest.read_forecast_csv(spark, store.publish("mean_forecast", key, attempt), "int")


def fallback_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return baseline.fallback_level_counts(inp.requests, stored_hierarchy_means(inp))


def backtest_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.backtest_mean_forecast(load_inputs(spark, data_dir).history)


# ------------------------------------------------------ feature scaling


def training_stats(inp: Inputs) -> scaling.FeatureStats:
    return scaling.feature_stats(build_training_table(inp))


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, mean, population std and max of each model feature over the training table."""
    return scaling.stats_frame(spark, training_stats(load_inputs(spark, data_dir)))


def standardize_training(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    table = build_training_table(inp)
    return scaling.standardize(table, scaling.feature_stats(table), ROW_KEEP)


def standardize_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-10 request features z-scored with the training statistics (never refit)."""
    inp = load_inputs(spark, data_dir)
    stats = training_stats(inp)
    return scaling.standardize(week10_features(inp), stats, ["id"])


def max_scale_training(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    table = build_training_table(inp)
    return scaling.max_scale(table, scaling.feature_stats(table), ROW_KEEP)


# ---------------------------------------------------------- series table


def supported_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.supported_series(load_inputs(spark, data_dir).history).select(*HISTORY_COLUMNS)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = series.series_profiles(load_inputs(spark, data_dir).history)
    return prof.select(*S.keys, "min_demand", "max_demand", "mean_demand", "std_demand")


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = series.series_profiles(load_inputs(spark, data_dir).history)
    return prof.select(*S.keys, "last_week", "trend", "target")


def series_price(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = series.fill_void_prices(series.series_profiles(load_inputs(spark, data_dir).history).checkpoint())
    return prof.select(*S.keys, "price", "price_filled")


def series_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series regression rows for target weeks 7-9, stored by target week."""
    inp = load_inputs(spark, data_dir)
    key = fingerprint(spark, inp.paths("demand_history"), {"weeks": [7, 8, 9]})
    table = Store(spark).replace("series_feature_table", key, series.series_feature_table(inp.history), ["week"])
    return table.select(
        "week", *S.keys, "min_demand", "max_demand", "mean_demand", "std_demand", "last_week", "trend", "target",
        "price", "product_mean_demand", "product_mean_units_sold",
        "depot_count", "channel_count", "route_count", "client_count",
    )


# ------------------------------------------------------------ FTRL learner


def _ftrl_inputs(spark: SparkSession, data_dir: str):
    from panelcast.plans import learner

    inp = load_inputs(spark, data_dir)
    return inp, learner


def ftrl_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three passes of FTRL over the history in load order; holdout error per pass."""
    inp, learner = _ftrl_inputs(spark, data_dir)
    _, report = learner.train(spark, inp.history, inp.paths("demand_history"))
    return spark.createDataFrame(
        [(r["epoch"], r["holdout_rows"], r["holdout_rmsle"]) for r in report],
        "epoch int, holdout_rows bigint, holdout_rmsle double",
    )


def final_ftrl_state(inp: Inputs) -> DataFrame:
    from panelcast.plans import learner

    state_path, _ = learner.train(inp.spark, inp.history, inp.paths("demand_history"))
    return inp.spark.read.parquet(state_path)


def ftrl_state_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every touched index of the trained learner with z, n and its weight; stored."""
    from panelcast.operators import ftrl

    inp = load_inputs(spark, data_dir)
    key = fingerprint(spark, inp.paths("demand_history"), {"export": "weights"})
    table = Store(spark).replace("ftrl_weights", key, ftrl.export_weights(final_ftrl_state(inp), ftrl.FtrlParams()))
    return table.select("index", "z", "n", "w")


def ftrl_forecast_table(inp: Inputs) -> DataFrame:
    from panelcast.plans import learner

    return learner.forecast(inp.requests, final_ftrl_state(inp))


def ftrl_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored with the final learner state; CSV with 3 decimals, sorted by id."""
    inp = load_inputs(spark, data_dir)
    store = Store(spark)
    key = fingerprint(spark, inp.paths("forecast_requests", "demand_history"), {"model": "ftrl"})
    attempt, path = store.new_attempt("ftrl_forecast", key)
    ingest.write_forecast_csv(ftrl_forecast_table(inp), path, decimals=3)
    return ingest.read_forecast_csv(spark, store.publish("ftrl_forecast", key, attempt))


def backtest_ftrl_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-9 error of the learner trained on the weeks before it."""
    inp, learner = _ftrl_inputs(spark, data_dir)
    return learner.backtest(spark, inp.history, inp.paths("demand_history"))


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """31 hashed one-hot indices per request: bias, five keys and their 2-, 3- and 4-way crosses."""
    from panelcast.operators import hashing

    return hashing.hash_features(load_inputs(spark, data_dir).requests)
