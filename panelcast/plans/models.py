"""Model jobs: segmentation, boosted trees and the multi-week forecasts.

Fitted state is stored and reused: the segmentation (training means,
deviations, PCA basis and centroids) as a small JSON document, each
boosted-tree model as a table of its nodes, both keyed by a fingerprint
of the inputs and settings. Forecast loops build a week's request features once
and store them, then the forecasts, and feed these back as history-shaped rows,
so that no later plan runs an earlier model again.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import inverse_log_demand
from panelcast.operators import attributes, boosting, scaling, segments
from panelcast.operators import features as feat
from panelcast.operators.delivery import delivery_plan
from panelcast.plans import jobs
from panelcast.plans.tables import Inputs, load_inputs, stored_pair_weeks, stored_product_info, stored_town_counts
from panelcast.sources import ingest
from panelcast.sources.store import Store, fingerprint, path_exists, write_text
from panelcast.spec import DEFAULT_SPEC, TRAINING_WEEKS

S = DEFAULT_SPEC
TRAIN_INPUTS = ("demand_history", "depot_towns", "product_catalog")
ALL_INPUTS = ("forecast_requests", "demand_history", "depot_towns", "product_catalog")
GBT = boosting.TreeParams()


def _read_small(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


# ----------------------------------------------------------- segmentation


def stored_segmentation(
    inp: Inputs, k: int = 3, ratio: float = 0.9, weeks=TRAINING_WEEKS
) -> tuple[segments.Segmentation, DataFrame]:
    """Scaling, basis and centroids fitted on the training table; reused when stored.

    Returns the segmentation and the training table of the target ``weeks``.
    """
    spark = inp.spark
    table = jobs.build_training_table(inp, weeks)
    key = fingerprint(
        spark, inp.paths(*TRAIN_INPUTS), {"k": k, "ratio": ratio, "model": "segmentation", "weeks": list(weeks)}
    )
    base = Store(spark).location("segmentation", key)
    doc = f"{base}/segmentation.json"
    if path_exists(spark, f"{base}/_DONE"):
        return segments.Segmentation.from_json(_read_small(spark, doc)), table
    stats = scaling.feature_stats(table)
    seg, points = segments.build_segmentation(table, stats, k, ratio)
    points.unpersist()
    write_text(spark, doc, seg.to_json())
    write_text(spark, f"{base}/_DONE", key)
    return seg, table


def pca_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the standardized training features with variance shares and the kept flag."""
    seg, _ = stored_segmentation(load_inputs(spark, data_dir))
    return segments.components_frame(spark, seg.basis_obj())


def pca_fixed_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every standardized training row projected on the first five components."""
    seg, table = stored_segmentation(load_inputs(spark, data_dir))
    zcols = ["z_" + f for f in seg.features]
    z = table.select(*jobs.ROW_KEEP, *seg.z_columns())
    return z.select(*jobs.ROW_KEEP, *segments.project(zcols, seg.basis_obj(), k))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means segments of the training rows on the kept components."""
    seg, table = stored_segmentation(load_inputs(spark, data_dir))
    zcols = ["z_" + f for f in seg.features]
    points = table.select(*seg.z_columns()).select(*segments.project(zcols, seg.basis_obj(), seg.kept))
    return segments.segment_summary(points, seg.coords(), seg.centroids)


def assign_scoring_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest training segment of every week-10 request, with the training scaling and basis."""
    inp = load_inputs(spark, data_dir)
    seg, _ = stored_segmentation(inp)
    return seg.assign(jobs.week10_features(inp), ["id"]).select("id", "cluster")


# ------------------------------------------------------------ boosted trees


def training_rows(table: DataFrame, stats: scaling.FeatureStats, keep: list[str] | None = None) -> DataFrame:
    """Model rows (label, features) of training rows with demand."""
    return boosting.model_rows(table.filter(F.col(S.target).isNotNull()), stats, keep)


def stored_tree_models(
    spark: SparkSession, rows: DataFrame, keys: list[str], params: boosting.TreeParams
) -> list[tuple[boosting.BoostedModel, boosting.FitReport]]:
    """Fit a model for each ``_part`` of the rows, or load those stored under the parts' keys with their reports."""
    bases = [Store(spark).location("boosted_model", key) for key in keys]
    if not all(path_exists(spark, f"{base}/_DONE") for base in bases):
        for base, key, (model, report) in zip(bases, keys, boosting.fit_each(rows, len(keys), params)):
            model.save(f"{base}/model", lambda path, text: write_text(spark, path, text))
            write_text(spark, f"{base}/report.json", json.dumps(asdict(report)))
            write_text(spark, f"{base}/_DONE", key)
    return [
        (
            boosting.BoostedModel.load(f"{base}/model", _read_small(spark, f"{base}/model/model.json")),
            boosting.FitReport(**json.loads(_read_small(spark, f"{base}/report.json"))),
        )
        for base in bases
    ]


def _model_key(inp: Inputs, params: boosting.TreeParams, subset: str, weeks=TRAINING_WEEKS) -> str:
    return fingerprint(
        inp.spark, inp.paths(*TRAIN_INPUTS), {"params": asdict(params), "subset": subset, "weeks": list(weeks)}
    )


def global_model(inp: Inputs, params: boosting.TreeParams = GBT, weeks=TRAINING_WEEKS, lag_start: int = 1):
    table = jobs.build_training_table(inp, weeks, lag_start)
    stats = scaling.feature_stats(table, [c for c in feat.feature_row_columns(lag_start) if c != "brand"])
    key = _model_key(inp, params, "all" if lag_start == 1 else f"all, lags from {lag_start}", weeks)
    rows = training_rows(table, stats).withColumn("_part", F.lit(0))
    [(model, report)] = stored_tree_models(inp.spark, rows, [key], params)
    return model, report, stats


def report_frame(spark: SparkSession, report: boosting.FitReport) -> DataFrame:
    rows = [
        (r + 1, report.train_rmsle[r], report.validation_rmsle[r], r + 1 == report.best_round)
        for r in range(report.rounds_fitted)
    ]
    return spark.createDataFrame(rows, "round int, train_rmsle double, validation_rmsle double, best boolean")


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree model of log demand with a 20% holdout and early stopping; per-round errors."""
    _, report, _ = global_model(load_inputs(spark, data_dir))
    return report_frame(spark, report)


def cluster_models(inp: Inputs, params: boosting.TreeParams = GBT, weeks=TRAINING_WEEKS):
    """One model per training segment (the global model for an empty segment)."""
    spark = inp.spark
    seg, table = stored_segmentation(inp, weeks=weeks)
    stats = scaling.feature_stats(table)
    # The assignment is stored once: each segment's fit then filters a plain
    # column instead of re-deriving (and inlining) the distance expressions.
    key = fingerprint(spark, inp.paths(*TRAIN_INPUTS), {"clustered": asdict(params), "weeks": list(weeks)})
    clustered = Store(spark).materialize(
        "clustered_training", key, lambda: seg.assign(table, list(table.columns)).select(*table.columns, "cluster")
    )
    return seg, stats, fit_per_cluster(inp, clustered, stats, len(seg.centroids), params, weeks)


def fit_per_cluster(
    inp: Inputs, clustered: DataFrame, stats, k: int, params: boosting.TreeParams = GBT, weeks=TRAINING_WEEKS
):
    """Fit one model per value of ``cluster``, all in the same passes; fails when the rows carry no cluster."""
    if "cluster" not in clustered.columns:
        raise ValueError("training rows carry no cluster column")
    rows = training_rows(clustered, stats, ["cluster"]).withColumnRenamed("cluster", "_part")
    fitted = stored_tree_models(inp.spark, rows, [_model_key(inp, params, f"cluster={c}", weeks) for c in range(k)], params)
    out = {}
    for c, (model, report) in enumerate(fitted):
        n = report.train_rows + report.holdout_rows
        if not n:
            model, report, _ = global_model(inp, params, weeks)
        out[c] = (model, report, n)
    return out


def gbt_fit_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment models: rows, best round, holdout error and the constant-forecast error."""
    _, _, models = cluster_models(load_inputs(spark, data_dir))
    rows = [
        (c, n, rep.best_round, rep.validation_rmsle[rep.best_round - 1], rep.constant_rmsle)
        for c, (_, rep, n) in sorted(models.items())
    ]
    return spark.createDataFrame(
        rows, "cluster int, train_rows bigint, rounds int, validation_rmsle double, constant_rmsle double"
    )


def feature_importance(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """How much the global model's error on its holdout rows rises when one feature's values are shuffled."""
    inp = load_inputs(spark, data_dir)
    model, _, stats = global_model(inp)
    held_out = boosting.holdout_rows(training_rows(jobs.build_training_table(inp), stats), GBT)
    rises = boosting.feature_importance(model, held_out, list(stats.features), seed)
    table = spark.createDataFrame(rises, "feature string, importance double")
    return table.withColumn("rank", F.rank().over(Window.orderBy(F.desc("importance"))).cast("int"))  # a row per feature


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold (seed 100) train and test RMSE per round over ten rounds."""
    inp = load_inputs(spark, data_dir)
    table = jobs.build_training_table(inp)
    params = boosting.TreeParams(max_rounds=10, max_depth=10, learning_rate=0.2, subsample=0.6, colsample=1.0,
                                 min_child_weight=3)
    rows = boosting.cross_validate(training_rows(table, scaling.feature_stats(table)), params, 5, 100)
    return spark.createDataFrame(
        rows, "round int, train_rmse_mean double, train_rmse_std double, test_rmse_mean double, test_rmse_std double"
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold R^2 of every depth x minimum-leaf-weight setting, ranked."""
    inp = load_inputs(spark, data_dir)
    table = jobs.build_training_table(inp)
    base = boosting.TreeParams(max_rounds=2, learning_rate=0.1, subsample=0.6, colsample=0.8)
    scores = boosting.grid_search(
        training_rows(table, scaling.feature_stats(table)), [6, 10, 20], [1, 2, 4], base, 3, 100
    )
    df = spark.createDataFrame(scores, "max_depth int, min_child_weight int, mean_score double")
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.col("mean_score").desc())).cast("int"))


def sample_training_rows(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    from panelcast.operators.sampling import sample_exact

    return sample_exact(jobs.build_training_table(load_inputs(spark, data_dir)), 0.1, seed)


def split_random(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    from panelcast.operators.sampling import split_random as split

    return split(jobs.build_training_table(load_inputs(spark, data_dir)), 0.2, seed)


# ---------------------------------------------------------------- forecasts


def request_rows(inp: Inputs, history: DataFrame, week: int, lag_start: int = 1) -> DataFrame:
    """Every request of the week with its model features; those that cannot be built are null.

    A model scores missing features with their training means.
    """
    features = feat.scoring_features(inp.requests, history, stored_town_counts(inp), stored_product_info(inp), week, lag_start)
    cols = [c for c in feat.feature_row_columns(lag_start) if c != "brand"]
    reqs = inp.requests.filter(F.col(S.period) == F.lit(week)).select(S.row_id, S.period, *S.pair)
    return reqs.join(features.select(S.row_id, *cols), S.row_id, "left")


def to_demand(pred_col: str = "prediction") -> F.Column:
    """exp(prediction) - 1, floored at 0."""
    return inverse_log_demand(F.col(pred_col), clamp=True)


def score_with(model: boosting.BoostedModel, rows: DataFrame, stats) -> DataFrame:
    scored = model.transform(boosting.model_rows(rows, stats, keep=[S.row_id]))
    return scored.select(S.row_id, to_demand().alias(S.target))


@dataclass
class Forecaster:
    """A fitted model: ``prepare`` adds what it needs to request rows, ``score`` returns (id, demand)."""

    tag: str
    score: Callable[[DataFrame], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] | None = None


def weekly_forecast(inp: Inputs, forecaster: Forecaster, weeks: tuple[int, ...] = (10, 11)) -> DataFrame:
    """(id, demand) of the requests of consecutive weeks, each week's forecasts fed back as history of the next.

    Features are built once a week; the first week's are shared by all
    forecasters that add nothing to them. Town counts and prices stay those of
    actual history.
    """
    store, history, parts = Store(inp.spark), stored_pair_weeks(inp), []
    for week in weeks:
        shared = week == weeks[0] and not forecaster.prepare
        key = fingerprint(inp.spark, inp.paths(*ALL_INPUTS), {"forecast": None if shared else forecaster.tag, "week": week})
        prepare = forecaster.prepare or (lambda rows: rows)
        build = lambda: prepare(request_rows(inp, history, week))
        rows = store.materialize("request_rows", key, build) if shared else store.replace("request_rows", key, build())
        forecast = store.replace("week_forecast", f"{key}-{forecaster.tag}", forecaster.score(rows).select(S.row_id, S.target))
        parts.append(forecast)
        if week != weeks[-1]:
            fed = store.replace("fed_back", key, feat.forecasts_as_history(inp.requests, forecast, week))
            history = feat.extend_pair_weeks(history, inp.history, fed, week)
    return reduce(DataFrame.unionByName, parts)


def _write_forecast(inp: Inputs, name: str, forecast: DataFrame, params: dict) -> DataFrame:
    spark = inp.spark
    store = Store(spark)
    key = fingerprint(spark, inp.paths(*ALL_INPUTS), params)
    attempt, path = store.new_attempt(name, key)
    ingest.write_forecast_csv(forecast, path)
    return ingest.read_forecast_csv(spark, store.publish(name, key, attempt))


def tree_forecaster(inp: Inputs, weeks=TRAINING_WEEKS) -> Forecaster:
    """One global model."""
    model, _, stats = global_model(inp, weeks=weeks)
    return Forecaster("global", lambda rows: score_with(model, rows, stats))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One global model for weeks 10 and 11, week 10's forecasts fed back as history."""
    inp = load_inputs(spark, data_dir)
    return _write_forecast(inp, "recursive_forecast", weekly_forecast(inp, tree_forecaster(inp)), {"m": "global"})


def cluster_forecaster(inp: Inputs, weeks=TRAINING_WEEKS) -> Forecaster:
    """The model of each request's segment."""
    seg, stats, models = cluster_models(inp, weeks=weeks)

    def score(rows: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, [score_with(m, rows.filter(F.col("cluster") == c), stats) for c, (m, _, _) in models.items()])

    return Forecaster("cluster", score, lambda rows: seg.assign(rows, rows.columns).select(*rows.columns, "cluster"))


def cluster_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment models for weeks 10 and 11, week 10's forecasts fed back as history."""
    inp = load_inputs(spark, data_dir)
    return _write_forecast(inp, "cluster_forecast", weekly_forecast(inp, cluster_forecaster(inp)), {"m": "cluster"})


def per_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per training week (10% holdout); each forecasts every request of weeks 10 and 11."""
    inp = load_inputs(spark, data_dir)
    table = jobs.build_training_table(inp)
    stats = scaling.feature_stats(table)
    params = boosting.TreeParams(**{**asdict(GBT), "holdout": 0.1})
    weeks, parts = TRAINING_WEEKS, []
    rows = training_rows(table, stats, [S.period]).withColumn("_part", F.col(S.period) - weeks[0])
    fitted = stored_tree_models(spark, rows, [_model_key(inp, params, f"week={week}") for week in weeks], params)
    for week, (model, _) in zip(weeks, fitted):
        forecaster = Forecaster(f"week{week}", lambda rows, model=model: score_with(model, rows, stats))
        fc = weekly_forecast(inp, forecaster)
        fc = _write_forecast(inp, f"per_week_forecast_{week}", fc, {"m": "per_week", "week": week})
        parts.append(fc.withColumn("train_week", F.lit(week)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(S.row_id, "train_week", S.target)


def blend(a: DataFrame, b: DataFrame, requests: DataFrame, weight: float = 0.5) -> DataFrame:
    """weight * a + (1 - weight) * b, matched by id; fails unless both hold every request's id once and no other."""
    sides = [df.select(S.row_id, F.lit(side).alias("side")) for side, df in enumerate((a, b, requests))]
    counts = [F.count_if(F.col("side") == side) for side in range(3)]
    checks = (
        sides[0].union(sides[1]).union(sides[2])
        .groupBy(S.row_id)
        .agg(F.array(*counts).alias("counts"))
        .filter(F.exists("counts", lambda n: n != 1))
        .limit(5)
        .collect()
    )
    if checks:
        raise ValueError(f"forecasts and requests do not match one-to-one by id, e.g. {[r[S.row_id] for r in checks]}")
    return a.select(S.row_id, F.col(S.target).alias("_a")).join(
        b.select(S.row_id, F.col(S.target).alias("_b")), S.row_id
    ).select(S.row_id, (F.lit(weight) * F.col("_a") + F.lit(1 - weight) * F.col("_b")).alias(S.target))


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to the final forecast: clustered trees and FTRL blended half and half per id."""
    inp = load_inputs(spark, data_dir)
    trees = _write_forecast(inp, "cluster_forecast", weekly_forecast(inp, cluster_forecaster(inp)), {"m": "cluster"})
    online = jobs.ftrl_forecast(spark, data_dir)
    return _write_forecast(inp, "ensemble_forecast", blend(trees, online, inp.requests), {"m": "ensemble"})


def depot_delivery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, weight and sales value that every depot needs of each product in the forecast weeks."""
    inp = load_inputs(spark, data_dir)
    forecast = ensemble_forecast(spark, data_dir).select(S.row_id, S.target)
    weights = attributes.product_name_attributes(inp.catalog)
    return delivery_plan(inp.requests, forecast, weights, attributes.mean_price_by_product(inp.history))
