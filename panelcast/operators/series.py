"""Per-series profiles and product summaries for a regression table.

A series is one (depot, channel, route, client, product). For a target week
T the window is weeks T-4..T; a series is supported when it has more than
two rows with demand there. Its observations are those rows ordered by
week, then load time; the last one is the target, the others describe it.

A series is described by one summary that can be merged (``series_summary``), so
the history is read once, without a join or a window, and no task has to hold
the rows of a series.

Product summaries (means and reach) are plain aggregates with map-side
partial aggregation; ``approx_count_distinct`` keeps one fixed-size sketch
per product per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.series_summary import summarise_series
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def _means(spec: PanelSpec, demand: str, units: str) -> list[Column]:
    return [F.avg(F.col(c).cast("double")).alias(name) for c, name in ((spec.target, demand), (spec.units, units))]


def _reach(spec: PanelSpec) -> list[Column]:
    counted = {"depot_count": spec.depot, "channel_count": spec.channel, "route_count": spec.route, "client_count": spec.client}
    return [F.count_distinct(c).alias(name) for name, c in counted.items()]


def product_means(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean demand (non-null values) and mean units sold per product."""
    return history.groupBy(spec.product).agg(*_means(spec, "mean_demand", "mean_units_sold"))


def product_reach(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact distinct depots, channels, routes and clients per product."""
    return history.groupBy(spec.product).agg(*_reach(spec))


def approx_product_reach(history: DataFrame, rsd: float = 0.01, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """HyperLogLog++ estimates of distinct depots, routes and clients per product."""

    def est(c: str, name: str):
        return F.greatest(F.approx_count_distinct(c, rsd), F.lit(1)).cast("bigint").alias(name)

    return history.groupBy(spec.product).agg(
        est(spec.depot, "depot_count"), est(spec.route, "route_count"), est(spec.client, "client_count")
    )


def _series_window_rows(history: DataFrame, target_week: int, span: int, spec: PanelSpec) -> DataFrame:
    period = F.col(spec.period)
    return history.filter(period.between(target_week - span, target_week))


def supported_series(
    history: DataFrame, target_week: int = 9, span: int = 4, min_obs: int = 3, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """History rows of the window whose series has at least ``min_obs`` rows with demand there."""
    rows = _series_window_rows(history, target_week, span, spec)
    supported = (
        rows.groupBy(*spec.keys)
        .agg(F.count(F.col(spec.target)).alias("_obs"))
        .filter(F.col("_obs") >= min_obs)
        .select(*spec.keys)
    )
    # One row per supported series on the right: a series holding a large
    # share of the rows is split across tasks by adaptive skew-join handling.
    return rows.join(supported, spec.keys, "left_semi")


def series_profiles(
    history: DataFrame, target_weeks: list[int] | tuple = (9,), span: int = 4, min_obs: int = 3, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Statistics, trend and price of every series supported in a target week, one row each.

    An observation counts in every target week whose window holds it, so all
    target weeks are built in one pass.

    Columns: the target week and the keys; min/max/mean/std (population) of demand before the last
    observation; last_week (second-to-last value); target (last value);
    trend = target / first - 1 (null when the first is 0); price, the mean
    unit price before the last observation, null when any of those prices is
    undefined (void).

    Rows tied on week and load time are ordered by demand, units and amount (a
    missing amount first), so the choice of last and first is reproducible.
    """
    period, demand = F.col(spec.period), F.col(spec.target).cast("double")
    near = F.filter(F.array(*[F.lit(t).cast("long") for t in target_weeks]), lambda t: period.between(t - span, t))
    observations = (
        history.filter(period.between(min(target_weeks) - span, max(target_weeks)) & demand.isNotNull())
        .dropna(subset=list(spec.keys))
        .select(
            F.explode(near).alias("target_week"),
            *[F.col(k).cast("long").alias(f"key{i}") for i, k in enumerate(spec.keys)],
            period.cast("long").alias("last_week"),
            F.coalesce(F.unix_micros(spec.loaded_at), F.lit(-(1 << 62))).alias("last_load"),
            demand.alias("last_demand"),
            F.coalesce(F.col(spec.units).cast("long"), F.lit(0)).alias("last_units"),
            F.coalesce(F.col(spec.amount).cast("double"), F.lit(float("-inf"))).alias("last_amount"),
        )
    )
    return summarise_series(observations).filter(F.col("n") >= min_obs - 1).select(
        F.col("target_week").cast("int").alias(spec.period),
        *[F.col(f"key{i}").cast(history.schema[k].dataType).alias(k) for i, k in enumerate(spec.keys)],
        F.col("least").alias("min_demand"),
        F.col("most").alias("max_demand"),
        F.col("mean").alias("mean_demand"),
        F.sqrt(F.col("squares") / F.col("n")).alias("std_demand"),
        F.col("prev_demand").alias("last_week"),
        F.try_subtract(F.try_divide("last_demand", F.nullif("first_demand", F.lit(0.0))), F.lit(1.0)).alias("trend"),
        F.col("last_demand").alias("target"),
        F.when(F.col("voids") == 0, F.col("prices") / F.col("n")).alias("price"),
    )


def fill_void_prices(profiles: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Void prices take the plain mean of their target week's other prices; ``price_filled`` marks them."""
    mean_price = profiles.groupBy(spec.period).agg(F.avg("price").alias("_mean_price"))  # a row per target week
    return (
        profiles.join(F.broadcast(mean_price), spec.period)
        .withColumn("price_filled", F.col("price").isNull())
        .withColumn("price", F.coalesce(F.col("price"), F.col("_mean_price")))
        .drop("_mean_price")
    )


def series_feature_table(
    history: DataFrame,
    target_weeks: list[int] | tuple = (7, 8, 9),
    span: int = 4,
    min_obs: int = 3,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per-series regression rows for each target week, with product means and reach.

    Void prices are filled within each target week. Product summaries are
    over the whole history.
    """
    profiles = series_profiles(history, target_weeks, span, min_obs, spec).checkpoint()
    table = fill_void_prices(profiles, spec)
    products = history.groupBy(spec.product).agg(
        *_means(spec, "product_mean_demand", "product_mean_units_sold"), *_reach(spec)
    )
    return table.join(products, spec.product, "inner").select(
        spec.period,
        *spec.keys,
        "min_demand",
        "max_demand",
        "mean_demand",
        "std_demand",
        "last_week",
        "trend",
        "target",
        "price",
        "product_mean_demand",
        "product_mean_units_sold",
        "depot_count",
        "channel_count",
        "route_count",
        "client_count",
    )
