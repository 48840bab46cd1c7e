"""Per-pair history features: weekly aggregates, lags, priors and frequency.

The history is first aggregated to one row per (product, client, week),
through the count of each distinct demand value. That aggregate runs with
map-side partial aggregation, so a client or pair holding a large share of
the rows collapses to a handful of partial rows per task before the
shuffle; demand values are whole numbers, so even a very large group has
few distinct values, and the exact median is read from their running count.

Lags and priors are one window over that aggregate, partitioned by pair and
ordered by week. A lag of k weeks uses a *range* frame of exactly [-k, -k],
so a missing week reads as 0 instead of shifting the lags the way ``lag()``
would. Priors use the frame (unbounded preceding, -lag_start]. Each pair has
at most one row per week, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import DEFAULT_SPEC, MAX_LAG, PanelSpec


def pair_week_aggregates(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (product, client, week) with row counts and demand summaries.

    ``rows`` counts all rows (copies and null-demand rows included),
    ``demand_rows`` those with demand; ``demand_sum``, ``demand_median``
    (exact, even counts average the two middle values) and
    ``log_demand_mean`` (mean of ln(1 + demand)) are null when no row has
    demand.

    Everything comes from the count of each distinct demand value of a
    group: a hash aggregate with map-side combine, so a pair holding a huge
    share of the rows shrinks to one row per distinct value before any
    shuffle. The median is then read off the running count of those values
    in demand order, a window whose partitions hold one group's distinct
    values only.
    """
    keys = [*spec.pair, spec.period]
    value = F.col(spec.target).cast("double")
    counts = history.groupBy(*keys, value.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = F.col("_v").isNotNull()
    known = F.when(valued, F.col("_c")).otherwise(F.lit(0))
    ranked = counts.withColumns({"_n": F.sum(known).over(group), "_cum": F.sum(known).over(upto)})
    before = F.col("_cum") - known

    def value_at(position):
        # The value whose run of copies covers the 1-based position in sorted order.
        return F.max(F.when(valued & (before < position) & (position <= F.col("_cum")), F.col("_v")))

    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    log_sum = F.sum(F.log1p("_v") * F.col("_c"))
    return ranked.groupBy(*keys).agg(
        F.sum("_c").alias("rows"),
        F.sum(known).alias("demand_rows"),
        F.sum(F.col("_v") * F.col("_c")).alias("demand_sum"),
        ((value_at(lower) + value_at(upper)) / 2).alias("demand_median"),
        (log_sum / F.sum(F.when(valued, F.col("_c")))).alias("log_demand_mean"),
        log_sum.alias("log_demand_sum"),
    )


def as_pair_weeks(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The pair-week aggregate of history rows, or the given table if it is one already."""
    return history if "demand_median" in history.columns else pair_week_aggregates(history, spec)


def approx_pair_week_median(
    history: DataFrame, accuracy: int = 10000, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Approximate median demand per (product, client, week).

    ``percentile_approx`` keeps a fixed-size quantile sketch per group, so
    memory does not grow with the group; its rank error is at most n/accuracy.
    Groups without any demand value are absent.
    """
    d = F.col(spec.target).cast("double")
    return (
        history.filter(d.isNotNull())
        .groupBy(*spec.pair, spec.period)
        .agg(F.percentile_approx(d, 0.5, accuracy).alias("median_demand"))
    )


def add_pair_history(
    weekly: DataFrame,
    lag_start: int = 1,
    log_mode: bool = False,
    max_lag: int = MAX_LAG,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Add lag, lag-sum and prior columns to a pair-week aggregate.

    ``weekly`` has one row per (product, client, week) with ``demand_rows``,
    ``demand_sum``, ``demand_median``, ``log_demand_mean`` and
    ``log_demand_sum`` (see :func:`pair_week_aggregates`); rows whose demand
    is unknown (scoring weeks) may carry nulls and zero ``demand_rows``.

    lagK is the pair's weekly median (mean of log demand in log mode) exactly
    K weeks back, 0 when that week has no demand. Priors sum demand (log
    demand in log mode) over all weeks up to ``week - lag_start`` and divide
    by the number of rows with demand there, not by the number of weeks.
    """
    w = Window.partitionBy(*spec.pair).orderBy(F.col(spec.period))
    lag_value = F.col("log_demand_mean") if log_mode else F.col("demand_median")
    total = F.col("log_demand_sum") if log_mode else F.col("demand_sum")
    lags = {}
    for k in range(lag_start, max_lag + 1):
        lags[f"lag{k}"] = F.coalesce(F.max(lag_value).over(w.rangeBetween(-k, -k)), F.lit(0.0))
    prior_frame = w.rangeBetween(Window.unboundedPreceding, -lag_start)
    prior_sum = F.sum(total).over(prior_frame)
    prior_rows = F.sum(F.col("demand_rows")).over(prior_frame)
    out = weekly.withColumns(lags)
    lag_sum = None
    for name in lags:
        lag_sum = F.col(name) if lag_sum is None else lag_sum + F.col(name)
    return out.withColumns(
        {
            "sum_of_lag_features": lag_sum,
            "sum_of_prior_demand": F.coalesce(prior_sum, F.lit(0.0)),
            "mean_of_prior_demand": F.coalesce(
                F.try_divide(prior_sum, F.nullif(prior_rows, F.lit(0)).cast("double")), F.lit(0.0)
            ),
        }
    )


def pair_features(
    history: DataFrame,
    lag_start: int = 1,
    log_mode: bool = False,
    max_lag: int = MAX_LAG,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Lag, prior and frequency features for every (pair, week) present in ``history``.

    ``product_client_pairs_freq`` is the pair's row count in the week,
    null-demand rows included.
    """
    weekly = pair_week_aggregates(history, spec)
    feats = add_pair_history(weekly, lag_start, log_mode, max_lag, spec)
    lags = [f"lag{k}" for k in range(lag_start, max_lag + 1)]
    return feats.select(
        *spec.pair,
        spec.period,
        *lags,
        "sum_of_lag_features",
        "sum_of_prior_demand",
        "mean_of_prior_demand",
        F.col("rows").alias("product_client_pairs_freq"),
    )


def bounded_history(history: DataFrame, last_week: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows up to ``last_week``: later weeks can never feed a lag or prior of an earlier target.

    The filter sits below the window, so it reaches the Parquet scan.
    """
    return history.filter(F.col(spec.period) <= F.lit(last_week))


def target_pair_features(
    history: DataFrame,
    target_week: int,
    lag_start: int = 1,
    log_mode: bool = False,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Pair features of the pairs that have a history row in ``target_week``."""
    feats = pair_features(bounded_history(history, target_week, spec), lag_start, log_mode, spec=spec)
    return feats.filter(F.col(spec.period) == F.lit(target_week)).drop(spec.period)
