"""Feature tables: the 13-feature rows for target weeks.

One plan builds any set of target weeks at once: the history (bounded by the
last target week) is aggregated per (pair, week), one window adds lags and
priors for every week, and the target rows are joined to the features of
their own (pair, week). Town activity and product attributes are separate
inputs computed from actual history only, so predicted rows fed back into
the pair history never change them.

Joins:

* target rows to pair features on (product, client, week): many-to-one, a
  shuffle join; a hot pair-week (one large account) is split by adaptive
  skew-join handling because the feature side holds one row per key;
* target rows to town counts on depot: inner (depots without a count drop
  out), a broadcast after a row-count check;
* target rows to product info on product: left (unknown products keep the
  row with null attributes), a broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.attributes import broadcast_if_small, product_info, town_client_counts
from panelcast.operators.history import add_pair_history, as_pair_weeks, pair_week_aggregates
from panelcast.spec import DEFAULT_SPEC, MAX_LAG, TRAINING_WEEKS, PanelSpec, lag_columns

HISTORY_FEATURE_TAIL = [
    "sum_of_lag_features",
    "sum_of_prior_demand",
    "mean_of_prior_demand",
    "product_client_pairs_freq",
    "price",
    "weight",
    "pieces",
    "weight_per_piece",
    "brand",
]


def feature_row_columns(lag_start: int = 1) -> list[str]:
    """Feature columns of a feature row, in output order (brand included)."""
    return ["client_count", *lag_columns(lag_start), *HISTORY_FEATURE_TAIL]


def _pair_features_for(
    pair_history: DataFrame,
    targets: DataFrame,
    target_weeks: list[int],
    lag_start: int,
    log_mode: bool,
    targets_are_history: bool,
    spec: PanelSpec,
) -> DataFrame:
    """Pair features at the target weeks; frequency counts the target rows."""
    last = max(target_weeks)
    hist = pair_history.filter(F.col(spec.period) <= F.lit(last))
    if targets_are_history:
        weekly = as_pair_weeks(hist, spec)
    else:
        # Requests enter the window with unknown demand: they mark the weeks to
        # compute but never feed a lag or prior, whose frames look strictly back.
        marks = targets.groupBy(*spec.pair, spec.period).agg(F.count(F.lit(1)).alias("rows"))
        known = as_pair_weeks(hist.filter(~F.col(spec.period).isin(target_weeks)), spec)
        weekly = known.unionByName(marks, allowMissingColumns=True)
    feats = add_pair_history(weekly, lag_start, log_mode, MAX_LAG, spec)
    return feats.filter(F.col(spec.period).isin(target_weeks)).select(
        *spec.pair,
        spec.period,
        *lag_columns(lag_start),
        "sum_of_lag_features",
        "sum_of_prior_demand",
        "mean_of_prior_demand",
        F.col("rows").alias("product_client_pairs_freq"),
    )


def build_features(
    targets: DataFrame,
    pair_history: DataFrame,
    counts: DataFrame,
    info: DataFrame,
    target_weeks: list[int],
    lag_start: int = 1,
    log_mode: bool = False,
    keep: list[str] | None = None,
    targets_are_history: bool = False,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Attach features to target rows.

    ``targets`` are the rows to describe (history rows of the target weeks,
    or forecast requests); ``pair_history`` feeds lags and priors (it may
    hold fed-back forecasts, and may be aggregated to pair-weeks already); ``counts`` is a town-count table (depot_id,
    client_count) and ``info`` a product-info table. ``keep`` lists the
    target columns carried to the output, before the features.
    ``targets_are_history`` says the target rows are rows of
    ``pair_history`` itself, so they already count in its weeks.
    """
    keep = keep or [spec.period, *spec.keys, spec.target]
    targets = targets.filter(F.col(spec.period).isin(target_weeks))
    feats = _pair_features_for(
        pair_history, targets, target_weeks, lag_start, log_mode, targets_are_history, spec
    )
    counts_b = broadcast_if_small(counts.select(spec.depot, "client_count"))
    info_b = broadcast_if_small(
        info.select(spec.product, "price", "weight", "pieces", "weight_per_piece", "brand")
    )
    rows = (
        targets.select(*keep)
        .join(counts_b, spec.depot, "inner")
        .join(feats, [*spec.pair, spec.period], "inner")
        .join(info_b, spec.product, "left")
    )
    return rows.select(*keep, *feature_row_columns(lag_start))


def period_features(
    history: DataFrame,
    depots: DataFrame,
    catalog: DataFrame,
    target_weeks: list[int] | tuple = (9,),
    lag_start: int = 1,
    log_mode: bool = False,
    counts: DataFrame | None = None,
    info: DataFrame | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    pair_weeks: DataFrame | None = None,
) -> DataFrame:
    """Feature rows of every history row in the target weeks (exact copies stay separate).

    Rows of depots without a town count are dropped; product attributes are
    null for products without product info. Town counts and product info are
    computed from the whole history unless given, and so is the pair-week aggregate.
    """
    weeks = list(target_weeks)
    counts = counts if counts is not None else town_client_counts(history, depots, spec)
    info = info if info is not None else product_info(catalog, history, spec)
    known = history if pair_weeks is None else pair_weeks
    return build_features(
        history, known, counts, info, weeks, lag_start, log_mode, targets_are_history=True, spec=spec
    )


def training_set(
    history: DataFrame,
    depots: DataFrame,
    catalog: DataFrame,
    weeks: list[int] | tuple = TRAINING_WEEKS,
    lag_start: int = 1,
    log_mode: bool = False,
    counts: DataFrame | None = None,
    info: DataFrame | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    pair_weeks: DataFrame | None = None,
) -> DataFrame:
    """Feature rows of the training weeks stacked; ``week`` is the target week."""
    return period_features(history, depots, catalog, weeks, lag_start, log_mode, counts, info, spec, pair_weeks)


def scoring_features(
    requests: DataFrame,
    pair_history: DataFrame,
    counts: DataFrame,
    info: DataFrame,
    week: int,
    lag_start: int = 1,
    log_mode: bool = False,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Feature rows of the forecast requests of one week.

    Frequency counts the week's requests of the same pair. ``pair_history``
    is the history the lags and priors read (actual history, possibly
    extended with fed-back forecasts of earlier weeks).
    """
    keep = [spec.row_id, spec.period, *spec.keys]
    return build_features(
        requests, pair_history, counts, info, [week], lag_start, log_mode, keep=keep, spec=spec
    )


def forecasts_as_history(
    requests: DataFrame, forecasts: DataFrame, week: int, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """History-shaped rows (week, five keys, demand) from one week's forecasts, matched by id."""
    return (
        requests.filter(F.col(spec.period) == F.lit(week))
        .join(forecasts.select(spec.row_id, F.col(spec.target).cast("double").alias(spec.target)), spec.row_id)
        .select(spec.period, *spec.keys, spec.target)
    )


def extend_history(history: DataFrame, extra: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Union of actual history and fed-back rows, by name, on the columns lags and priors need."""
    cols = [spec.period, *spec.keys, spec.target]
    return history.select(*cols).unionByName(extra.select(*cols))


def extend_pair_weeks(
    pair_weeks: DataFrame, history: DataFrame, extra: DataFrame, week: int, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """The pair-week aggregate of ``history`` after fed-back rows of one week join it; only that week is aggregated anew."""
    inside = F.col(spec.period) == F.lit(week)
    return pair_weeks.filter(~inside).unionByName(pair_week_aggregates(extend_history(history.filter(inside), extra, spec), spec))
