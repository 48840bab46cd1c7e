"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each constant is a query over views named after the input tables
(``demand_history``, ``forecast_requests``, ``product_catalog``,
``depot_towns``). They are written in filter-and-join form, without
windows over weeks, so that they check the window plans of the jobs
independently. The tests run them in DuckDB and compare.
"""

from __future__ import annotations

FEATURE_NAMES = [
    "client_count", "lag1", "lag2", "lag3", "lag4", "sum_of_lag_features", "sum_of_prior_demand",
    "mean_of_prior_demand", "product_client_pairs_freq", "price", "weight", "pieces", "weight_per_piece",
]

WEIGHT_RE = r"\s(\d+)([Kk]*g)\s"
PIECES_RE = r"\s(\d+)p\s"

# Town number per depot, town counts, and product info.
DIMENSION_CTES = rf"""
towns AS (
  SELECT depot_id, town,
         CASE WHEN regexp_full_match(regexp_extract(town, '^\s*(\S+)', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_extract(town, '^\s*(\S+)', 1) AS INTEGER) END AS town_id
  FROM depot_towns
),
town_counts AS (
  SELECT t.depot_id, t.town_id, c.client_count
  FROM towns t
  JOIN (SELECT tw.town_id, CAST(count(*) AS BIGINT) AS client_count
        FROM demand_history h JOIN towns tw ON h.depot_id = tw.depot_id
        WHERE tw.town_id IS NOT NULL GROUP BY tw.town_id) c ON t.town_id = c.town_id
),
names AS (
  SELECT product_id, product_name, replace(product_name, 'ml', 'g') AS nm FROM product_catalog
),
parsed AS (
  SELECT product_id, product_name,
         CASE WHEN regexp_extract(nm, '{WEIGHT_RE}', 2) IN ('Kg', 'kg')
              THEN TRY_CAST(nullif(regexp_extract(nm, '{WEIGHT_RE}', 1), '') AS DOUBLE) * 1000
              ELSE TRY_CAST(nullif(regexp_extract(nm, '{WEIGHT_RE}', 1), '') AS DOUBLE) END AS w,
         TRY_CAST(nullif(regexp_extract(nm, '{PIECES_RE}', 1), '') AS INTEGER) AS pc,
         string_split_regex(regexp_replace(nm, '^\s+|\s+$', '', 'g'), '\s+') AS toks,
         regexp_replace(nm, '^\s+|\s+$', '', 'g') AS trimmed
  FROM names
),
name_attrs AS (
  SELECT product_id, product_name,
         round_even(coalesce(w, (SELECT avg(w) FROM parsed)), 0) AS weight,
         CAST(coalesce(pc, 1) AS INTEGER) AS pieces,
         round_even(coalesce(w, (SELECT avg(w) FROM parsed)) / coalesce(pc, 1), 0) AS weight_per_piece,
         CASE WHEN trimmed <> '' AND len(toks) >= 2 THEN toks[len(toks) - 1] END AS brand
  FROM parsed
),
prices AS (
  SELECT product_id,
         avg(CASE WHEN units_sold <> 0 THEN sales_amount / units_sold END) AS price,
         CAST(count(CASE WHEN units_sold <> 0 THEN sales_amount / units_sold END) AS BIGINT) AS priced_rows
  FROM demand_history GROUP BY product_id
),
info0 AS (
  SELECT a.*, p.price FROM name_attrs a JOIN prices p ON a.product_id = p.product_id
),
info AS (
  SELECT product_id, product_name, weight, pieces, weight_per_piece, brand,
         coalesce(price, (SELECT avg(price) FROM info0)) AS price
  FROM info0
)
"""


def _pair_weeks(source: str) -> str:
    return f"""
pw AS (
  SELECT product_id, client_id, week,
         CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(demand) AS BIGINT) AS d_rows,
         sum(demand) AS d_sum,
         median(demand) AS d_med,
         avg(ln(1 + demand)) AS l_mean,
         sum(ln(1 + demand)) AS l_sum
  FROM {source} GROUP BY product_id, client_id, week
)"""


def _pair_features(targets: str, lag_start: int, log_mode: bool, freq_source: str) -> str:
    """Lags, priors and frequency for (product, client, week) targets, by joins."""
    val = "l_mean" if log_mode else "d_med"
    tot = "l_sum" if log_mode else "d_sum"
    lags = range(lag_start, 5)
    lag_cols = ",\n         ".join(f"coalesce(l{k}.{val}, 0) AS lag{k}" for k in lags)
    lag_joins = "\n  ".join(
        f"LEFT JOIN pw l{k} ON l{k}.product_id = t.product_id AND l{k}.client_id = t.client_id "
        f"AND l{k}.week = t.week - {k}"
        for k in lags
    )
    lag_sum = " + ".join(f"coalesce(l{k}.{val}, 0)" for k in lags)
    return f"""
tk AS (SELECT DISTINCT product_id, client_id, week FROM {targets}),
priors AS (
  SELECT t.product_id, t.client_id, t.week, sum(p.{tot}) AS s, sum(p.d_rows) AS n
  FROM tk t JOIN pw p ON p.product_id = t.product_id AND p.client_id = t.client_id
   AND p.week <= t.week - {lag_start}
  GROUP BY t.product_id, t.client_id, t.week
),
freq AS (
  SELECT product_id, client_id, week, CAST(count(*) AS BIGINT) AS f FROM {freq_source}
  GROUP BY product_id, client_id, week
),
feat AS (
  SELECT t.product_id, t.client_id, t.week,
         {lag_cols},
         {lag_sum} AS sum_of_lag_features,
         coalesce(pr.s, 0) AS sum_of_prior_demand,
         coalesce(pr.s / nullif(pr.n, 0), 0) AS mean_of_prior_demand,
         fq.f AS product_client_pairs_freq
  FROM tk t
  {lag_joins}
  LEFT JOIN priors pr ON pr.product_id = t.product_id AND pr.client_id = t.client_id AND pr.week = t.week
  LEFT JOIN freq fq ON fq.product_id = t.product_id AND fq.client_id = t.client_id AND fq.week = t.week
)"""


def _feature_tail(lag_start: int) -> str:
    lags = ", ".join(f"f.lag{k}" for k in range(lag_start, 5))
    return (
        f"tc.client_count, {lags}, f.sum_of_lag_features, f.sum_of_prior_demand, f.mean_of_prior_demand, "
        "f.product_client_pairs_freq, i.price, i.weight, i.pieces, i.weight_per_piece, i.brand"
    )


def history_feature_rows_sql(weeks: list[int], lag_start: int = 1, log_mode: bool = False) -> str:
    wl = ", ".join(str(w) for w in weeks)
    return f"""
WITH {DIMENSION_CTES},
{_pair_weeks("demand_history")},
targets AS (SELECT * FROM demand_history WHERE week IN ({wl})),
{_pair_features("targets", lag_start, log_mode, "targets")}
SELECT h.week, h.depot_id, h.channel_id, h.route_id, h.client_id, h.product_id, h.demand,
       {_feature_tail(lag_start)}
FROM targets h
JOIN town_counts tc ON tc.depot_id = h.depot_id
JOIN feat f ON f.product_id = h.product_id AND f.client_id = h.client_id AND f.week = h.week
LEFT JOIN info i ON i.product_id = h.product_id
"""


HIERARCHY_CTES = """
m1 AS (SELECT depot_id, channel_id, route_id, client_id, product_id, avg(demand) AS m, count(demand) AS n
       FROM means_source WHERE demand IS NOT NULL GROUP BY ALL),
m2 AS (SELECT depot_id, channel_id, avg(demand) AS m, count(demand) AS n
       FROM means_source WHERE demand IS NOT NULL GROUP BY ALL),
m3 AS (SELECT depot_id, avg(demand) AS m, count(demand) AS n
       FROM means_source WHERE demand IS NOT NULL GROUP BY ALL)
"""


def _lookup(targets: str) -> str:
    return f"""
SELECT t.*, CASE WHEN m1.m IS NOT NULL THEN 1 WHEN m2.m IS NOT NULL THEN 2 WHEN m3.m IS NOT NULL THEN 3 ELSE 0 END
         AS level,
       coalesce(m1.m, m2.m, m3.m) AS mean_demand
FROM {targets} t
LEFT JOIN m1 ON m1.depot_id = t.depot_id AND m1.channel_id = t.channel_id AND m1.route_id = t.route_id
 AND m1.client_id = t.client_id AND m1.product_id = t.product_id
LEFT JOIN m2 ON m2.depot_id = t.depot_id AND m2.channel_id = t.channel_id
LEFT JOIN m3 ON m3.depot_id = t.depot_id
"""


MEAN_FORECAST_CTES = f"""
means_source AS (SELECT * FROM demand_history),
{HIERARCHY_CTES},
looked AS ({_lookup("forecast_requests")}),
mean_fc AS (SELECT id, CAST(coalesce(round_even(mean_demand, 0), 0) AS INTEGER) AS demand FROM looked)
"""


def scoring_feature_rows_sql(week: int, lag_start: int = 1, feedback: bool = False) -> str:
    if feedback:
        source = f"""
hist_ext AS (
  SELECT product_id, client_id, week, demand FROM demand_history
  UNION ALL
  SELECT r.product_id, r.client_id, r.week, CAST(m.demand AS DOUBLE) AS demand
  FROM forecast_requests r JOIN mean_fc m ON m.id = r.id WHERE r.week = 10
),"""
        pre = f"{MEAN_FORECAST_CTES},"
    else:
        source = """
hist_ext AS (SELECT product_id, client_id, week, demand FROM demand_history),"""
        pre = ""
    return f"""
WITH {DIMENSION_CTES}, {pre}
{source}
{_pair_weeks("hist_ext")},
targets AS (SELECT * FROM forecast_requests WHERE week = {week}),
{_pair_features("targets", lag_start, False, "targets")}
SELECT h.id, h.week, h.depot_id, h.channel_id, h.route_id, h.client_id, h.product_id,
       {_feature_tail(lag_start)}
FROM targets h
JOIN town_counts tc ON tc.depot_id = h.depot_id
JOIN feat f ON f.product_id = h.product_id AND f.client_id = h.client_id AND f.week = h.week
LEFT JOIN info i ON i.product_id = h.product_id
"""


def _stats_of(table: str) -> str:
    parts = [
        f"SELECT '{f}' AS feature, CAST(count({f}) AS BIGINT) AS non_null, avg(CAST({f} AS DOUBLE)) AS mean, "
        f"stddev_pop(CAST({f} AS DOUBLE)) AS std, max(CAST({f} AS DOUBLE)) AS max FROM {table}"
        for f in FEATURE_NAMES
    ]
    return "\nUNION ALL\n".join(parts)


def _with_training(body: str) -> str:
    inner = history_feature_rows_sql([7, 8, 9]).strip()
    assert inner.startswith("WITH ")
    return f"WITH training AS (\n{inner}\n),\n{body}"


def _z_cols(table_alias: str) -> str:
    cols = []
    for f in FEATURE_NAMES:
        cols.append(
            f"CASE WHEN s_{f}.std IS NULL OR s_{f}.std = 0 THEN 0.0 "
            f"ELSE coalesce((CAST({table_alias}.{f} AS DOUBLE) - s_{f}.mean) / s_{f}.std, 0.0) END AS z_{f}"
        )
    return ",\n       ".join(cols)


def _stat_joins() -> str:
    return "\n".join(f"CROSS JOIN (SELECT * FROM stats WHERE feature = '{f}') s_{f}" for f in FEATURE_NAMES)


INGEST_DEMAND_HISTORY_SQL = "SELECT * FROM demand_history WHERE demand IS NOT NULL"

INGEST_FORECAST_REQUESTS_SQL = "SELECT * FROM forecast_requests"

PRODUCT_NAME_ATTRIBUTES_SQL = f"""
WITH {DIMENSION_CTES}
SELECT product_id, weight, pieces, weight_per_piece, brand FROM name_attrs
"""

PRODUCT_INFO_SQL = f"""
WITH {DIMENSION_CTES}
SELECT product_id, product_name, weight, pieces, weight_per_piece, brand, price FROM info
"""

MEAN_PRICE_BY_PRODUCT_SQL = f"""
WITH {DIMENSION_CTES}
SELECT product_id, price, priced_rows FROM prices
"""

DEPOT_TOWN_IDS_SQL = f"""
WITH {DIMENSION_CTES}
SELECT depot_id, town, town_id FROM towns
"""

TOWN_CLIENT_COUNTS_SQL = f"""
WITH {DIMENSION_CTES}
SELECT depot_id, town_id, client_count FROM town_counts
"""

PRODUCT_MEANS_SQL = """
SELECT product_id, avg(demand) AS mean_demand, avg(CAST(units_sold AS DOUBLE)) AS mean_units_sold
FROM demand_history GROUP BY product_id
"""

PRODUCT_REACH_SQL = """
SELECT product_id,
       CAST(count(DISTINCT depot_id) AS BIGINT) AS depot_count,
       CAST(count(DISTINCT channel_id) AS BIGINT) AS channel_count,
       CAST(count(DISTINCT route_id) AS BIGINT) AS route_count,
       CAST(count(DISTINCT client_id) AS BIGINT) AS client_count
FROM demand_history GROUP BY product_id
"""

PAIR_WEEK_AGGREGATES_SQL = f"""
WITH {_pair_weeks("demand_history")}
SELECT product_id, client_id, week, n_rows AS rows, d_rows AS demand_rows, d_sum AS demand_sum,
       d_med AS demand_median, l_mean AS log_demand_mean
FROM pw
"""

LAG_FEATURES_SQL = f"""
WITH {_pair_weeks("demand_history")},
targets AS (SELECT * FROM demand_history WHERE week = 9),
{_pair_features("targets", 1, False, "targets")}
SELECT product_id, client_id, lag1, lag2, lag3, lag4, sum_of_lag_features FROM feat
"""

PRIOR_DEMAND_SQL = f"""
WITH {_pair_weeks("demand_history")},
targets AS (SELECT * FROM demand_history WHERE week = 9),
{_pair_features("targets", 1, False, "targets")}
SELECT product_id, client_id, sum_of_prior_demand, mean_of_prior_demand FROM feat
"""

PAIR_FREQUENCY_SQL = """
SELECT product_id, client_id, week, CAST(count(*) AS BIGINT) AS product_client_pairs_freq
FROM demand_history WHERE week IN (7, 8, 9) GROUP BY product_id, client_id, week
"""

ROLLING_PAIR_FEATURES_SQL = f"""
WITH {_pair_weeks("demand_history")},
{_pair_features("demand_history", 1, False, "demand_history")}
SELECT product_id, client_id, week, lag1, lag2, lag3, lag4, sum_of_lag_features, sum_of_prior_demand,
       mean_of_prior_demand, product_client_pairs_freq
FROM feat
"""

PERIOD_FEATURES_SQL = history_feature_rows_sql([9])
PERIOD_FEATURES_LOG_SQL = history_feature_rows_sql([9], log_mode=True)
TRAINING_SET_SQL = history_feature_rows_sql([7, 8, 9])
TRAINING_SET_LOG_SQL = history_feature_rows_sql([7, 8, 9], log_mode=True)
TRAINING_SET_TWO_AHEAD_SQL = history_feature_rows_sql([7, 8, 9], lag_start=2)

SCORING_FEATURES_WEEK10_SQL = scoring_feature_rows_sql(10)
SCORING_FEATURES_WEEK11_SQL = scoring_feature_rows_sql(11, lag_start=2)
SCORING_FEATURES_WEEK11_FEEDBACK_SQL = scoring_feature_rows_sql(11, feedback=True)

HIERARCHY_MEANS_SQL = f"""
WITH means_source AS (SELECT * FROM demand_history),
{HIERARCHY_CTES}
SELECT 1 AS level, depot_id, channel_id, route_id, client_id, product_id, m AS mean_demand,
       CAST(n AS BIGINT) AS demand_rows FROM m1
UNION ALL
SELECT 2, depot_id, channel_id, NULL, NULL, NULL, m, CAST(n AS BIGINT) FROM m2
UNION ALL
SELECT 3, depot_id, NULL, NULL, NULL, NULL, m, CAST(n AS BIGINT) FROM m3
"""

MEAN_FORECAST_SQL = f"""
WITH {MEAN_FORECAST_CTES}
SELECT id, demand FROM mean_fc
"""

FALLBACK_LEVEL_COUNTS_SQL = f"""
WITH {MEAN_FORECAST_CTES},
levels AS (SELECT CAST(range AS INTEGER) AS level FROM range(0, 4))
SELECT l.level, CAST(count(k.id) AS BIGINT) AS requests
FROM levels l LEFT JOIN looked k ON k.level = l.level
GROUP BY l.level
"""

BACKTEST_MEAN_FORECAST_SQL = f"""
WITH means_source AS (SELECT * FROM demand_history WHERE week BETWEEN 3 AND 8),
{HIERARCHY_CTES},
evaluated AS (SELECT * FROM demand_history WHERE week = 9 AND demand IS NOT NULL),
looked AS ({_lookup("evaluated")}),
scored AS (SELECT *, coalesce(round_even(mean_demand, 0), 0) AS fc FROM looked)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE level = 1) AS BIGINT) AS level1_rows,
       CAST(count(*) FILTER (WHERE level = 2) AS BIGINT) AS level2_rows,
       CAST(count(*) FILTER (WHERE level = 3) AS BIGINT) AS level3_rows,
       CAST(count(*) FILTER (WHERE level = 0) AS BIGINT) AS unmatched_rows,
       sqrt(avg(power(ln(1 + fc) - ln(1 + demand), 2))) AS rmsle
FROM scored
"""

FEATURE_STATS_SQL = _with_training(f"stats AS ({_stats_of('training')})\nSELECT * FROM stats")

STANDARDIZE_TRAINING_SQL = _with_training(
    f"""stats AS ({_stats_of('training')})
SELECT t.week, t.depot_id, t.channel_id, t.route_id, t.client_id, t.product_id, t.demand,
       {_z_cols('t')}
FROM training t
{_stat_joins()}
"""
)

MAX_SCALE_TRAINING_SQL = _with_training(
    f"""stats AS ({_stats_of('training')})
SELECT t.week, t.depot_id, t.channel_id, t.route_id, t.client_id, t.product_id, t.demand,
       """
    + ",\n       ".join(
        f"CASE WHEN s_{f}.max = 0 THEN CASE WHEN t.{f} IS NULL THEN NULL ELSE 0.0 END "
        f"ELSE CAST(t.{f} AS DOUBLE) / s_{f}.max END AS m_{f}"
        for f in FEATURE_NAMES
    )
    + f"""
FROM training t
{_stat_joins()}
"""
)

STANDARDIZE_SCORING_SQL = (
    "WITH scoring AS (\n"
    + scoring_feature_rows_sql(10).strip()
    + "\n),\n"
    + _with_training(
        f"""stats AS ({_stats_of('training')})
SELECT t.id,
       {_z_cols('t')}
FROM scoring t
{_stat_joins()}
"""
    )[len("WITH "):]
)

SERIES_CTES = """
win AS (SELECT * FROM demand_history WHERE week BETWEEN {lo} AND {hi}),
supp AS (
  SELECT depot_id, channel_id, route_id, client_id, product_id FROM win
  GROUP BY depot_id, channel_id, route_id, client_id, product_id HAVING count(demand) > 2
),
obs AS (
  SELECT w.depot_id, w.channel_id, w.route_id, w.client_id, w.product_id, w.demand AS d,
         CASE WHEN w.units_sold <> 0 THEN w.sales_amount / w.units_sold END AS p,
         row_number() OVER (PARTITION BY w.depot_id, w.channel_id, w.route_id, w.client_id, w.product_id
                            ORDER BY w.week DESC, w.loaded_at DESC NULLS LAST, w.demand DESC NULLS LAST,
                                     w.units_sold DESC NULLS LAST, w.sales_amount DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY w.depot_id, w.channel_id, w.route_id, w.client_id, w.product_id) AS n
  FROM win w JOIN supp s USING (depot_id, channel_id, route_id, client_id, product_id)
  WHERE w.demand IS NOT NULL
),
prof AS (
  SELECT depot_id, channel_id, route_id, client_id, product_id,
         min(d) FILTER (WHERE r > 1) AS min_demand,
         max(d) FILTER (WHERE r > 1) AS max_demand,
         avg(d) FILTER (WHERE r > 1) AS mean_demand,
         stddev_pop(d) FILTER (WHERE r > 1) AS std_demand,
         max(d) FILTER (WHERE r = 2) AS last_week,
         max(d) FILTER (WHERE r = 1) AS target,
         max(d) FILTER (WHERE r = n) AS first_d,
         CASE WHEN count(p) FILTER (WHERE r > 1) = count(*) FILTER (WHERE r > 1)
              THEN avg(p) FILTER (WHERE r > 1) END AS price0
  FROM obs GROUP BY depot_id, channel_id, route_id, client_id, product_id
)
"""


def _series(lo: int, hi: int) -> str:
    return SERIES_CTES.format(lo=lo, hi=hi)


SUPPORTED_SERIES_SQL = """
WITH win AS (SELECT * FROM demand_history WHERE week BETWEEN 5 AND 9),
supp AS (
  SELECT depot_id, channel_id, route_id, client_id, product_id FROM win
  GROUP BY depot_id, channel_id, route_id, client_id, product_id HAVING count(demand) > 2
)
SELECT w.* FROM win w JOIN supp s USING (depot_id, channel_id, route_id, client_id, product_id)
"""

SERIES_STATS_SQL = f"""
WITH {_series(5, 9)}
SELECT depot_id, channel_id, route_id, client_id, product_id, min_demand, max_demand, mean_demand, std_demand
FROM prof
"""

SERIES_TREND_SQL = f"""
WITH {_series(5, 9)}
SELECT depot_id, channel_id, route_id, client_id, product_id, last_week,
       target / nullif(first_d, 0) - 1 AS trend, target
FROM prof
"""

SERIES_PRICE_SQL = f"""
WITH {_series(5, 9)}
SELECT depot_id, channel_id, route_id, client_id, product_id,
       coalesce(price0, (SELECT avg(price0) FROM prof)) AS price, price0 IS NULL AS price_filled
FROM prof
"""


def _series_week(t: int) -> str:
    return f"""
SELECT {t} AS week, depot_id, channel_id, route_id, client_id, product_id, min_demand, max_demand, mean_demand,
       std_demand, last_week, target / nullif(first_d, 0) - 1 AS trend, target,
       coalesce(price0, (SELECT avg(price0) FROM prof)) AS price
FROM prof"""


SERIES_FEATURE_TABLE_SQL = (
    "WITH pm AS ("
    + PRODUCT_MEANS_SQL
    + "), pr AS ("
    + PRODUCT_REACH_SQL
    + "),\nst AS (\n"
    + "\nUNION ALL\n".join(f"(WITH {_series(t - 4, t)} {_series_week(t)})" for t in (7, 8, 9))
    + """
)
SELECT st.week, st.depot_id, st.channel_id, st.route_id, st.client_id, st.product_id, st.min_demand,
       st.max_demand, st.mean_demand, st.std_demand, st.last_week, st.trend, st.target, st.price,
       pm.mean_demand AS product_mean_demand, pm.mean_units_sold AS product_mean_units_sold,
       pr.depot_count, pr.channel_count, pr.route_count, pr.client_count
FROM st JOIN pm ON pm.product_id = st.product_id JOIN pr ON pr.product_id = st.product_id
"""
)

REFERENCE_SQL = {
    "ingest_demand_history": INGEST_DEMAND_HISTORY_SQL,
    "ingest_forecast_requests": INGEST_FORECAST_REQUESTS_SQL,
    "product_name_attributes": PRODUCT_NAME_ATTRIBUTES_SQL,
    "product_info": PRODUCT_INFO_SQL,
    "mean_price_by_product": MEAN_PRICE_BY_PRODUCT_SQL,
    "depot_town_ids": DEPOT_TOWN_IDS_SQL,
    "town_client_counts": TOWN_CLIENT_COUNTS_SQL,
    "product_means": PRODUCT_MEANS_SQL,
    "product_reach": PRODUCT_REACH_SQL,
    "pair_week_aggregates": PAIR_WEEK_AGGREGATES_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "prior_demand": PRIOR_DEMAND_SQL,
    "pair_frequency": PAIR_FREQUENCY_SQL,
    "rolling_pair_features": ROLLING_PAIR_FEATURES_SQL,
    "period_features": PERIOD_FEATURES_SQL,
    "period_features_log": PERIOD_FEATURES_LOG_SQL,
    "training_set": TRAINING_SET_SQL,
    "training_set_log": TRAINING_SET_LOG_SQL,
    "training_set_two_ahead": TRAINING_SET_TWO_AHEAD_SQL,
    "refresh_training_weeks": TRAINING_SET_SQL,
    "scoring_features_week10": SCORING_FEATURES_WEEK10_SQL,
    "scoring_features_week11": SCORING_FEATURES_WEEK11_SQL,
    "scoring_features_week11_feedback": SCORING_FEATURES_WEEK11_FEEDBACK_SQL,
    "hierarchy_means": HIERARCHY_MEANS_SQL,
    "mean_forecast": MEAN_FORECAST_SQL,
    "fallback_level_counts": FALLBACK_LEVEL_COUNTS_SQL,
    "backtest_mean_forecast": BACKTEST_MEAN_FORECAST_SQL,
    "feature_stats": FEATURE_STATS_SQL,
    "standardize_training": STANDARDIZE_TRAINING_SQL,
    "standardize_scoring": STANDARDIZE_SCORING_SQL,
    "max_scale_training": MAX_SCALE_TRAINING_SQL,
    "supported_series": SUPPORTED_SERIES_SQL,
    "series_stats": SERIES_STATS_SQL,
    "series_trend": SERIES_TREND_SQL,
    "series_price": SERIES_PRICE_SQL,
    "series_feature_table": SERIES_FEATURE_TABLE_SQL,
}
