"""Feature statistics, z-scores and max scaling.

Statistics are one aggregate over the training table (partial aggregation,
a single-row result). Scaling then applies them as literals, so scoring
rows are scaled with the training statistics and never refit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.spec import FEATURES


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature count of non-null values, mean, population std and max."""

    features: tuple
    non_null: tuple
    mean: tuple
    std: tuple
    max: tuple

    def as_rows(self) -> list[tuple]:
        return list(zip(self.features, self.non_null, self.mean, self.std, self.max))


STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("non_null", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


def feature_stats(table: DataFrame, features: list[str] = FEATURES) -> FeatureStats:
    """Compute the statistics of each feature in one pass (model-sized result)."""
    aggs = []
    for f in features:
        c = F.col(f).cast("double")
        aggs += [F.count(c), F.avg(c), F.stddev_pop(c), F.max(c)]
    row = table.agg(*aggs).collect()[0]
    vals = list(row)
    nn, mu, sd, mx = [], [], [], []
    for i in range(len(features)):
        nn.append(int(vals[4 * i] or 0))
        mu.append(vals[4 * i + 1])
        sd.append(vals[4 * i + 2])
        mx.append(vals[4 * i + 3])
    return FeatureStats(tuple(features), tuple(nn), tuple(mu), tuple(sd), tuple(mx))


def stats_frame(spark, stats: FeatureStats) -> DataFrame:
    return spark.createDataFrame(stats.as_rows(), STATS_SCHEMA)


def stats_from_frame(frame: DataFrame) -> FeatureStats:
    rows = {r["feature"]: r for r in frame.collect()}
    order = [f for f in FEATURES if f in rows] + sorted(set(rows) - set(FEATURES))
    return FeatureStats(
        tuple(order),
        tuple(int(rows[f]["non_null"]) for f in order),
        tuple(rows[f]["mean"] for f in order),
        tuple(rows[f]["std"] for f in order),
        tuple(rows[f]["max"] for f in order),
    )


def z_score(value, mean: float | None, std: float | None):
    """(value - mean) / std; 0 for nulls and for constant (or all-null) features."""
    if mean is None or std is None or std == 0.0:
        return F.lit(0.0)
    return F.coalesce((value.cast("double") - F.lit(mean)) / F.lit(std), F.lit(0.0))


def standardize(table: DataFrame, stats: FeatureStats, keep: list[str], prefix: str = "z_") -> DataFrame:
    """Z-score each feature with the given statistics, keeping the ``keep`` columns."""
    cols = [
        z_score(F.col(f), m, s).alias(prefix + f) for f, m, s in zip(stats.features, stats.mean, stats.std)
    ]
    return table.select(*keep, *cols)


def max_scale(table: DataFrame, stats: FeatureStats, keep: list[str], prefix: str = "m_") -> DataFrame:
    """Divide each feature by its maximum; nulls stay null, a zero maximum gives 0."""
    cols = []
    for f, mx in zip(stats.features, stats.max):
        c = F.col(f).cast("double")
        if mx is None:
            expr = F.lit(None).cast("double")
        elif mx == 0.0:
            expr = F.when(c.isNotNull(), F.lit(0.0))
        else:
            expr = c / F.lit(mx)
        cols.append(expr.alias(prefix + f))
    return table.select(*keep, *cols)


def fill_with_means(table: DataFrame, stats: FeatureStats) -> DataFrame:
    """Replace null feature values with the training means (0 for all-null features)."""
    return table.withColumns(
        {f: F.coalesce(F.col(f).cast("double"), F.lit(m if m is not None else 0.0)) for f, m in zip(stats.features, stats.mean)}
    )
