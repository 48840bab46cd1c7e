"""How far the features of new rows have moved from those a model learned from.

The distance of a feature is the largest gap between its two cumulative
distributions (Kolmogorov-Smirnov). Equal values are counted first; the counts are
then summed up in order of value within ranges of values, which start from the
totals of the ranges below. So no task has to sort all values of a feature.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import DEFAULT_SPEC, FEATURES, PanelSpec

#: Ranges of values per unit of ln(1 + |value|).
RANGES = 64


def _stacked(table: DataFrame, features: list[str], side: Column) -> DataFrame:
    """One row per row and feature."""
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    return table.select(side.alias("side"), F.explode(F.array(*pairs)).alias("of")).select("side", "of.*")


def feature_drift(
    training: DataFrame, requests: DataFrame, weeks: tuple[int, ...], features: list[str] = FEATURES, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per week of the requests and feature: the distance from the training rows, and the share of nulls on both sides.

    Every row counts, exact copies too. Nulls take no part in the distance, which
    is null if a side has no values; a share of nulls is null if a side has no rows.
    """
    sides = ["training", *map(str, weeks)]
    rows = _stacked(training, features, F.lit("training")).union(_stacked(requests, features, F.col(spec.period).cast("string")))
    counted = rows.groupBy("feature", "value").agg(*[F.count_if(F.col("side") == s).alias(s) for s in sides])
    span = F.signum("value") * F.floor(F.log1p(F.abs("value")) * RANGES)
    counted = counted.withColumn("span", span)

    values = counted.filter(F.col("value").isNotNull())
    below = Window.partitionBy("feature").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = values.groupBy("feature", "span").agg(*[F.sum(s).alias(s) for s in sides])
    starts = spans.select("feature", "span", *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"{s}_below") for s in sides])
    totals = counted.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.sum(F.when(F.col("value").isNotNull(), F.col(s)).otherwise(0)).alias(f"{s}_values") for s in sides],
    )
    up_to = Window.partitionBy("feature", "span").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(side: str) -> Column:
        return (F.col(f"{side}_below") + F.sum(side).over(up_to)) / F.nullif(F.col(f"{side}_values"), F.lit(0))

    placed = values.join(starts, ["feature", "span"]).join(F.broadcast(totals), "feature")
    shares = placed.select("feature", *[share(s).alias(s) for s in sides])
    gaps = shares.groupBy("feature").agg(*[F.max(F.abs(F.col("training") - F.col(str(w)))).alias(f"gap_{w}") for w in weeks])

    def nulls(side: str) -> Column:
        return 1 - F.col(f"{side}_values") / F.nullif(F.col(f"{side}_rows"), F.lit(0))

    every = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    wide = every.join(totals, "feature", "left").join(gaps, "feature", "left")
    return reduce(DataFrame.union, [
        wide.select(
            F.lit(w).alias(spec.period), "feature", F.col(f"gap_{w}").alias("distance"),
            nulls("training").alias("training_null_share"), nulls(str(w)).alias("request_null_share"),
        )
        for w in weeks
    ])
