"""What the coming week holds beyond known requests: series that will be served, and pairs without history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.attributes import broadcast_if_small
from panelcast.spec import DEFAULT_SPEC, PanelSpec

#: Weeks before the coming one whose deliveries make up a series' pattern.
PATTERN_WEEKS = 4
#: Earlier weeks from which the chance of each pattern is learned.
LEARNING_WEEKS = 2
#: Rows that a product or a client needs to count half as much as its own mean says.
PRODUCT_PRIOR = 5.0
CLIENT_PRIOR = 2.0


def _pattern(week: Column | int) -> Column:
    """Which of the weeks before this one served the series, the latest as the highest bit."""
    return reduce(Column.__add__, [
        F.array_contains("weeks", F.lit(week) - k).cast("int") * 2 ** (PATTERN_WEEKS - k) for k in range(1, PATTERN_WEEKS + 1)
    ])


def delivery_chances(history: DataFrame, weeks: tuple[int, ...], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The chance that each series served before a week is served in it.

    Series with the same pattern of recent deliveries share a chance: how often that
    pattern was followed by a delivery in the weeks just before, with one delivery
    and one gap added. Only earlier weeks are used. The history is reduced to one
    row per series, and the chances to one per pattern.
    """
    series = history.groupBy(*spec.keys).agg(F.collect_set(spec.period).alias("weeks"))

    def known(week: int) -> DataFrame:
        return series.filter(F.array_min("weeks") < week).withColumn("pattern", _pattern(week))

    def chances(week: int) -> DataFrame:
        earlier = [
            known(w).select("pattern", F.array_contains("weeks", F.lit(w)).cast("int").alias("served"))
            for w in range(week - LEARNING_WEEKS, week)
        ]
        rates = reduce(DataFrame.union, earlier).groupBy("pattern").agg(((F.sum("served") + 1) / (F.count("*") + 2)).alias("chance"))
        return known(week).join(F.broadcast(rates), "pattern", "left").select(
            F.lit(week).alias(spec.period), *spec.keys, F.coalesce("chance", F.lit(0.5)).alias("probability")
        )

    return reduce(DataFrame.union, [chances(w) for w in weeks])


def _effects(rows: DataFrame, key: str, left: Column, prior: float, name: str) -> DataFrame:
    """Per key, the mean of what is left to explain, drawn to 0 where rows are few."""
    return rows.groupBy(key).agg((F.sum(left) / (F.sum("rows") + prior)).alias(name))


def new_pair_forecast(history: DataFrame, pairs: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Demand of one delivery to each (product, client) pair that the history doesn't hold.

    In ln(1 + demand), a forecast is the overall mean, plus how the product sells
    compared with it, plus how much more or less the client takes of its products
    than others do. Unknown products and clients add nothing. pairs may repeat.
    """
    demand = F.log1p(F.col(spec.target))
    sums = history.filter(demand.isNotNull()).groupBy(*spec.pair).agg(F.sum(demand).alias("total"), F.count("*").alias("rows"))
    overall = history.agg(F.avg(demand)).first()[0] or 0.0
    rest = F.col("total") - F.col("rows") * overall
    products = broadcast_if_small(_effects(sums, spec.product, rest, PRODUCT_PRIOR, "by_product"))
    rest -= F.col("rows") * F.col("by_product")
    clients = _effects(sums.join(products, spec.product), spec.client, rest, CLIENT_PRIOR, "by_client")
    forecast = F.lit(overall) + F.coalesce("by_product", F.lit(0.0)) + F.coalesce("by_client", F.lit(0.0))
    return (
        pairs.select(*spec.pair).distinct().join(history.select(*spec.pair).distinct(), spec.pair, "left_anti")
        .join(products, spec.product, "left").join(clients, spec.client, "left")
        .select(*spec.pair, F.greatest(F.expm1(forecast), F.lit(0.0)).alias(spec.target))
    )
