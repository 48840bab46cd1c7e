"""Product and town attributes: parsed names, prices and town activity.

The dimension tables (catalog, depots) are small, but their size is checked
before a broadcast: :func:`broadcast_if_small` counts the rows and only
broadcasts below a limit, leaving a shuffle join beyond it. Fact-side work
(prices, town counts) is always aggregated before any join, so only one row
per product or per depot ever meets a dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import unit_price
from panelcast.functions.text import (
    normalize_units,
    parse_brand,
    parse_pieces,
    parse_town_id,
    parse_weight,
)
from panelcast.spec import DEFAULT_SPEC, PanelSpec

BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is at most ``max_rows``.

    Beyond the limit the frame is returned unchanged and the optimizer
    plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def product_name_attributes(catalog: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Weight, pieces, weight per piece and brand parsed from every catalog name.

    'ml' becomes 'g' first. Missing weights take the plain mean of all parsed
    weights (one single-row aggregate, joined as a scalar); missing pieces
    become 1. weight_per_piece = filled weight / pieces; weight and
    weight_per_piece are then rounded half to even.
    """
    parsed = catalog.select(
        F.col(spec.product),
        F.col("product_name"),
        normalize_units(F.col("product_name")).alias("_name"),
    ).select(
        spec.product,
        "product_name",
        parse_weight(F.col("_name")).alias("_weight"),
        parse_pieces(F.col("_name")).alias("_pieces"),
        parse_brand(F.col("_name")).alias("brand"),
    )
    mean_weight = parsed.agg(F.avg("_weight").alias("_mean_weight"))
    filled = parsed.crossJoin(F.broadcast(mean_weight)).select(
        spec.product,
        "product_name",
        F.coalesce(F.col("_weight"), F.col("_mean_weight")).alias("_w"),
        F.coalesce(F.col("_pieces"), F.lit(1)).alias("pieces"),
        "brand",
    )
    return filled.select(
        spec.product,
        "product_name",
        F.bround(F.col("_w"), 0).alias("weight"),
        F.col("pieces").cast("int").alias("pieces"),
        F.bround(F.try_divide(F.col("_w"), F.nullif(F.col("pieces"), F.lit(0)).cast("double")), 0).alias(
            "weight_per_piece"
        ),
        "brand",
    )


def mean_price_by_product(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Plain mean of per-row unit prices per product, with the count of priced rows.

    A row's unit price is amount / units, undefined (skipped) when units are 0
    or the amount is null. It is not total money over total units.
    """
    price = unit_price(F.col(spec.amount), F.col(spec.units))
    # Summed as decimals, the mean does not depend on the order in which
    # tasks combine their partial sums, so reruns and refreshes agree bit for bit.
    exact = price.cast("decimal(38,18)")
    return history.groupBy(spec.product).agg(
        (F.sum(exact) / F.count(exact)).cast("double").alias("price"),
        F.count(price).alias("priced_rows"),
    )


def product_info(catalog: DataFrame, history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Name attributes plus mean unit price, for catalog products with history.

    The inner join drops never-sold catalog products and history products
    missing from the catalog. A kept product without any defined price takes
    the plain mean of the kept products' prices.
    """
    prices = mean_price_by_product(history, spec).select(spec.product, "price")
    attrs = product_name_attributes(catalog, spec)
    joined = attrs.join(prices, spec.product, "inner")
    mean_price = joined.agg(F.avg("price").alias("_mean_price"))
    return joined.crossJoin(F.broadcast(mean_price)).select(
        spec.product,
        "product_name",
        "weight",
        "pieces",
        "weight_per_piece",
        "brand",
        F.coalesce(F.col("price"), F.col("_mean_price")).alias("price"),
    )


def depot_town_ids(depots: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each depot's town number, read from the first token of its town label."""
    return depots.select(spec.depot, "town", parse_town_id(F.col("town")).alias("town_id"))


def town_client_counts(history: DataFrame, depots: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """History rows per town, fanned out to every depot of the town.

    Counts rows, not distinct clients. The history is first counted per
    depot (partial aggregation makes this a tiny shuffle), then joined to the
    depot table; towns without any history row, depots without a town
    number and history of unknown depots drop out.
    """
    towns = depot_town_ids(depots, spec).filter(F.col("town_id").isNotNull()).select(spec.depot, "town_id")
    per_depot = history.groupBy(spec.depot).agg(F.count(F.lit(1)).alias("_rows"))
    per_town = (
        per_depot.join(broadcast_if_small(towns), spec.depot, "inner")
        .groupBy("town_id")
        .agg(F.sum("_rows").cast("bigint").alias("client_count"))
    )
    return towns.join(per_town, "town_id", "inner").select(spec.depot, "town_id", "client_count")


def approx_town_distinct_clients(
    history: DataFrame, depots: DataFrame, rsd: float = 0.01, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per town.

    Each task folds its rows into one fixed-size sketch per town before the
    shuffle, so memory stays bounded however many rows a town holds. ``rsd``
    is the sketch's relative standard deviation.
    """
    towns = depot_town_ids(depots, spec).filter(F.col("town_id").isNotNull()).select(spec.depot, "town_id")
    return (
        history.select(spec.depot, spec.client)
        .join(broadcast_if_small(towns), spec.depot, "inner")
        .groupBy("town_id")
        .agg(F.greatest(F.approx_count_distinct(spec.client, rsd), F.lit(1)).cast("bigint").alias("distinct_clients"))
    )
