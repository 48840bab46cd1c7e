"""Mixing sources to target weights by Poisson replication.

A source with weight w holds w of the expected output, so each of its n
documents is repeated w * total / n times on average. How often one document
is repeated is a Poisson draw with that mean: a hash of seed and id gives a
uniform number, and the inverted distribution turns it into a count. No state
is shared between documents, so the draw is the same on any cluster, and a task
that is run again draws the same copies. The copies are then dealt to random
partitions and put in random order there, which is a global shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A Poisson mean above this is drawn as a sum of independent draws with smaller means.
MEAN_PER_DRAW = 8.0
#: The chance of more copies than this in one draw is below 1e-16.
COPIES_PER_DRAW = 48
#: Rates are broadcast up to this many sources, and joined by a shuffle beyond.
BROADCAST_SOURCES = 100_000


def _uniform(seed: int, *keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def _poisson_steps(mean: Column) -> Column:
    """The cumulative distribution at 0, 1, 2, ... copies."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(COPIES_PER_DRAW)), start, step, lambda acc: acc["sums"])


def repetition_rates(docs: DataFrame, source_col: str, weights: dict[str | None, float] | None = None, growth: float = 1.0) -> DataFrame:
    """Per source: documents, weight and mean repetitions. Without weights all sources weigh the same."""
    counts = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        if any(not math.isfinite(w) or w < 0 for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(weight)
    weighted = counts.withColumn("weight", weight).checkpoint()
    total = weighted.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weight")).first()
    per_weight = growth * total["rows"] / total["weight"] if total["weight"] else 0.0
    return weighted.withColumn("rate", F.col("weight") * F.lit(float(per_weight)) / F.col("n"))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, growth: float = 1.0, seed: int = 0,
    source_col: str = "source", id_col: str = "doc_id",
) -> DataFrame:
    """Documents repeated to the target weights, in random order, with their own columns.

    `growth` is the expected number of output rows per input row. A null source
    is a source of its own, and a source that `weights` leaves out weighs 0.
    Repeated rows with one id are repeated equally often. A row without an id is
    known by all its columns instead.
    """
    rates = repetition_rates(docs, source_col, weights, growth).withColumn(
        "draws", F.greatest(F.lit(1).cast("long"), F.ceil(F.col("rate") / MEAN_PER_DRAW))
    )
    rates = rates.select(
        F.col("source").alias("rate_source"), "draws", _poisson_steps(F.col("rate") / F.col("draws")).alias("steps")
    )
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col(source_col).cast("string").alias("row_source"), F.col(id_col).alias("row_id"))
    # Null for rows with an id; hashes pass over nulls.
    rows = rows.withColumn("row_hash", F.when(F.col("row_id").isNull(), F.xxhash64(F.to_json("row"))))
    drawn = rows.join(rates, F.col("row_source").eqNullSafe(F.col("rate_source")))
    share = _uniform(seed, F.col("row_id"), F.col("row_hash"), F.col("draw"))
    copies = (
        drawn.withColumn("draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("draws"))))
        .withColumn("share", share)
        .withColumn("count", F.size(F.filter("steps", lambda s: s <= F.col("share"))))
        .where("count > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
        .select("row", F.xxhash64(F.lit(seed + 1), "row_id", "row_hash", "draw", "copy").alias("place"))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")
