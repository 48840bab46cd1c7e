"""Keeping a stored training table up to date as late delivery records arrive.

The job keeps its own copy of the raw history (every row, null demand
included, partitioned by week and load) and the training table partitioned
by target week. A refresh appends the new load to the history (a partition
overwrite keyed by the load, so rerunning it adds nothing twice), rebuilds
the training rows from the merged history, and compares each target week's
multiset checksum (row count and a sum of row hashes) with the stored one.
Only the weeks whose checksum differs are rewritten, with dynamic partition
overwrite; the other week folders are left untouched.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import attributes
from panelcast.operators import features as feat
from panelcast.plans.tables import Inputs, load_inputs
from panelcast.sources import ingest
from panelcast.sources.store import Store, fingerprint, path_exists, write_text
from panelcast.sources.tables import HISTORY_COLUMNS
from panelcast.spec import DEFAULT_SPEC, TRAINING_WEEKS

S = DEFAULT_SPEC
LATE_CUTOFF = datetime(2025, 3, 3, tzinfo=timezone.utc)


def week_checksums(table: DataFrame, period: str = S.period) -> dict[int, tuple[int, str]]:
    """Per week: row count and the sum of row hashes.

    The sum is order-free, so equal multisets of rows give equal checksums
    however the rows are partitioned.
    """
    h = F.xxhash64(*sorted(table.columns)).cast(T.DecimalType(38, 0))
    rows = table.groupBy(period).agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).collect()
    return {int(r[period]): (int(r["n"]), str(r["h"])) for r in rows}


def rewrite_changed_weeks(new: DataFrame, table_path: str, spark: SparkSession) -> list[int]:
    """Overwrite the week partitions of ``table_path`` whose rows differ from ``new``."""
    new = new.checkpoint()  # built once, for the comparison and the rewrite
    old = week_checksums(spark.read.parquet(table_path)) if path_exists(spark, table_path) else {}
    fresh = week_checksums(new)
    changed = sorted(w for w in set(old) | set(fresh) if old.get(w) != fresh.get(w))
    if changed:
        ingest.write_partitions(new.filter(F.col(S.period).isin(changed)), table_path, [S.period])
    return changed


def training_from(history: DataFrame, inp: Inputs, weeks=TRAINING_WEEKS) -> DataFrame:
    counts = attributes.town_client_counts(history, inp.depots)
    info = attributes.product_info(inp.catalog, history)
    return feat.training_set(history, inp.depots, inp.catalog, weeks, counts=counts, info=info)


def append_raw(rows: DataFrame, history_path: str, load_batch: str) -> None:
    """Write one load of raw rows (null demand kept) into the job's history copy."""
    tagged = rows.select(*HISTORY_COLUMNS).withColumn(ingest.LOAD_BATCH, F.lit(load_batch))
    ingest.write_partitions(tagged, history_path, [S.period, ingest.LOAD_BATCH])


def refresh(
    inp: Inputs, new_rows: DataFrame, load_batch: str, root: str, initial_rows: DataFrame | None = None
) -> tuple[DataFrame, list[int]]:
    """Merge a load into the stored history and rewrite the changed training weeks.

    ``initial_rows`` builds the stored state first when ``root`` holds none.
    Returns the refreshed table and the rewritten weeks.
    """
    spark = inp.spark
    history_path, table_path = f"{root}/history", f"{root}/training"
    if not path_exists(spark, f"{root}/_INITIAL") and initial_rows is not None:
        append_raw(initial_rows, history_path, "initial")
        base = training_from(ingest.read_stored_history(spark, history_path), inp)
        ingest.write_partitions(base, table_path, [S.period])
        write_text(spark, f"{root}/_INITIAL", "initial")
    append_raw(new_rows, history_path, load_batch)
    merged = ingest.read_stored_history(spark, history_path)
    changed = rewrite_changed_weeks(training_from(merged, inp), table_path, spark)
    write_text(spark, f"{root}/rewritten-{load_batch}.json", json.dumps(changed))
    table = spark.read.parquet(table_path)
    return table.select(S.period, *S.keys, S.target, *feat.feature_row_columns(1)), changed


def refresh_training_weeks(spark: SparkSession, data_dir: str, cutoff: datetime = LATE_CUTOFF) -> DataFrame:
    """Training table built from rows loaded before ``cutoff``, then refreshed with the later loads."""
    inp = load_inputs(spark, data_dir)
    key = fingerprint(spark, inp.paths("demand_history", "depot_towns", "product_catalog"), {"cutoff": str(cutoff)})
    root = Store(spark).location("refresh", key)
    at = F.col(S.loaded_at)
    early = inp.history.filter(at < F.lit(cutoff))
    late = inp.history.filter(at >= F.lit(cutoff))
    table, _ = refresh(inp, late, "late", root, initial_rows=early)
    return table
