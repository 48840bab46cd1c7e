"""One mergeable summary per series: its last observation, and statistics of the others.

A summary holds the last observation in full, the second-to-last and the first,
and count, minimum, maximum, mean, squared deviations and prices of all but the
last. Two summaries of one series merge into one: the later last observation
stays, and the other joins the statistics. A single observation is a summary too.

Every task merges what it reads before anything is shuffled, so a series that
holds a third of the history leaves a task as one row per batch. The shuffled
summaries are merged as they stream by, one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KEYS = ["target_week", "key0", "key1", "key2", "key3", "key4"]
#: The last observation; the columns order observations, most significant first.
LAST = {"last_week": "long", "last_load": "long", "last_demand": "double", "last_units": "long", "last_amount": "double"}
#: What else a summary holds, and its value in a summary of one observation; None: as in the last observation.
REST = {
    "prev_week": ("long", -(1 << 62)), "prev_load": ("long", -(1 << 62)), "prev_demand": ("double", -np.inf),
    "first_week": ("long", None), "first_load": ("long", None), "first_demand": ("double", None),
    "n": ("long", 0), "least": ("double", np.inf), "most": ("double", -np.inf), "mean": ("double", 0.0), "squares": ("double", 0.0),
    "prices": ("double", 0.0), "voids": ("long", 0),
}
SCHEMA = ", ".join(f"{c} {kind}" for c, kind in [*((k, "long") for k in KEYS), *LAST.items(), *((c, kind) for c, (kind, _) in REST.items())])

Columns = dict[str, np.ndarray]


def from_observations(rows: Columns) -> Columns:
    """Summaries of single observations."""
    size = len(rows["last_week"])
    types = {"long": np.int64, "double": np.float64}
    rest = {
        c: rows["last_" + c.removeprefix("first_")] if value is None else np.full(size, value, types[kind])
        for c, (kind, value) in REST.items()
    }
    return rows | rest


def merge(rows: Columns) -> Columns:
    """One summary per series, ordered by key."""
    if not len(rows["n"]):
        return rows
    order = np.lexsort([rows[c] for c in reversed([*KEYS, *LAST])])
    rows = {c: v[order] for c, v in rows.items()}
    changes = np.any([rows[k][1:] != rows[k][:-1] for k in KEYS], axis=0)
    starts = np.flatnonzero(np.append(True, changes))
    sizes = np.diff(np.append(starts, len(order)))
    winners = starts + sizes - 1
    out = {c: rows[c][winners] for c in [*KEYS, *LAST]}

    # The last observations of all but the winners join the statistics.
    joins = np.ones(len(order), bool)
    joins[winners] = False
    demand, units, amount = (rows[c] for c in ("last_demand", "last_units", "last_amount"))
    void = (units == 0) | np.isneginf(amount)
    price = np.where(void, 0.0, amount) / np.where(units == 0, 1, units)
    add = lambda values: np.add.reduceat(values, starts)
    out["n"] = add(rows["n"] + joins)
    out["least"] = np.minimum.reduceat(np.where(joins, np.minimum(rows["least"], demand), rows["least"]), starts)
    out["most"] = np.maximum.reduceat(np.where(joins, np.maximum(rows["most"], demand), rows["most"]), starts)
    out["mean"] = add(rows["n"] * rows["mean"] + joins * demand) / np.maximum(out["n"], 1)
    mean = np.repeat(out["mean"], sizes)
    out["squares"] = add(rows["squares"] + rows["n"] * (rows["mean"] - mean) ** 2 + joins * (demand - mean) ** 2)
    out["prices"] = add(rows["prices"] + joins * price)
    out["voids"] = add(rows["voids"] + (joins & void))

    # The second-to-last is the winner's own or the runner-up's last.
    own = [rows[f"prev_{c}"][winners] for c in ("week", "load", "demand")]
    other = [np.where(sizes > 1, rows[f"last_{c}"][winners - 1], own[i]) for i, c in enumerate(("week", "load", "demand"))]
    later = (other[0] > own[0]) | (other[0] == own[0]) & ((other[1] > own[1]) | (other[1] == own[1]) & (other[2] > own[2]))
    out |= {f"prev_{c}": np.where(later, o, w) for c, o, w in zip(("week", "load", "demand"), other, own)}

    series = np.repeat(np.arange(len(starts)), sizes)
    firsts = np.lexsort([rows["first_demand"], rows["first_load"], rows["first_week"], series])[starts]
    return out | {c: rows[c][firsts] for c in ("first_week", "first_load", "first_demand")}


def _columns(batch: pa.RecordBatch) -> Columns:
    return {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}


def _batch(rows: Columns) -> pa.RecordBatch:
    names = [*KEYS, *LAST, *REST]
    return pa.RecordBatch.from_arrays([pa.array(rows[c]) for c in names], names=names)


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch(merge(from_observations(_columns(batch))))


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge summaries that arrive ordered by key; a batch's last series may go on in the next."""
    held = None
    for batch in batches:
        rows = _columns(batch)
        if held:
            rows = {c: np.concatenate([held[c], v]) for c, v in rows.items()}
        rows = merge(rows)
        held = {c: v[-1:] for c, v in rows.items()}
        yield _batch({c: v[:-1] for c, v in rows.items()})
    if held:
        yield _batch(held)


def summarise_series(observations: DataFrame) -> DataFrame:
    """One summary per series from observations with the columns KEYS and LAST, in any order of rows.

    A missing amount is minus infinity. No column may hold nulls.
    """
    merged = observations.select(*KEYS, *LAST).mapInArrow(_merge_batches, SCHEMA)
    return merged.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(_merge_sorted, SCHEMA)
