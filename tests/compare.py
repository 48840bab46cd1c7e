"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes, list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, bool):
            out.append((1, str(x)))
        elif isinstance(x, (int, float)):
            out.append((2, round(float(x), 3)))
        else:
            out.append((3, str(x)))
    return tuple(out)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=cols)
    return cols, frame_rows(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), frame_rows(pdf)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))


def diff(a: list[tuple], b: list[tuple], limit: int = 3) -> str:
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)][:limit]
    return f"rows {len(a)} vs {len(b)}; first differing pairs: {bad}"


def duck_for(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("demand_history", "forecast_requests", "product_catalog", "depot_towns"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con
