"""Compare a Spark job's result with its DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("shoppers", "purchases", "score_requests", "model_params")


def duck_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import datetime as dt

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    elif hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return str(a) == str(b)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def compare(spark_rows: list[tuple], duck: pd.DataFrame, columns: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two unordered row sets over ``columns`` (empty when equal)."""
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted(
        [tuple(_norm(v) for v in r) for r in duck[columns].astype(object).itertuples(index=False, name=None)],
        key=_sort_key,
    )
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y, rel, abs_):
                problems.append(f"row {i} column {c}: {x!r} != {y!r}")
                break
        if len(problems) > 5:
            break
    return problems
