"""Helpers for tests: building feed tables from lines and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=UTC)


def feed_frame(spark, lines, start: float = 1_772_409_600.0, step: float = 1.0, arrivals=None,
               producer: str = "gen-00"):
    """A ``feed_lines`` DataFrame with one row per line, offsets 0.., arrivals ``start + k*step``."""
    rows = []
    for k, line in enumerate(lines):
        arrived = arrivals[k] if arrivals is not None else start + k * step
        rows.append((k, producer, ts(arrived), line))
    return spark.createDataFrame(rows, "offset bigint, producer string, arrived_at timestamp, line string")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (not isinstance(v, (list, tuple, dict, str)) and pd.isna(v) is True):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else v
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def relation_rows(relation, columns) -> list[tuple]:
    """Rows of a DuckDB relation, in ``columns`` order, as Python values."""
    index = [relation.columns.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in index) for r in relation.fetchall()), key=repr)


def close_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Equal multisets of rows, numbers compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, tuple) and isinstance(y, tuple) and x[0] == y[0] == "num":
                if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=2e-6):
                    return False
            elif x != y:
                return False
    return True
