"""Comparison helpers and a writer for small hand-made tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def norm(x):
    if x is None:
        return None
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(norm(y) for y in x)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(x, (bool, np.bool_)):
        return bool(x)
    if isinstance(x, np.integer):
        return int(x)
    if isinstance(x, decimal.Decimal):
        x = float(x)
    if isinstance(x, (float, np.floating)):
        f = float(x)
        return int(f) if f.is_integer() and abs(f) < 2 ** 53 else f
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, datetime.date):
        return datetime.datetime.combine(x, datetime.time())
    return x


def _coarse(v):
    return float(f"{v:.6g}") if isinstance(v, float) else v


def _key(t):
    return tuple((v is None, type(v).__name__, _coarse(v) if v is not None else 0) for v in t)


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df[cols].itertuples(index=False)), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected: pd.DataFrame, cols: list[str] | None = None):
    """Compare a Spark DataFrame (or pandas) with expected rows, ignoring order;
    floating-point values may differ in their last bits (summation order)."""
    cols = cols or list(expected.columns)
    got_pd = got.toPandas() if hasattr(got, "toPandas") else got
    g, e = rows_of(got_pd, cols), rows_of(expected, cols)
    if len(g) != len(e) or not all(_close(x, y) for x, y in zip(g, e)):
        bad = [(x, y) for x, y in zip(g, e) if not _close(x, y)][:3]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; first differences (got, expected): {bad}")


def write_tables(tables: dict[str, tuple[list[tuple], pa.Schema]]) -> str:
    """Write small tables as <name>.parquet into a new folder; returns the folder."""
    root = tempfile.mkdtemp(prefix="tables-")
    for name, (rows, schema) in tables.items():
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), os.path.join(root, f"{name}.parquet"))
    return root


def utc(s: str) -> datetime.datetime:
    return datetime.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=datetime.timezone.utc)


READINGS_SCHEMA = pa.schema([("seq", pa.int64()), ("sensor_id", pa.string()), ("ts", pa.int64()),
                             ("temperature", pa.float64())])
TEXT_SCHEMA = pa.schema([("line_id", pa.int64()), ("source_file", pa.string()), ("line_no", pa.int32()),
                         ("arrived_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
FEED_SCHEMA = pa.schema([("seq", pa.int64()), ("topic_partition", pa.int32()),
                         ("arrived_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])


def data_sets(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out
