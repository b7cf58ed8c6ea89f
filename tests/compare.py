"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from tipscope.plans.reference_sql import TABLES


def duckdb_result(sql: str, folder: Path) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return pd.DataFrame(cursor.fetchall(), columns=columns, dtype=object)


def spark_result(df) -> pd.DataFrame:
    """A Spark result as a pandas frame of Python values: nulls stay None and integers stay integers."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    return (1, str(v))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if isinstance(v, (np.floating, float)):
                v = float(v)
            elif isinstance(v, (np.integer,)):
                v = int(v)
            elif isinstance(v, (np.bool_,)):
                v = bool(v)
            elif v is pd.NA or v is pd.NaT:
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            row.append(v)
        out.append(tuple(row))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-12)
    return a == b


def _is_plain_date(v) -> bool:
    return isinstance(v, dt.date) and not isinstance(v, dt.datetime)


def _dates_as_dates(a: list[tuple], e: list[tuple], ncols: int) -> tuple[list[tuple], list[tuple]]:
    """Where a column holds plain dates on either side, read midnight timestamps there as dates."""
    date_cols = {i for i in range(ncols) if any(_is_plain_date(r[i]) for r in a + e)}

    def fix(row):
        return tuple(v.date() if i in date_cols and isinstance(v, dt.datetime) and v.time() == dt.time() else v
                     for i, v in enumerate(row))

    return [fix(r) for r in a], [fix(r) for r in e]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     ordered: bool = False) -> None:
    """Same columns and the same rows (as a multiset unless ``ordered``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = _dates_as_dates(_rows(actual, cols), _rows(expected, cols), len(cols))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        exact = [i for i, c in enumerate(cols) if not any(isinstance(r[i], float) for r in a + e)]
        key = lambda r: tuple(_sort_key(r[i]) for i in exact) + tuple(_sort_key(v) for v in r)
        a, e = sorted(a, key=key), sorted(e, key=key)
    for ra, re_ in zip(a, e):
        assert all(_same(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"
