"""Result comparison helpers: Spark DataFrames against DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["song_records", "event_log", "log_lines", "song_files", "listens"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return ("0",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0",)
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm_value(x) for x in v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm_value(v.tolist())
    if isinstance(v, pd.Timestamp):
        return ("t", v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("t", datetime.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def normalized_rows(pdf: pd.DataFrame) -> list:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return rows


def spark_rows(df) -> tuple[list[str], list]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([r.asDict(recursive=False) for r in rows], columns=cols, dtype=object)
    return cols, normalized_rows(pdf)


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows (or as a list when ordered)."""
    cols, got = spark_rows(df)
    expected_pdf = duckdb_result(folder, sql)
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    expected = normalized_rows(expected_pdf.astype(object).where(expected_pdf.notna(), None))
    if not ordered:
        got = sorted(got, key=_coarse)
        expected = sorted(expected, key=_coarse)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert _close(a, b), (a, b)


def _coarse(row):
    """Sort key with floats rounded to 6 significant digits, so summation order cannot reorder rows."""

    def c(v):
        if v[0] == "f":
            return ("f", float(f"{v[1]:.6g}"))
        if v[0] == "l":
            return ("l", tuple(c(x) for x in v[1]))
        return v

    return repr(tuple(c(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and a[:1] == ("f",) and b[:1] == ("f",):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
