"""Row comparison: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from orderlens.tables import SCHEMAS

TABLES = list(SCHEMAS)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _round_key(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_rows_match(got, want, rel=1e-9, abs_tol=1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=lambda r: _sort_key(_round_key(r)))
    want = sorted(want, key=lambda r: _sort_key(_round_key(r)))
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {g} vs {w}"
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, f"{g} != {w}"
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"
