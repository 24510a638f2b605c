"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

from shoplake.schema import ENTITIES

REL_TOL = 1e-9


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ENTITIES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("null",)
        return ("num", v)
    if isinstance(v, Decimal):
        return ("num", float(v), v.normalize())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v), Decimal(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return ("list", tuple(str(x) for x in (v.tolist() if hasattr(v, "tolist") else v)))
    return ("str", str(v))


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        out.append((n[0], round(n[1], 6) if n[0] == "num" else n[1:]))
    return tuple(str(x) for x in out)


def _same(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "num" and nb[0] == "num":
        if len(na) == 3 and len(nb) == 3:
            return na[2] == nb[2]
        return math.isclose(na[1], nb[1], rel_tol=REL_TOL, abs_tol=1e-9)
    return na == nb


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return [tuple(r) for r in rel.fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, reference has {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert _same(x, y), f"{label}: row {i} column {j}: {x!r} != {y!r}\n got {a}\nwant {b}"
