"""Compare a DataFrame with DuckDB reference SQL over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("lead_export", "conform_rules", "app_leads", "stage_events", "quotes", "board_actions", "reps", "lead_sources")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def cell(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return "nan" if f != f else f"{f:.9g}"
    return str(v)


def differences(df, con, sql: str, limit: int = 5):
    res = con.execute(sql)
    names = [c[0] for c in res.description]
    cols = list(df.columns)
    idx = [names.index(c) for c in cols]
    expected = Counter(tuple(cell(r[i]) for i in idx) for r in res.fetchall())
    got = Counter(tuple(cell(v) for v in r) for r in df.collect())
    only_sql, only_spark = expected - got, got - expected
    return list(only_sql)[:limit], list(only_spark)[:limit], sum(expected.values()), sum(got.values())
