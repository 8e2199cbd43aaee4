"""Row-by-row comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_over(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    got_rel = con.sql(sql)
    want_cols = [c.lower() for c in got_rel.columns]
    have_cols = [c.lower() for c in spark_df.columns]
    problems = []
    if want_cols != have_cols:
        problems.append(f"columns differ: spark {have_cols} sql {want_cols}")
        return problems
    have = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in got_rel.fetchall()]
    if ordered:
        if have != want:
            diffs = [(i, a, b) for i, (a, b) in enumerate(zip(have, want)) if a != b][:5]
            problems.append(f"ordered rows differ (spark {len(have)}, sql {len(want)}): {diffs}")
        return problems
    hc, wc = Counter(have), Counter(want)
    if hc != wc:
        extra = sorted(hc - wc, key=_key)[:5]
        missing = sorted(wc - hc, key=_key)[:5]
        problems.append(f"rows differ (spark {len(have)}, sql {len(want)}); only spark: {extra}; only sql: {missing}")
    return problems
