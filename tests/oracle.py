"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

from orderlake.sources.tables import SCHEMAS


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        if name in SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same(df, con, sql, columns=None):
    """Same columns (by name) and same multiset of rows."""
    if columns is not None:
        assert df.columns == list(columns), (df.columns, list(columns))
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    if got == want:
        return
    only_got = Counter(got) - Counter(want)
    only_want = Counter(want) - Counter(got)
    g = sorted(only_got.elements(), key=_key)
    w = sorted(only_want.elements(), key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: Spark {bad[0][0]} SQL {bad[0][1]}"
