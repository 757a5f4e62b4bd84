"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["categories", "products", "customers", "order_headers", "order_details", "credit_applications",
          "candidates", "house_sales", "messages", "score_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if hasattr(v, "isoformat") and hasattr(v, "year") and not isinstance(v, pd.Timestamp):
        return v
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "year") and hasattr(b, "year"):
        return str(a)[:10] == str(b)[:10] if not hasattr(a, "hour") or not hasattr(b, "hour") else a == b
    return a == b


def _sort_key(r):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, (int, float)) else (1, f"{float(x):+.9e}")
                 for x in r)


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, rel=1e-9, abs_=1e-9):
    s_cols = spark_df.columns
    d_cols, d_rows = rows_of_duck(con, sql)
    assert list(s_cols) == list(d_cols), f"columns differ: {s_cols} vs {d_cols}"
    s_rows = rows_of_spark(spark_df)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    if key:
        idx = [s_cols.index(k) for k in key]
        kf = lambda r: tuple(f"{r[i]:.9g}" if isinstance(r[i], float) else str(r[i]) for i in idx)
        s_map = {kf(r): r for r in s_rows}
        assert len(s_map) == len(s_rows), "key is not unique in the Spark result"
        bad = []
        for r in d_rows:
            other = s_map.get(kf(r))
            if other is None or not all(_close(a, b, rel, abs_) for a, b in zip(other, r)):
                bad.append((kf(r), other, r))
        assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    else:
        s_sorted, d_sorted = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
        bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
        assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
