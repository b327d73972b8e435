"""Helpers that compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["game_feed", "team_dim", "stadium_dim", "team_sites", "weather_payloads", "predict_requests"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if type(v).__name__ == "Decimal":
        return round(float(v), 6) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "replace"):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(data, columns)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = pd.Series(a, dtype=object).value_counts(), pd.Series(b, dtype=object).value_counts()
    only_a = [k for k in sa.index if sb.get(k, 0) < sa[k]][:limit]
    only_b = [k for k in sb.index if sa.get(k, 0) < sb[k]][:limit]
    return f"spark-only {only_a}\nsql-only {only_b}"
