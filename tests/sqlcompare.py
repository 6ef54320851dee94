"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "vital_messages", "vital_readings", "critical_vitals", "anomaly_points", "search_queries",
    "alert_rules", "events", "embeddings",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(x, (list, dict, bytes)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    rows = []
    for r in df.collect():
        vals = []
        for x in r:
            if hasattr(x, "asDict"):
                x = x.asDict()
            if isinstance(x, float) and math.isnan(x):
                x = None
            if hasattr(x, "isoformat") and not isinstance(x, pd.Timestamp):
                x = pd.Timestamp(x)
            vals.append(_norm_value(x))
        rows.append(tuple(vals))
    return sorted(rows, key=repr)


def assert_same(spark_df, folder: str, sql: str) -> None:
    expected = rows_of(duck(folder, sql))
    got = spark_rows(spark_df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
