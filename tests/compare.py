"""Comparison of a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("post_records", "trend_records", "sentiment_records", "alert_records",
          "trending_hashtags", "sentiment_analysis", "alert_events",
          "market_post_records", "notification_outbox", "delivery_receipts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    if hasattr(v, "item"):
        return v.item()
    return v


def _norm_frame(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is pd.NaT or (not isinstance(v, (list, tuple, str, bytes, np.ndarray))
                              and pd.isna(v)):
                out.append(None)
            else:
                out.append(_norm_value(v))
        rows.append(tuple(out))
    return rows


def spark_rows(df) -> list[tuple]:
    pdf = pd.DataFrame.from_records([r.asDict(recursive=True) for r in df.collect()],
                                    columns=df.columns)
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            pdf[f.name] = pd.to_datetime(pdf[f.name])
    return _norm_frame(pdf)


def duck_rows(pdf: pd.DataFrame) -> list[tuple]:
    return _norm_frame(pdf)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def diff(spark_df, sql: str, data_dir: str, ordered: bool = False, limit: int = 5):
    """Returns None when equal, else a short description of the difference."""
    a = spark_rows(spark_df)
    b = duck_rows(duckdb_result(sql, data_dir))
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} duckdb={len(b)} only_spark={only_a} only_duckdb={only_b}"
