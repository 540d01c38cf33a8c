"""Helpers that compare a Spark result with another result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["match_logs", "team_pastes", "move_lines", "sheet_entries", "draft_requests", "draft_replies"]


def normalize(v, digits: int = 9):
    """A hashable, comparable form of a value from Spark or DuckDB."""
    if isinstance(v, Row):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return str(v)
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return normalize(v.item(), digits)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(normalize(r) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(normalize(r) for r in rel.fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in first: {only_left}\nonly in second: {only_right}"
