"""Helpers shared by the tests: DuckDB reference runs and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["search_responses", "crawl_pages", "stored_postings", "legacy_postings", "stored_skills", "labelled_postings"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        return tuple(_norm(v) for v in (value.tolist() if hasattr(value, "tolist") else value))
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalised_rows(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0) for v in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    return columns, normalised_rows([r.asDict(recursive=True) for r in df.collect()], columns)


def compare(df, sql: str, root: str) -> list[str]:
    """Differences between a Spark result and the DuckDB reference (empty when equal)."""
    columns, got = spark_rows(df)
    ref = duckdb_rows(sql, root)
    problems = []
    if list(ref.columns) != columns:
        return [f"columns differ: spark {columns} vs reference {list(ref.columns)}"]
    want = normalised_rows(ref.to_dict("records"), columns)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs reference {len(want)}")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set]
    extra = [r for r in got if r not in want_set]
    if missing:
        problems.append(f"{len(missing)} reference rows missing, e.g. {str(missing[0])[:300]}")
    if extra:
        problems.append(f"{len(extra)} unexpected rows, e.g. {str(extra[0])[:300]}")
    return problems
