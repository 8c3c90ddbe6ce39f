"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ("app_users", "shop_orders", "lake_objects", "pipelines", "task_runs", "run_log", "backfill_requests", "pipeline_limits", "order_copies")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, str) and json_cols:
        try:
            return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    return v


def _sort_key(row):
    return tuple(
        ("f", round(v, 3)) if isinstance(v, float) else ("n", "") if v is None else ("v", repr(v)) for v in row
    )


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df):
    return [d.name for d in df.schema.fields], [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, json_columns=(), float_tol: float = 1e-6):
    """Equal as multisets; floating-point values compare with a relative tolerance."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    jidx = {i for i, c in enumerate(s_cols) if c in json_columns}

    def norm_row(r):
        return tuple(_norm(v, i in jidx) for i, v in enumerate(r))

    s = Counter(norm_row(r) for r in s_rows)
    d = Counter(norm_row(r) for r in d_rows)
    only_s = sorted((s - d).elements(), key=_sort_key)
    only_d = sorted((d - s).elements(), key=_sort_key)
    unmatched = len(only_s) != len(only_d) or any(
        not all(_close(a, b, float_tol) for a, b in zip(x, y)) for x, y in zip(only_s, only_d)
    )
    assert not unmatched, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
        f"only spark: {only_s[:5]}; only duckdb: {only_d[:5]}"
    )
    return len(s_rows)
