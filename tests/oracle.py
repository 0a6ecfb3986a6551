"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "events",
    "purchases",
    "products",
    "product_updates",
    "purchase_csv_lines",
    "legacy_products_sales",
]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, source_dir: str, sql: str, float_cols=()) -> list[str]:
    """Problems found comparing ``spark_df`` with ``sql``; empty when they agree."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark {s_cols} duckdb {d_cols}")
        return problems
    idx = [s_cols.index(c) for c in float_cols]
    if idx:
        s_rows = [tuple(round(v, 6) if i in idx and v is not None else v for i, v in enumerate(r)) for r in s_rows]
        d_rows = [tuple(round(v, 6) if i in idx and v is not None else v for i, v in enumerate(r)) for r in d_rows]
    a, b = normalize(s_rows), normalize(d_rows)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        problems.append(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {only_s}; only duckdb {only_d}"
        )
    return problems
