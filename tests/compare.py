"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("receipt_lines", "product_master", "store_master", "delivery_lines", "price_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return "0" if v == 0 else str(v.normalize())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    srows = spark_df.collect()
    cur = con.execute(sql)
    dcols = [d[0] for d in cur.description]
    drows = cur.fetchall()
    assert spark_df.columns == dcols
    s, d = rows_of(srows), rows_of(drows)
    if s != d:
        only_s = [r for r in s if r not in d][:3]
        only_d = [r for r in d if r not in s][:3]
        raise AssertionError(f"{len(s)} vs {len(d)} rows; spark only {only_s}; duckdb only {only_d}")
