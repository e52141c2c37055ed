"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ["cancel_requests", "account_dims", "product_activity", "stop_words", "polarity_lexicon"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in a fresh in-process DuckDB with the tables of ``data_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def compare(df: DataFrame, sql: str, data_dir: str, digits: int = 9, ordered: bool = False) -> list[str]:
    """Differences between ``df`` and the SQL result as multisets (or sequences); empty when equal."""
    cols, expected = duckdb_rows(sql, data_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
        return problems
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected]
    if ordered:
        if got != exp:
            for i, (a, b) in enumerate(zip(got, exp)):
                if a != b:
                    problems.append(f"row {i}: spark {a} vs sql {b}")
                    break
            if len(got) != len(exp):
                problems.append(f"row count: spark {len(got)} vs sql {len(exp)}")
        return problems
    cg, ce = Counter(got), Counter(exp)
    if cg != ce:
        extra = list((cg - ce).elements())[:3]
        missing = list((ce - cg).elements())[:3]
        problems.append(f"rows: spark {len(got)} vs sql {len(exp)}; only spark {extra}; only sql {missing}")
    return problems
