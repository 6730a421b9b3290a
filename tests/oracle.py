"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "application_train", "application_test", "bureau", "bureau_balance", "previous_application",
    "pos_cash_balance", "credit_card_balance", "installments_payments", "score_lines", "positive_lines",
)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), places) for x in v.toArray())
    return v


def rows_of(df, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in df.collect()]
    return sorted(out, key=repr)


def sql_rows(data_dir, sql, places=6):
    con = duck(data_dir)
    res = con.execute(sql).fetchall()
    return sorted([tuple(_norm(v, places) for v in r) for r in res], key=repr)


def assert_matches(df, data_dir, sql, places=6):
    got = rows_of(df, places)
    want = sql_rows(data_dir, sql, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
