"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() \
            else format(value.normalize(), "f")
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def _num(value):
    if isinstance(value, str):
        try:
            return format(Decimal(value).normalize(), "f")
        except Exception:
            return value
    return value


def normalise(rows) -> Counter:
    out = Counter()
    for row in rows:
        out[tuple(_num(_norm(v)) if isinstance(v, (Decimal, int)) and not isinstance(v, bool)
                  else _norm(v) for v in row)] += 1
    return out


def duckdb_rows(data_dir: str, sql: str, tables=("trial_visits", "doctor_registry",
                                                 "visit_flag_updates")):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(left, right, context=""):
    lc, lr = left
    rc, rr = right
    assert list(lc) == list(rc), f"{context}: columns differ {lc} vs {rc}"
    a, b = normalise(lr), normalise(rr)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{context}: {sum((a - b).values())} rows only in Spark, "
                             f"{sum((b - a).values())} only in SQL\n"
                             f"spark-only: {only_a}\nsql-only: {only_b}")
