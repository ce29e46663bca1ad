"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def _value(v):
    if isinstance(v, float):
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalised(rows) -> list[tuple]:
    """Rows as a sorted multiset, floats rounded to 9 places, instants in naive UTC."""
    out = [tuple(_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(df, sql: str, data_dir: str) -> None:
    rows = [tuple(r) for r in df.collect()]
    cols, expected = run_sql(sql, data_dir)
    assert df.columns == cols
    got, want = normalised(rows), normalised(expected)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark {only_got}; only sql {only_want}")
