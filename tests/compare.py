"""Row comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

VIEWS = ("corpus_lines", "testset_lines", "phrase_lines", "selection_requests", "documents", "benchmark")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        try:
            return int(v) if float(v) == int(v) else float(f"{float(v):.{digits}g}")
        except (TypeError, ValueError):
            return v
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(con.execute(sql).fetchall(), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
