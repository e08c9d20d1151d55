"""Compare a Spark result with rows from DuckDB as multisets, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tabfit.sources.tables import table_path

LISTING_TABLES = ["listing_scrapes", "listing_features", "scored_listings", "listing_csv_files",
                  "export_headers", "model_grids"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LISTING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-6) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB).

    Rows are matched after rounding floats to ``digits`` places; rows left over
    on both sides are then paired in sorted order and accepted when their
    floats agree within relative ``rel``, so values on either side of a rounding
    boundary still match.
    """
    a, b = normalize(spark_rows, digits), normalize(duck_rows, digits)
    only_a, only_b = a - b, b - a
    if not only_a or not only_b:
        return only_a, only_b
    raw_a = sorted((tuple(_norm(v, 12) for v in r) for r in spark_rows if tuple(_norm(v, digits) for v in r) in only_a), key=repr)
    raw_b = sorted((tuple(_norm(v, 12) for v in r) for r in duck_rows if tuple(_norm(v, digits) for v in r) in only_b), key=repr)
    if len(raw_a) == len(raw_b) and all(_close(x, y, rel) for ra, rb in zip(raw_a, raw_b) for x, y in zip(ra, rb)):
        return Counter(), Counter()
    return only_a, only_b
