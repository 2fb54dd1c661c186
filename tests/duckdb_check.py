"""Compare a job's DataFrame with the DuckDB statement of its result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("chapter_views", "chapters", "course_titles", "learners", "log_entries", "log_lines",
          "exam_results", "subtitle_lines", "boring_words")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, data_dir: str, sql: str, ordered: bool = False):
    """Return a list of problems (empty when the job matches the statement)."""
    problems = []
    cols, expected = duckdb_rows(data_dir, sql)
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    got = [tuple(_norm(v) for v in r) for r in spark_rows(df)]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        if got != want:
            first = next((i for i, (a, b) in enumerate(zip(got, want)) if a != b), min(len(got), len(want)))
            problems.append(f"order/rows differ at {first}: {got[first:first + 2]} vs {want[first:first + 2]}"
                            f" (rows {len(got)} vs {len(want)})")
    else:
        cg, cw = Counter(got), Counter(want)
        if cg != cw:
            extra = list((cg - cw).elements())[:3]
            missing = list((cw - cg).elements())[:3]
            problems.append(f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}")
    return problems
