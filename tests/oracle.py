"""Compare a Spark result with a SQL statement run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

TABLES = (
    "tweets", "archive_lines", "wire_lines", "author_lines", "corpus_posts",
    "valence_lexicon", "polarity_lexicon", "term_lists",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def compare(df, sql: str, data_dir: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{len(s_rows)} vs {len(d_rows)} rows; only spark {only_s}; only sql {only_d}"
