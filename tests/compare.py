"""Comparing Spark results with DuckDB results as multisets of rows."""

import datetime
import math
from collections import Counter

import duckdb

RAW_TABLES = ["survey_responses", "survey_archive", "listing_scrapes", "countries", "fx_rates", "listing_pages", "detail_pages"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return v


def _key(row):
    # Numbers rounded coarsely for matching; exact closeness is checked after pairing.
    out = []
    for v in row:
        if isinstance(v, tuple) and v and v[0] == "num":
            out.append(("num", round(v[1], 4)))
        else:
            out.append(v)
    return tuple(out)


def rows_equal(spark_rows, duck_rows, rel_tol=1e-9, abs_tol=1e-6):
    """True when both row lists are equal as multisets; numbers compare within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    ca, cb = Counter(map(_key, a)), Counter(map(_key, b))
    if ca != cb:
        only_a = list((ca - cb).elements())[:3]
        only_b = list((cb - ca).elements())[:3]
        return False, f"spark only: {only_a}\nduckdb only: {only_b}"
    for ra, rb in zip(sorted(a, key=lambda r: repr(_key(r))), sorted(b, key=lambda r: repr(_key(r)))):
        for x, y in zip(ra, rb):
            if isinstance(x, tuple) and x and x[0] == "num":
                if not math.isclose(x[1], y[1], rel_tol=rel_tol, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
    return True, ""


def check_against_sql(df, sql, data_dir):
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    ok, why = rows_equal([tuple(r) for r in df.collect()], expected)
    assert ok, why
