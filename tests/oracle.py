"""Compare a Spark result with DuckDB reference SQL over the same tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "lookup_codes", "hearing_types", "parties", "cases", "case_parties", "party_phones",
    "court_sessions", "case_hearings", "sent_messages", "status_callbacks",
    "inbound_replies", "webhook_requests", "hearing_outcomes",
]


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if False else ("i", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm_value(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm_value(x) for x in v))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def norm_rows(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql, columns=None):
    """The Spark DataFrame and the SQL return the same multiset of rows."""
    cols = columns or df.columns
    got = norm_rows(spark_rows(df.select(*cols)))
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want_raw = rel.fetchall()
    idx = [names.index(c) for c in cols]
    want = norm_rows([tuple(r[i] for i in idx) for r in want_raw])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
