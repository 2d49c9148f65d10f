"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def normalize(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def rows_of(records, columns, digits: int = 6):
    return sorted(
        (tuple(normalize(r[c], digits) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def duckdb_rows(folder: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


RAW_TABLES = [
    "subscriber_landing", "usage_events", "usage_messages", "invoices", "support_tickets",
    "batch_predictions", "eval_documents", "model_metrics_log",
]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got, expected, columns) -> None:
    """Multiset equality of rows on ``columns``; doubles compare with a relative tolerance.

    Rows are paired after sorting on values rounded to four digits, then each
    pair is compared at full precision.
    """

    def keyed(records):
        pairs = [(tuple(normalize(r[c], 4) for c in columns), tuple(normalize(r[c], 15) for c in columns))
                 for r in records]
        return sorted(pairs, key=lambda p: tuple((x is None, str(x)) for x in p[0]))

    g, e = keyed(got), keyed(expected)
    assert len(g) == len(e), (len(g), len(e))
    for (_, a), (_, b) in zip(g, e):
        assert _close(a, b), (a, b)
