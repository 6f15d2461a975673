"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

TABLES = ("accounts", "parties", "party_address", "landing_lines")
UTC = dt.timezone.utc


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.astimezone()
        return ("ts", value.astimezone(UTC).isoformat())
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> int:
    """Assert the Spark rows equal the DuckDB rows as multisets; returns the row count."""
    columns, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in columns] == [c.lower() for c in spark_df.columns], (columns, spark_df.columns)
    got = collections.Counter(tuple(_norm(v) for v in row) for row in spark_df.collect())
    want = collections.Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
    return sum(want.values())
