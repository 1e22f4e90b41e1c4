"""Helpers shared by the tests: test-data folders and row comparison."""

import datetime
import os
from collections import Counter

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
RECORD_TABLES = ("topic_records", "landed_records", "plain_messages", "stage_offsets", "stage_checkpoints", "route_rules")


def tables(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def normalize(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v)) for k, v in value.asDict().items())
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in RECORD_TABLES + ("events",):
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols
    got = rows_of(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:2]}")
