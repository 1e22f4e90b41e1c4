"""Record codec and the two stage operators: filter by key, branch by value.

Each operator is a ``DataFrame -> DataFrame`` function made only of built-in
expressions, so the same code runs on batch frames and on streaming frames,
composes with ``df.transform``, and stays narrow: no operator here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.defaults import DEFAULT_ROUTES, FILTER_PREFIX
from routeflow.functions.routing import (
    Routes,
    check_on_null,
    guarded_key_passes,
    guarded_route_of,
    key_passes,
    record_ref,
    route_of,
)
from routeflow.functions.text import decode_utf8, encode_utf8


def decode_records(df: DataFrame, columns: Sequence[str] = ("key", "value")) -> DataFrame:
    """Turn binary key and value columns into text, as a string deserializer
    does; every other column passes through unread (headers included)."""
    return df.withColumns({c: decode_utf8(c) for c in columns})


def encode_records(df: DataFrame, columns: Sequence[str] = ("key", "value")) -> DataFrame:
    """Turn text key and value columns into their UTF-8 bytes."""
    return df.withColumns({c: encode_utf8(c) for c in columns})


def _where(df: DataFrame):
    cols = set(df.columns)
    return record_ref(*(c if c in cols else None for c in ("topic", "partition", "offset")))


def filter_by_key(df: DataFrame, prefix: str = FILTER_PREFIX, on_null: str = "drop",
                  key_col: str = "key", encoded: bool = False) -> DataFrame:
    """Drop records whose key starts with ``prefix``; keep the rest unchanged.

    ``on_null="drop"`` leaves null-key records out; ``"error"`` fails the job
    on the first one, as a stage that dereferences the key would. Null values
    pass: this stage never looks at them. ``encoded=True`` tests a key column
    of UTF-8 bytes without decoding it, with the same result as decoding first.
    """
    if check_on_null(on_null) == "error":
        return df.filter(guarded_key_passes(key_col, prefix, _where(df), encoded))
    return df.filter(key_passes(key_col, prefix, encoded))


def branch_by_value(df: DataFrame, routes: Routes = DEFAULT_ROUTES, on_null: str = "drop",
                    value_col: str = "value", route_col: str = "route",
                    encoded: bool = False) -> DataFrame:
    """Tag each record with the first route whose prefix starts its value and
    leave out records that match no route (they stay only in the input log).

    Values keep their prefixes; nothing is deduplicated. ``on_null="error"``
    fails the job on a null value instead of leaving it out.
    """
    if check_on_null(on_null) == "error":
        route = guarded_route_of(value_col, routes, _where(df), encoded)
    else:
        route = route_of(value_col, routes, encoded)
    return df.withColumn(route_col, route).filter(F.col(route_col).isNotNull())


def filter_and_branch(df: DataFrame, prefix: str = FILTER_PREFIX,
                      routes: Routes = DEFAULT_ROUTES, on_null: str = "drop",
                      encoded: bool = False) -> DataFrame:
    """Both stages in one pass: drop tagged keys, then route by value prefix.

    The two filters fuse into one whole-stage-codegen span over a single
    scan, with no exchange.
    """
    return (df.transform(filter_by_key, prefix=prefix, on_null=on_null, encoded=encoded)
              .transform(branch_by_value, routes=routes, on_null=on_null, encoded=encoded))


def route_encoded_records(raw: DataFrame, prefix: str = FILTER_PREFIX,
                          routes: Routes = DEFAULT_ROUTES, on_null: str = "drop") -> DataFrame:
    """``filter_and_branch`` over records whose key and value are UTF-8 bytes,
    returning them decoded.

    Prefix tests run on the bytes, so only routed records are decoded, and
    each once: testing decoded text would make Catalyst decode every value in
    the filter and again in the projection.
    """
    return decode_records(filter_and_branch(raw, prefix, routes, on_null, encoded=True))
