"""Routing expressions: key filter, ordered value routes, outcomes, null guards."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeflow.defaults import DEFAULT_ROUTES, FILTER_PREFIX, ON_NULL_MODES
from routeflow.functions.text import ColumnLike, col, text_has_prefix

Routes = Sequence[tuple[str, str]]


def check_on_null(on_null: str) -> str:
    if on_null not in ON_NULL_MODES:
        raise ValueError(f"on_null must be one of {ON_NULL_MODES}, got {on_null!r}")
    return on_null


def key_is_tagged(key: ColumnLike = "key", prefix: str = FILTER_PREFIX,
                  encoded: bool = False) -> Column:
    """True when the key starts with the filter prefix; null for a null key.

    Every test here takes ``encoded=True`` for a column of UTF-8 bytes, which
    it tests without decoding (see ``bytes_have_prefix``).
    """
    return text_has_prefix(key, prefix, encoded)


def key_passes(key: ColumnLike = "key", prefix: str = FILTER_PREFIX,
               encoded: bool = False) -> Column:
    """True when the filter stage keeps the record: a key that is not null and
    does not start with ``prefix``."""
    k = col(key)
    return k.isNotNull() & ~text_has_prefix(k, prefix, encoded)


def route_of(value: ColumnLike = "value", routes: Routes = DEFAULT_ROUTES,
             encoded: bool = False) -> Column:
    """Name of the first route whose prefix starts the value, else null.

    One ordered CASE, so overlapping prefixes can never send a record to two
    routes. A null value has no route.
    """
    expr = None
    for name, prefix in routes:
        cond = text_has_prefix(value, prefix, encoded)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def record_ref(topic: ColumnLike | None = "topic", partition: ColumnLike | None = "partition",
               offset: ColumnLike | None = "offset") -> Column:
    """Text naming a record's place, for error messages."""
    parts = []
    for label, c in (("topic", topic), ("partition", partition), ("offset", offset)):
        if c is not None:
            parts.append(F.concat(F.lit(f"{label}="), F.coalesce(col(c).cast("string"), F.lit("null"))))
    return F.concat_ws(" ", *parts) if parts else F.lit("")


def guarded_key_passes(key: ColumnLike = "key", prefix: str = FILTER_PREFIX,
                       where: Column | None = None, encoded: bool = False) -> Column:
    """Filter predicate that fails the job on a null key.

    The guard sits inside the predicate's own CASE, so column pruning cannot
    remove it. A later filter that itself excludes null keys (``key = 'a'``)
    lets the optimizer drop such rows before the guard sees them.
    """
    msg = F.concat(F.lit("null key at the filter stage: "), where if where is not None else F.lit(""))
    k = col(key)
    return F.when(k.isNull(), F.raise_error(msg)).otherwise(~text_has_prefix(k, prefix, encoded))


def guarded_route_of(value: ColumnLike = "value", routes: Routes = DEFAULT_ROUTES,
                     where: Column | None = None, encoded: bool = False) -> Column:
    """Route expression that fails the job on a null value."""
    msg = F.concat(F.lit("null value at the branch stage: "), where if where is not None else F.lit(""))
    v = col(value)
    return F.when(v.isNull(), F.raise_error(msg).cast("string")).otherwise(
        route_of(v, routes, encoded))


def outcome_of(key: ColumnLike = "key", value: ColumnLike = "value",
               prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
               encoded: bool = False, starts: Callable[..., Column] = text_has_prefix) -> Column:
    """A record's fate in the two stages, the first that applies of
    null_key, dropped, null_value, the route names, and unmatched. ``starts``
    tests a prefix."""
    k, v = col(key), col(value)
    expr = (F.when(k.isNull(), F.lit("null_key"))
            .when(starts(k, prefix, encoded), F.lit("dropped"))
            .when(v.isNull(), F.lit("null_value")))
    for name, p in routes:
        expr = expr.when(starts(v, p, encoded), F.lit(name))
    return expr.otherwise(F.lit("unmatched"))
