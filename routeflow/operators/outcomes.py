"""Per-record outcomes of the two stages and the reports built on them.

Every input record has exactly one outcome: null_key, dropped, null_value, a
route name, or unmatched. The labels come from one CASE evaluated in the
scan's projection; counts aggregate partially on each task before a small
shuffle, so a hot key or partition costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.defaults import DEFAULT_ROUTES, FILTER_PREFIX
from routeflow.functions.routing import Routes, key_passes, outcome_of, route_of
from routeflow.functions.text import bytes_have_prefix


def with_outcome(df: DataFrame, prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                 outcome_col: str = "outcome", encoded: bool = False) -> DataFrame:
    """Add each record's outcome; ``encoded`` when key and value are bytes."""
    return df.withColumn(outcome_col, outcome_of("key", "value", prefix, routes, encoded))


def outcome_counts(df: DataFrame, by: tuple[str, ...] = ("partition",),
                   prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                   encoded: bool = False) -> DataFrame:
    """Records per group and outcome, for groups and outcomes that occur."""
    return (with_outcome(df, prefix, routes, encoded=encoded)
            .groupBy(*by, "outcome")
            .agg(F.count(F.lit(1)).alias("records")))


def unmatched_records(df: DataFrame, prefix: str = FILTER_PREFIX,
                      routes: Routes = DEFAULT_ROUTES, encoded: bool = False) -> DataFrame:
    """Records the filter keeps that no branch takes, null values excluded:
    the ones that silently stay behind in the filtered log."""
    return df.filter(key_passes("key", prefix, encoded) & F.col("value").isNotNull()
                     & route_of("value", routes, encoded).isNull())


def quarantine_reason(key_bytes: str = "key", value_bytes: str = "value",
                      prefix: str = FILTER_PREFIX):
    """Why a raw record would stop a stage that dereferences its fields.

    ``null_key`` for a null key (the filter stage reads every key);
    ``null_value`` for a null value behind a key the filter keeps (the branch
    stage reads the value). Null values behind tagged keys are never read.
    """
    key = F.col(key_bytes)
    return (F.when(key.isNull(), F.lit("null_key"))
            .when(F.col(value_bytes).isNull() & ~bytes_have_prefix(key, prefix),
                  F.lit("null_value")))
