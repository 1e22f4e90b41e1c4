"""Observing what each stage sees without changing it.

A tap comes before the stage's test, so it also reports records the stage
then drops. Counts ride on ``DataFrame.observe``: each task updates them while
the records stream past and Spark merges them per action or micro-batch, with
no extra pass over the data. Audit rows are a side frame built from the same
scan, which a sink can write in place of log lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from routeflow.defaults import DEFAULT_ROUTES, FILTER_PREFIX
from routeflow.functions.routing import Routes, key_passes, route_of
from routeflow.functions.text import decode_utf8


def stage_metric_columns(prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                         encoded: bool = False) -> list[Column]:
    """Aggregate columns counting what the stages see, pass and route.

    filter_in counts every input record; filter_out and branch_in the records
    the filter keeps; one column per route; unmatched the kept records no
    route takes, null values included.
    """
    kept = key_passes("key", prefix, encoded)
    route = route_of("value", routes, encoded)
    cols = [F.count(F.lit(1)).alias("filter_in"),
            F.count_if(kept).alias("filter_out"),
            F.count_if(kept).alias("branch_in")]
    for name, _ in routes:
        cols.append(F.count_if(kept & (route == F.lit(name))).alias(name))
    cols.append(F.count_if(kept & route.isNull()).alias("unmatched"))
    return cols


def tap_records(df: DataFrame, stage: str, observation: Observation | str | None = None,
                prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                encoded: bool = False) -> DataFrame:
    """Attach the stage counters to ``df`` and return it unchanged.

    A batch frame takes an ``Observation`` (read it with ``.get`` after an
    action); a streaming frame takes a name and reports the counters in each
    micro-batch's progress under ``observedMetrics``.
    """
    target = observation if observation is not None else stage
    return df.observe(target, *stage_metric_columns(prefix, routes, encoded))


def audit_rows(df: DataFrame, prefix: str = FILTER_PREFIX,
               columns: tuple[str, ...] = ("partition", "offset", "key", "value"),
               encoded: bool = False) -> DataFrame:
    """Audit rows of both stages from one pass over the records.

    Stage ``filter`` gets a row for every record; stage ``branch`` one for
    every record the filter keeps, unmatched and null values included. Both
    rows come from the same scanned record, so the input is read once. With
    ``encoded`` key and value are UTF-8 bytes, decoded once per record before
    the rows are fanned out.
    """
    stages = F.when(key_passes("key", prefix, encoded), F.array(F.lit("filter"), F.lit("branch"))) \
        .otherwise(F.array(F.lit("filter")))
    text = {c: (decode_utf8(c) if encoded and c in ("key", "value") else F.col(c)).alias(c)
            for c in columns}
    staged = df.select(stages.alias("_stages"), *text.values())
    return staged.select(F.explode("_stages").alias("stage"), *columns)


def stage_counts(df: DataFrame, prefix: str = FILTER_PREFIX,
                 routes: Routes = DEFAULT_ROUTES, encoded: bool = False) -> DataFrame:
    """The stage counters as rows (metric, records), from one aggregation
    that every task pre-aggregates before a single-row merge."""
    counts = df.agg(*stage_metric_columns(prefix, routes, encoded))
    names = ["filter_in", "filter_out", "branch_in"] + [n for n, _ in routes] + ["unmatched"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, records)")
