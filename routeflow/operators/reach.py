"""Distinct counts that add up: one small sketch an hour instead of the records.

A sketch takes a few kilobytes however many speakers it has seen, and the sketch of
a day is the union of those of its hours. So any span of time, over one branch or
all, is counted from stored sketches without reading the records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.functions.times import utc_date, utc_hour

SKETCH_BITS = 12  # 4096 registers: a standard error of about 1.6 %


def hourly_sketches(routed: DataFrame, *, who: str = "key", time_col: str = "timestamp", route_col: str = "route",
                    bits: int = SKETCH_BITS) -> DataFrame:
    """One row for each UTC ``hour`` and ``route``, with a sketch of the distinct
    values of ``who``. Copies of a record add nothing; a null ``who`` is nobody."""
    someone = F.when(F.col(who).isNotNull(), F.xxhash64(who))  # a sketch would pass over an empty text
    return (routed.groupBy(utc_hour(time_col).alias("hour"), F.col(route_col).alias("route"))
            .agg(F.hll_sketch_agg(someone, F.lit(bits)).alias("sketch")))


def reach(sketches: DataFrame) -> DataFrame:
    """Distinct ``speakers`` from stored hourly sketches, about: for each hour, each
    day and the whole time (``span``, and ``since`` when it starts), in each route
    and in all together (null ``route``). Several sketches of one hour and route,
    as from several runs, count together."""
    spans = F.array(
        F.struct(F.lit("hour").alias("span"), F.col("hour").alias("since")),
        F.struct(F.lit("day").alias("span"), F.timestamp_seconds(F.unix_date(utc_date("hour")).cast("bigint") * 86400).alias("since")),
        F.struct(F.lit("all").alias("span"), F.lit(None).cast("timestamp").alias("since")))
    routes = F.explode(F.array("route", F.lit(None).cast("string")))
    return (sketches.select("route", "sketch", F.inline(spans)).select("span", "since", "sketch", routes.alias("route"))
            .groupBy("span", "since", "route").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("speakers")))
