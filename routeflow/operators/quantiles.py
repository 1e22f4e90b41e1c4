"""Exact quantiles of groups that may be arbitrarily large.

Values are cut into ranges of fixed width. Equal values collapse first by
partial aggregation; running counts inside each range, and the totals of lower
ranges, give every value its rank. No group is sorted in one task, and no group's
values are held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the ranges: for microseconds, a little over a minute.
RANGE_BITS = 26


def exact_quantile(df: DataFrame, scope: Sequence[str], value: str, percent: int,
                   range_bits: int = RANGE_BITS) -> DataFrame:
    """``exact_quantiles`` for one ``percent``, in column ``quantile``."""
    return exact_quantiles(df, scope, value, [percent], range_bits).withColumnRenamed(f"p{percent}", "quantile")


def exact_quantiles(df: DataFrame, scope: Sequence[str], value: str, percents: Sequence[int],
                    range_bits: int = RANGE_BITS) -> DataFrame:
    """For each group, ``n`` values, their ``total``, the ``highest`` and for each
    percent a column such as ``p95``: the smallest value that at least so many in a
    hundred do not exceed. ``value`` must be integral; nulls do not count."""
    scope = list(scope)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*scope, F.col(value).cast("bigint").alias("_value"))
              .agg(F.count("*").alias("_n")).withColumn("_range", F.shiftright("_value", range_bits)))
    lower = Window.partitionBy(*scope).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*scope)
    exact = F.col("_value").cast("decimal(20,0)") * F.col("_n")  # a sum may not fit in 64 bits
    ranges = (counts.groupBy(*scope, "_range")
              .agg(F.sum("_n").alias("_held"), F.sum(exact).alias("_sum"), F.max("_value").alias("_max"))
              .select(*scope, "_range", "_held", F.coalesce(F.sum("_held").over(lower), F.lit(0)).alias("_below"),
                      F.sum("_held").over(group).alias("n"), F.sum("_sum").over(group).alias("total"),
                      F.max("_max").over(group).alias("highest")))
    percent = F.col("_percent")
    wanted = (ranges.withColumn("_percent", F.explode(F.array(*map(F.lit, percents))))
              .where((F.col("_below") * 100 < F.col("n") * percent)
                     & ((F.col("_below") + F.col("_held")) * 100 >= F.col("n") * percent)))
    up_to = Window.partitionBy(*scope, "_range", "_percent").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    reached = (F.col("_below") + F.col("_upto")) * 100 >= F.col("n") * percent
    return (counts.join(wanted, [*scope, "_range"]).withColumn("_upto", F.sum("_n").over(up_to)).where(reached)
            .groupBy(*scope, "n", "total", "highest")
            .agg(*[F.min(F.when(percent == p, F.col("_value"))).alias(f"p{p}") for p in percents]))
