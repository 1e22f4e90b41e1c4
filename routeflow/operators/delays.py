"""How long records wait for a consumer group's commits to cover them.

A commit covers every offset below it, so of a group's history only the commits
that reach further than all before them matter, and each of these is the first
to cover one range of offsets. Records meet these ranges in an as-of join:
offsets are cut into slices and each range is listed once for every slice that
it touches, so even one large partition is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeflow.operators.quantiles import exact_quantile

PARTITION = ["topic", "partition"]
SLICE_OFFSETS = 1 << 18


def covered_ranges(commits: DataFrame) -> DataFrame:
    """For each group and partition, the ranges of offsets (``first_offset``,
    ``end_offset`` exclusive) first covered at ``covered_at``. Repeated commits
    and commits that move back add no range; a null ``first_offset`` means from
    the beginning."""
    scope = ["group_id", *PARTITION]
    steps = commits.groupBy(*scope, "committed_at").agg(F.max("committed_offset").alias("end_offset"))
    before = Window.partitionBy(*scope).orderBy("committed_at").rowsBetween(Window.unboundedPreceding, -1)
    return (steps.withColumn("first_offset", F.max("end_offset").over(before))
            .where(F.col("first_offset").isNull() | (F.col("end_offset") > F.col("first_offset")))
            .select(*scope, "first_offset", "end_offset", F.col("committed_at").alias("covered_at")))


def commit_delays(records: DataFrame, commits: DataFrame, slice_offsets: int = SLICE_OFFSETS) -> DataFrame:
    """One row for every group of the commits and partition of the records.

    ``covered`` counts the records that some commit of the group covers,
    ``waiting`` the others. ``avg_seconds``, ``p95_seconds`` and ``max_seconds``
    tell how long after a record's timestamp the first such commit came; they are
    negative where clocks differ and null where nothing is covered. Rows with one
    topic, partition and offset are copies and count once.
    """
    def slice_of(offset):
        return F.floor(offset / F.lit(slice_offsets)).cast("bigint")

    once = records.groupBy(*PARTITION, "offset").agg(F.min("timestamp").alias("timestamp"))
    extents = (records.groupBy(*PARTITION)
               .agg(F.min("offset").alias("lowest"), F.max("offset").alias("highest")))
    totals = once.groupBy(*PARTITION).agg(F.count("*").alias("records"))
    # ranges are cut to the offsets that exist before they are listed by slice
    ranges = (covered_ranges(commits).join(extents, PARTITION)
              .withColumn("first_offset", F.greatest("first_offset", "lowest"))
              .withColumn("end_offset", F.least("end_offset", F.col("highest") + 1))
              .where(F.col("first_offset") < F.col("end_offset"))
              .select("group_id", *PARTITION, "first_offset", "end_offset", "covered_at",
                      F.explode(F.sequence(slice_of(F.col("first_offset")), slice_of(F.col("end_offset") - 1))).alias("slice")))
    delays = (once.withColumn("slice", slice_of(F.col("offset"))).join(ranges, [*PARTITION, "slice"])
              .where((F.col("offset") >= F.col("first_offset")) & (F.col("offset") < F.col("end_offset")))
              .select("group_id", *PARTITION, (F.unix_micros("covered_at") - F.unix_micros("timestamp")).alias("delay")))
    scope = ["group_id", *PARTITION]
    described = exact_quantile(delays, scope, "delay", 95)
    grid = commits.select("group_id").distinct().crossJoin(totals)  # the report's own rows
    covered = F.coalesce("n", F.lit(0))
    return grid.join(described, scope, "left").select(
        *scope, covered.alias("covered"), (F.col("records") - covered).alias("waiting"),
        (F.col("total").cast("double") / F.col("n") / 1e6).alias("avg_seconds"),
        (F.col("quantile") / 1e6).alias("p95_seconds"), (F.col("highest") / 1e6).alias("max_seconds"))
