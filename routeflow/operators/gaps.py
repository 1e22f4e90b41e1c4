"""Which offsets a partition holds and which are missing.

Offsets are cut into slices, so that a partition of any size is spread over all
tasks. Each offset is compared with the one before it in its slice; the first of
a slice with the last of the slices before, from a table with one row a slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_OFFSETS = 1 << 18


def offset_ranges(records: DataFrame, scope: Sequence[str] = ("topic", "partition"), position: str = "offset",
                  slice_offsets: int = SLICE_OFFSETS) -> DataFrame:
    """The longest ranges of offsets that are wholly present (``held``) or
    wholly absent (``missing``), from each partition's smallest offset to its
    largest: ``first_offset``, ``last_offset`` (included), ``state`` and
    ``records``, the rows in the range, copies each time."""
    scope = list(scope)
    held = (records.groupBy(*scope, F.col(position).cast("bigint").alias("_at")).agg(F.count("*").alias("_n"))
            .withColumn("_slice", F.floor(F.col("_at") / F.lit(slice_offsets)).cast("bigint")))
    earlier = Window.partitionBy(*scope).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (held.groupBy(*scope, "_slice").agg(F.max("_at").alias("_end"))
            .select(*scope, "_slice", F.max("_end").over(earlier).alias("_end_before")))
    inside = Window.partitionBy(*scope, "_slice").orderBy("_at")
    linked = (held.withColumn("_prior", F.lag("_at").over(inside)).join(ends, [*scope, "_slice"])
              .withColumn("_prior", F.coalesce("_prior", "_end_before")))
    opens = F.col("_prior").isNull() | (F.col("_prior") < F.col("_at") - 1)
    # an offset belongs to the range opened last; before the first opening of a slice, to that of an earlier slice
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    placed = linked.withColumn("_opened", F.max(F.when(opens, F.col("_at"))).over(so_far))
    slices = (placed.groupBy(*scope, "_slice").agg(F.max("_opened").alias("_last_opened"))
              .select(*scope, "_slice", F.max("_last_opened").over(earlier).alias("_opened_before")))
    runs = (placed.join(slices, [*scope, "_slice"])
            .groupBy(*scope, F.coalesce("_opened", "_opened_before").alias("first_offset"))
            .agg(F.max("_at").alias("last_offset"), F.sum("_n").alias("records"),
                 F.max(F.when(F.col("_opened") == F.col("_at"), F.col("_prior"))).alias("_prior")))
    one = F.array(
        F.struct("first_offset", "last_offset", F.lit("held").alias("state"), "records"),
        F.struct((F.col("_prior") + 1).alias("first_offset"), (F.col("first_offset") - 1).alias("last_offset"),
                 F.lit("missing").alias("state"), F.lit(0).cast("bigint").alias("records")))
    return (runs.select(*scope, F.inline(F.filter(one, lambda r: r["first_offset"].isNotNull()))))
