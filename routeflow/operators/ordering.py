"""Numbering records in order within groups that may be arbitrarily large.

A plain ``row_number`` over ``partitionBy(group)`` sends each group to one
task, so a hot partition of the input topic, or one record redelivered a
great many times, would land on a single executor. Here:

1. Copies of a record, which share its group and order value, collapse by
   partial aggregation into one row with their count. This is the only time
   the payload is shuffled.
2. Positions come from a narrow table of (group, order value, copies): each
   group is cut into buckets of consecutive order values, a running sum of
   copies inside a bucket (a bounded window) gives each record's place in its
   bucket, and bucket totals summed over a table with one row per bucket give
   each bucket's start.
3. Each record joins its first position and emits one row per copy. A record
   with very many copies is first cut into runs that are dealt to all tasks.

Everything is keyed by the data itself, so it does not matter how the input is
split or whether the split changes while a query runs. Keys are flat, non-null
stand-ins (value or a type default, plus an is-null flag), which keep null
groups exact and sort faster than a struct key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_WIDTH = 1 << 18
DEFAULT_RUN = 1 << 16
_NULL_BUCKET = -(1 << 62) - 1

_DEFAULTS = {
    T.StringType: "", T.BinaryType: bytearray(), T.BooleanType: False,
    T.ByteType: 0, T.ShortType: 0, T.IntegerType: 0, T.LongType: 0,
    T.FloatType: 0.0, T.DoubleType: 0.0,
}


def _stand_ins(df: DataFrame, c: str, i: int) -> tuple[list[Column], list[str]]:
    """Non-null columns that identify the values of ``c``, nulls included."""
    dtype = df.schema[c].dataType
    default = _DEFAULTS.get(type(dtype))
    if default is None:
        return [F.struct(F.col(c)).alias(f"_k{i}")], [f"_k{i}"]
    return ([F.coalesce(F.col(c), F.lit(default).cast(dtype)).alias(f"_k{i}"),
             F.col(c).isNull().alias(f"_z{i}")], [f"_k{i}", f"_z{i}"])


def number_in_order(df: DataFrame, group_cols: Sequence[str], order_col: str,
                    pos_col: str = "pos", bucket_width: int = DEFAULT_BUCKET_WIDTH,
                    run: int = DEFAULT_RUN) -> DataFrame:
    """Add ``pos``, the 1-based place of each row within its group by
    ``order_col`` ascending (nulls first); numbers run without gaps from 1 to
    the group's size.

    ``order_col`` must be an integral column. Rows that share the group and
    order value must be identical copies, as records sharing a topic
    partition and offset are; they take consecutive places. More than ``run``
    copies of one record are spread over tasks.
    """
    if bucket_width < 2 or run < 1:
        raise ValueError("bucket_width must be at least 2 and run at least 1")
    group_exprs, group_keys = [], []
    for i, c in enumerate(group_cols):
        exprs, names = _stand_ins(df, c, i)
        group_exprs += exprs
        group_keys += names
    order = F.col(order_col).cast("long")
    order_exprs = [F.coalesce(order, F.lit(0)).alias("_ko"), order.isNull().alias("_zo")]
    keys = [*group_keys, "_ko", "_zo"]
    keyed = df.select("*", *group_exprs, *order_exprs)
    records = keyed.groupBy(*keys).agg(*[F.first(c).alias(c) for c in df.columns])

    bucket = F.when(F.col("_zo"), F.lit(_NULL_BUCKET)) \
        .otherwise(F.floor(F.col("_ko") / F.lit(bucket_width))).cast("long")
    counts = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_bucket", bucket))
    in_bucket = (Window.partitionBy(*group_keys, "_bucket").orderBy(F.col("_zo").desc(), "_ko")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = counts.withColumn("_end", F.sum("_copies").over(in_bucket))
    before = (Window.partitionBy(*group_keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (counts.groupBy(*group_keys, "_bucket").agg(F.sum("_copies").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .drop("_n"))
    firsts = (ends.join(starts, [*group_keys, "_bucket"])
              .select(*keys, "_copies", (F.col("_start") + F.col("_end") - F.col("_copies") + 1).alias("_first")))

    placed = records.join(firsts, keys)
    last = F.col("_first") + F.col("_copies") - 1
    few = placed.where(F.col("_copies") <= run).select(*df.columns, "_first", last.alias("_last"))
    runs = (placed.where(F.col("_copies") > run)
            .select(*df.columns, last.alias("_last"), F.explode(F.sequence(F.col("_first"), last, F.lit(run).cast("long"))).alias("_first"))
            .repartition("_first")
            .select(*df.columns, "_first", F.least("_last", F.col("_first") + run - 1).alias("_last")))
    return few.unionByName(runs).select(*df.columns, F.explode(F.sequence("_first", "_last")).alias(pos_col))
