"""Event-time lateness of records relative to their log order.

A record is late when its create time is earlier than the latest create
time of any record at a lower offset in its partition. The latest earlier
time is a running maximum along each partition's offsets; instead of one
window per partition (one task per partition, however large), offsets are
cut into buckets: a running maximum inside each bucket (a bounded window)
is combined with the maximum of all earlier buckets, computed over a table
with one row per bucket. Copies of a record collapse first with partial
aggregation, so a record redelivered many times costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 18


def late_arrivals(records: DataFrame, scope: Sequence[str] = ("topic", "partition"),
                  position: str = "offset", time_col: str = "timestamp",
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Late records, one row per (partition, offset): their time, the latest
    time seen at lower offsets, the lateness in microseconds and the number
    of copies delivered. Records sharing a partition and offset must be
    copies with one time."""
    if bucket_width < 1:
        raise ValueError("bucket_width must be positive")
    scope = list(scope)
    at = (records.groupBy(*scope, position)
          .agg(F.max(time_col).alias("_t"), F.count(F.lit(1)).alias("copies"))
          .withColumn("_bucket", F.floor(F.col(position) / F.lit(bucket_width)).cast("long")))
    within = (Window.partitionBy(*scope, "_bucket").orderBy(position)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (Window.partitionBy(*scope).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    buckets = (at.groupBy(*scope, "_bucket").agg(F.max("_t").alias("_bmax"))
               .withColumn("_before", F.max("_bmax").over(earlier))
               .drop("_bmax"))
    latest = F.greatest(F.col("_in_bucket"), F.col("_before"))
    return (at.withColumn("_in_bucket", F.max("_t").over(within))
            .join(buckets, [*scope, "_bucket"])
            .withColumn("latest_before", latest)
            .filter(F.col("_t") < F.col("latest_before"))
            .select(*scope, position, F.col("_t").alias(time_col), "latest_before",
                    (F.unix_micros("latest_before") - F.unix_micros("_t")).alias("lateness_us"),
                    "copies"))
