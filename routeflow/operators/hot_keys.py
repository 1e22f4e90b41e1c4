"""Keys that hold more than a given share of their partition's records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def hot_keys(records: DataFrame, percent: int = 1) -> DataFrame:
    """Keys with more than ``percent`` in a hundred of the records of a
    partition, with their ``records`` and ``share``.

    Rows with one topic, partition and offset are copies and count once. A null
    key has no row but counts in its partition. Copies collapse by offset, which
    spreads a hot key over all tasks; its count is then built from partial ones.
    """
    once = records.groupBy(*PARTITION, "offset").agg(F.first("key").alias("key"))
    counts = once.groupBy(*PARTITION, "key").agg(F.count("*").alias("records"))
    totals = counts.groupBy(*PARTITION).agg(F.sum("records").alias("total"))
    return (counts.where(F.col("key").isNotNull()).join(totals, PARTITION)
            .where(F.col("records") * 100 > F.col("total") * percent)
            .select(*PARTITION, "key", "records", (F.col("records") / F.col("total")).alias("share")))
