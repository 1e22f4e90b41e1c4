"""Sessions: runs of one speaker's records without a long pause.

A part of a session (its first and last time and its number of records) can be
joined with any other part, in any order. Parts that start within less than one
pause of each other belong together, so they are first added up by pause-long
slices of time, with partial aggregation. What is left of a speaker grows with
the time they were active, not with their records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pause_slice(started: Column, pause_seconds: int) -> Column:
    """The number of the slice of time that holds ``started``."""
    return F.floor(F.unix_micros(started) / F.lit(pause_seconds * 1_000_000)).cast("bigint")


def merge_sessions(parts: DataFrame, pause_seconds: int = 1800, speaker: str = "speaker") -> DataFrame:
    """Sessions (``speaker``, ``started``, ``ended``, ``records``) from their
    parts, rows of the same columns; single records are parts as well. Records
    ``pause_seconds`` apart or more are in different sessions."""
    sums = [F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("records").alias("records")]
    slices = parts.groupBy(speaker, pause_slice(F.col("started"), pause_seconds).alias("_slice")).agg(*sums)
    own = Window.partitionBy(speaker).orderBy("_slice")
    heard = F.max("ended").over(own.rowsBetween(Window.unboundedPreceding, -1))
    opens = heard.isNull() | (F.unix_micros("started") - F.unix_micros(heard) >= pause_seconds * 1_000_000)
    opened = F.max(F.when(F.col("_opens"), F.col("_slice"))).over(own.rowsBetween(Window.unboundedPreceding, 0))
    return (slices.withColumn("_opens", opens).withColumn("_session", opened)
            .groupBy(speaker, "_session").agg(*sums).drop("_session"))
