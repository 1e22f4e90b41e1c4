"""Landing records exactly once: dedupe retried files, upsert by record key.

Retried writers and redelivering consumers put the same record down more
than once. Both operators here resolve copies with a shuffle on the record's
own key (partition and offset), which spreads evenly even when one message
key or one topic partition is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StringType, StructType

from routeflow.sources.sinks import read_log_if_any

LANDING_COL = "landing"


def first_landed_copy(df: DataFrame, key_cols: Sequence[str] = ("src_partition", "seq"),
                      order_cols: Sequence[str] = ("landed_at", "file_name")) -> DataFrame:
    """One row per record key: the copy that landed first, the smaller file
    name (binary order) among ties. ``min_by`` aggregates partially on every
    task, so only one candidate per key and task crosses the shuffle."""
    best = F.min_by(F.struct(*df.columns), F.struct(*order_cols))
    return df.groupBy(*key_cols).agg(best.alias("_copy")).select("_copy.*")


def _read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    return read_log_if_any(spark, path, StructType(list(schema.fields) + [StructField(LANDING_COL, StringType())]))


def merge_new_records(spark: SparkSession, batch: DataFrame, path: str, label: str,
                      schema: StructType,
                      key_cols: Sequence[str] = ("topic", "partition", "offset")) -> None:
    """Insert into the table at ``path`` the records of ``batch`` whose key it
    does not hold yet; present records are neither added again nor changed.

    New rows are appended under ``landing=<label>``; nothing is ever
    rewritten or removed. Everything the table holds, including what a failed
    earlier attempt of the same batch managed to commit, decides what is new,
    so repeating a batch adds only what is still missing. Only the keys of the
    existing records are read.
    """
    batch = batch.select(*[f.name for f in schema.fields]).dropDuplicates(list(key_cols))
    existing = _read_existing(spark, path, schema)
    new = batch
    if existing is not None:
        new = batch.join(existing.select(*key_cols), list(key_cols), "left_anti")
    (new.withColumn(LANDING_COL, F.lit(label))
        .sortWithinPartitions(*key_cols)
        .write.mode("append")
        .partitionBy(LANDING_COL)
        .parquet(path))


def read_landed_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The landed table without its bookkeeping column."""
    existing = _read_existing(spark, path, schema)
    if existing is None:
        return spark.createDataFrame([], schema)
    return existing.drop(LANDING_COL)


def delivery_counts(records: DataFrame, scope: Sequence[str] = ("topic", "partition"),
                    position: str = "offset") -> DataFrame:
    """How at-least-once delivery duplicated a topic, per partition.

    ``records`` input rows; ``distinct_offsets`` records; ``redelivered_copies``
    extra copies of a record at the same offset; ``producer_retries`` records
    whose key and value bytes equal those of the record at the previous
    offset, the trace a retried send leaves. Copies collapse in one shuffle
    on (partition, offset); the previous record is found by an equi-join on
    offset + 1; both keys spread evenly however hot a message key is. Keys and
    values are compared by a 128-bit digest taken in the scan, so they are never
    shuffled.
    """
    scope = list(scope)
    content = [F.col("key"), F.col("key").isNull(), F.col("value"), F.col("value").isNull()]
    digests = [F.xxhash64(*content), F.xxhash64(F.lit(1), *content)]
    records_at = (records.groupBy(*scope, position)
                  .agg(F.count(F.lit(1)).alias("copies"),
                       *[F.first(d).alias(f"digest{i}") for i, d in enumerate(digests)]))
    previous = records_at.select(*scope, (F.col(position) + 1).alias(position), F.lit(True).alias("_prev"),
                                 F.col("digest0").alias("_prev0"), F.col("digest1").alias("_prev1"))
    linked = records_at.join(previous, [*scope, position], "left")
    retry = (F.col("_prev").isNotNull() & (F.col("digest0") == F.col("_prev0"))
             & (F.col("digest1") == F.col("_prev1")))
    return (linked.groupBy(*scope)
            .agg(F.sum("copies").alias("records"),
                 F.count(F.lit(1)).alias("distinct_offsets"),
                 F.sum(F.col("copies") - 1).alias("redelivered_copies"),
                 F.count_if(retry).alias("producer_retries")))
