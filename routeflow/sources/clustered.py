"""Logs clustered by key, from which the records of given keys can be erased.

A key's records lie in one shard of each log, so an erasure reads and replaces
only the shards that hold the keys; all other files stay as they are. Within a
shard, records are dealt out by offset, so a hot key is written by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from routeflow.session import join_path, new_run_dir

SHARDS = 64
SLICE_OFFSETS = 1 << 16


def shard_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARDS)).cast("int")


class ClusteredLogs:
    """Logs in a new folder of their own. Records are only ever erased from what
    this object has written; to erase from an older log, write it here, switch
    its readers over and drop the old one."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)
        self.schema: StructType | None = None

    def write(self, records: DataFrame) -> None:
        """Append records; their column ``log`` names the log, ``key`` may be null."""
        self.schema = records.schema
        (records.withColumn("shard", shard_of(F.col("key")))
         .repartition("log", "shard", F.floor(F.col("offset") / SLICE_OFFSETS))
         .write.mode("append").partitionBy("log", "shard").parquet(self.path))

    def read(self) -> DataFrame:
        """Every record left in the logs."""
        return self._stored().select(*self.schema.names)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema.fields, StructField("shard", StringType())])).parquet(self.path)

    def erase(self, keys: Sequence[str]) -> None:
        """Remove the records whose key equals one of ``keys`` exactly. No file
        with such a record is left. Keys without records change nothing."""
        names = self.spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], "key string")
        shards = [str(r[0]) for r in names.select(shard_of(F.col("key"))).distinct().collect()]
        near = self._stored().where(F.col("shard").isin(shards))
        # at most one row for each log and shard
        touched = {(r.log, r.shard) for r in near.join(names, "key", "left_semi").select("log", "shard").distinct().collect()}
        if not touched:
            return
        held = F.concat_ws("/", "log", "shard").isin([f"{log}/{shard}" for log, shard in touched])
        kept = near.where(held).join(names, "key", "left_anti").select(*self.schema.names, "shard")
        left = {(r.log, r.shard) for r in kept.select("log", "shard").distinct().collect()}
        (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log", "shard").parquet(self.path))
        empty = self.spark.createDataFrame([], StructType([f for f in self.schema.fields if f.name != "log"]))
        for log, shard in sorted(touched - left):  # nothing was written over these
            empty.write.mode("overwrite").parquet(join_path(self.path, f"log={log}", f"shard={shard}"))
