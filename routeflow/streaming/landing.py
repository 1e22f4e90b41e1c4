"""Streams that land records: upsert decoded topic records exactly once,
route landed record files into one folder partitioned by route, and set
aside records a stage would fail on while routing the rest."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from routeflow.defaults import DEFAULT_ROUTES, FILTER_PREFIX
from routeflow.functions.routing import Routes, key_passes, route_of
from routeflow.functions.text import decode_utf8
from routeflow.operators.landing import merge_new_records
from routeflow.operators.outcomes import quarantine_reason
from routeflow.operators.stages import filter_and_branch
from routeflow.schemas import HEADERS_TYPE, ROUTED_RECORD_SCHEMA
from routeflow.sources.sinks import record_stream_writer, stream_name, with_trigger


def stream_label(checkpoint: str) -> str:
    """Stable name of a landing stream: the same checkpoint always gives the
    same label, so rows show which stream and batch landed them."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def start_upsert_stream(spark: SparkSession, records: DataFrame, table: str, checkpoint: str,
                        schema: StructType, key_cols=("topic", "partition", "offset"),
                        trigger: str | None = None, query_name: str = "land_once") -> StreamingQuery:
    """Merge each micro-batch of ``records`` into the table at ``table``.

    Each micro-batch is deduplicated on the record key and anti-joined with
    what the table already holds, then appended; a replayed micro-batch adds
    only what its failed attempt did not commit.
    """
    label = stream_label(checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_new_records(spark, batch, table, f"{label}-{batch_id:012d}", schema, key_cols)

    writer = (records.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint)
              .queryName(stream_name(query_name, checkpoint)))
    return with_trigger(writer, trigger).start()


def start_routed_files_stream(records: DataFrame, out: str, checkpoint: str,
                              prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                              trigger: str | None = None,
                              query_name: str = "route_landed_files") -> StreamingQuery:
    """Filter and branch a stream of decoded records into one folder
    partitioned by route, in a single write per micro-batch."""
    routed = filter_and_branch(records, prefix=prefix, routes=routes)
    writer = record_stream_writer(routed, out, checkpoint, query_name, partition_by=("route",))
    return with_trigger(writer, trigger).start()


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# One validated record: quarantined ones keep their raw bytes and reason,
# routed ones their decoded text and route; ``kind`` is the folder partition.
VALIDATED_SCHEMA = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("raw_key", T.BinaryType()),
    T.StructField("raw_value", T.BinaryType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("headers", HEADERS_TYPE),
    T.StructField("kind", T.StringType()),
])


def validated_rows(raw: DataFrame, prefix: str = FILTER_PREFIX,
                   routes: Routes = DEFAULT_ROUTES) -> DataFrame:
    """Each raw record as at most one validated row: ``quarantine`` with its
    reason and raw bytes, or ``routed`` with its route and decoded text;
    records the stages drop or leave unmatched give no row."""
    route = route_of("value", routes, encoded=True)
    kind = (F.when(quarantine_reason("key", "value", prefix).isNotNull(), F.lit("quarantine"))
            .when(key_passes("key", prefix, encoded=True) & route.isNotNull(), F.lit("routed")))
    labelled = raw.select("*", kind.alias("kind"),
                          quarantine_reason("key", "value", prefix).alias("reason"),
                          route.alias("_route"))
    held = F.col("kind") == F.lit("quarantine")
    return (labelled.filter(F.col("kind").isNotNull())
            .select(F.col("reason"), F.when(~held, F.col("_route")).alias("route"),
                    "topic", "partition", "offset", "timestamp",
                    F.when(held, F.col("key")).alias("raw_key"),
                    F.when(held, F.col("value")).alias("raw_value"),
                    F.when(~held, decode_utf8("key")).alias("key"),
                    F.when(~held, decode_utf8("value")).alias("value"),
                    "headers", "kind"))


def start_quarantine_stream(raw: DataFrame, out: str, checkpoint: str,
                            prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                            trigger: str | None = None,
                            query_name: str = "quarantine") -> StreamingQuery:
    """Validate raw records and keep routing the valid ones, in one write.

    Quarantined records (with their reason and raw bytes) and routed records
    (with their route and text) are rows of one file sink, partitioned by
    ``kind``: one scan, no cached batch, and the sink's commit log makes each
    micro-batch appear exactly once, so a replay neither adds nor removes
    anything.
    """
    rows = validated_rows(raw, prefix, routes)
    writer = record_stream_writer(rows, out, checkpoint, query_name, partition_by=("kind",))
    return with_trigger(writer, trigger).start()


def _validated(spark: SparkSession, out: str, kind: str) -> DataFrame:
    return spark.read.schema(VALIDATED_SCHEMA).parquet(out).filter(F.col("kind") == F.lit(kind))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined records written by ``start_quarantine_stream``."""
    return _validated(spark, out, "quarantine").select(
        "reason", "topic", "partition", "offset",
        F.col("raw_key").alias("key"), F.col("raw_value").alias("value"))


def read_quarantine_routed(spark: SparkSession, out: str) -> DataFrame:
    """The routed records written by ``start_quarantine_stream``."""
    return _validated(spark, out, "routed").select(*ROUTED_RECORD_SCHEMA.fieldNames())
