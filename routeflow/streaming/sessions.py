"""Speakers' sessions, kept up to date by a stream.

The stream remembers which records it has counted, in checkpointed state spread
evenly by their place in the topic, and appends parts of sessions to a log. A
part joins the session it belongs to when the log is read, so a record counts in
its own time however late it comes, sessions that it touches are extended or
joined, and a restarted stream goes on with every open session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routeflow.defaults import FILTER_PREFIX
from routeflow.operators.sessions import merge_sessions, pause_slice
from routeflow.operators.stages import decode_records, filter_by_key
from routeflow.session import join_path
from routeflow.sources.sinks import read_log, record_stream_writer, with_trigger

PAUSE_SECONDS = 1800

SESSION_SCHEMA = T.StructType([
    T.StructField("speaker", T.StringType()),
    T.StructField("started", T.TimestampType()),
    T.StructField("ended", T.TimestampType()),
    T.StructField("records", T.LongType()),
])


def session_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each batch added up by speaker and slice of time."""
    for batch in batches:
        told = pa.Table.from_batches([batch]).group_by(["speaker", "slice"]).aggregate(
            [("timestamp", "min"), ("timestamp", "max"), ("timestamp", "count")])
        yield from (told.select(["speaker", "timestamp_min", "timestamp_max", "timestamp_count"])
                    .rename_columns(SESSION_SCHEMA.names).combine_chunks().to_batches())


def start_session_stream(raw: DataFrame, root: str, prefix: str = FILTER_PREFIX, pause_seconds: int = PAUSE_SECONDS,
                         trigger: str | None = None) -> StreamingQuery:
    """Add the records of a stream that pass the key filter to the session log
    under ``root``. A record delivered again, now or in a later run, adds nothing."""
    kept = decode_records(filter_by_key(raw, prefix=prefix, encoded=True), ["key"])
    once = (kept.select("topic", "partition", "offset", "timestamp", F.col("key").alias("speaker"))
            .dropDuplicates(["topic", "partition", "offset"]))
    sliced = once.select("speaker", "timestamp", pause_slice(F.col("timestamp"), pause_seconds).alias("slice"))
    parts = sliced.repartition("speaker", "slice").mapInArrow(session_parts, SESSION_SCHEMA)
    writer = record_stream_writer(parts, join_path(root, "session_parts"), join_path(root, "checkpoint"), "sessions")
    return with_trigger(writer, trigger).start()


def read_sessions(spark: SparkSession, root: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """The sessions known so far, open ones included."""
    return merge_sessions(read_log(spark, join_path(root, "session_parts"), SESSION_SCHEMA), pause_seconds)
