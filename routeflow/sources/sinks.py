"""Sinks: append records to a log folder, fan branches out in one write.

A log folder is Parquet. Streaming writes go through the file sink, whose
commit log under ``_spark_metadata`` makes each micro-batch appear exactly
once; readers must read the folder's root so that they honour that log.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from routeflow.session import new_run_dir


def stream_name(name: str, checkpoint: str) -> str:
    """Query name for a stream: ``name`` plus a tag of its checkpoint folder,
    the same on every restart of one deployment and distinct between
    deployments that run side by side in one session."""
    return f"{name}-{hashlib.sha1(checkpoint.encode('utf-8')).hexdigest()[:8]}"


def write_records(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append every record of a batch frame, unchanged, to the log at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_log_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """The folder for one batch run's output: ``out``, which must not hold
    anything yet, or a fresh folder of ``job``. A batch job writes its whole
    result, so writing into an earlier run's log would double it."""
    if out is None:
        return new_run_dir(spark, job)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and len(files.listStatus(path)):
        raise FileExistsError(f"{out} already holds data; name a new folder")
    return out


def record_stream_writer(df: DataFrame, path: str, checkpoint: str, query_name: str,
                         partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """Append writer of a streaming frame to the log at ``path``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path)
              .option("checkpointLocation", checkpoint)
              .queryName(stream_name(query_name, checkpoint)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available_now"`` drains what is there and stops; any other
    text is a processing-time interval such as ``"10 seconds"``."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_branches(df: DataFrame, path: str, route_col: str = "route",
                   checkpoint: str | None = None, query_name: str | None = None,
                   trigger: str | None = None) -> StreamingQuery | None:
    """Append each routed record to its branch's log with one write.

    The branch logs are the ``route=<name>`` folders of one sink, so a single
    scan feeds every branch, and a reader of one branch prunes the others.
    A streaming frame needs ``checkpoint`` and returns the started query.
    """
    if df.isStreaming:
        writer = record_stream_writer(df, path, checkpoint, query_name or "branches",
                                      partition_by=(route_col,))
        return with_trigger(writer, trigger).start()
    write_records(df, path, partition_by=(route_col,))
    return None


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a log folder's root with its declared schema.

    Partition columns in ``schema`` (such as ``route``) are read from the
    folder names.
    """
    return spark.read.schema(schema).parquet(path)


def read_log_if_any(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The same, or None where nothing has been written yet."""
    try:
        return read_log(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
