"""Readers for the record tables kept as Parquet in one folder.

Each table is a Parquet file or folder named ``<name>.parquet`` under a root.
Batch reads let Catalyst prune columns and push filters into the scan.
Streaming reads list files of the table with a declared schema, from the
first file, so that a restart resumes from the checkpointed file list.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routeflow.schemas import (
    COMMIT_SCHEMA,
    KAFKA_RECORD_SCHEMA,
    LANDED_RECORD_SCHEMA,
    PLAIN_MESSAGE_SCHEMA,
    ROUTE_RULE_SCHEMA,
)
from routeflow.session import join_path, local_path

TOPIC_RECORDS = "topic_records"
LANDED_RECORDS = "landed_records"
PLAIN_MESSAGES = "plain_messages"
STAGE_OFFSETS = "stage_offsets"
STAGE_CHECKPOINTS = "stage_checkpoints"
ROUTE_RULES = "route_rules"

# Files per micro-batch for streams that cache each batch; with 128 MB files
# a batch stays near 128 GB spread over the cluster, however large the backlog.
BATCH_FILES = 1024

DECLARED = {
    TOPIC_RECORDS: KAFKA_RECORD_SCHEMA,
    LANDED_RECORDS: LANDED_RECORD_SCHEMA,
    PLAIN_MESSAGES: PLAIN_MESSAGE_SCHEMA,
    STAGE_OFFSETS: COMMIT_SCHEMA,
    ROUTE_RULES: ROUTE_RULE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root``."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None,
                 single_file: bool | None = None) -> DataFrame:
    """Streaming read of table ``name`` under ``root`` with a declared schema.

    A table kept as a folder of part files (the usual layout on a cluster)
    is watched directly, so files added to it are picked up. A table kept as
    one Parquet file beside other tables is read by watching ``root`` and
    keeping only files named like the table. ``single_file=None`` tells the
    two apart on local paths and assumes a folder elsewhere.
    """
    schema = schema or DECLARED[name]
    path = table_path(root, name)
    if single_file is None:
        local = local_path(path)
        single_file = local is not None and os.path.isfile(local)
    if not single_file:
        return stream_folder(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.option("pathGlobFilter", f"{name}.parquet")
            .option("recursiveFileLookup", "false")
            .parquet(root))


def stream_folder(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every Parquet file in a folder, e.g. a sink's output."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
