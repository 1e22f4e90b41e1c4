"""Stages behind the branch stage: continuous logs derived from the branch logs.

Each is a streaming query of its own over the branch logs, with its own sink,
stage id and checkpoint, so each resumes where it stopped, whatever the others do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routeflow.functions.text import space_words
from routeflow.operators.reshape import flat_map_values, rekey
from routeflow.schemas import DECODED_RECORD_SCHEMA, ROUTED_RECORD_SCHEMA
from routeflow.session import join_path, make_folder
from routeflow.sources.sinks import read_log, record_stream_writer, with_trigger
from routeflow.sources.tables import BATCH_FILES, stream_folder
from routeflow.streaming.stages import StageLayout

DERIVED_LOG_SCHEMA = T.StructType([DECODED_RECORD_SCHEMA[c] for c in ("partition", "offset", "timestamp")]
                                  + [T.StructField("pos", T.IntegerType())]
                                  + [DECODED_RECORD_SCHEMA[c] for c in ("key", "value")])


def _whole(records: DataFrame) -> DataFrame:
    return records.withColumn("pos", F.lit(None).cast("int"))


# What each derived log holds of the branch logs' records: all of them in one
# log, the same keyed by their route, and one record per word of each value.
DERIVED_LOGS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "merged": _whole,
    "rekeyed": lambda records: _whole(rekey(records, F.col("route"))),
    "words": lambda records: flat_map_values(records, space_words("value")),
}


def derived_log(layout: StageLayout, log: str) -> str:
    return join_path(layout.root, "derived", log)


def start_derived_stage(spark: SparkSession, layout: StageLayout, log: str, trigger: str | None = None,
                        max_files_per_trigger: int | None = BATCH_FILES) -> StreamingQuery:
    """Start the stage that keeps the derived log ``log`` up to date."""
    make_folder(spark, layout.branches)
    branches = stream_folder(spark, layout.branches, ROUTED_RECORD_SCHEMA, max_files_per_trigger)
    stage_id = f"{layout.app_id}_{log}"
    rows = DERIVED_LOGS[log](branches).select(*DERIVED_LOG_SCHEMA.fieldNames())
    writer = record_stream_writer(rows, derived_log(layout, log), layout.checkpoint(stage_id), stage_id)
    return with_trigger(writer, trigger).start()


def read_derived_logs(spark: SparkSession, layout: StageLayout) -> DataFrame:
    """The records of every derived log, labelled by log."""
    labelled = [read_log(spark, derived_log(layout, log), DERIVED_LOG_SCHEMA).select(F.lit(log).alias("log"), "*")
                for log in DERIVED_LOGS]
    out = labelled[0]
    for other in labelled[1:]:
        out = out.unionByName(other)
    return out
