"""Structured Streaming forms of the stages: restartable, checkpointed queries."""

from routeflow.streaming.derived import read_derived_logs, start_derived_stage
from routeflow.streaming.kafka_stages import (
    kafka_branch_rows,
    kafka_filter_rows,
    read_folder_topics,
    start_folder_stages,
    start_kafka_stages,
)
from routeflow.streaming.landing import start_routed_files_stream, start_upsert_stream
from routeflow.streaming.stages import (
    StageLayout,
    TwoStagePipeline,
    branch_stage_frame,
    filter_stage_frame,
    observed_counts,
    start_audit_stream,
    start_branch_stage,
    start_filter_stage,
    stream_pipeline,
)

__all__ = [
    "StageLayout", "TwoStagePipeline", "stream_pipeline", "observed_counts", "start_audit_stream", "filter_stage_frame", "branch_stage_frame",
    "start_filter_stage", "start_branch_stage", "start_derived_stage", "read_derived_logs", "start_upsert_stream",
    "start_routed_files_stream", "kafka_filter_rows", "kafka_branch_rows",
    "start_kafka_stages", "start_folder_stages", "read_folder_topics",
]
