"""The filter and branch stages as restartable Structured Streaming queries.

Each stage is one streaming query with its own checkpoint folder named after
its stable stage id, so each resumes from its own read position after a stop
or a lost executor. The filter stage appends to a durable filtered log; the
branch stage reads that log as a stream and writes every branch with one
write, partitioned by route. File sinks commit each micro-batch exactly once.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeflow.defaults import (
    APPLICATION_ID,
    DEFAULT_ROUTES,
    FILTER_PREFIX,
    branch_stage_id,
    filter_stage_id,
)
from routeflow.functions.routing import Routes
from routeflow.functions.text import decode_utf8
from routeflow.operators.audit import tap_records
from routeflow.operators.stages import branch_by_value, decode_records, filter_by_key
from routeflow.schemas import DECODED_RECORD_SCHEMA, ROUTED_RECORD_SCHEMA
from routeflow.session import join_path, make_folder
from routeflow.sources.sinks import read_log, record_stream_writer, with_trigger
from routeflow.sources.tables import BATCH_FILES, stream_folder

DECODED_COLUMNS = [f.name for f in DECODED_RECORD_SCHEMA.fields]


def filter_stage_frame(raw: DataFrame, prefix: str = FILTER_PREFIX, on_null: str = "drop",
                       stage_id: str | None = None, routes: Routes = DEFAULT_ROUTES) -> DataFrame:
    """Decoded records the filter keeps, from Kafka-shaped raw records.

    With ``stage_id`` the stage's counters are observed under that name
    before the key test, so dropped records are counted too. The key test
    runs on the key's bytes; only kept records are decoded.
    """
    raw = raw.select(*DECODED_COLUMNS)
    if stage_id:
        raw = tap_records(raw, stage_id, prefix=prefix, routes=routes, encoded=True)
    return decode_records(filter_by_key(raw, prefix=prefix, on_null=on_null, encoded=True))


def branch_stage_frame(filtered: DataFrame, routes: Routes = DEFAULT_ROUTES,
                       on_null: str = "drop", stage_id: str | None = None,
                       prefix: str = FILTER_PREFIX) -> DataFrame:
    """Routed records from decoded records of the filtered log."""
    if stage_id:
        filtered = tap_records(filtered, stage_id, prefix=prefix, routes=routes)
    routed = branch_by_value(filtered, routes=routes, on_null=on_null)
    return routed.select("route", *DECODED_COLUMNS)


@dataclass(frozen=True)
class StageLayout:
    """Folders of one deployment: the filtered log, the branch logs and one
    checkpoint folder per stage id."""

    root: str
    app_id: str = APPLICATION_ID

    @property
    def filtered(self) -> str:
        return join_path(self.root, "filtered")

    @property
    def branches(self) -> str:
        return join_path(self.root, "branches")

    def checkpoint(self, stage_id: str) -> str:
        return join_path(self.root, "checkpoints", stage_id)

    def audit(self, stage: str) -> str:
        return join_path(self.root, "audit", stage)

    @property
    def filter_id(self) -> str:
        return filter_stage_id(self.app_id)

    @property
    def branch_id(self) -> str:
        return branch_stage_id(self.app_id)


def start_filter_stage(raw: DataFrame, layout: StageLayout, prefix: str = FILTER_PREFIX,
                       on_null: str = "drop", trigger: str | None = None,
                       routes: Routes = DEFAULT_ROUTES) -> StreamingQuery:
    """Start the filter stage over a streaming frame of raw records. Its
    counters foretell the branch stage, so they take that stage's ``routes``."""
    out = filter_stage_frame(raw, prefix, on_null, stage_id=layout.filter_id, routes=routes)
    writer = record_stream_writer(out, layout.filtered, layout.checkpoint(layout.filter_id),
                                  layout.filter_id)
    return with_trigger(writer, trigger).start()


def start_branch_stage(spark: SparkSession, layout: StageLayout, routes: Routes = DEFAULT_ROUTES,
                       on_null: str = "drop", trigger: str | None = None,
                       max_files_per_trigger: int | None = BATCH_FILES,
                       prefix: str = FILTER_PREFIX) -> StreamingQuery:
    """Start the branch stage over the filtered log, whose records passed the
    filter stage's ``prefix``.

    A filtered log that no batch has created yet is created empty, so
    the stage can start before the first record passes the filter.
    """
    make_folder(spark, layout.filtered)
    filtered = stream_folder(spark, layout.filtered, DECODED_RECORD_SCHEMA, max_files_per_trigger)
    out = branch_stage_frame(filtered, routes, on_null, stage_id=layout.branch_id, prefix=prefix)
    writer = record_stream_writer(out, layout.branches, layout.checkpoint(layout.branch_id),
                                  layout.branch_id, partition_by=("route",))
    return with_trigger(writer, trigger).start()


AUDIT_COLUMNS = ["stage", "partition", "offset", "key", "value"]


def start_audit_stream(records: DataFrame, stage: str, layout: StageLayout, encoded: bool = False,
                       trigger: str | None = None) -> StreamingQuery:
    """Write audit rows for every record entering ``stage`` as a side output.

    The audit is its own query over the stage's input, with its own
    checkpoint, so it never changes or slows the stage's own output.
    """
    key = decode_utf8("key") if encoded else F.col("key")
    value = decode_utf8("value") if encoded else F.col("value")
    rows = records.select(F.lit(stage).alias("stage"), "partition", "offset",
                          key.alias("key"), value.alias("value"))
    name = f"{layout.app_id}_{stage}_audit"
    writer = record_stream_writer(rows, layout.audit(stage), layout.checkpoint(name), name)
    return with_trigger(writer, trigger).start()


class TwoStagePipeline:
    """Filter and branch stages with a durable filtered log between them.

    ``start`` runs the filter stage first and starts the branch stage once
    the filtered log exists; ``stop`` stops the branch stage first, so no
    stage reads from a stopped producer. Constructing a pipeline again on the
    same layout resumes both stages from their checkpoints. With ``audit``
    each stage also gets an audit side output of every record entering it.
    """

    def __init__(self, spark: SparkSession, raw_source, layout: StageLayout,
                 prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                 on_null: str = "drop", trigger: str | None = None, audit: bool = False):
        self.spark = spark
        self.raw_source = raw_source
        self.layout = layout
        self.prefix = prefix
        self.routes = routes
        self.on_null = on_null
        self.trigger = trigger
        self.audit = audit
        self.filter_query: StreamingQuery | None = None
        self.branch_query: StreamingQuery | None = None
        self.audit_queries: list[StreamingQuery] = []

    def start(self, timeout_s: float | None = None) -> TwoStagePipeline:
        """Start both stages; with a drain-and-stop trigger the filter stage
        finishes first. ``timeout_s=None`` waits as long as that takes."""
        if self.audit:
            self.audit_queries.append(start_audit_stream(self.raw_source(), "filter", self.layout,
                                                         encoded=True, trigger=self.trigger))
        self.filter_query = start_filter_stage(self.raw_source(), self.layout, self.prefix,
                                               self.on_null, self.trigger, self.routes)
        if self.trigger in (None, "available_now"):
            self.await_drained(self.filter_query, timeout_s)
        else:
            self._await_first_batch(self.filter_query, timeout_s)
        self.branch_query = start_branch_stage(self.spark, self.layout, self.routes,
                                               self.on_null, self.trigger, prefix=self.prefix)
        if self.audit:
            filtered = stream_folder(self.spark, self.layout.filtered, DECODED_RECORD_SCHEMA)
            self.audit_queries.append(start_audit_stream(filtered, "branch", self.layout,
                                                         trigger=self.trigger))
        return self

    def run_available(self, timeout_s: float | None = None) -> TwoStagePipeline:
        """Process everything available now in both stages, then return."""
        self.start(timeout_s)
        if self.trigger in (None, "available_now"):
            for q in (self.branch_query, *self.audit_queries):
                self.await_drained(q, timeout_s)
        else:
            self.filter_query.processAllAvailable()
            for q in (self.branch_query, *self.audit_queries):
                q.processAllAvailable()
        return self

    def stop(self) -> None:
        for q in (*self.audit_queries, self.branch_query, self.filter_query):
            if q is not None and q.isActive:
                q.stop()

    @staticmethod
    def _raise_if_failed(q: StreamingQuery) -> None:
        err = q.exception()
        if err is not None:
            raise err

    @staticmethod
    def await_drained(q: StreamingQuery, timeout_s: float | None) -> None:
        """Wait for a drain-and-stop query; a timeout that expires first is
        an error, since the next stage would start on a partial log."""
        finished = q.awaitTermination() if timeout_s is None else q.awaitTermination(timeout_s)
        TwoStagePipeline._raise_if_failed(q)
        if finished is False:
            raise TimeoutError(f"stream {q.name} still running after {timeout_s} s")

    @staticmethod
    def _await_first_batch(q: StreamingQuery, timeout_s: float | None) -> None:
        deadline = None if timeout_s is None else time.monotonic() + timeout_s
        while not q.recentProgress and (deadline is None or time.monotonic() < deadline):
            if not q.isActive:
                TwoStagePipeline._raise_if_failed(q)
                return
            time.sleep(0.2)

    def filtered(self) -> DataFrame:
        return read_log(self.spark, self.layout.filtered, DECODED_RECORD_SCHEMA)

    def branches(self) -> DataFrame:
        return read_log(self.spark, self.layout.branches, ROUTED_RECORD_SCHEMA)

    def audit_rows(self) -> DataFrame:
        """Audit rows of both stages written by the side outputs."""
        from pyspark.sql import types as T
        schema = T.StructType([T.StructField("stage", T.StringType()),
                               T.StructField("partition", T.IntegerType()),
                               T.StructField("offset", T.LongType()),
                               T.StructField("key", T.StringType()),
                               T.StructField("value", T.StringType())])
        parts = [read_log(self.spark, self.layout.audit(s), schema) for s in ("filter", "branch")]
        return parts[0].unionByName(parts[1])

    def sinks(self) -> DataFrame:
        """Every record of every sink, labelled filtered or with its branch."""
        filtered = self.filtered().select(F.lit("filtered").alias("sink"), *DECODED_COLUMNS)
        routed = self.branches().select(F.col("route").alias("sink"), *DECODED_COLUMNS)
        return filtered.unionByName(routed)


def observed_counts(query: StreamingQuery, stage_id: str) -> dict[str, int]:
    """The stage counters of the query's last micro-batch (see ``tap_records``),
    empty before the first batch."""
    progress = query.lastProgress
    if not progress:
        return {}
    metrics = progress["observedMetrics"].get(stage_id)
    if metrics is None:
        return {}
    return metrics.asDict() if hasattr(metrics, "asDict") else dict(metrics)


def stream_pipeline(spark: SparkSession, source, root: str, app_id: str = APPLICATION_ID,
                    prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                    on_null: str = "drop", trigger: str | None = None,
                    max_files_per_trigger: int | None = None) -> TwoStagePipeline:
    """Run both stages continuously from ``source`` (a ``KafkaTopic``, a
    ``RecordTable`` or a folder) into folder logs under ``root``, with one
    checkpoint per stage id, and return the started pipeline.

    ``trigger=None`` drains what is available and stops; a processing-time
    interval such as ``"10 seconds"`` keeps both stages running until
    ``stop()``. Calling it again with the same ``root`` resumes each stage
    from its own position.
    """
    from routeflow.sources.records import read_records

    def raw() -> DataFrame:
        return read_records(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)

    pipeline = TwoStagePipeline(spark, raw, StageLayout(root, app_id), prefix, routes, on_null, trigger)
    if trigger in (None, "available_now"):
        return pipeline.run_available()
    return pipeline.start()
