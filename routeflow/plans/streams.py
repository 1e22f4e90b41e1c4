"""Streaming jobs: the stages as checkpointed queries over record tables.

Each job starts its queries from the earliest record, drains what is
available (``availableNow``), and returns what its sinks hold, read back
from the sinks' roots so that only committed micro-batches count. Given the
same ``root`` again, a job resumes from its checkpoints and adds nothing for
input it already processed.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeflow.defaults import FILTER_PREFIX, filter_stage_id
from routeflow.functions.times import utc_hour
from routeflow.operators.landing import read_landed_table
from routeflow.operators.offsets import POSITION_SCHEMA, commits_of, records_between, resume_positions
from routeflow.operators.stages import decode_records, filter_by_key, route_encoded_records
from routeflow.plans.sqltext import DECODED_TOPIC, KEY_KEPT, ROUTE, ROUTED_TOPIC, sql_starts
from routeflow.schemas import COMMIT_SCHEMA, DECODED_RECORD_SCHEMA, LANDED_RECORD_SCHEMA, ROUTED_RECORD_SCHEMA
from routeflow.session import join_path, new_run_dir
from routeflow.sources.sinks import read_log, read_log_if_any, write_records
from routeflow.sources.tables import (
    BATCH_FILES,
    LANDED_RECORDS,
    STAGE_OFFSETS,
    TOPIC_RECORDS,
    read_table,
    stream_table,
)
from routeflow.streaming.alerts import SLACK, WAIT, read_unrouted, start_unrouted_check
from routeflow.streaming.derived import DERIVED_LOGS, read_derived_logs, start_derived_stage
from routeflow.streaming.kafka_stages import read_folder_topics, start_folder_stages
from routeflow.streaming.landing import start_routed_files_stream, start_upsert_stream
from routeflow.streaming.sessions import read_sessions, start_session_stream
from routeflow.streaming.stages import (
    DECODED_COLUMNS,
    StageLayout,
    TwoStagePipeline,
    start_filter_stage,
)

# Offsets of each partition that one step of a resumed filter stage reads.
STEP_OFFSETS = 1 << 24


def _pipeline(spark: SparkSession, tables_dir: str, root: str) -> TwoStagePipeline:
    return TwoStagePipeline(
        spark, lambda: stream_table(spark, tables_dir, TOPIC_RECORDS, max_files_per_trigger=BATCH_FILES),
        StageLayout(root))


def filter_stage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the filter stage over the input topic and return the filtered log.

    Records are decoded, counted by the stage's tap (dropped ones too),
    tested on their key, and the kept ones appended unchanged to the durable
    filtered log; the stage's read position lives in its checkpoint under
    its stage id.
    """
    layout = StageLayout(root or new_run_dir(spark, "filter_stage"))
    q = start_filter_stage(stream_table(spark, tables_dir, TOPIC_RECORDS), layout)
    q.awaitTermination()
    return read_log(spark, layout.filtered, DECODED_RECORD_SCHEMA)


FILTERED_LOG_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM {DECODED_TOPIC} WHERE {KEY_KEPT}
"""


def branch_stage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the filter stage, then the branch stage over the filtered log,
    and return the branch logs: each routed record with its route."""
    pipeline = _pipeline(spark, tables_dir, root or new_run_dir(spark, "branch_stage"))
    pipeline.run_available()
    return pipeline.branches().select(*ROUTED_RECORD_SCHEMA.fieldNames())


BRANCH_LOGS_SQL = f"""
SELECT route, topic, "partition", "offset", "timestamp", key, value, headers
FROM (SELECT *, {ROUTE} AS route FROM {DECODED_TOPIC} WHERE {KEY_KEPT}) WHERE route IS NOT NULL
"""


def two_stage_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Both stages as streams into folder sinks with the durable filtered
    log between them; returns every sink's records labelled by sink."""
    pipeline = _pipeline(spark, tables_dir, root or new_run_dir(spark, "two_stage_stream"))
    pipeline.run_available()
    return pipeline.sinks().select("sink", "partition", "offset", "timestamp", "key", "value")


STAGE_SINKS_SQL = f"""
SELECT 'filtered' AS sink, "partition", "offset", "timestamp", key, value FROM {DECODED_TOPIC} WHERE {KEY_KEPT}
UNION ALL
SELECT route AS sink, "partition", "offset", "timestamp", key, value
FROM (SELECT *, {ROUTE} AS route FROM {DECODED_TOPIC} WHERE {KEY_KEPT}) WHERE route IS NOT NULL
"""


def derived_logs_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Three logs kept up to date behind the branch stage, each by a stage of
    its own: ``merged`` holds every branch record, ``rekeyed`` the same under
    their route's name, ``words`` one record per word. All stages, filter and
    branch included, resume on the same ``root``. Returns the three logs."""
    pipeline = _pipeline(spark, tables_dir, root or new_run_dir(spark, "derived_logs_stream"))
    pipeline.run_available()
    for q in [start_derived_stage(spark, pipeline.layout, log) for log in DERIVED_LOGS]:
        pipeline.await_drained(q, None)
    return read_derived_logs(spark, pipeline.layout).select(
        "log", "partition", "offset", "timestamp", "pos", "key", "value")


DERIVED_LOGS_SQL = f"""
WITH b AS (SELECT *, list_filter(string_split(value, ' '), lambda x: x <> '') AS w FROM {ROUTED_TOPIC})
SELECT 'merged' AS log, "partition", "offset", "timestamp", CAST(NULL AS INTEGER) AS pos, key, value FROM b
UNION ALL SELECT 'rekeyed', "partition", "offset", "timestamp", NULL, route, value FROM b
UNION ALL SELECT 'words', "partition", "offset", "timestamp", CAST(unnest(range(len(w))) AS INTEGER), key, unnest(w) FROM b
"""


def hourly_branch_traffic(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Records and different speakers of each branch per UTC hour of their
    create time, from a stream.

    The stream lands each routed record's place, hour and key once in a narrow
    table, which takes redeliveries and late records however late they are,
    and restarts; the hours are counted from that table.
    """
    base = root or new_run_dir(spark, "hourly_branch_traffic")
    table, checkpoint = join_path(base, "table"), join_path(base, "checkpoint")
    routed = route_encoded_records(stream_table(spark, tables_dir, TOPIC_RECORDS))
    traffic = routed.select("topic", "partition", "offset", "route", utc_hour("timestamp").alias("hour"), "key")
    q = start_upsert_stream(spark, traffic, table, checkpoint, TRAFFIC_SCHEMA, query_name="branch_traffic")
    q.awaitTermination()
    return (read_landed_table(spark, table, TRAFFIC_SCHEMA).groupBy("route", "hour", "key").agg(F.count("*").alias("n"))
            .groupBy("route", "hour").agg(F.sum("n").alias("records"), F.count("*").alias("speakers")))


TRAFFIC_SCHEMA = T.StructType([ROUTED_RECORD_SCHEMA[c] for c in ("topic", "partition", "offset", "route")]
                              + [T.StructField("hour", T.TimestampType()), ROUTED_RECORD_SCHEMA["key"]])

HOURLY_TRAFFIC_SQL = f"""
SELECT route, date_trunc('hour', "timestamp") AS hour, count(DISTINCT ("partition", "offset")) AS records,
       count(DISTINCT key) AS speakers
FROM {ROUTED_TOPIC} GROUP BY ALL
"""


def speaker_sessions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each speaker's sessions, runs of their records with pauses under half an
    hour, from a stream of the records that pass the key filter. Another run on
    the same ``root`` goes on with the open sessions."""
    root = root or new_run_dir(spark, "speaker_sessions")
    q = start_session_stream(stream_table(spark, tables_dir, TOPIC_RECORDS, max_files_per_trigger=BATCH_FILES), root)
    q.awaitTermination()
    return read_sessions(spark, root)


SPEAKER_SESSIONS_SQL = f"""
WITH r AS (SELECT any_value(key) AS speaker, any_value("timestamp") AS ts FROM {DECODED_TOPIC} WHERE {KEY_KEPT}
           GROUP BY topic, "partition", "offset"),
p AS (SELECT *, lag(ts) OVER (PARTITION BY speaker ORDER BY ts) AS before FROM r),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before >= INTERVAL 30 MINUTE)
                OVER (PARTITION BY speaker ORDER BY ts) AS session FROM p)
SELECT speaker, min(ts) AS started, max(ts) AS ended, count(*) AS records FROM s GROUP BY speaker, session
"""


def unrouted_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Records of the filtered log that reached no branch within an hour.

    Both stages drain the topic and a check notes what is in their logs. The
    topic's table is the whole input, so the second check runs with its clock
    over an hour ahead instead of waiting. Returns every record reported so far.
    """
    pipeline = _pipeline(spark, tables_dir, root or new_run_dir(spark, "unrouted_alerts"))
    pipeline.run_available()
    now = datetime.datetime.now(datetime.timezone.utc)
    for at in (now, now + WAIT + 2 * SLACK):
        pipeline.await_drained(start_unrouted_check(spark, pipeline.layout, at), None)
    return read_unrouted(spark, pipeline.layout)


UNROUTED_ALERTS_SQL = f"""
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(key) AS key, any_value(value) AS value
FROM (SELECT *, {ROUTE} AS route FROM {DECODED_TOPIC} WHERE {KEY_KEPT})
WHERE route IS NULL GROUP BY topic, "partition", "offset"
"""


def kafka_two_stage_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The deployed form of both stages, with Kafka-shaped rows: the filter
    stage writes the filtered topic, the branch stage reads it and writes
    each record to its branch topic in one write; keys and values are UTF-8
    bytes. Here the topics are Parquet folders; ``start_kafka_stages`` runs
    the same stage frames against a broker. Returns every topic's rows."""
    layout = StageLayout(root or new_run_dir(spark, "kafka_two_stage_stream"))
    raw = stream_table(spark, tables_dir, TOPIC_RECORDS)
    fq, bq = start_folder_stages(spark, raw, layout)
    bq.awaitTermination()
    for q in (fq, bq):
        if q.exception() is not None:
            raise q.exception()
    return read_folder_topics(spark, layout).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "headers")


def landed_files_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landed record files through filter and branch into one
    folder partitioned by route and return what the folder holds."""
    base = root or new_run_dir(spark, "landed_files_stream")
    out, checkpoint = join_path(base, "routed"), join_path(base, "checkpoint")
    q = start_routed_files_stream(stream_table(spark, tables_dir, LANDED_RECORDS), out, checkpoint)
    q.awaitTermination()
    schema = T.StructType(list(LANDED_RECORD_SCHEMA.fields) + [T.StructField("route", T.StringType())])
    return read_log(spark, out, schema).select(
        "route", "seq", "src_partition", "ts", "key", "value", "file_name")


ROUTED_LANDED_SQL = f"""
SELECT route, seq, src_partition, ts, key, value, file_name
FROM (SELECT *, {ROUTE} AS route FROM landed_records WHERE {KEY_KEPT}) WHERE route IS NOT NULL
"""


def land_topic_once(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the decoded input topic into a table keyed by (topic,
    partition, offset) and return the table: redeliveries and reruns add
    nothing, distinct offsets all stay. Records are in no offset order, so the
    whole backlog is one batch: it meets the table's keys once, however many
    files it has."""
    base = root or new_run_dir(spark, "land_topic_once")
    table, checkpoint = join_path(base, "table"), join_path(base, "checkpoint")
    raw = stream_table(spark, tables_dir, TOPIC_RECORDS)
    records = decode_records(raw).select(*DECODED_COLUMNS)
    q = start_upsert_stream(spark, records, table, checkpoint, DECODED_RECORD_SCHEMA)
    q.awaitTermination()
    return read_landed_table(spark, table, DECODED_RECORD_SCHEMA)


LANDED_ONCE_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM {DECODED_TOPIC}
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""


def resume_filter_stage(spark: SparkSession, tables_dir: str, group: str | None = None,
                        root: str | None = None, step: int = STEP_OFFSETS) -> DataFrame:
    """Restart the filter stage from its consumer group's committed
    positions and return what the resumed run appends to the filtered log.

    Positions are read first: the group's latest commit per partition, its
    own earlier runs under ``root`` included, or the partition's first offset
    where it never committed. Records from there to the log's end pass the
    filter stage's rule, at most ``step`` offsets of each partition at a time.
    Each step is appended as a folder of its own, then committed with the
    folder's name, in partitions where nothing was kept as well. A run that is
    stopped in between leaves a folder that no commit names, which
    :func:`read_resumed_log` leaves out, and the next run does that step again.
    """
    group = group or filter_stage_id()
    base = root or new_run_dir(spark, "resume_filter_stage")
    records = read_table(spark, tables_dir, TOPIC_RECORDS)
    commits = read_table(spark, tables_dir, STAGE_OFFSETS)
    earlier = read_log_if_any(spark, join_path(base, "commits"), COMMIT_SCHEMA)
    if earlier is not None:
        commits = commits.unionByName(earlier)
    # one row a partition, fixed once, so that records arriving meanwhile wait for the next run
    positions = [r.asDict() for r in resume_positions(records, commits, group).collect()]
    folders = []
    while any(p["position"] < p["log_end_offset"] for p in positions):
        ends = {(p["topic"], p["partition"]): min(p["position"] + step, p["log_end_offset"]) for p in positions}
        part = spark.createDataFrame([{**p, "log_end_offset": max(p["position"], ends[p["topic"], p["partition"]])}
                                      for p in positions], POSITION_SCHEMA)
        kept = decode_records(filter_by_key(records_between(records, part), encoded=True)).select(*DECODED_COLUMNS)
        folders.append(f"run={uuid.uuid4().hex}")
        write_records(kept, join_path(base, "filtered", folders[-1]))
        write_records(commits_of(part, group, folders[-1]).coalesce(1), join_path(base, "commits"))
        positions = [{**p, "position": max(p["position"], ends[p["topic"], p["partition"]])} for p in positions]
    return _read_runs(spark, base, folders)


def read_resumed_log(spark: SparkSession, root: str) -> DataFrame:
    """The filtered log that all runs on ``root`` have appended and committed."""
    commits = read_log_if_any(spark, join_path(root, "commits"), COMMIT_SCHEMA)
    return _read_runs(spark, root, [] if commits is None else [r[0] for r in commits.select("metadata").distinct().collect()])


def _read_runs(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    paths = [join_path(root, "filtered", f) for f in folders]
    log = spark.read.schema(DECODED_RECORD_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], DECODED_RECORD_SCHEMA)
    return log.select("topic", "partition", "offset", "timestamp", "key", "value")


RESUMED_FILTER_SQL = f"""
WITH latest AS (
  SELECT topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rk
    FROM stage_offsets WHERE group_id = 'quote-router_filter') WHERE rk = 1),
ext AS (SELECT topic, "partition", min("offset") AS first_offset FROM topic_records GROUP BY ALL),
pos AS (SELECT e.topic, e."partition", coalesce(l.committed_offset, e.first_offset) AS position
        FROM ext e LEFT JOIN latest l USING (topic, "partition"))
SELECT t.topic, t."partition", t."offset", t."timestamp", t.key, t.value
FROM {DECODED_TOPIC} t JOIN pos p USING (topic, "partition")
WHERE t."offset" >= p.position AND t.key IS NOT NULL AND NOT {sql_starts('t.key', FILTER_PREFIX)}
"""
