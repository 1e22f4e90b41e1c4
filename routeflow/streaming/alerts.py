"""Report records of the filtered log that reach no branch in time.

The filtered log and the branch logs are read as streams and joined on each
record's place in its topic. A record that finds no partner within the waiting
time is reported. The time is that of the check which first sees the record in
the log, not the record's own, so a record may be days late and is still waited
for. State holds the records of about one waiting time, as their places only.

A check drains what is in the logs and ends; run it every few minutes. Each check
notes its time in a small log that both sides read, so that time passes while no
records arrive.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routeflow.schemas import DECODED_RECORD_SCHEMA, ROUTED_RECORD_SCHEMA
from routeflow.session import join_path, make_folder
from routeflow.sources.sinks import read_log, read_log_if_any, record_stream_writer, with_trigger, write_records
from routeflow.sources.tables import stream_folder
from routeflow.streaming.stages import StageLayout

PLACE = ["topic", "partition", "offset"]
WAIT = datetime.timedelta(hours=1)
# By how much the clock may fall back between checks; reports come this much later.
SLACK = datetime.timedelta(minutes=1)

PLACE_SCHEMA = T.StructType([DECODED_RECORD_SCHEMA[c] for c in PLACE])
CLOCK_SCHEMA = T.StructType([*PLACE_SCHEMA.fields, T.StructField("seen", T.TimestampType())])


def alert_log(layout: StageLayout) -> str:
    return join_path(layout.root, "unrouted")


def start_unrouted_check(spark: SparkSession, layout: StageLayout, now: datetime.datetime | None = None,
                         wait: datetime.timedelta = WAIT) -> StreamingQuery:
    """Start a check at the time ``now`` (in UTC where it names no zone).

    It reports every record that an earlier check saw in the filtered log more
    than ``wait`` ago and that is in no branch log. A record is reported once,
    however often it is delivered and whatever stops in between.
    """
    now = now or datetime.datetime.now(datetime.timezone.utc)
    now = now if now.tzinfo else now.replace(tzinfo=datetime.timezone.utc)
    clock = join_path(layout.root, "clock")
    earlier = read_log_if_any(spark, clock, CLOCK_SCHEMA)
    micros = int(now.timestamp() * 1_000_000)
    if earlier is not None:  # time never runs backwards
        micros = max(micros, earlier.agg(F.max(F.unix_micros("seen"))).first()[0] or micros)
    seen = F.timestamp_micros(F.lit(micros))
    # in both logs alike, so never reported itself
    tick = spark.createDataFrame([("clock", -1, -1)], PLACE_SCHEMA).withColumn("seen", seen)
    write_records(tick.coalesce(1), clock)

    def side(path: str, schema: T.StructType) -> DataFrame:
        make_folder(spark, path)
        records = stream_folder(spark, path, schema).select(*PLACE, seen.alias("seen"))
        return (records.unionByName(stream_folder(spark, clock, CLOCK_SCHEMA))
                .withWatermark("seen", f"{int(SLACK.total_seconds())} seconds"))

    filtered = side(layout.filtered, DECODED_RECORD_SCHEMA)
    routed = side(layout.branches, ROUTED_RECORD_SCHEMA).withColumnsRenamed({c: f"routed_{c}" for c in [*PLACE, "seen"]})
    same = [F.col(c) == F.col(f"routed_{c}") for c in PLACE]
    within = F.expr(f"interval {int(wait.total_seconds())} seconds")
    near = [F.col("routed_seen") >= F.col("seen") - within, F.col("routed_seen") <= F.col("seen") + within]
    unrouted = (filtered.join(routed, [*same, *near], "left_outer").where(F.col("routed_offset").isNull())
                .select(*PLACE).dropDuplicates(PLACE))
    name = f"{layout.app_id}_unrouted"
    return with_trigger(record_stream_writer(unrouted, alert_log(layout), layout.checkpoint(name), name), None).start()


def read_unrouted(spark: SparkSession, layout: StageLayout) -> DataFrame:
    """The reported records, each once, as the filtered log holds them."""
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    log = read_log(spark, layout.filtered, DECODED_RECORD_SCHEMA).select(*columns)
    return log.join(read_log(spark, alert_log(layout), PLACE_SCHEMA), PLACE, "left_semi").dropDuplicates(PLACE)
