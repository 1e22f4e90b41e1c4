"""Jobs over several record sources and the consumer-position history:
merge the input topic with the landed side topic, route the merge, dedupe
retried file landings, and report consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeflow.defaults import DEFAULT_ROUTES, SIDE_TOPIC, branch_stage_id, filter_stage_id
from routeflow.operators.delays import commit_delays
from routeflow.operators.gaps import offset_ranges
from routeflow.operators.hot_keys import hot_keys as keys_over_share
from routeflow.operators.landing import delivery_counts, first_landed_copy
from routeflow.operators.lateness import late_arrivals
from routeflow.operators.offsets import branch_backlog, consumer_lag
from routeflow.operators.quantiles import exact_quantiles
from routeflow.operators.reshape import merge_streams as union_all
from routeflow.operators.stages import decode_records, filter_and_branch, route_encoded_records
from routeflow.plans.routing import decoded_topic, topic_records
from routeflow.plans.sqltext import DECODED_TOPIC, KEY_KEPT, ROUTE, ROUTED_TOPIC
from routeflow.sources.sinks import new_log_dir, read_log, write_records
from routeflow.sources.tables import LANDED_RECORDS, STAGE_CHECKPOINTS, STAGE_OFFSETS, TOPIC_RECORDS, read_table


MERGED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def _topic_part(topic: DataFrame) -> DataFrame:
    return topic.select("topic", "partition", F.col("offset").alias("seq"),
                        F.col("timestamp").alias("ts"), "key", "value")


def _side_part(spark: SparkSession, tables_dir: str, side_topic: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_RECORDS).select(
        F.lit(side_topic).alias("topic"), F.col("src_partition").alias("partition"), "seq", "ts",
        "key", "value")


def merged_sources(spark: SparkSession, tables_dir: str, side_topic: str = SIDE_TOPIC) -> DataFrame:
    """The decoded input topic and the landed side topic as one record frame
    (topic, partition, seq, ts, key, value); every row of both is kept."""
    return union_all(_topic_part(decoded_topic(spark, tables_dir)),
                     _side_part(spark, tables_dir, side_topic))


def merge_streams(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the input topic and the landed side topic into one log, keeping
    every row and duplicate, and return the merged log."""
    out = new_log_dir(spark, "merged_sources", out)
    write_records(merged_sources(spark, tables_dir), out)
    return read_log(spark, out, MERGED_SCHEMA)


MERGED_SOURCES_SQL = f"""
SELECT topic, "partition", "offset" AS seq, "timestamp" AS ts, key, value FROM {DECODED_TOPIC}
UNION ALL
SELECT 'quotes-side' AS topic, src_partition AS "partition", seq, ts, key, value FROM landed_records
"""


def route_merged_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter and branch the merged record stream of both sources.

    Routing is per record, so routing the merge equals merging each source
    routed on its own; the topic's records are routed on their bytes and only
    the routed ones decoded.
    """
    cols = ["topic", "partition", "seq", "key", "value", "route"]
    topic = route_encoded_records(topic_records(spark, tables_dir)).withColumnRenamed("offset", "seq")
    side = filter_and_branch(_side_part(spark, tables_dir, SIDE_TOPIC))
    return union_all(topic.select(*cols), side.select(*cols))


ROUTED_MERGED_SQL = f"""
SELECT topic, "partition", seq, key, value, route FROM (
  SELECT *, {ROUTE} AS route FROM ({MERGED_SOURCES_SQL}) WHERE {KEY_KEPT}
) WHERE route IS NOT NULL
"""


def dedupe_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy per (src_partition, seq) of the landed side topic: the copy
    whose file landed first, the smaller file name among ties."""
    landed = read_table(spark, tables_dir, LANDED_RECORDS)
    return first_landed_copy(landed).select(
        "seq", "src_partition", "key", "value", "ts", "file_name", "landed_at")


FIRST_LANDED_SQL = """
SELECT seq, src_partition, key, value, ts, file_name, landed_at FROM landed_records
QUALIFY row_number() OVER (PARTITION BY src_partition, seq ORDER BY landed_at, file_name) = 1
"""


def stage_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer group's committed position, the log end and the lag in
    every partition of the input topic."""
    records = read_table(spark, tables_dir, TOPIC_RECORDS)
    commits = read_table(spark, tables_dir, STAGE_OFFSETS)
    return consumer_lag(records, commits)


CONSUMER_LAG_SQL = """
WITH ext AS (SELECT topic, "partition", min("offset") AS first_offset,
                    max("offset") + 1 AS log_end_offset FROM topic_records GROUP BY ALL),
grp AS (SELECT DISTINCT group_id FROM stage_offsets),
latest AS (SELECT group_id, topic, "partition", committed_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rk
  FROM stage_offsets) WHERE rk = 1)
SELECT g.group_id, e.topic, e."partition", l.committed_offset, e.log_end_offset,
       e.log_end_offset - coalesce(l.committed_offset, e.first_offset) AS lag
FROM grp g CROSS JOIN ext e
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l."partition" = e."partition"
"""


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much at-least-once delivery duplicated the input topic, per
    partition: input rows, distinct offsets, extra copies redelivered at the
    same offset, and producer retries (a copy of the previous offset's record
    at the next offset)."""
    return delivery_counts(read_table(spark, tables_dir, TOPIC_RECORDS)).select(
        "topic", "partition", "records", "distinct_offsets", "redelivered_copies", "producer_retries")


REDELIVERY_SQL = """
WITH d AS (SELECT topic, "partition", "offset", count(*) AS copies,
                  any_value(key) AS key, any_value(value) AS value
           FROM topic_records GROUP BY topic, "partition", "offset")
SELECT d.topic, d."partition", CAST(sum(d.copies) AS BIGINT) AS records, count(*) AS distinct_offsets,
       CAST(sum(d.copies - 1) AS BIGINT) AS redelivered_copies,
       count(*) FILTER (WHERE p."offset" IS NOT NULL AND p.key IS NOT DISTINCT FROM d.key
                        AND p.value IS NOT DISTINCT FROM d.value) AS producer_retries
FROM d LEFT JOIN d p ON p.topic = d.topic AND p."partition" = d."partition" AND p."offset" + 1 = d."offset"
GROUP BY d.topic, d."partition"
"""


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the input topic whose create time is earlier than the
    latest create time at lower offsets of their partition, with that time,
    the lateness in microseconds and their copy count: how far event time
    runs behind log order, to size watermarks of event-time processing."""
    records = read_table(spark, tables_dir, TOPIC_RECORDS).select("topic", "partition", "offset", "timestamp")
    return late_arrivals(records)


LATE_RECORDS_SQL = """
WITH d AS (SELECT topic, "partition", "offset", max("timestamp") AS ts, count(*) AS copies
           FROM topic_records GROUP BY topic, "partition", "offset"),
p AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM d)
SELECT topic, "partition", "offset", ts AS "timestamp", latest_before,
       epoch_us(latest_before) - epoch_us(ts) AS lateness_us, copies
FROM p WHERE ts < latest_before
"""


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late the late records of each input-topic partition are: the 50th, 95th
    and 99th percentile and the longest, beside all records and the late ones. A
    watermark as long as a percentile keeps that share of the late records."""
    scope = ["topic", "partition"]
    records = read_table(spark, tables_dir, TOPIC_RECORDS).select(*scope, "offset", "timestamp")
    late = exact_quantiles(late_arrivals(records), scope, "lateness_us", [50, 95, 99])
    totals = records.select(*scope, "offset").distinct().groupBy(*scope).agg(F.count("*").alias("records"))
    return totals.join(late, scope, "left").select(
        *scope, "records", F.coalesce("n", F.lit(0)).alias("late"),
        *[(F.col(c) / 1e6).alias(f"{name}_seconds") for c, name in (("p50", "p50"), ("p95", "p95"), ("p99", "p99"), ("highest", "max"))])


LATENESS_QUANTILES_SQL = f"""
WITH l AS ({LATE_RECORDS_SQL}),
t AS (SELECT topic, "partition", count(DISTINCT "offset") AS records FROM topic_records GROUP BY ALL)
SELECT topic, "partition", records, count(lateness_us) AS late, quantile_disc(lateness_us, 0.5) / 1e6 AS p50_seconds,
       quantile_disc(lateness_us, 0.95) / 1e6 AS p95_seconds, quantile_disc(lateness_us, 0.99) / 1e6 AS p99_seconds,
       max(lateness_us) / 1e6 AS max_seconds
FROM t LEFT JOIN l USING (topic, "partition") GROUP BY ALL
"""


def branch_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the branch stage trails the filtered log in every partition, by
    the stages' own checkpoints, and the records waiting for each branch."""
    topic = topic_records(spark, tables_dir)
    return branch_backlog(topic, route_encoded_records(topic), read_table(spark, tables_dir, STAGE_CHECKPOINTS),
                          filter_stage_id(), branch_stage_id(), [name for name, _ in DEFAULT_ROUTES])


BRANCH_LAG_SQL = f"""
WITH ext AS (SELECT topic, "partition", min("offset") AS first_offset FROM topic_records GROUP BY ALL),
done AS (SELECT stage_id, topic, "partition", arg_max(end_offset, batch_id) AS position
         FROM stage_checkpoints WHERE committed_at IS NOT NULL GROUP BY ALL),
pos AS (SELECT e.topic, e."partition", coalesce(b.position, first_offset) AS committed_offset,
               coalesce(f.position, first_offset) AS log_end_offset
        FROM ext e
        LEFT JOIN done f ON f.stage_id = 'quote-router_filter' AND f.topic = e.topic AND f."partition" = e."partition"
        LEFT JOIN done b ON b.stage_id = 'quote-router_branching' AND b.topic = e.topic AND b."partition" = e."partition")
SELECT r.route, p.topic, p."partition", p.committed_offset, p.log_end_offset,
       p.log_end_offset - p.committed_offset AS lag,
       (SELECT count(*) FROM {ROUTED_TOPIC} t
        WHERE t.route = r.route AND t.topic = p.topic AND t."partition" = p."partition"
          AND t."offset" >= p.committed_offset AND t."offset" < p.log_end_offset) AS waiting
FROM pos p CROSS JOIN (VALUES ('branch1'), ('branch2')) r(route)
"""


def commit_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long records waited until each consumer group's commits first
    covered them, per partition of the input topic."""
    records = read_table(spark, tables_dir, TOPIC_RECORDS).select("topic", "partition", "offset", "timestamp")
    return commit_delays(records, read_table(spark, tables_dir, STAGE_OFFSETS))


COMMIT_DELAY_SQL = """
WITH r AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM topic_records GROUP BY ALL),
g AS (SELECT DISTINCT group_id FROM stage_offsets),
d AS (SELECT g.group_id, r.topic, r."partition", r."offset", epoch_us(min(s.committed_at)) - epoch_us(any_value(r.ts)) AS us
      FROM r CROSS JOIN g LEFT JOIN stage_offsets s
        ON s.group_id = g.group_id AND s.topic = r.topic AND s."partition" = r."partition" AND s.committed_offset > r."offset"
      GROUP BY ALL)
SELECT group_id, topic, "partition", count(us) AS covered, count(*) - count(us) AS waiting,
       CAST(sum(us) AS DOUBLE) / count(us) / 1e6 AS avg_seconds, quantile_disc(us, 0.95) / 1e6 AS p95_seconds,
       max(us) / 1e6 AS max_seconds
FROM d GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranges of offsets that each partition of both record sources holds,
    and those missing between them: lost records show before routing."""
    topic = topic_records(spark, tables_dir).select("topic", "partition", F.col("offset").alias("seq"))
    side = _side_part(spark, tables_dir, SIDE_TOPIC).select("topic", "partition", "seq")
    return offset_ranges(union_all(topic, side), position="seq").select(
        "topic", "partition", "first_offset", "last_offset", "state", "records")


OFFSET_GAPS_SQL = f"""
WITH o AS (SELECT topic, "partition", seq, count(*) AS n FROM ({MERGED_SOURCES_SQL}) GROUP BY ALL),
i AS (SELECT *, seq - row_number() OVER (PARTITION BY topic, "partition" ORDER BY seq) AS island FROM o),
h AS (SELECT topic, "partition", min(seq) AS first_offset, max(seq) AS last_offset, CAST(sum(n) AS BIGINT) AS records
      FROM i GROUP BY topic, "partition", island),
m AS (SELECT topic, "partition", lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) + 1 AS first_offset,
             first_offset - 1 AS last_offset FROM h)
SELECT topic, "partition", first_offset, last_offset, 'held' AS state, records FROM h
UNION ALL SELECT topic, "partition", first_offset, last_offset, 'missing', 0 FROM m WHERE first_offset IS NOT NULL
"""


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys that overload a partition of the input topic: all with more
    than one in a hundred of its records."""
    return keys_over_share(decode_records(topic_records(spark, tables_dir), ["key"]))


HOT_KEYS_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", any_value(key) AS key FROM {DECODED_TOPIC} GROUP BY ALL),
t AS (SELECT topic, "partition", count(*) AS total FROM r GROUP BY ALL)
SELECT topic, "partition", key, count(*) AS records, count(*) / total AS share
FROM r JOIN t USING (topic, "partition") WHERE key IS NOT NULL
GROUP BY topic, "partition", key, total HAVING count(*) * 100 > total
"""
