"""Batch jobs over the input topic's records: route them, label their fate,
count and audit them.

Every job here reads the topic table once and, except for the counting
jobs, never shuffles: decoding, the key filter, routing and labelling are one
projection and filter fused with the scan. Counting jobs aggregate partially
on each task, so a hot key or partition adds no skew. Each ``*_SQL`` constant
states in DuckDB what the job returns over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.defaults import BRANCH_1_PREFIX, BRANCH_2_PREFIX, FILTER_PREFIX
from routeflow.functions.routing import outcome_of
from routeflow.functions.text import mistyped_prefix
from routeflow.operators.audit import stage_counts as count_stages
from routeflow.operators.outcomes import outcome_counts as count_outcomes
from routeflow.operators.outcomes import unmatched_records as unmatched
from routeflow.operators.outcomes import with_outcome
from routeflow.operators.reach import hourly_sketches, reach
from routeflow.operators.stages import decode_records, route_encoded_records
from routeflow.operators.switches import state_changes
from routeflow.plans.sqltext import DECODED_TOPIC, KEY_KEPT, ROUTE, ROUTED_TOPIC, sql_starts
from routeflow.sources.sinks import new_log_dir, read_log, write_records
from routeflow.sources.tables import TOPIC_RECORDS, read_table

_OUTCOME = (f"CASE WHEN key IS NULL THEN 'null_key' "
            f"WHEN {sql_starts('key', FILTER_PREFIX)} THEN 'dropped' "
            f"WHEN value IS NULL THEN 'null_value' "
            f"WHEN {sql_starts('value', BRANCH_1_PREFIX)} THEN 'branch1' "
            f"WHEN {sql_starts('value', BRANCH_2_PREFIX)} THEN 'branch2' "
            f"ELSE 'unmatched' END")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input topic's records as read: key and value are UTF-8 bytes.

    Jobs test prefixes on these bytes and decode only the records and
    columns they output, once each.
    """
    return read_table(spark, tables_dir, TOPIC_RECORDS)


def decoded_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input topic's records with key and value decoded as text."""
    return decode_records(topic_records(spark, tables_dir))


def filter_and_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop tagged keys and route the rest by value prefix in one pass.

    Returns each routed record with its route; this equals the branch stage
    applied to the filter stage's output, without the durable log between.
    """
    routed = route_encoded_records(topic_records(spark, tables_dir))
    return routed.select("partition", "offset", "timestamp", "key", "value", "route")


ROUTED_RECORDS_SQL = f"""
SELECT "partition", "offset", "timestamp", key, value, route FROM (
  SELECT *, {ROUTE} AS route FROM {DECODED_TOPIC} WHERE {KEY_KEPT}
) WHERE route IS NOT NULL
"""


def route_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input record's fate: null_key, dropped, null_value, unmatched,
    branch1 or branch2 (the first that applies)."""
    outcomes = with_outcome(topic_records(spark, tables_dir), encoded=True)
    return outcomes.select("partition", "offset", "outcome")


RECORD_OUTCOMES_SQL = f"""SELECT "partition", "offset", {_OUTCOME} AS outcome FROM {DECODED_TOPIC}"""


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input records per partition and outcome: the filter pass rate and
    the branch shares of every partition."""
    counts = count_outcomes(topic_records(spark, tables_dir), encoded=True)
    return counts.select("partition", "outcome", "records")


OUTCOME_COUNTS_SQL = f"""
SELECT "partition", outcome, count(*) AS records
FROM (SELECT "partition", {_OUTCOME} AS outcome FROM {DECODED_TOPIC})
GROUP BY "partition", outcome
"""


def unmatched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the filter keeps but no branch takes (null values aside),
    which would otherwise sit unnoticed in the filtered log."""
    left = decode_records(unmatched(topic_records(spark, tables_dir), encoded=True))
    return left.select("partition", "offset", "key", "value")


UNMATCHED_RECORDS_SQL = f"""
SELECT "partition", "offset", key, value FROM {DECODED_TOPIC}
WHERE {KEY_KEPT} AND value IS NOT NULL AND ({ROUTE}) IS NULL
"""


def mistagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose fate hangs on a routing tag mistyped in case or spacing:
    ``outcome`` is what became of them, ``intended`` what the tag was meant to
    do. Lets a team mend producers, or replay what was stranded."""
    judged = topic_records(spark, tables_dir).withColumns({
        "outcome": outcome_of(encoded=True), "intended": outcome_of(encoded=True, starts=mistyped_prefix)})
    return decode_records(judged.filter(F.col("outcome") != F.col("intended"))).select(
        "partition", "offset", "key", "value", "outcome", "intended")


def _sql_loose(text: str) -> str:
    return f"translate(replace({text}, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


MISTAGGED_RECORDS_SQL = f"""
SELECT "partition", "offset", key, value, outcome, intended FROM (
  SELECT *, {_OUTCOME} AS outcome,
         CASE WHEN key IS NULL THEN 'null_key'
              WHEN starts_with({_sql_loose('key')}, 'to_filter_') THEN 'dropped'
              WHEN value IS NULL THEN 'null_value'
              WHEN starts_with({_sql_loose('value')}, 'branch_1:') THEN 'branch1'
              WHEN starts_with({_sql_loose('value')}, 'branch_2:') THEN 'branch2'
              ELSE 'unmatched' END AS intended
  FROM {DECODED_TOPIC}
) WHERE outcome <> intended
"""


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stage sees, passes and routes, as six (metric, records) rows:
    filter_in, filter_out, branch_in, branch1, branch2, unmatched."""
    return count_stages(topic_records(spark, tables_dir), encoded=True)


STAGE_COUNTS_SQL = f"""
WITH o AS (SELECT {_OUTCOME} AS outcome FROM {DECODED_TOPIC})
SELECT 'filter_in' AS metric, count(*) AS records FROM o
UNION ALL SELECT 'filter_out', count(*) FILTER (WHERE outcome NOT IN ('null_key', 'dropped')) FROM o
UNION ALL SELECT 'branch_in', count(*) FILTER (WHERE outcome NOT IN ('null_key', 'dropped')) FROM o
UNION ALL SELECT 'branch1', count(*) FILTER (WHERE outcome = 'branch1') FROM o
UNION ALL SELECT 'branch2', count(*) FILTER (WHERE outcome = 'branch2') FROM o
UNION ALL SELECT 'unmatched', count(*) FILTER (WHERE outcome IN ('null_value', 'unmatched')) FROM o
"""


def route_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each speaker's records move from one branch to another, in offset
    order within a partition, and where they did last: finds keys whose tags keep
    changing, which consumers of a single branch see only in part."""
    routed = route_encoded_records(topic_records(spark, tables_dir))
    return state_changes(routed, ["topic", "partition", "key"], "route")


ROUTE_SWITCHES_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, route FROM {ROUTED_TOPIC}),
s AS (SELECT *, lag(route) OVER (PARTITION BY topic, "partition", key ORDER BY "offset") AS before FROM r)
SELECT topic, "partition", key, before AS from_route, route AS to_route, count(*) AS changes, max("offset") AS latest
FROM s WHERE before <> route GROUP BY ALL
"""


def speaker_reach(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """About how many different speakers each branch, and all together, had in each
    hour, each day and the whole time. The records are read once, for hourly sketches
    that are stored in ``out``; all counts come from those."""
    out = new_log_dir(spark, "speaker_sketches", out)
    sketches = hourly_sketches(route_encoded_records(topic_records(spark, tables_dir)))
    write_records(sketches, out)
    return reach(read_log(spark, out, sketches.schema))


# The exact counts, which the sketches come near.
SPEAKER_REACH_SQL = f"""
WITH r AS (SELECT key, route, date_trunc('hour', "timestamp") AS hour, date_trunc('day', "timestamp") AS day FROM {ROUTED_TOPIC})
SELECT CASE WHEN grouping(hour) = 0 THEN 'hour' WHEN grouping(day) = 0 THEN 'day' ELSE 'all' END AS span,
       CAST(coalesce(hour, day) AS TIMESTAMP) AS since, route, count(DISTINCT key) AS speakers
FROM r GROUP BY GROUPING SETS ((hour, route), (hour), (day, route), (day), (route), ())
"""
