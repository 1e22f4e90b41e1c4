"""Jobs around a change of the routing rules: what it would do to the records,
and rebuilding the branch tables of past days under the new rules."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeflow.functions.times import utc_date, utc_midnight
from routeflow.operators.rules import route_by_rules, rule_set_changes
from routeflow.operators.rules import rule_coverage as coverage_of
from routeflow.operators.stages import decode_records, filter_by_key
from routeflow.plans.routing import topic_records
from routeflow.plans.sqltext import DECODED_TOPIC, KEY_KEPT
from routeflow.session import new_run_dir
from routeflow.sources.sinks import read_log
from routeflow.sources.tables import ROUTE_RULES, read_table

# The route that each rule set gives each filtered record that it matches.
_MATCHES = f"""
f AS (SELECT row_number() OVER () AS rid, * FROM {DECODED_TOPIC} WHERE {KEY_KEPT}),
m AS (SELECT f.*, r.rule_set, r.route, r.sink FROM f JOIN route_rules r
        ON r.active AND r.prefix IS NOT NULL AND f.value IS NOT NULL AND starts_with(f.value, r.prefix)
      QUALIFY row_number() OVER (PARTITION BY f.rid, r.rule_set ORDER BY r.rule_order, r.route) = 1)"""


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many filtered records each rule set would route differently from
    the default one, and where to, before anyone switches to it."""
    filtered = decode_records(filter_by_key(topic_records(spark, tables_dir), encoded=True), ["value"])
    changes = rule_set_changes(filtered, read_table(spark, tables_dir, ROUTE_RULES))
    return changes.select("rule_set", "default_route", "new_route", "records")


RULE_CHANGE_SQL = f"""
WITH {_MATCHES},
s AS (SELECT DISTINCT rule_set FROM route_rules WHERE rule_set <> 'default')
SELECT s.rule_set, d.route AS default_route, n.route AS new_route, count(*) AS records
FROM f CROSS JOIN s
LEFT JOIN m d ON d.rid = f.rid AND d.rule_set = 'default'
LEFT JOIN m n ON n.rid = f.rid AND n.rule_set = s.rule_set
GROUP BY ALL
"""


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before a rule set goes live: how many filtered records each active rule
    matches and wins, and which earlier rule keeps it from ever winning."""
    filtered = decode_records(filter_by_key(topic_records(spark, tables_dir), encoded=True), ["value"])
    return coverage_of(filtered, read_table(spark, tables_dir, ROUTE_RULES))


RULE_COVERAGE_SQL = f"""
WITH {_MATCHES},
a AS (SELECT DISTINCT rule_set, rule_order, route, prefix FROM route_rules WHERE active),
v AS (SELECT value, count(*) AS n FROM f WHERE value IS NOT NULL GROUP BY value),
w AS (SELECT rule_set, route, count(*) AS won FROM m GROUP BY ALL)
SELECT rule_set, route, CAST(coalesce((SELECT sum(n) FROM v WHERE starts_with(value, a.prefix)), 0) AS BIGINT) AS matched,
       coalesce(won, 0) AS won,
       (SELECT arg_min(b.route, (b.rule_order, b.route)) FROM a b
        WHERE b.rule_set = a.rule_set AND (b.rule_order, b.route) < (a.rule_order, a.route)
          AND starts_with(a.prefix, b.prefix)) AS hidden_by
FROM a LEFT JOIN w USING (rule_set, route)
"""

BRANCH_TABLE_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("route", T.StringType()),
    T.StructField("sink", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def rebuild_days(spark: SparkSession, tables_dir: str, first_day: str = "2026-05-10", last_day: str = "2026-05-12",
                 rule_set: str = "wide") -> DataFrame:
    """Backfill after a rule change: branch tables filed by day, with the days
    from ``first_day`` to ``last_day`` rebuilt under ``rule_set``.

    The tables are first written under the default rules, in a folder of this
    run. The rebuild reads the records of the chosen days alone and replaces
    just those days, in one write. A day that has no rows under the new rules
    is replaced as well: each chosen day gets one row without a route, which
    readers leave out. Returns the tables' whole content.
    """
    first, last = (datetime.date.fromisoformat(d) for d in (first_day, last_day))
    rules = read_table(spark, tables_dir, ROUTE_RULES)
    records = topic_records(spark, tables_dir)
    path = new_run_dir(spark, "branch_tables")

    def routed(part: DataFrame, name: str) -> DataFrame:
        kept = decode_records(filter_by_key(part, encoded=True)).withColumn("day", utc_date("timestamp"))
        return route_by_rules(kept, rules, [name]).select(*BRANCH_TABLE_SCHEMA.fieldNames())

    routed(records, "default").write.partitionBy("day").parquet(path)
    chosen = records.filter((F.col("timestamp") >= utc_midnight(first))
                            & (F.col("timestamp") < utc_midnight(last + datetime.timedelta(days=1))))
    days = [(first + datetime.timedelta(days=i),) for i in range((last - first).days + 1)]
    emptied = spark.createDataFrame(days, "day date")
    (routed(chosen, rule_set).unionByName(emptied, allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return read_log(spark, path, BRANCH_TABLE_SCHEMA).filter(F.col("route").isNotNull()).select(
        *BRANCH_TABLE_SCHEMA.fieldNames())


REBUILT_DAYS_SQL = f"""
WITH {_MATCHES}
SELECT CAST("timestamp" AS DATE) AS day, route, sink, "partition", "offset", "timestamp", key, value FROM m
WHERE rule_set = CASE WHEN CAST("timestamp" AS DATE) BETWEEN DATE '2026-05-10' AND DATE '2026-05-12'
                      THEN 'wide' ELSE 'default' END
"""
