"""Jobs over untagged producer output: tag it as the demo producer does,
publish it as input-topic records, and run it through both stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeflow.defaults import BRANCH_1_PREFIX, BRANCH_2_PREFIX, FILTER_PREFIX
from routeflow.operators.stages import encode_records, filter_and_branch
from routeflow.operators.tagging import tag_messages
from routeflow.plans.sqltext import sql_starts
from routeflow.sources.sinks import new_log_dir, read_log, write_records
from routeflow.sources.tables import PLAIN_MESSAGES, read_table

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])


def tagged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer messages with tagged text key and value (seq, key, value,
    timestamp)."""
    messages = read_table(spark, tables_dir, PLAIN_MESSAGES)
    return tag_messages(messages).select("seq", "key", "value",
                                         F.col("produced_at").alias("timestamp"))


def tag_and_publish(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Tag producer messages and append them, as UTF-8 bytes, to the input
    topic (here a log folder); returns the published records."""
    out = new_log_dir(spark, "published", out)
    write_records(encode_records(tagged_messages(spark, tables_dir)), out)
    return read_log(spark, out, PUBLISHED_SCHEMA)


_KEY = (f"CASE WHEN (2 * seq + 1) % 3 = 0 THEN '{FILTER_PREFIX}' || speaker ELSE speaker END")
_VALUE = (f"CASE WHEN (2 * seq + 2) % 3 = 0 THEN '{BRANCH_1_PREFIX}' ELSE '{BRANCH_2_PREFIX}' END"
          " || quote")

PUBLISHED_RECORDS_SQL = f"""
SELECT seq, encode({_KEY}) AS key, encode({_VALUE}) AS value, produced_at AS "timestamp"
FROM plain_messages
"""


def tag_filter_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: tag producer messages, then filter and branch them."""
    routed = filter_and_branch(tagged_messages(spark, tables_dir))
    return routed.select("seq", "key", "value", "route")


TAGGED_ROUTES_SQL = f"""
SELECT seq, key, value, route FROM (
  SELECT seq, key, value,
         CASE WHEN {sql_starts('value', BRANCH_1_PREFIX)} THEN 'branch1'
              WHEN {sql_starts('value', BRANCH_2_PREFIX)} THEN 'branch2' END AS route
  FROM (SELECT seq, {_KEY} AS key, {_VALUE} AS value FROM plain_messages)
  WHERE key IS NOT NULL AND NOT {sql_starts('key', FILTER_PREFIX)}
) WHERE route IS NOT NULL
"""
