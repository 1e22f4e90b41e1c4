"""Declared schemas of the record tables and logs.

Streaming file sources need a declared schema, and reading a sink folder back
with its schema works even when a run wrote no rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEADERS_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ])
)

# A record as Spark's Kafka source yields it; also the shape of a topic dump.
KAFKA_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADERS_TYPE),
])

# A decoded record of a topic, as the filtered log stores it.
DECODED_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("headers", HEADERS_TYPE),
])

# Routed records of the branch logs; `route` is the folder partition column.
ROUTED_RECORD_SCHEMA = T.StructType(
    [T.StructField("route", T.StringType())] + list(DECODED_RECORD_SCHEMA.fields)
)

# Records of a side topic that a file writer already decoded and landed.
LANDED_RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Untagged producer output.
PLAIN_MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("producer", T.StringType()),
])

# Committed read positions of consumer groups.
COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

# Ordered routing rules.
ROUTE_RULE_SCHEMA = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("route", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("sink", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

# Rows a Kafka sink writes: the topic each row goes to, key and value bytes.
KAFKA_SINK_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", HEADERS_TYPE),
])
