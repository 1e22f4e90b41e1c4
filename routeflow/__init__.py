"""routeflow: filter and route keyed records on Spark.

Records are (key, value) pairs from a Kafka topic or from Parquet tables in
the same shape. The filter stage drops records whose key carries a tag
prefix; the branch stage sends each remaining record to the first route whose
prefix starts its value. Around these two stages the library decodes, audits,
counts, tags, dedupes, lands, merges and re-keys records, on batch frames and
on restartable Structured Streaming queries alike.
"""

__version__ = "0.1.0"
