"""Ready jobs taking ``(spark, tables_dir)``, each with reference SQL that
states its result for DuckDB over the same tables.

- ``routing``: one-pass reports over the input topic (routes, outcomes,
  counts, unmatched records, audit rows).
- ``logs``: jobs that write the router's logs (decoded table, branch logs,
  merged and re-keyed logs, sink frames, words, quarantine) and read them back.
- ``streams``: the stages as checkpointed streams (filter, branch, both, the
  Kafka form, landed files, exactly-once landing, resume from commits).
- ``sources``: jobs over several sources and consumer positions (merge,
  dedupe, lag, redelivery, lateness).
- ``producer``: tagging untagged producer output and routing it.
"""
