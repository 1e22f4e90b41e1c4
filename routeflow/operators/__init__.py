"""DataFrame operators of the router; each works on batch and streaming frames
unless its docstring says it needs a batch."""

from routeflow.operators.audit import audit_rows, stage_counts, stage_metric_columns, tap_records
from routeflow.operators.compaction import compact_log
from routeflow.operators.delays import commit_delays
from routeflow.operators.gaps import offset_ranges
from routeflow.operators.hot_keys import hot_keys
from routeflow.operators.landing import (
    delivery_counts,
    first_landed_copy,
    merge_new_records,
    read_landed_table,
)
from routeflow.operators.lateness import late_arrivals
from routeflow.operators.offsets import (
    branch_backlog,
    consumer_lag,
    latest_commits,
    partition_extents,
    records_between,
    resume_positions,
    starting_offsets_from_commits,
)
from routeflow.operators.ordering import number_in_order
from routeflow.operators.outcomes import (
    outcome_counts,
    quarantine_reason,
    unmatched_records,
    with_outcome,
)
from routeflow.operators.quantiles import exact_quantile, exact_quantiles
from routeflow.operators.reach import hourly_sketches, reach
from routeflow.operators.reshape import flat_map_values, merge_streams, rekey, split_words
from routeflow.operators.rules import route_by_rules, rule_coverage, rule_set_changes
from routeflow.operators.stages import (
    branch_by_value,
    decode_records,
    encode_records,
    filter_and_branch,
    filter_by_key,
    route_encoded_records,
)
from routeflow.operators.switches import state_changes
from routeflow.operators.tagging import tag_keys, tag_messages, tag_values

__all__ = [
    "encode_records", "filter_by_key", "branch_by_value", "filter_and_branch",
    "route_encoded_records",
    "rule_coverage", "rule_set_changes", "compact_log", "tap_records", "audit_rows", "stage_counts",
    "stage_metric_columns", "with_outcome", "outcome_counts", "unmatched_records",
    "quarantine_reason", "flat_map_values", "split_words", "merge_streams",
    "rekey", "tag_keys", "tag_values", "tag_messages", "first_landed_copy", "merge_new_records",
    "read_landed_table", "delivery_counts", "late_arrivals", "number_in_order", "latest_commits", "partition_extents",
    "branch_backlog", "consumer_lag", "resume_positions", "starting_offsets_from_commits", "records_between",
    "commit_delays", "exact_quantile", "exact_quantiles", "offset_ranges", "hot_keys",
    "state_changes", "hourly_sketches", "reach",
]
