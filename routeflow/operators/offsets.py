"""Consumer positions: latest commits, partition extents, lag, resume points.

Commit histories and partition extents are small (one row per group and
partition), but both are computed from the data with partial aggregation, so
scanning a large topic for its extents reads only three columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.sources.kafka import starting_offsets_json

# One row per partition of the topics read.
POSITION_SCHEMA = "topic string, partition int, position long, committed_offset long, log_end_offset long"


def latest_commits(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Current position of each (group, topic, partition): the latest commit
    by ``committed_at``, the larger offset among ties. A later commit that
    moves back (a reset) still wins; exact repeats change nothing."""
    c = commits if group_id is None else commits.filter(F.col("group_id") == F.lit(group_id))
    return (c.groupBy("group_id", "topic", "partition")
            .agg(F.max_by("committed_offset",
                          F.struct("committed_at", "committed_offset")).alias("committed_offset")))


def partition_extents(records: DataFrame) -> DataFrame:
    """Smallest offset and log end (largest offset plus one) per partition."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("log_end_offset")))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Committed position, log end and lag for every group found in the
    commits and every partition found in the records.

    Lag counts from the partition's first offset when the group never
    committed there; it is not clamped, so a commit past the log end shows
    as negative lag. Commits on partitions without records are ignored.
    Every group meets every partition, which is the report itself; both
    lists are aggregated before they meet.
    """
    grid = commits.select("group_id").distinct().crossJoin(partition_extents(records))
    latest = latest_commits(commits)
    return (grid.join(latest, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "log_end_offset",
                    (F.col("log_end_offset")
                     - F.coalesce(F.col("committed_offset"), F.col("first_offset"))).alias("lag")))


def checkpoint_positions(batches: DataFrame, stage_id: str) -> DataFrame:
    """Where a stage stands in each partition by its own checkpoint: the end of
    its last committed micro-batch there."""
    done = batches.where((F.col("stage_id") == F.lit(stage_id)) & F.col("committed_at").isNotNull())
    return done.groupBy("topic", "partition").agg(F.max_by("end_offset", "batch_id").alias("position"))


def branch_backlog(records: DataFrame, routed: DataFrame, batches: DataFrame, filter_id: str, branch_id: str,
                   routes: Sequence[str]) -> DataFrame:
    """Per route and partition, how far the branch stage trails the filtered log.

    ``records`` is the input topic, ``routed`` its records that both stages let
    through, with their ``route``. Positions come from the stages' checkpoints,
    else they are the partition's first offset; ``waiting`` counts the routed
    records between the two positions, copies included.
    """
    on = ["topic", "partition"]
    ends = partition_extents(records).select(*on, "first_offset")
    for name, stage in (("log_end_offset", filter_id), ("committed_offset", branch_id)):
        ends = ends.join(checkpoint_positions(batches, stage).withColumnRenamed("position", name), on, "left") \
            .withColumn(name, F.coalesce(name, "first_offset"))
    waiting = (routed.select("route", *on, "offset").join(ends, on)
               .where((F.col("offset") >= F.col("committed_offset")) & (F.col("offset") < F.col("log_end_offset")))
               .groupBy("route", *on).agg(F.count(F.lit(1)).alias("waiting")))
    grid = ends.select(F.explode(F.array(*map(F.lit, routes))).alias("route"), "*")
    return grid.join(waiting, ["route", *on], "left").select(
        "route", *on, "committed_offset", "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"), F.coalesce("waiting", F.lit(0)).alias("waiting"))


def resume_positions(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Where a group resumes in each partition of the records (its latest
    commit there, else the partition's first offset), and the log's end."""
    latest = latest_commits(commits, group_id).select("topic", "partition", "committed_offset")
    return (partition_extents(records)
            .join(latest, ["topic", "partition"], "left")
            .select("topic", "partition",
                    F.coalesce("committed_offset", "first_offset").alias("position"),
                    "committed_offset", "log_end_offset"))


def records_between(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records from their partition's ``position`` up to its ``log_end_offset``,
    copies included. There is one position per partition, so Spark broadcasts
    them by their size and the records stay where they are."""
    bounds = positions.select("topic", "partition", "position", "log_end_offset")
    return (records.join(bounds, ["topic", "partition"])
            .filter((F.col("offset") >= F.col("position")) & (F.col("offset") < F.col("log_end_offset")))
            .drop("position", "log_end_offset"))


def commits_of(positions: DataFrame, group_id: str, note: str | None = None) -> DataFrame:
    """Commit rows that move ``group_id`` to the log's end in each partition it
    has read further, whether or not it kept any record there. ``note`` goes into
    their metadata."""
    return (positions.where(F.col("log_end_offset") > F.col("position"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition",
                    F.col("log_end_offset").alias("committed_offset"),
                    F.current_timestamp().alias("committed_at"),
                    F.lit(note).cast("string").alias("metadata")))


def starting_offsets_from_commits(commits: DataFrame, group_id: str, topic: str,
                                  partitions: Sequence[int]) -> str:
    """``startingOffsets`` JSON that resumes ``group_id`` on ``topic``: its
    latest commit in each listed partition, the earliest offset where it
    never committed. Spark's Kafka source wants every partition listed, and
    the list is metadata-sized."""
    latest = (latest_commits(commits, group_id)
              .filter(F.col("topic") == F.lit(topic))
              .filter(F.col("partition").isin([int(p) for p in partitions]))
              .select("partition", "committed_offset").collect())
    positions = {r["partition"]: r["committed_offset"] for r in latest}
    return starting_offsets_json((topic, p, positions.get(p)) for p in partitions)
