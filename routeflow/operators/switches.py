"""How often the state of a long sequence changes.

Positions are cut into slices, so that a sequence of any length is spread over all
tasks. Changes within a slice are counted there; each slice leaves one row with its
first and last state, and the changes between slices come from those rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeflow.operators.gaps import SLICE_OFFSETS


def state_changes(records: DataFrame, scope: Sequence[str], state: str, position: str = "offset",
                  slice_offsets: int = SLICE_OFFSETS) -> DataFrame:
    """For each ``scope``, how often ``state`` went ``from_`` one value ``to_``
    another between neighbours in order of ``position``: one row for each two
    values, with the number of ``changes`` and the position of the ``latest``.

    Rows with one scope, position and state are copies and count once. Rows with a
    null state or position are left out; a null in ``scope`` is a value like any other.
    """
    scope = list(scope)
    own = (records.where(F.col(state).isNotNull() & F.col(position).isNotNull())
           .select(*scope, F.col(position).cast("bigint").alias("_at"), F.col(state).alias("_state")).distinct()
           .withColumn("_slice", F.floor(F.col("_at") / F.lit(slice_offsets)).cast("bigint")))
    before = F.lag("_state").over(Window.partitionBy(*scope, "_slice").orderBy("_at", "_state"))
    within = own.withColumn("_before", before).groupBy(*scope, "_before", "_state").agg(
        F.count("*").alias("_n"), F.max("_at").alias("_latest"))
    slices = own.groupBy(*scope, "_slice").agg(
        F.min(F.struct("_at", "_state")).alias("_opening"), F.max(F.struct("_at", "_state")).alias("_closing"))
    earlier = Window.partitionBy(*scope).orderBy("_slice")
    between = slices.select(*scope, F.lag("_closing._state").over(earlier).alias("_before"), F.col("_opening._state").alias("_state"),
                            F.lit(1).cast("bigint").alias("_n"), F.col("_opening._at").alias("_latest"))
    return (within.unionByName(between)
            .where(F.col("_before") != F.col("_state"))
            .groupBy(*scope, F.col("_before").alias(f"from_{state}"), F.col("_state").alias(f"to_{state}"))
            .agg(F.sum("_n").alias("changes"), F.max("_latest").alias("latest")))
