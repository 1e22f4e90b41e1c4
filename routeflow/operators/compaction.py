"""Log compaction: the newest record of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact_log(df: DataFrame, log_cols: Sequence[str] = ("topic", "partition"), key_col: str = "key",
                order_col: str = "offset", value_col: str = "value") -> DataFrame:
    """The record with the largest offset of each key in each partition, as a
    compacted topic keeps it; a key whose newest value is null is gone.

    Each task hands on one record per key it sees, so a hot key costs no more
    than any other.
    """
    newest = F.max_by(F.struct(*df.columns), order_col)
    return df.groupBy(*log_cols, key_col).agg(newest.alias("_newest")).select("_newest.*").filter(F.col(value_col).isNotNull())
