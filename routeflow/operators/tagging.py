"""Tag untagged messages with the demo producer's routing labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routeflow.defaults import BRANCH_1_PREFIX, BRANCH_2_PREFIX, FILTER_PREFIX, TAG_PERIOD
from routeflow.functions.tagging import tagged_key, tagged_value


def tag_keys(df: DataFrame, seq_col: str = "seq", key_col: str = "key",
             prefix: str = FILTER_PREFIX, period: int = TAG_PERIOD) -> DataFrame:
    """Prepend ``prefix`` to the key of messages 1, 4, 7, ... (period 3)."""
    return df.withColumn(key_col, tagged_key(seq_col, key_col, prefix, period))


def tag_values(df: DataFrame, seq_col: str = "seq", value_col: str = "value",
               first_prefix: str = BRANCH_1_PREFIX, second_prefix: str = BRANCH_2_PREFIX,
               period: int = TAG_PERIOD) -> DataFrame:
    """Prepend the first branch prefix to values of messages 2, 5, 8, ...
    (period 3) and the second to all others."""
    return df.withColumn(value_col, tagged_value(seq_col, value_col, first_prefix,
                                                 second_prefix, period))


def tag_messages(df: DataFrame, seq_col: str = "seq", speaker_col: str = "speaker",
                 quote_col: str = "quote", prefix: str = FILTER_PREFIX,
                 first_prefix: str = BRANCH_1_PREFIX, second_prefix: str = BRANCH_2_PREFIX,
                 period: int = TAG_PERIOD) -> DataFrame:
    """Producer messages as tagged (seq, key, value) records plus the other
    columns; speaker and quote are used exactly as stored."""
    return df.withColumns({
        "key": tagged_key(seq_col, speaker_col, prefix, period),
        "value": tagged_value(seq_col, quote_col, first_prefix, second_prefix, period),
    })
