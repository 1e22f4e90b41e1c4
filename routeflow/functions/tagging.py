"""The demo producer's labelling rules as column expressions.

The producer keeps one counter that advances twice per message, first for the
key and then for the value, so message ``seq`` sees ``2*seq + 1`` for its key
and ``2*seq + 2`` for its value. A key is tagged when its count is a multiple
of the period; a value gets the first branch prefix when its count is, and the
second otherwise. With period 3 that tags keys of messages 1, 4, 7, ... and
sends values of messages 2, 5, 8, ... to the first branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeflow.defaults import BRANCH_1_PREFIX, BRANCH_2_PREFIX, FILTER_PREFIX, TAG_PERIOD
from routeflow.functions.text import ColumnLike, col


def tagged_key(seq: ColumnLike, key: ColumnLike, prefix: str = FILTER_PREFIX,
               period: int = TAG_PERIOD) -> Column:
    count = col(seq) * 2 + 1
    return F.when(count % period == 0, F.concat(F.lit(prefix), col(key))).otherwise(col(key))


def tagged_value(seq: ColumnLike, value: ColumnLike, first_prefix: str = BRANCH_1_PREFIX,
                 second_prefix: str = BRANCH_2_PREFIX, period: int = TAG_PERIOD) -> Column:
    count = col(seq) * 2 + 2
    tag = F.when(count % period == 0, F.lit(first_prefix)).otherwise(F.lit(second_prefix))
    return F.concat(tag, col(value))
