"""Reshaping record streams: flat-map values, merge streams, re-key.

All three are narrow: a generator in the projection, a union, and a new key
expression. Re-keying changes no partitioning by itself; a writer groups equal
keys where the sink needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeflow.functions.text import space_words


def flat_map_values(df: DataFrame, values: Column, value_col: str = "value",
                    pos_col: str = "pos") -> DataFrame:
    """Zero or more output records per record, one per element of ``values``.

    The key and other columns are kept; ``pos`` is the element's zero-based
    place. A null or empty array gives no rows.
    """
    others = [c for c in df.columns if c not in (value_col, pos_col)]
    return df.select(*others, F.posexplode(values).alias(pos_col, value_col))


def split_words(df: DataFrame, value_col: str = "value", word_col: str = "word",
                pos_col: str = "pos") -> DataFrame:
    """One record per word of the value (maximal runs of non-U+0020 text)."""
    out = flat_map_values(df, space_words(value_col), value_col="_word", pos_col=pos_col)
    return out.withColumnRenamed("_word", word_col)


def merge_streams(*dfs: DataFrame) -> DataFrame:
    """All records of every input, duplicates kept, no order between inputs
    (UNION ALL by column name)."""
    if not dfs:
        raise ValueError("merge_streams needs at least one input")
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def rekey(df: DataFrame, key: Column, key_col: str = "key") -> DataFrame:
    """Replace the key by ``key`` and keep everything else."""
    return df.withColumn(key_col, key)
