"""Helpers shared by the corpus operators: columns computed in Python over
bounded Arrow slices, lineage cuts, and bounded training samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from routeflow.session import new_run_dir, work_root

# Rows and bytes of text that one call of a Python function sees at most; a
# single longer row is passed alone.
SLICE_ROWS = 1024
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices within the bounds above."""
    rows = max(1, min(SLICE_ROWS, SLICE_BYTES * batch.num_rows // max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def raw_texts(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def packed(texts: DataFrame) -> DataFrame:
    """``texts`` (``text`` and its ``key``) with each text compressed, for joins
    that send texts to several places: zstd leaves about two thirds of what
    Spark's own compression of a shuffle does. ``unpacked`` reads them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw = [text or b"" for text in raw_texts(part, "text")]
                text = pa.StructArray.from_arrays(
                    [pa.array([len(x) for x in raw], pa.int32()),
                     pa.array([pa.compress(x, codec="zstd", asbytes=True) for x in raw], pa.binary())], names=["size", "zstd"])
                yield pa.RecordBatch.from_arrays([text, part.column("key")], names=["text", "key"])

    return texts.select("text", "key").mapInArrow(run, "text struct<size:int,zstd:binary>, key bigint")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with the bytes of their ``packed`` texts, cut where these
    come to more than ``SLICE_BYTES``. Plain texts stay as they are."""
    for batch in batches:
        text = batch.column("text")
        if not pa.types.is_struct(text.type):
            yield batch
            continue
        size, zstd = (c.to_pylist() for c in text.flatten())
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // SLICE_BYTES, prepend=0)).tolist()
        for start, end in pairwise(dict.fromkeys([0, *cuts, len(size)])):
            raw = [pa.decompress(x, n, codec="zstd", asbytes=True) if n else b"" for n, x in zip(size[start:end], zstd[start:end], strict=True)]
            yield batch.slice(start, end - start).set_column(batch.schema.get_field_index("text"), "text", pa.array(raw, pa.binary()))


def with_python_columns(df: DataFrame, fields: str,
                        compute: Callable[[pa.RecordBatch], dict[str, list]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields`` added.

    ``compute`` gets a slice of rows and returns a list of values for each new
    column. Every input column passes through; one named like a new column is
    replaced. The work is narrow, so a lost task is simply run again.
    """
    new = StructType.fromDDL(fields)
    kept = df.drop(*new.names)
    schema = StructType(kept.schema.fields + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(f.dataType) for f in new.fields]
        for batch in batches:
            for part in slices(batch):
                values = compute(part)
                added = [pa.array(values[n], t) for n, t in zip(new.names, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added],
                                                 names=[*part.schema.names, *new.names])

    return kept.mapInArrow(run, schema)


def passing_through(df: DataFrame, names: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(df)`` with exactly the columns of ``df``, where ``change`` adds
    the columns ``names`` for its own use. Columns of ``df`` with such names
    are kept out of its way."""
    own = {c: f"{c}_{uuid.uuid4().hex}" for c in df.columns if c.lower() in names}
    out = change(df.withColumnsRenamed(own)).drop(*names)
    return out.withColumnsRenamed({away: c for c, away in own.items()}).select(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` saved in the session's shared checkpoint folder, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    root = work_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the session's shared folder and read from
    there: smaller than ``cut_lineage`` for many rows, of which later steps
    read only the columns they use."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def balanced(rows: DataFrame, label: str, spread: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, at most twice as many in all.

    Rows are chosen by a hash of ``spread``, so the choice does not depend on
    their order. Rows with a null label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.coalesce(*[F.when(F.col(label) == F.lit(k), F.lit(min(1.0, per_label / n)))
                         for k, n in counts.items()], F.lit(0.0))
    return (rows.where(F.pmod(F.xxhash64(spread), F.lit(1 << 20)) < share * (1 << 20))
            .limit(2 * per_label * max(1, len(counts))))


def labelled_sample(texts: DataFrame, label: str, text: str, per_label: int,
                    piece_chars: int) -> list[tuple]:
    """(label, piece of text) pairs, about ``per_label`` of each label.

    A piece starts at a hashed place within its text. The result holds at most
    twice ``per_label`` pieces a label, each of at most ``piece_chars``
    characters, whatever the size of the input.
    """
    chosen = balanced(texts.where(F.length(text) > 0), label, F.col(text), per_label)
    start = F.pmod(F.xxhash64(F.col(text), F.lit(1)),
                   F.greatest(F.lit(1), F.length(text) - F.lit(piece_chars) + 1)).cast("int") + 1
    rows = chosen.select(F.col(label).alias("label"), F.col(text).substr(start, F.lit(piece_chars)).alias("piece"))
    return sorted((r[0], r[1]) for r in rows.collect())
