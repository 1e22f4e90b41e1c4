"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps with all their columns; the last returns the packed pieces. ``run``
writes every stage's result as a table in the session's shared folder and
reads it again, so that a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.decontamination import drop_contaminated
from routeflow.llm.jobs import tokenizer_file
from routeflow.llm.language import keep_identified, train_tagger
from routeflow.llm.packing import pack_documents
from routeflow.llm.personal_data import redact, train_judge
from routeflow.llm.simhash import keep_one_per_component
from routeflow.session import join_path, new_run_dir
from routeflow.sources.tables import read_table


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs, train_tagger(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_component(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    clean = redact(docs, train_judge(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    root = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = join_path(root, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
