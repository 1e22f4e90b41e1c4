"""The corpus operators applied to the tables of one folder.

Every job takes ``(spark, tables_dir)``, reads ``documents``, ``pages``,
``embeddings``, ``benchmark`` or ``labels`` (``<name>.parquet``) in full and
returns one row per document, page, piece or neighbour, with ids and digests
of what the operator found. Files of tokenizers lie in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.decontamination import mark_benchmark_passages
from routeflow.llm.frames import balanced, fold_of
from routeflow.llm.language import identify_language, train_tagger
from routeflow.llm.neighbours import nearest_neighbours
from routeflow.llm.packing import pack_documents
from routeflow.llm.page_text import extract_text, train_content_model
from routeflow.llm.passages import shared_passages
from routeflow.llm.personal_data import KINDS, find_personal_data, train_judge
from routeflow.llm.quality import TEXTS_PER_CLASS, score_quality, train_quality
from routeflow.llm.ranking import rank_documents
from routeflow.llm.repeats import remove_repeats
from routeflow.llm.simhash import simhash_components
from routeflow.llm.toxicity import score_toxicity, train_toxicity
from routeflow.sources.tables import read_table

HELD_OUT = 0  # the fold of documents that no model learns from


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(fold_of(doc_id) == HELD_OUT, F.lit(False))


def learnable(rows: DataFrame) -> DataFrame:
    """Rows whose document models may learn from; a null id is in no fold."""
    return rows.where(fold_of(F.col("doc_id")) != HELD_OUT)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many lie in benchmark passages, and whose."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(documents, read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("leak_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return marked.select("doc_id", F.col("leak_words").alias("n_words"), hit.alias("n_hit"),
                         F.size("leak_items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"),
                         (hit > 0).alias("contaminated"))


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train_content_model(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = learnable(read_table(spark, tables_dir, "labels")).select("doc_id", "quality")
    chosen = F.broadcast(balanced(labels, "quality", F.col("doc_id"), TEXTS_PER_CLASS))
    scored = score_quality(documents, train_quality(documents.join(chosen, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = learnable(read_table(spark, tables_dir, "labels")).select("doc_id", "toxic")
    chosen = F.broadcast(balanced(labels, "toxic", F.col("doc_id"), TEXTS_PER_CLASS))
    scored = score_toxicity(documents, train_toxicity(documents.join(chosen, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    told = identify_language(documents.drop("lang"), train_tagger(learnable(documents)))
    return told.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                       F.col("lang_score").alias("score"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the strict formats in each document, and digests of all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train_judge(documents))
    strict = F.filter("personal_data", lambda s: s["strict"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(strict), 256).alias("base_sha256"),
                        joined(F.col("personal_data")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the component it links to."""
    found = simhash_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that repeat elsewhere, and a digest of the rest."""
    done = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def passage_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share a near-duplicate passage of 50 words or more."""
    return shared_passages(read_table(spark, tables_dir, "documents"))
