"""From raw documents to packed training sequences, one stored table after another.

Each stage takes the documents that the one before kept. All but the last
return the columns of the documents; the last returns their packed pieces.

Repeated rows share one fate, and an empty table stays empty. Documents without
a doc_id can't be told apart, so near-dedup and decontamination keep them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import decontamination, language_id, near_dedup, packing, quality
from flightdeck.session import Scratch
from flightdeck.sources.tables import table_path

LEAST_QUALITY = 0.3


def _kept(docs: DataFrame, condition) -> DataFrame:
    """The documents that meet a condition, with their own columns only."""
    return docs.select(F.struct("*").alias("doc"), condition.alias("keep")).where("keep").select("doc.*")


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those between two languages.

    The languages are learned from the documents' own language tags.
    """
    model = language_id.fit_languages(docs)
    found = language_id.predict_language(model)
    return _kept(docs, (found["lang_pred"] != language_id.UNKNOWN) & ~found["ambiguous"])


def good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score below 0.3, as learned from the ``labels`` table."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    labels = labels.where("doc_id is not null").select("doc_id", F.col("quality").alias("label"))
    rows = docs.select("doc_id", quality.document_statistics().alias("statistics"))
    rows = Scratch(spark, "corpus-quality").store(rows, "statistics")
    model = quality.fit_quality(rows.join(labels, "doc_id"))
    return _kept(docs, quality.quality_score(model, quality.document_statistics()) >= LEAST_QUALITY)


def deduplicated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_dedup.near_duplicates(docs, words=5, percent=80)
    dropped = groups.where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the ``benchmark`` table."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = decontamination.leaked_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("language ID", identified),
    ("quality classifier", good),
    ("MinHash near-dedup", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
