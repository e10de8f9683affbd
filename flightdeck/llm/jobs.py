"""Corpus jobs over a folder of tables: documents, pages, labels, benchmark, embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import (
    alignment,
    decontamination,
    language_id,
    near_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_files,
    token_totals,
    vector_search,
    warc,
    whitening,
)
from flightdeck.session import Scratch, scratch_path
from flightdeck.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of near-equal bytes."""
    return sharding.balanced_shards(_table(spark, tables_dir, "documents"), 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written to seekable files and read back."""
    files = token_files.write_token_files(
        _table(spark, tables_dir, "documents"),
        _tokenizer("byte_bpe_50k.json"),
        scratch_path(spark, "token-files"),
    )
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after a first batch of all documents."""
    folder = scratch_path(spark, "token-totals")
    docs = _table(spark, tables_dir, "documents")
    counted = token_totals.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), "byte_bpe_50k")
    token_totals.commit_batch(counted, folder, 0)
    return token_totals.totals(spark, folder, 1)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages, written to web archives and read back."""
    pages = _table(spark, tables_dir, "pages")
    return warc.archived_pages(warc.write_archives(pages, scratch_path(spark, "page-archives")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into as few sequences of 4096 tokens as best fit finds."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json")).drop("ids")


def _fold(folds: int):
    """A fixed fold for each document, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is kept out of the learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_id.predict_language(model).alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a fifth of them is kept out of the learning."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    rows = docs.select("doc_id", quality.document_statistics().alias("statistics"))
    rows = Scratch(spark, "document-quality").store(rows, "statistics")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labelled = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(rows.join(labelled, "doc_id"))
    scored = rows.select(
        "doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their pairs of words."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), words=2)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, word for word or paraphrased."""
    docs, benchmark = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.leaked_items(docs, benchmark)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that the corpus holds earlier."""
    kept = substring_dedup.without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their first 16 principal components, scaled to variance one."""
    return whitening.whitened_embeddings(_table(spark, tables_dir, "embeddings"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document."""
    docs = _table(spark, tables_dir, "documents")
    links = alignment.tokenizer_links(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return links.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"
    )
