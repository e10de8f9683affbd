"""Token totals by source, language and tokenizer version, kept current by deltas.

Each batch of changes becomes signed rows: an insert adds a document and its
tokens, a delete takes away what the document had, and a revised document does
both. The totals are the sums of those rows, so the corpus is not counted again.
The rows are stored in buckets by document, and a batch reads only the buckets
of the documents that it changes.

A batch is committed once its ``totals`` folder is complete. Running a committed
batch again changes nothing, and one that stopped part way is written anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.llm.tokens import TokenEncoder
from flightdeck.session import Scratch, path_exists

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
ENTRIES = f"doc_id long, {TOTALS}, bucket int"
BUCKETS = 32  # must stay the same for all batches of a folder


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Inserts for a batch: each document with its number of tokens.

    ``tokenizer`` is the path of a tokenizer file, ``version`` the name its
    counts go by. A null or empty text has no tokens and is still a document.
    """
    schema = "doc_id long, source string, lang string, tokens long"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.shared(tokenizer)
        for batch in batches:
            tokens = pa.array([len(ids) // 4 for ids in encoder.encode(batch["text"])], pa.int64())
            columns = [batch["doc_id"], batch["source"], batch["lang"], tokens]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "lang", "tokens"])

    return (
        docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
        .mapInArrow(count, schema)
        .select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")
        .withColumn("deleted", F.lit(False))
    )


def _bucket() -> Column:
    """The bucket of a document. Rows without an id are never looked up and spread evenly."""
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("source", "lang", "tokens")).otherwise(F.xxhash64("doc_id"))
    return F.pmod(spread, F.lit(BUCKETS)).cast("int")


def _is_committed(spark: SparkSession, folder: str, batch: int) -> bool:
    return path_exists(spark, f"{_folder(folder, 'totals', batch)}/_SUCCESS")


def _committed(spark: SparkSession, folder: str, before: int) -> list[int]:
    return [batch for batch in range(before) if _is_committed(spark, folder, batch)]


def _folder(folder: str, kind: str, batch: int) -> str:
    return f"{folder}/{kind}/batch={batch}"


def _read(spark: SparkSession, folder: str, kind: str, batches: list[int], schema: str) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], T.StructType.fromDDL(schema))
    folders = (_folder(folder, kind, batch) for batch in batches)
    return spark.read.schema(schema).option("basePath", f"{folder}/{kind}").parquet(*folders)


def commit_batch(changes: DataFrame, folder: str, batch: int) -> bool:
    """Apply a batch of changes; False if it was committed before.

    ``changes`` holds doc_id, source, lang, tokenizer, tokens and deleted, with
    one outcome for each document and tokenizer; of repeated rows, one that
    deletes wins, then the one with most tokens. A change to a known document
    replaces its count, and deleting an unknown one does nothing. Documents with
    a null id are counted one by one and can't be changed later. Batches are
    numbered from 0 and must be committed in order; one that comes too early is an error.
    """
    spark = changes.sparkSession
    if _is_committed(spark, folder, batch):
        return False
    if batch and not _is_committed(spark, folder, batch - 1):
        raise ValueError(f"batch {batch} must wait for batch {batch - 1}")
    changes = changes.select("doc_id", *KEYS, "tokens", "deleted")
    # Stored, so that counts which come from a tokenizer are made once.
    changes = Scratch(spark, "token-changes").store(changes, f"batch-{batch}")
    known = changes.where(F.col("doc_id").isNotNull())
    outcome = F.max(F.struct("deleted", "tokens", "source", "lang")).alias("last")
    latest = known.groupBy("doc_id", "tokenizer").agg(outcome)
    latest = latest.select("doc_id", "tokenizer", "last.*")
    inserts = (
        latest.unionByName(changes.where(F.col("doc_id").isNull()))
        .where(~F.coalesce("deleted", F.lit(False)))
        .select("doc_id", *KEYS, F.lit(1).cast("long").alias("documents"), "tokens")
    )
    entries = inserts
    earlier = _committed(spark, folder, batch)
    if earlier:
        touched = [row.bucket for row in latest.select(_bucket().alias("bucket")).distinct().collect()]
        held = (
            _read(spark, folder, "entries", earlier, ENTRIES)
            .where(F.col("bucket").isin(touched))
            .join(latest.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi")
            .groupBy("doc_id", *KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where(F.col("documents") != 0)
        )
        taken = held.select(
            "doc_id", *KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens")
        )
        entries = inserts.unionByName(taken)
    entries = entries.withColumn("bucket", _bucket()).hint("rebalance", F.col("bucket"))
    entries.write.mode("overwrite").partitionBy("bucket").parquet(_folder(folder, "entries", batch))
    stored = _read(spark, folder, "entries", [batch], ENTRIES)
    _summed(stored).write.mode("overwrite").parquet(_folder(folder, "totals", batch))
    return True


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")
    )


def totals(spark: SparkSession, folder: str, batches: int) -> DataFrame:
    """Current documents and tokens by source, language and tokenizer version.

    Covers the committed ones of the first ``batches`` batches. Groups without
    documents are left out; null sources and languages are groups of their own.
    """
    rows = _read(spark, folder, "totals", _committed(spark, folder, batches), TOTALS)
    return _summed(rows).where(F.col("documents") != 0)
