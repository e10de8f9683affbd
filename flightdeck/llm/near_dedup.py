"""Near-duplicate documents by MinHash.

One permutation hashes each shingle of a text into one of many bins, and a bin
keeps its smallest hash. An empty bin takes the value of the first filled one in
a fixed random order of its own, so two similar texts fill it alike (optimal
densification). Bands of bins are buckets: similar texts share some.

Texts with equal shingle sets count once. In each bucket, all documents are first
compared with two centers, so a large group of copies needs few pairs. The pairs
are confirmed on the full shingle sets, and linked documents form components. In
a bucket that still spans several components, each document outside the largest one
is then compared with all documents of other components. The likeliest pair of such
a document and a component is confirmed first, which mostly joins them. The other
pairs are confirmed only where the two ends are still apart, so no link is lost.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.groups import connected_components
from flightdeck.session import Scratch

# A pair of similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 42, 6
_BINS = BANDS * ROWS
_PARITY_BITS = 2048
BLOCK = 512  # documents of a bucket that are compared with as many others at once, about
_REMEMBERED_WORDS = 300_000
_words: dict[bytes, int] = {}


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle, one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(_words) > _REMEMBERED_WORDS:
        _words.clear()
    for word in set(found).difference(_words):
        _words[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.array([_words[word] for word in found], np.uint64)
    width = min(words, len(found))
    joined = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        joined = _mixed(joined * np.uint64(31) + hashes[i : len(found) - width + 1 + i])
    return np.unique(joined)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each bin an order of all bins to borrow from, and the factors of a band's rows."""
    random = np.random.default_rng(11)
    order = random.permuted(np.tile(np.arange(_BINS, dtype=np.int16), (_BINS, 1)), axis=1)
    return order, random.integers(1, 1 << 63, (BANDS, ROWS)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def bands(shingles: np.ndarray) -> np.ndarray:
    """The buckets of a non-empty shingle set, one for each band."""
    order, factors = _tables()
    bins = (shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)
    filled, first = np.unique(bins.astype(np.int64), return_index=True)
    values = np.empty(_BINS, np.uint64)
    values[filled] = shingles[first]
    if len(filled) < _BINS:
        empty = np.setdiff1d(np.arange(_BINS), filled)
        values[empty] = values[filled[order[np.ix_(empty, filled)].argmin(axis=1)]]
    return _mixed((values.reshape(BANDS, ROWS) * factors).sum(axis=1, dtype=np.uint64)).view(np.int64)


def parity(shingles: np.ndarray) -> bytes:
    """A bit for each of many bins: whether the number of shingles in it is odd."""
    bins = (shingles & np.uint64(_PARITY_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(bins, minlength=_PARITY_BITS) & 1 == 1).tobytes()


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    @F.pandas_udf("n_shingles long, digest binary, bands array<long>, parity binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingle_set(text, words)
            digest = xxhash.xxh3_128_digest(own.tobytes())
            rows.append((len(own), digest, bands(own) if len(own) else None, parity(own)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "parity"])

    return docs.select("doc_id", sketch("text").alias("sketch")).select("doc_id", "sketch.*")


def _members(distinct: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents of each bucket that has several, with the bucket's size and two centers.

    The centers are the smallest id and the document whose buckets are the largest in
    total, which is the likely original of a group of copies.
    """
    members = distinct.select(F.explode("bands").alias("band"), "doc_id", "n_shingles")
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    sizes = scratch.store(sizes.where("size > 1"), "sizes")
    shared = scratch.store(members.join(sizes.hint("merge"), "band"), "shared")
    reach = shared.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    doc = F.struct("doc_id", "n_shingles")
    centers = (
        shared.join(reach.hint("merge"), "doc_id")
        .groupBy("band")
        .agg(F.min(doc).alias("low"), F.max(F.struct("reach", doc.alias("doc")))["doc"].alias("widest"))
    )
    return shared.join(scratch.store(centers, "centers").hint("merge"), "band")


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document with the two centers of its buckets, if their sizes allow a link."""
    pairs = members.select("doc_id", "n_shingles", F.explode(F.array("low", "widest")).alias("center"))
    sizes = [F.col("n_shingles"), F.col("center.n_shingles")]
    return (
        pairs.where(F.col("doc_id") != F.col("center.doc_id"))
        .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .select(F.least("doc_id", "center.doc_id").alias("a"), F.greatest("doc_id", "center.doc_id").alias("b"))
        .distinct()
    )


def _labelled(rows: DataFrame, components: DataFrame, doc: str, label: str) -> DataFrame:
    """Add the component of the document in column ``doc``; one without links is its own."""
    known = components.select(F.col("vertex").alias(doc), F.col("component").alias(label))
    return rows.join(known.hint("merge"), doc, "left").withColumn(label, F.coalesce(label, doc))


def _across(members: DataFrame, components: DataFrame, sketches: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Pairs of a bucket that lie in different components and may be similar enough.

    One end of such a pair is outside the bucket's largest component, so only those
    documents look for partners. ``likeliest`` marks the best partner that one of them
    has in each other component of a block. Each shingle that only one of two texts has
    changes one bit of parity at most, so pairs that differ in too many bits are left
    out without a loss.
    """
    members = scratch.store(
        _labelled(members.select("band", "size", "doc_id"), components, "doc_id", "component"), "members"
    )
    shares = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("held"))
    largest = shares.groupBy("band").agg(
        F.count(F.lit(1)).alias("several"), F.max(F.struct("held", "component")).alias("largest")
    )
    largest = scratch.store(largest.where("several > 1").select("band", "largest.*"), "several")
    largest = largest.withColumnRenamed("component", "main")
    spread = lambda count: F.pmod(F.xxhash64("doc_id"), F.ceil(count / BLOCK))
    others = lambda count: F.sequence(F.lit(0).cast("long"), F.ceil(count / BLOCK) - 1)
    outsiders = F.col("size") - F.col("held")
    asks = F.transform(others(F.col("size")), lambda n: F.struct(F.col("asking").alias("first"), n.alias("second")))
    answers = F.transform(others(outsiders), lambda n: F.struct(n.alias("first"), F.col("asked").alias("second")))
    sides = (
        members.join(largest.hint("merge"), "band")
        .withColumn("asking", F.when(F.col("component") != F.col("main"), spread(outsiders)))
        .withColumn("asked", spread(F.col("size")))
        .withColumn("place", F.explode(F.when(F.col("asking").isNull(), answers).otherwise(F.array_union(asks, answers))))
        .select("band", "doc_id", "component", F.coalesce("asking", F.lit(-1)).alias("asking"), "asked", "place.*")
        .join(sketches.select("doc_id", "n_shingles", "parity").hint("merge"), "doc_id")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, sizes, labels, asking, asked, first, second = (
            group[name].to_numpy()
            for name in ("doc_id", "n_shingles", "component", "asking", "asked", "first", "second")
        )
        parity = np.frombuffer(b"".join(group["parity"].to_pylist()), np.uint64).reshape(len(ids), -1)
        right = np.flatnonzero(asked == second[0])
        found: tuple[list, list, list] = ([], [], [])
        for i in np.flatnonzero(asking == first[0]):
            # Of two documents that both ask, the one with the smaller id does.
            apart = right[(labels[right] != labels[i]) & ((asking[right] < 0) | (ids[right] > ids[i]))]
            total = sizes[apart] + sizes[i]
            bits = np.bitwise_count(parity[apart] ^ parity[i]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero(bits * (100 + percent) <= total * (100 - percent))
            near = near[np.argsort(bits[near] / total[near], kind="stable")]
            likeliest = np.zeros(len(near), bool)
            likeliest[np.unique(labels[apart[near]], return_index=True)[1]] = True
            found[0].extend(np.minimum(ids[apart[near]], ids[i]).tolist())
            found[1].extend(np.maximum(ids[apart[near]], ids[i]).tolist())
            found[2].extend(likeliest.tolist())
        kinds = (pa.int64(), pa.int64(), pa.bool_())
        return pa.table([pa.array(column, kind) for column, kind in zip(found, kinds)], ["a", "b", "likeliest"])

    pairs = sides.groupBy("band", "first", "second").applyInArrow(compare, "a long, b long, likeliest boolean")
    return pairs.groupBy("a", "b").agg(F.max("likeliest").alias("likeliest"))


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found, last, last_set = [], None, None
        for a, b in zip(left, right):
            if a != last:
                last, last_set = a, shingle_set(a, words)
            other = shingle_set(b, words)
            shared = len(np.intersect1d(last_set, other, assume_unique=True))
            found.append(100 * shared >= percent * (len(last_set) + len(other) - shared))
        return pd.Series(found, dtype=bool)

    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .where(similar("text_a", "text_b"))
        .select("a", "b")
    )


def _components(distinct: DataFrame, docs: DataFrame, scratch: Scratch, words: int, percent: int) -> DataFrame:
    """Columns vertex and component, for the documents that have a link."""
    members = scratch.store(_members(distinct, scratch), "centered")
    # The ids grow with the corpus, so they are merged at every size, never broadcast.
    involved = members.select("doc_id").distinct().hint("merge")
    texts = scratch.store(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi"), "texts")
    pairs = scratch.store(_candidates(members, percent), "pairs")
    links = _links(pairs, texts, words, percent)
    components = scratch.store(connected_components(links, "a", "b"), "components")
    across = scratch.store(_across(members, components, distinct, scratch, percent), "pairs-across")
    for turn, likeliest in enumerate((True, False)):
        pairs = across.where(F.col("likeliest") == likeliest).select("a", "b")
        if not likeliest:
            pairs = _labelled(_labelled(pairs, components, "a", "of_a"), components, "b", "of_b")
            pairs = scratch.store(pairs.where("of_a != of_b").select("a", "b"), "pairs-left")
        if pairs.isEmpty():
            continue
        links = scratch.store(_links(pairs, texts, words, percent), f"links-{turn}")
        if not links.isEmpty():
            known = components.select(F.col("vertex").alias("a"), F.col("component").alias("b"))
            components = scratch.store(connected_components(links.unionByName(known), "a", "b"), f"components-{turn}")
    return components


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent``.

    Columns: doc_id, n_shingles, component_id (the smallest id of the group),
    kept (whether it is that document). Documents without words and those with a
    null id are groups of their own and kept. Every input row gives one row.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sketches = scratch.store(_sketches(docs, words), "sketches")
    worded = sketches.where("n_shingles > 0 and doc_id is not null")
    # Stored first, so that Spark can split the copies of a text that has very many.
    firsts = scratch.store(worded.groupBy("digest").agg(F.min("doc_id").alias("first")), "firsts")
    first_ids = firsts.select(F.col("first").alias("doc_id"))
    distinct = worded.join(first_ids.hint("merge"), "doc_id", "left_semi")
    components = _components(distinct, docs, scratch, words, percent)
    return (
        sketches.join(firsts, "digest", "left")
        .withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")))
        .join(components.withColumnRenamed("vertex", "first"), "first", "left")
        .withColumn("component_id", F.coalesce("component", "first", "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
