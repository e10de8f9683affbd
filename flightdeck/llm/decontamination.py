"""Documents that repeat benchmark items, word for word or paraphrased.

Only words of the benchmark matter, so each document is first reduced to its
sequence of those, once. Passages of that sequence are TF-IDF vectors, and a
randomised singular value decomposition over all of them gives the latent space,
in which words that the corpus uses alike lie close together. Passages near an
item there are candidates, even if other words carry its meaning. So are passages
that hold enough of the item's own weight, which keeps plain copies safe. A
passage holds little of a long item, so those are also searched by their parts.

A candidate is confirmed by the longest common subsequence of its words with the
item's. One that keeps nearly all words is a copy. One that keeps fewer is a
paraphrase, and counts only if it also holds the answer: the item's last words.

The driver holds the words of the benchmark. Its items are searched in blocks
that are small enough for every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import Scratch

ITEMS = 256  # of a block, long ones counted by their parts
DIMENSIONS = 32  # of the latent space
PASSAGE = 32  # benchmark words of a passage; the next one starts after half of them
LEAST_LATENT = 0.75  # cosine in the latent space
LEAST_COSINE = 0.25  # of the TF-IDF vectors
LEAST_HELD = 0.25  # share of the item's weight that a passage holds
# Words in a larger share of passages have no weight, unless an item has hardly any others.
COMMON, LEAST_RARE = 1 / 8, 5
COPIED, PARAPHRASED = 0.8, 0.6  # share of the item's words found in order
ANSWER = 5  # last words of an item
REGION = 16  # half passages whose words are compared with the items' words at once
_SUMMED_AT_ONCE = 16

HITS = "doc_id long, item_id long, cosine double, overlap double, answered boolean"
_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _split(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_SEPARATORS).split()


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(item)) - 1
    row = everything
    for word in words:
        shared = row & places.get(word, 0)
        row = (row + shared | row - shared) & everything
    return len(item) - row.bit_count()


def _parts(item: list) -> list[list]:
    """What an item is searched by: itself and, if a passage holds less than half, its parts."""
    if len(item) <= 2 * PASSAGE:
        return [item]
    return [item, *(item[at : at + PASSAGE] for at in range(0, len(item), PASSAGE))]


def _blocks(items: Iterable[tuple[int, list[int]]]) -> Iterator[list[tuple[int, list[int]]]]:
    """Items in blocks that have about ``ITEMS`` parts."""
    block, parts = [], 0
    for item in items:
        block.append(item)
        parts += len(_parts(item[1]))
        if parts >= ITEMS:
            yield block
            block, parts = [], 0
    if block:
        yield block


def _sums(vectors: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Sums of the vectors of each group; the groups are in ascending order."""
    sums = np.zeros((count, vectors.shape[1]), vectors.dtype)
    if len(groups):
        first = np.flatnonzero(np.diff(groups, prepend=-1))
        sums[groups[first]] = np.add.reduceat(vectors, first, axis=0)
    return sums


@dataclass(frozen=True)
class LatentSpace:
    weights: np.ndarray  # inverse document frequency of each term
    basis: np.ndarray  # term by latent dimension, weighted

    def passages(self, terms: np.ndarray, halves: int) -> tuple[np.ndarray, np.ndarray]:
        """Latent vectors of a document's passages, and the lengths of their TF-IDF vectors.

        A word that a passage repeats adds to its length as if it were several words.
        """
        weighty = np.flatnonzero(self.weights[terms])
        own = terms[weighty]
        vectors = np.column_stack([self.basis[own], self.weights[own] ** 2])
        sums = _passages(vectors, weighty, halves)
        return _unit(sums[:, :-1]), np.sqrt(sums[:, -1:])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _passages(vectors: np.ndarray, places: np.ndarray, halves: int) -> np.ndarray:
    """Sums of the word vectors of each passage, which is one half and the next."""
    sums = _sums(vectors, places // (PASSAGE // 2), halves)
    sums[:-1] += sums[1:]
    return sums


@dataclass(frozen=True)
class SoughtItems:
    ids: list[int]
    items: list[list[int]]
    owners: list[int]  # the item of each part
    rows: np.ndarray  # for each term its row in ``shares`` and ``uses``, or -1
    uses: np.ndarray  # term by item: how often the item has the term
    shares: np.ndarray  # term by part: what the term adds to the product with the part
    latent: np.ndarray  # part by latent dimension, of length 1
    lengths: np.ndarray  # of the parts' TF-IDF vectors

    def within_reach(self, rows: np.ndarray, halves: int) -> np.ndarray:
        """Around which passages there are enough words of which items, in any order."""
        sizes = np.array([len(item) for item in self.items])
        within, half = np.zeros((halves, len(sizes)), bool), PASSAGE // 2
        for first in range(0, halves, REGION):
            start, end = first * half - sizes.max(), (first + REGION + 1) * half + sizes.max()
            near = np.unique(rows[max(0, start) : end])
            held = self.uses[near[near >= 0]].sum(axis=0, dtype=np.int32)
            within[first : first + REGION] = held >= PARAPHRASED * sizes
        return within

    def candidates(self, space: LatentSpace, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which passages of a document may repeat which parts, and their cosines."""
        halves = -(-len(terms) // (PASSAGE // 2))
        within = self.within_reach(self.rows[terms], halves)
        if not within.any():
            return np.zeros((0, 0), bool), np.zeros((0, 0))
        latent, lengths = space.passages(terms, halves)
        rows = self.rows[terms]
        places = np.flatnonzero(rows >= 0)
        products = _passages(self.shares[rows[places]], places, halves)
        plain = products / np.maximum(lengths, 1e-9)
        near = latent @ self.latent.T
        likely = (plain >= LEAST_COSINE) & (products >= LEAST_HELD * self.lengths)
        return (likely | (near >= LEAST_LATENT)) & within[:, self.owners], np.minimum(np.maximum(plain, near), 1)

    def hits(self, space: LatentSpace, doc_id: int | None, terms: np.ndarray) -> list[tuple]:
        """Confirmed items of one document, each with its best passage."""
        near: dict[int, dict[int, float]] = {}
        likely, cosines = self.candidates(space, terms)
        for at, part in np.argwhere(likely).tolist():
            passages = near.setdefault(self.owners[part], {})
            passages[at] = max(passages.get(at, 0.0), float(cosines[at, part]))
        found = []
        for i, passages in near.items():
            item, best = self.items[i], None
            for at, cosine in passages.items():
                start = at * (PASSAGE // 2)
                around = terms[max(0, start - len(item)) : start + PASSAGE + len(item)].tolist()
                if sum(map(set(around).__contains__, item)) < PARAPHRASED * len(item):
                    continue  # no subsequence can be long enough
                overlap = common_subsequence(item, around) / len(item)
                if overlap < PARAPHRASED or best and overlap <= best[3]:
                    continue
                answer = item[-ANSWER:]
                answered = common_subsequence(answer, around) == len(answer)
                if overlap >= COPIED or answered:
                    best = (doc_id, self.ids[i], cosine, overlap, answered)
            if best:
                found.append(best)
        return found


def _encoded(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """The benchmark words of each document, in order, as 32-bit integers."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for text in batch["text"]:
                own = [term for term in map(known.get, _split(text.as_py())) if term is not None]
                terms.append(np.array(own, np.int32).tobytes())
            columns = [batch["doc_id"], pa.array(terms, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "terms"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, terms binary"
    )


def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for terms in batch["terms"]:
            if own := terms.as_py():
                yield np.frombuffer(own, np.int32)


def _frequencies(encoded: DataFrame, terms: int) -> tuple[np.ndarray, int]:
    """In how many passages each term is, and the number of passages."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms + 1, np.int64)
        for own in _terms(batches):
            place = np.arange(len(own)) // (PASSAGE // 2)
            pairs = np.concatenate([place * terms + own, np.maximum(place - 1, 0) * terms + own])
            total[:terms] += np.bincount(np.unique(pairs) % terms, minlength=terms)
            total[terms] += place[-1] + 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    rows = encoded.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    found = np.zeros(terms + 1, np.int64)
    for term, n in rows:
        found[term] = n
    return found[:terms], int(found[terms])


def _gram_sketch(encoded: DataFrame, weights: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The passages' Gram matrix times ``seeds``, summed over all tasks."""
    weighted = (weights[:, None] * seeds).astype(np.float32)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weighted.shape, np.float64)
        for batch in batches:
            held = list(_terms([batch]))
            for at in range(0, len(held), 200):
                part = held[at : at + 200]
                passage = [np.arange(len(own)) // PASSAGE for own in part]
                before = np.cumsum([0, *(own[-1] + 1 for own in passage)])
                passage = np.concatenate([own + n for own, n in zip(passage, before)])
                terms = np.concatenate(part)
                weighty = weights[terms] > 0
                passage, terms = passage[weighty], terms[weighty]
                products = _sums(weighted[terms], passage, before[-1])
                order = np.argsort(terms, kind="stable")
                total += _sums(products[passage[order]], terms[order], len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f4").tobytes()])], ["total"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weighted.size, np.float64)
        for batch in batches:
            for row in batch["total"]:
                total += np.frombuffer(row.as_py(), "<f4")
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f4").tobytes()])], ["total"])

    sums, parts = encoded.mapInArrow(multiply, "total binary"), encoded.rdd.getNumPartitions()
    while parts > _SUMMED_AT_ONCE:
        parts = -(-parts // _SUMMED_AT_ONCE)
        sums = sums.repartition(parts).mapInArrow(add, "total binary")
    # Stored, so that the tasks run side by side before the sums are fetched one by one.
    sums = Scratch(encoded.sparkSession, "decontamination").store(sums, "sums")
    total = np.zeros(weighted.size)
    for row in sums.toLocalIterator():
        total += np.frombuffer(row.total, "<f4")
    return weights[:, None] * np.reshape(total, weighted.shape)


def _latent_space(encoded: DataFrame, items: list[list[int]], terms: int) -> LatentSpace:
    """The main directions of all passages, by a randomised singular value decomposition."""
    counts, passages = _frequencies(encoded, terms)
    weights = np.log((passages + 1) / (counts + 1)) + 0.1
    common = counts > COMMON * passages
    for item in items:
        if np.count_nonzero(~common[item]) < LEAST_RARE:
            common[item] = False
    weights[common] = 0
    seeds = np.random.default_rng(5).normal(size=(terms, min(DIMENSIONS, terms)))
    span = np.linalg.qr(_gram_sketch(encoded, weights, seeds))[0]
    small = span.T @ _gram_sketch(encoded, weights, span)
    squares, turns = np.linalg.eigh((small + small.T) / 2)
    kept = squares > 1e-6 * max(squares[-1], 1e-9)
    basis = span @ turns[:, kept]  # a direction counts by its singular value in the passages
    return LatentSpace(weights, (weights[:, None] * basis).astype(np.float32))


def _sought(block: list[tuple[int, list[int]]], space: LatentSpace) -> SoughtItems:
    items = [item for _, item in block]
    parts = [(owner, part) for owner, item in enumerate(items) for part in _parts(item)]
    used = np.unique(np.concatenate(items))
    rows = np.full(len(space.weights), -1, np.int32)
    rows[used] = np.arange(len(used))
    vectors = np.zeros((len(parts), len(used)))
    for vector, (_, part) in zip(vectors, parts):
        np.add.at(vector, rows[part], 1)
    uses = np.zeros((len(used), len(items)), np.int32)
    for i, item in enumerate(items):
        np.add.at(uses[:, i], rows[item], 1)
    latent = _unit(vectors @ space.basis[used])
    weights = space.weights[used]
    vectors *= weights
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    shares = (vectors / lengths[:, None] * weights).T.astype(np.float32)
    owners = [owner for owner, _ in parts]
    ids = [item_id for item_id, _ in block]
    return SoughtItems(ids, items, owners, rows, uses, np.ascontiguousarray(shares), latent, lengths.astype(np.float32))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item (item_id, text) that it repeats.

    Columns: doc_id, item_id, cosine and overlap of the best passage, answered.
    Null and empty texts repeat nothing and are not repeated; of repeated rows
    each counts. An item must be found whole or paraphrased, so single words of
    it are no leak.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], HITS)
    rows = benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    split = [(row.item_id, words) for row in rows if (words := _split(row.text))]
    if not split:
        return found
    known = {word: i for i, word in enumerate(sorted({word for _, words in split for word in words}))}
    items = [(item_id, [known[word] for word in words]) for item_id, words in split]
    encoded = Scratch(spark, "decontamination").store(_encoded(docs, known), "terms")
    space = _latent_space(encoded, [item for _, item in items], len(known))
    shared = spark.sparkContext.broadcast(space)
    for block in _blocks(items):
        sought = spark.sparkContext.broadcast(_sought(block, space))
        found = found.unionByName(encoded.mapInArrow(_searching(shared, sought), HITS))
    return found


def _searching(space, sought):
    """A function that searches batches of encoded documents for a block of items."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_())
        names = [field.split()[0] for field in HITS.split(", ")]
        for batch in batches:
            hits = [
                hit
                for doc_id, terms in zip(batch["doc_id"].to_pylist(), batch["terms"])
                if len(own := np.frombuffer(terms.as_py(), np.int32))
                for hit in sought.value.hits(space.value, doc_id, own)
            ]
            if hits:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*hits), kinds)], names)

    return search
