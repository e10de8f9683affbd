"""Alignment of two tokenizers over a corpus, by sparse matrix products.

Two tokenizers cut the same bytes in different places. Each has an incidence matrix
with a row for each of its tokens and a column for each byte. The product A·Bᵀ then
links the tokens that overlap and holds the bytes they share. Where tokens of both
end, a group ends. With a column for each group instead, the product links the
tokens of a group.

Neither tokenizer has tokens that reach from a letter into the space behind it, so
texts are cut there, and the parts that recur in a batch are aligned once.

How many documents hold a linked pair of ids is counted over the whole corpus. Each
block of documents then gets the counts of its own pairs, each once.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.words import one_array, ranges, slices
from flightdeck.session import Scratch

SLICE_BYTES = 3 << 20  # text that is aligned at once; it takes about 100 times as much memory
_CUT = "\x1f"
_SPACE = "▁"  # how the second tokenizer writes a space


@dataclass
class Csr:
    """A sparse matrix: row i has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def incidence(cls, lengths: np.ndarray) -> Csr:
        """Rows of ones, each where the one before ends."""
        total = int(lengths.sum())
        return cls(np.concatenate([[0], np.cumsum(lengths)]), np.arange(total), np.ones(total, np.int64))

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, width: int) -> Csr:
        """The matrix with ``width`` columns, turned."""
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=width)
        return Csr(np.concatenate([[0], np.cumsum(counts)]), self.rows()[order], self.values[order])

    def times(self, other: Csr, width: int) -> Csr:
        """The product, row by row: each value of a row scales a row of ``other``, and the rows add up."""
        lengths = np.diff(other.starts)[self.columns]
        picked = ranges(other.starts[self.columns], lengths)
        keys = np.repeat(self.rows(), lengths) * width + other.columns[picked]
        values = np.repeat(self.values, lengths) * other.values[picked]
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        values = np.add.reduceat(values, first) if len(first) else values
        starts = np.searchsorted(keys[first] // width, np.arange(len(self.starts)))
        return Csr(starts, keys[first] % width, values)


@dataclass
class Aligned:
    """Tokens, groups and links of several texts, one text after another."""

    tokens_a: np.ndarray  # of each text
    tokens_b: np.ndarray
    groups: np.ndarray
    shared: np.ndarray  # links within groups
    links: np.ndarray
    pairs: np.ndarray  # the two ids of each link, packed
    written: pa.Array  # the ids by group


def pack(a, b):
    """Two ids in one long."""
    return a << 32 | b


def _bytes_of_symbols() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


class TokenizerPair:
    """Two tokenizers whose tokens are known as bytes."""

    _shared: dict[tuple[str, str], TokenizerPair] = {}

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=path_b)
        symbols = _bytes_of_symbols()
        names = {i: name for name, i in json.loads(self._a.to_str())["model"]["vocab"].items()}
        self._bytes_a = pa.array(
            [bytes(symbols[c] for c in names.get(i, "")) for i in range(max(names) + 1)], pa.large_binary()
        )
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = pa.array(
            [
                bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace(_SPACE, " ").encode()
                for i, piece in enumerate(pieces)
            ],
            pa.large_binary(),
        )
        self._parts = pa.array([], pa.large_string())  # of the last batch, with their ids
        self._ids = [(np.empty(0, np.int64), np.empty(0, np.int32))] * 2

    @classmethod
    def shared(cls, path_a: str, path_b: str) -> TokenizerPair:
        """The pair of this Python worker for two files."""
        if (path_a, path_b) not in cls._shared:
            cls._shared[path_a, path_b] = cls(path_a, path_b)
        return cls._shared[path_a, path_b]

    def _encode_new(self, parts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, the number of ids of each part and all ids."""
        # Many parts go into one text, which the first tokenizer cuts in the same places.
        # A part that ends in white space would lean on the next one.
        apart = pc.match_substring_regex(parts, r"\s$").to_numpy(zero_copy_only=False)
        group = np.cumsum(apart | np.concatenate([[True], apart])[: len(parts)] | (np.arange(len(parts)) % 50 == 0))
        lists = pa.LargeListArray.from_arrays(np.searchsorted(group, np.arange(1, group[-1] + 2)), parts)
        coded = self._a.encode_batch_fast(pc.binary_join(lists, _text("")).to_pylist(), add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(one.ids for one in coded), np.int32)
        reached = np.cumsum(pc.binary_length(self._bytes_a).to_numpy()[ids])
        ends = np.searchsorted(reached, np.cumsum(pc.binary_length(parts).to_numpy()), "right")

        # The second tokenizer adds the first space itself, unless nothing follows it.
        texts = [part[1:] for part in parts.to_pylist()]
        others = self._b.encode(texts, num_threads=1)
        others = [own if text else [self._b.piece_to_id(_SPACE)] for own, text in zip(others, texts)]
        counts = np.fromiter(map(len, others), np.int64)
        return [(np.diff(ends, prepend=0), ids), (counts, np.fromiter(chain.from_iterable(others), np.int32))]

    def _encode(self, parts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """As above, but parts of the last batch are remembered."""
        place = np.array(pc.fill_null(pc.index_in(parts, self._parts), -1))
        new = np.flatnonzero(place < 0)
        found = self._encode_new(parts.take(pa.array(new))) if len(new) else [(np.empty(0, np.int64), np.empty(0, np.int32))] * 2
        place[new] = len(self._parts) + np.arange(len(new))
        result = []
        for last, own in zip(self._ids, found):
            counts, ids = map(np.concatenate, zip(last, own))
            starts = (np.cumsum(counts) - counts)[place]
            result.append((counts[place], ids[ranges(starts, counts[place])]))
        self._parts, self._ids = parts, result
        return result

    def align(self, parts: pa.Array) -> tuple[Aligned, np.ndarray]:
        """Align parts of texts; also tells which ones both tokenizers keep byte by byte."""
        texts = parts.cast(pa.large_binary())
        (count_a, ids_a), (count_b, ids_b) = self._encode(parts)
        right = np.ones(len(parts), bool)
        for count, ids, table in ((count_a, ids_a, self._bytes_a), (count_b, ids_b, self._bytes_b)):
            lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(count)]), table.take(pa.array(ids)))
            right &= pc.equal(pc.binary_join(lists, pa.scalar(b"", pa.large_binary())), texts).to_numpy(zero_copy_only=False)
        if not right.all():
            ids_a, ids_b = ids_a[np.repeat(right, count_a)], ids_b[np.repeat(right, count_b)]
            count_a, count_b = count_a * right, count_b * right
        length_a, length_b = (
            pc.binary_length(table).to_numpy()[ids] for table, ids in ((self._bytes_a, ids_a), (self._bytes_b, ids_b))
        )
        total = int(length_a.sum())
        bytes_a, bytes_b = Csr.incidence(length_a), Csr.incidence(length_b)
        overlaps = bytes_a.times(bytes_b.transposed(total), max(len(ids_b), 1))

        ends = np.intersect1d(bytes_a.starts[1:], bytes_b.starts[1:], assume_unique=True)
        grouped = []
        for own in (bytes_a, bytes_b):
            group = np.searchsorted(ends, own.starts[1:])
            grouped.append(Csr(np.arange(len(group) + 1), group, np.ones(len(group), np.int64)))
        within = grouped[0].times(grouped[1].transposed(len(ends)), max(len(ids_b), 1))

        owner = np.repeat(np.arange(len(parts)), count_a)  # the text of each token
        sides = []
        for ids, own in ((ids_a, grouped[0]), (ids_b, grouped[1])):
            lists = np.searchsorted(own.columns, np.arange(len(ends) + 1))
            lists = pa.LargeListArray.from_arrays(lists, pa.array(ids).cast(pa.large_string()))
            sides.append(pc.binary_join(lists, _text(",")))
        group_owner = owner[np.searchsorted(grouped[0].columns, np.arange(len(ends)))]
        lists = np.searchsorted(group_owner, np.arange(len(parts) + 1))
        lists = pa.LargeListArray.from_arrays(lists, pc.binary_join_element_wise(*sides, _text("|")))
        count = lambda rows: np.bincount(owner[rows], minlength=len(parts))
        return (
            Aligned(
                count_a,
                count_b,
                np.bincount(group_owner, minlength=len(parts)),
                count(within.rows()),
                count(overlaps.rows()),
                pack(ids_a[overlaps.rows()].astype(np.int64), ids_b[overlaps.columns]),
                pc.binary_join(lists, _text(";")),
            ),
            right,
        )


def _parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts with a space in front, cut before each space behind something else; parts and their text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring(texts, _CUT)
    spaced = pc.binary_join_element_wise(_text(""), texts, _text(" "))
    cut = pc.replace_substring_regex(pc.if_else(whole, _text(""), spaced), r"(\S) ", f"\\1{_CUT} ")
    lists = pc.split_pattern(cut, _CUT)
    parts, owner = lists.flatten(), np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    if pc.any(whole).as_py():  # a text that holds the mark itself is one part
        filled = whole.to_numpy(zero_copy_only=False)[owner]
        parts = pc.if_else(pa.array(filled), spaced.take(pa.array(owner)), parts)
    return parts, owner


def aligned_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each text under two tokenizers.

    Columns: doc_id, block, n_a, n_b, n_groups, n_links, n_shared (links within
    groups), groups_sha256, pairs and links: the document's different linked ids, and
    how many links each pair has. ``path_a`` is a byte-level file of ``tokenizers``,
    ``path_b`` a model of ``sentencepiece``.
    """
    columns = ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "n_shared", "groups_sha256", "pairs", "links"]

    def align(batches):
        pair = TokenizerPair.shared(path_a, path_b)
        for table in slices(batches, "text", SLICE_BYTES):
            parts, owner = _parts(one_array(table["text"]))
            coded = parts.dictionary_encode()
            found, right = pair.align(coded.dictionary)
            code, rows = coded.indices.to_numpy(), len(table)
            lengths = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy()
            usable = (lengths > 0) & (np.bincount(owner[~right[code]], minlength=rows) == 0)
            code, owner = code[usable[owner]], owner[usable[owner]]
            total = lambda values: pa.array(np.bincount(owner, values[code], rows).astype(np.int64))

            parts = pa.LargeListArray.from_arrays(np.searchsorted(owner, np.arange(rows + 1)), found.written.take(pa.array(code)))
            digests = [hashlib.sha256(text).hexdigest() for text in pc.binary_join(parts, _text(";")).cast(pa.large_binary()).to_pylist()]
            digests = [digest if good else "" for digest, good in zip(digests, usable)]

            # Repeated parts of a text are counted before their links are spread out.
            known = np.unique(found.pairs)
            place = np.searchsorted(known, found.pairs)
            keys, times = np.unique(owner * len(found.links) + code, return_counts=True)
            own, part = np.divmod(keys, max(len(found.links), 1))
            starts = np.cumsum(found.links) - found.links
            spread = np.repeat(np.arange(len(part)), found.links[part])
            keys = own[spread] * len(known) + place[ranges(starts[part], found.links[part])]
            order = np.argsort(keys)
            keys, times = keys[order], times[spread][order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            times = np.add.reduceat(times, first) if len(first) else times
            own, place = np.divmod(keys[first], max(len(known), 1))
            ends = pa.array(np.searchsorted(own, np.arange(rows + 1)), pa.int32())

            block = pa.array(np.full(rows, uuid.uuid4().int >> 65, np.int64))
            stats = [total(values) for values in (found.tokens_a, found.tokens_b, found.groups, found.links, found.shared)]
            lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (known[place], times.astype(np.int32))]
            yield from pa.table([table["doc_id"], block, *stats, pa.array(digests), *lists], columns).to_batches()

    return docs.select("doc_id", "text").mapInArrow(
        align,
        "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, n_shared long, "
        "groups_sha256 string, pairs array<long>, links array<int>",
    )


def _scored(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus counts of a block's links for each of its documents."""
    counts = counts.sort_by("pair")
    lists = one_array(documents["pairs"])
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    place = np.searchsorted(counts["pair"].to_numpy(), lists.flatten().to_numpy())
    links = one_array(documents["links"]).flatten().to_numpy().astype(np.int64)
    best = counts["best"].to_numpy(zero_copy_only=False) if len(counts) else np.empty(0, bool)
    sums = [np.zeros(len(lists), np.int64) for _ in range(2)]
    np.add.at(sums[0], owner, links * best[place])
    np.add.at(sums[1], owner, links * counts["documents"].to_numpy()[place])
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared"]
    columns = [*(documents[name] for name in names), *map(pa.array, sums), documents["groups_sha256"]]
    return pa.table(columns, [*names, "n_best", "count_sum", "groups_sha256"])


def tokenizer_links(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    Columns: doc_id; n_a and n_b (tokens); n_groups (stretches between places where
    tokens of both end); n_links (pairs of tokens that share a byte); n_shared (pairs
    within a group); n_best (links to one of the ids that most documents link with the
    first id); count_sum (over all links, the documents that hold such a link);
    groups_sha256 (of the ids by group, as in ``a1,a2|b1;a3|b2``).

    Every input row gives one row; repeated rows count as documents of their own.
    Texts that are null or empty, or that a tokenizer does not keep byte by byte, have
    no tokens: zeros and an empty digest.
    """
    scratch = Scratch(docs.sparkSession, "tokenizer-links")
    documents = scratch.store(aligned_documents(docs, path_a, path_b), "documents")
    held = documents.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair")
    held = scratch.store(held.agg(F.count(F.lit(1)).alias("documents")), "held")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = scratch.store(counts.withColumn("best", F.col("documents") == highest), "counts")
    answers = held.select("block", "pair").join(counts.hint("merge"), "pair")
    return (
        documents.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _scored,
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, "
            "n_best long, count_sum long, groups_sha256 string",
        )
    )
