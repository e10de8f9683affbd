"""Removes passages that a corpus holds already, by suffix trees over parts of all suffixes.

A suffix is the text from one word on. Two suffixes share a passage of ``width``
words if they leave the root of a suffix tree of the corpus together and part only
at an inner node that deep. One tree of everything fits no machine, so the suffixes
are dealt to many trees by their first words:

1. The prefix of a suffix is as long as it takes to reach the end of the smallest
   run of four words (by hash) among its first ``width`` words. Suffixes that share
   a passage share this prefix. Prefixes that end in the same run form a class, and
   neighbouring suffixes mostly do, so they travel as one piece of text.
2. Classes are counted. A class with one piece has no inner node and stays at home.
   Small classes share a tree. A class too large for one tree is split by longer
   prefixes, of ``width`` words.
3. Each tree sorts its suffixes by prefix doubling; the leaves under one deep inner
   node are then neighbours. The first of them in the corpus stays and the others are
   repeats. Repeats that overlap join to maximal ones.

Equal pieces of the same task are settled there, so a passage that very many
documents hold sends one piece for each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import SLICE_BYTES, mixed, one_array, ranges, slices, split_words, word_hashes
from flightdeck.session import Scratch, shuffle_parallelism

RUN = 4  # words at whose smallest run a prefix ends
TREE_PIECES = 50_000  # pieces of text in one tree, about
_INDEX_BITS = 28  # words of one slice of texts
_NO_ID = -(2**63)  # stands for a null id, before all others

PLACE = ["doc", "version", "start"]
REPEAT = [*PLACE, "suffixes"]
_REPEATS = "doc long, version int, start int, suffixes int"


def _classes(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Pieces of neighbouring suffixes whose prefixes end in the same place.

    Returns the text, first word, number of suffixes and prefix class of each.
    """
    words, ends = split_words(texts)
    hashes, n = word_hashes(words), len(words)
    counts = np.diff(ends)
    suffixes = ranges(ends[:-1], np.maximum(counts - width + 1, 0))
    if not len(suffixes):
        return (np.empty(0, np.int64),) * 4
    runs = np.full(n - RUN + 1, RUN, np.uint64)
    for i in range(RUN):
        runs = mixed(runs * np.uint64(31) + hashes[i : n - RUN + 1 + i])
    index = np.uint64((1 << _INDEX_BITS) - 1)
    least = (runs & ~index) | np.arange(len(runs), dtype=np.uint64)
    reach, places = 1, width - RUN + 1  # the runs of a suffix within its first words
    while reach < places:
        step = min(reach, places - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    ended = (least[suffixes] & index).astype(np.int64)
    first = np.flatnonzero(np.diff(ended, prepend=-1))
    text = np.searchsorted(ends, suffixes[first], "right") - 1
    lengths = np.diff(first, append=len(ended))
    return text, suffixes[first] - ends[text], lengths, runs[ended[first]].view(np.int64)


def _pieces(docs: DataFrame, width: int) -> DataFrame:
    def find(batches):
        for table in slices(batches, "text"):
            text, start, suffixes, prefix = _classes(one_array(table["text"]), width)
            own = table.select(["doc", "version"]).take(pa.array(text))
            columns = [*own.columns, pa.array(start, pa.int32()), pa.array(suffixes, pa.int32()), pa.array(prefix)]
            yield from pa.table(columns, [*REPEAT, "prefix"]).to_batches()

    return docs.select("doc", "version", "text").mapInArrow(find, f"{_REPEATS}, prefix long")


def _joined(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Texts of the given ranges of words, with single spaces."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), words.take(pa.array(ranges(starts, lengths))))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def _elsewhere(pieces: pa.Table, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether two pieces lie in different places; those of a repeated input row do not."""
    columns = [pieces[name].to_numpy() for name in PLACE]
    return np.logical_or.reduce([column[rows] != column[others] for column in columns])


def _settled(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The first piece of each text, and the others that repeat it."""
    pieces = pieces.sort_by([(name, "ascending") for name in PLACE])
    code = one_array(pieces["text"]).dictionary_encode().indices.to_numpy()
    _, first, of = np.unique(code, return_index=True, return_inverse=True)
    rows = np.arange(len(code))
    repeated = (first[of] != rows) & _elsewhere(pieces, rows, first[of])
    return pieces.take(pa.array(first)), pieces.filter(pa.array(repeated)).drop_columns("text")


def _single(pieces: pa.Table, width: int) -> pa.Table:
    """Each suffix of the pieces on its own, cut to ``width`` words."""
    words, ends = split_words(one_array(pieces["text"]))
    suffixes = pieces["suffixes"].to_numpy()
    owner = np.repeat(np.arange(len(pieces)), suffixes)
    place = ranges(np.zeros(len(pieces), np.int64), suffixes)
    start = pieces["start"].to_numpy()[owner] + place
    own = pieces.select(["doc", "version"]).take(pa.array(owner))
    own = own.append_column("start", pa.array(start, pa.int32()))
    own = own.append_column("suffixes", pa.array(np.ones(len(owner)), pa.int32()))
    return own.append_column("text", _joined(words, ends[owner] + place, np.full(len(owner), width)))


def _sent(docs: DataFrame, pieces: DataFrame, trees: int, width: int) -> DataFrame:
    """The text of each piece with the tree it goes to; repeats settled here have no text."""

    def batches_of(pieces: pa.Table, tree: np.ndarray) -> list[pa.RecordBatch]:
        text = pieces["text"].cast(pa.string()) if "text" in pieces.column_names else pa.nulls(len(pieces), pa.string())
        columns = [pa.array(tree % trees, pa.int64()), *(pieces[name] for name in REPEAT), text]
        return pa.table(columns, ["tree", *REPEAT, "text"]).to_batches()

    def cut(batches):
        for table in slices(batches, "text", SLICE_BYTES // 2):
            words, ends = split_words(one_array(table["text"]))
            lists = one_array(table["pieces"])
            piece = pa.Table.from_struct_array(lists.flatten())
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            for name in ("doc", "version"):
                piece = piece.append_column(name, one_array(table[name]).take(pa.array(owner)))
            start, suffixes = (piece[name].to_numpy() for name in ("start", "suffixes"))
            texts = _joined(words, ends[owner] + start, suffixes + width - 1)
            first, repeats = _settled(piece.append_column("text", texts))
            yield from batches_of(repeats, np.arange(len(repeats)))
            whole = first.filter(pc.invert(first["large"]))
            yield from batches_of(whole, whole["prefix"].to_numpy())
            if len(whole) < len(first):
                first, repeats = _settled(_single(first.filter(first["large"]), width))
                yield from batches_of(repeats, np.arange(len(repeats)))
                yield from batches_of(first, word_hashes(one_array(first["text"])).view(np.int64))

    piece = F.struct("start", "suffixes", "prefix", "large")
    listed = pieces.groupBy("doc", "version").agg(F.collect_set(piece).alias("pieces"))
    return docs.join(listed.hint("merge"), ["doc", "version"]).mapInArrow(cut, f"tree long, {_REPEATS}, text string")


def _ranks(codes: np.ndarray, width: int) -> np.ndarray:
    """For each place a number that orders its next ``width`` codes; equal if they are."""
    ranks, reach = codes.astype(np.int64), 1
    while reach < width:
        step = min(reach, width - reach)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        reach += step
    return ranks


def _tree_repeats(group: pa.Table, width: int) -> pa.Table:
    """The suffixes of one tree that are not the first under their deep inner node."""
    settled = pc.is_null(group["text"])
    pieces = group.filter(pc.invert(settled)).sort_by([(name, "ascending") for name in PLACE])
    settled = group.filter(settled).select(REPEAT)
    if not len(pieces):
        return settled
    words, ends = split_words(one_array(pieces["text"]))
    suffixes = pieces["suffixes"].to_numpy()
    owner = np.repeat(np.arange(len(pieces)), suffixes)
    place = ranges(np.zeros(len(pieces), np.int64), suffixes)
    leaves = _ranks(words.dictionary_encode().indices.to_numpy(), width)[ends[owner] + place]
    # The leaves are in the order of the corpus, so the first of a node is the one to stay.
    _, first, node = np.unique(leaves, return_index=True, return_inverse=True)
    start = pieces["start"].to_numpy()[owner] + place
    doc, version = (pieces[name].to_numpy()[owner] for name in ("doc", "version"))
    stays = first[node]
    repeated = (start != start[stays]) | (doc != doc[stays]) | (version != version[stays])
    repeated = np.flatnonzero(repeated)
    joins = (np.diff(owner[repeated], prepend=-1) == 0) & (np.diff(repeated, prepend=-2) == 1)
    begins = np.flatnonzero(~joins)
    rows = repeated[begins]
    lengths = np.diff(begins, append=len(repeated))
    columns = [doc[rows], version[rows], start[rows].astype(np.int32), lengths.astype(np.int32)]
    return pa.concat_tables([settled, pa.table(columns, REPEAT)])


def _keyed(docs: DataFrame) -> DataFrame:
    """The order of the documents: a null id comes first, and texts with equal ids go by a hash."""
    doc = F.coalesce("doc_id", F.lit(_NO_ID).cast("long")).alias("doc")
    return docs.select("doc_id", "text", doc, F.hash("text").alias("version"))


def repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Where a text repeats ``width`` words or more that the corpus holds earlier.

    Columns doc, version, start and suffixes: from word ``start`` on, as many
    neighbouring passages of ``width`` words are repeats.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    docs = _keyed(docs).drop("doc_id")
    pieces = scratch.store(_pieces(docs, width), "pieces")
    classes = pieces.groupBy("prefix").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1")
    classes = scratch.store(classes.select("prefix", (F.col("pieces") > TREE_PIECES).alias("large"), "pieces"), "classes")
    sent = classes.agg(F.sum("pieces")).first()[0] or 0
    trees = max(shuffle_parallelism(docs.sparkSession), -(-sent // TREE_PIECES))
    shared = pieces.join(classes.drop("pieces").hint("merge"), "prefix")
    sent = _sent(docs, shared, trees, width).groupBy("tree")
    # Stored, so that the texts sent to the trees can go before the result is put together.
    repeats = scratch.store(sent.applyInArrow(lambda group: _tree_repeats(group, width), _REPEATS), "repeats")
    scratch.remove("pieces")
    return repeats


def without_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Each document without the words of passages that the corpus holds earlier.

    A passage is ``width`` neighbouring words. It is a repeat if the same words also
    start earlier: in a document with a smaller id, or before it in the same one.
    Columns: doc_id, n_words, n_removed, text (the words kept, with single spaces).

    Every input row gives one row. Null and empty texts have no words. Rows with equal
    ids and texts count as one document. A null id comes before all others, and
    different texts with one id are ordered by a hash.
    """

    def keep(batches):
        for table in slices(batches, "text"):
            words, ends = split_words(one_array(table["text"]))
            lists = one_array(table["repeats"])
            owner = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            start, suffixes = (lists.flatten().field(name).to_numpy() for name in ("start", "suffixes"))
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, ends[owner] + start, 1)
            np.add.at(change, ends[owner] + start + suffixes + width - 1, -1)
            kept = np.cumsum(change)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(kept)])[ends]
            texts = _joined(words.filter(pa.array(kept)), before[:-1], np.diff(before))
            counts = [pa.array(np.diff(ends)), pa.array(np.diff(ends) - np.diff(before))]
            columns = [table["doc_id"], *counts, texts.cast(pa.string())]
            yield from pa.table(columns, ["doc_id", "n_words", "n_removed", "text"]).to_batches()

    repeats = repeated_passages(docs, width).groupBy("doc", "version")
    repeats = repeats.agg(F.collect_list(F.struct("start", "suffixes")).alias("repeats"))
    return (
        _keyed(docs)
        .join(repeats.hint("merge"), ["doc", "version"], "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
    )
