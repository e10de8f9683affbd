"""Best-fit decreasing packing of documents into training sequences.

Best-fit decreasing takes the longest document first and puts it where the
least room remains. Its result depends on the lengths alone, and there are no
more lengths than a sequence has tokens. So the packing is planned once, on the
number of pieces of each length. A segment tree over the remaining capacities
finds the tightest open sequence; pieces of one length and sequences with equal
room are placed together. The plan's size depends on the capacity, not on the
corpus.

Spark then numbers the pieces of each length, and every piece looks up its
place in the plan. The outcome is the same as if one machine had packed the
pieces of the whole corpus one after another.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.tokens import TokenEncoder
from flightdeck.session import Scratch

PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


class _Capacities:
    """A segment tree over 0..capacity that marks the capacities some open sequence has."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._marks = bytearray(2 * self._size)

    def mark(self, room: int, there: bool) -> None:
        node = room + self._size
        self._marks[node] = there
        while node > 1:
            node //= 2
            self._marks[node] = self._marks[2 * node] | self._marks[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest marked capacity of at least ``least``."""
        node = least + self._size
        while not self._marks[node]:
            while node & 1:  # a right child: all that follows lies beyond its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._size:
            node = 2 * node + (not self._marks[2 * node])
        return node - self._size


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length in sequences of ``capacity``.

    Each row (length, nth, each, sequence, offset) says that from the nth piece
    of this length on, every ``each`` pieces share a sequence, from ``sequence``
    on, and stand behind one another from ``offset``.
    """
    plan, tree = [], _Capacities(capacity)
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first, count)
    sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            open_runs[room].append((first, count))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        nth, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            else:
                first, count = open_runs[room].pop()
                tree.mark(room, bool(open_runs[room]))
            each = room // length
            plan.append((length, nth, each, first, capacity - room))
            full, rest = divmod(min(left, count * each), each)
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, bool(rest))
            leave(room, first + full + bool(rest), count - full - bool(rest))
            nth += full * each + rest
            left -= full * each + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode the documents and cut those longer than ``capacity``.

    ``nth`` numbers the pieces of one length within the task ``part``.
    """
    end = struct.pack("<I", end_id)
    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TokenEncoder.shared(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, own, part, seen[length]))
                    seen[length] += 1
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A null or empty text is a document of its end id alone; repeated rows and
    null ids are packed like any other. Columns: doc_id, piece, start (the
    document's ids before the piece), length, ids (little-endian unsigned 32-bit
    integers), ids_crc32, sequence_id, offset (place in the sequence).
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    pieces = scratch.store(pieces.withColumn("ids_crc32", F.crc32("ids")), "pieces")

    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    by_part = scratch.store(by_part.select("length", "part", "count", before), "lengths")
    # At most one row for each length up to the capacity.
    counts = by_part.groupBy("length").agg(F.sum("count")).collect()
    plan = docs.sparkSession.sparkContext.broadcast(plan_packing(dict(map(tuple, counts)), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        rows = plan.value[np.lexsort((plan.value[:, 1], plan.value[:, 0]))]
        key = (rows[:, 0] << 44) + rows[:, 1]
        row = rows[np.searchsorted(key, (length.to_numpy() << 44) + nth.to_numpy(), "right") - 1]
        turn, within = np.divmod(nth.to_numpy() - row[:, 1], row[:, 2])
        return pd.DataFrame(
            {"sequence_id": row[:, 3] + turn, "offset": row[:, 4] + within * length.to_numpy()}
        )

    return (
        pieces.join(by_part.select("length", "part", "before"), ["length", "part"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.*")
    )
