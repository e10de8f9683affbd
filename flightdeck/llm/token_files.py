"""Token ids in seekable zstandard files.

A file holds one independent frame for each document, its ids as little-endian
unsigned 32-bit integers. Two skippable frames follow, which other zstandard
readers pass over:

* the document index: the document ids as little-endian signed 64-bit integers;
* the seek table of the public seekable format: for each frame its compressed
  size, its decompressed size and the low 32 bits of the XXH64 of its content,
  then the number of frames, a descriptor byte and a magic number.

A reader that wants a few documents reads the end of the file and decompresses
only their frames. Tasks write under names of their own, and the table of files
names those of the attempts that succeeded, so a repeated task does no harm.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.files import file_system
from flightdeck.llm.tokens import TokenEncoder
from flightdeck.session import shuffle_parallelism

_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_CHECKSUMS = 0x80  # descriptor: the table has checksums
_FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_NO_ID = np.iinfo(np.int64).min
_BUFFER = 4 << 20

FILES = "path string, part int, documents long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _write_file(path: str, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    import xxhash
    import zstandard

    packer = zstandard.ZstdCompressor(level=1)
    ids, frames, tokens = [], [], 0
    system, inner = file_system(path)
    system.create_dir(inner.rpartition("/")[0])
    with system.open_output_stream(inner, compression=None, buffer_size=_BUFFER) as out:
        for doc_id, data in documents:
            packed = packer.compress(data)
            out.write(packed)
            ids.append(_NO_ID if doc_id is None else doc_id)
            frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
            tokens += len(data) // 4
        table = np.array(frames, _FRAME).tobytes()
        footer = struct.pack("<IBI", len(frames), _CHECKSUMS, _SEEKABLE)
        for content in (np.array(ids, "<i8").tobytes(), table + footer):
            out.write(struct.pack("<II", _SKIPPABLE, len(content)) + content)
    return len(frames), tokens


def _read_index(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and frame sizes, from the end of the file."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable zstandard file")
    table = size - 9 - 12 * count
    file.seek(table - 8 - 8 * count)
    ids = np.frombuffer(file.read(8 * count), "<i8")
    file.seek(table)
    return ids, np.frombuffer(file.read(12 * count), _FRAME)


def _read_file(path: str, wanted: np.ndarray | None) -> Iterator[tuple[int | None, int, bytes]]:
    """Document id, ids before it in the file, and its ids."""
    import xxhash
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    system, inner = file_system(path)
    with system.open_input_file(inner) as file:
        ids, frames = _read_index(file)
        places = np.cumsum(frames["packed"], dtype=np.int64) - frames["packed"]
        starts = (np.cumsum(frames["size"], dtype=np.int64) - frames["size"]) // 4
        chosen = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
        buffer, at = b"", 0
        for i in chosen.tolist():
            place, length = int(places[i]), int(frames["packed"][i])
            if not at <= place <= at + len(buffer) - length:
                file.seek(place)
                ahead = _BUFFER if wanted is None else 0
                buffer, at = file.read(max(length, ahead)), place
            data = unpacker.decompress(
                buffer[place - at : place - at + length], int(frames["size"][i]) or 1
            )
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != frames["checksum"][i]:
                raise ValueError(f"{path}: frame {i} does not match its checksum")
            yield (None if ids[i] == _NO_ID else int(ids[i])), int(starts[i]), data


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write the ids in ascending doc_id order.

    ``tokenizer`` is the path of a tokenizer file on every machine. ``end_id``
    ends each document, so an empty or null text has one id. Null document ids
    come first; repeated ids keep all their rows, ordered by text. Returns the
    table of files (path, part, documents, tokens), which is stored beside them.
    """
    spark = docs.sparkSession
    end = struct.pack("<I", end_id)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.shared(tokenizer)
        part = TaskContext.get().partitionId()
        documents = (
            (doc_id, ids + end)
            for batch in batches
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
        )
        first = next(documents, None)
        if first is not None:
            path = f"{folder}/data/part-{part:05d}-{uuid.uuid4().hex}.zst"
            count, tokens = _write_file(path, (d for some in ([first], documents) for d in some))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([part], pa.int32()), pa.array([count]), pa.array([tokens])],
                ["path", "part", "documents", "tokens"],
            )

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shuffle_parallelism(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, FILES)
        .write.parquet(f"{folder}/files")
    )
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(files: DataFrame, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of written files: doc_id, start, n_tokens and ids (binary).

    ``start`` counts the ids of all documents before this one, over all files.
    With ``doc_ids``, only the frames of those documents are read.
    """
    wanted = None if doc_ids is None else np.array(list(doc_ids), np.int64)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select(
        "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")
    ).repartition(shuffle_parallelism(files.sparkSession), "path")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                rows: list[tuple] = []
                size = 0
                for doc_id, place, data in _read_file(path, wanted):
                    rows.append((doc_id, start + place, len(data) // 4, data))
                    size += len(data)
                    if size > _BUFFER:
                        yield _documents(rows)
                        rows, size = [], 0
                if rows:
                    yield _documents(rows)

    return placed.mapInArrow(read, DOCUMENTS)


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
