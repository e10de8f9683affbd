"""Web archives (WARC 1.1, one gzip member for each record), written and read by Spark.

The reader splits archives into byte ranges. A task looks for the gzip magic
number from the start of its range, and takes a place as a record only if the
data there decompress to a WARC header. From then on it walks from member to
member. It owns the records that start inside its range, and reads past the end
of the range to finish the last one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.files import file_system
from flightdeck.session import Scratch, shuffle_parallelism

_MAGIC = b"\x1f\x8b\x08"
_GZIP = 31  # window bits of a gzip member
_CHUNK = 1 << 16
_BATCH = 8 << 20
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "path string, bytes long, records long"
RECORDS = (
    "path string, offset long, type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _record(page_id, url, payload: str, digest: str, first, written_at: str) -> bytes:
    data = payload.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n"
    headers = [
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {written_at}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url:
        headers.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if first is not None:
        headers += [f"WARC-Refers-To: <{_PAGE}{first}>", f"WARC-Profile: {_PROFILE}"]
    block = http.encode() + (data if first is None else b"")
    head = "\r\n".join(["WARC/1.1", *headers, f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(5, zlib.DEFLATED, _GZIP)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame,
    folder: str,
    written_at: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest id is stored and the others refer to it. A null html is an
    empty payload, a null url is left out. A task starts a new file once one has
    reached ``archive_bytes``. Returns the stored table of archives.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    firsts = (
        rows.where(F.octet_length("html") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    # Stored first, so that Spark can split the pages of a payload that has very many copies.
    firsts = Scratch(spark, "archives").store(firsts, "firsts")
    revisited = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("first")
    rows = rows.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", revisited)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = file_system(f"{folder}/data")
        system.create_dir(inner)
        part, out, done = TaskContext.get().partitionId(), None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    name = f"part-{part:05d}-{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(
                        f"{inner}/{name}", compression=None, buffer_size=1 << 20
                    )
                    done.append([f"{folder}/data/{name}", 0, 0])
                out.write(_record(*row, written_at))
                done[-1][1:] = out.tell(), done[-1][2] + 1
        if out is not None:
            out.close()
            columns = [pa.array(column) for column in zip(*done)]
            yield pa.RecordBatch.from_arrays(columns, ["path", "bytes", "records"])

    rows.mapInArrow(write, ARCHIVES).write.parquet(f"{folder}/archives")
    return spark.read.schema(ARCHIVES).parquet(f"{folder}/archives")


class _Reader:
    """A forward reader that keeps what it has not yet used."""

    def __init__(self, file: pa.NativeFile, start: int):
        file.seek(start)
        self._file, self.place, self.buffer = file, start, b""

    def fill(self, least: int = 1) -> bool:
        """Have at least ``least`` bytes, if the file has them."""
        while len(self.buffer) < least:
            more = self._file.read(_CHUNK)
            if not more:
                return False
            self.buffer += more
        return True

    def skip(self, count: int) -> None:
        self.buffer, self.place = self.buffer[count:], self.place + count

    def at_record(self) -> bool:
        """Whether a gzip member with a WARC header starts here."""
        self.fill(_CHUNK)
        if not self.buffer.startswith(_MAGIC):
            return False
        try:
            return zlib.decompressobj(_GZIP).decompress(self.buffer, 16).startswith(b"WARC/")
        except zlib.error:
            return False

    def member(self) -> bytes:
        """The content of the member that starts here; moves behind it."""
        unpacker, content = zlib.decompressobj(_GZIP), []
        while not unpacker.eof:
            if not self.fill():
                raise EOFError("the archive ends inside a record")
            content.append(unpacker.decompress(self.buffer))
            self.skip(len(self.buffer) - len(unpacker.unused_data))
        return b"".join(content)


def _records(path: str, start: int, end: int) -> Iterator[tuple]:
    system, inner = file_system(path)
    with system.open_input_file(inner) as file:
        reader = _Reader(file, start)
        while reader.place < end and reader.fill(len(_MAGIC)):
            if reader.at_record():
                offset = reader.place
                yield path, offset, *_parsed(reader.member())
                continue
            found = reader.buffer.find(_MAGIC, 1)
            reader.skip(found if found > 0 else len(reader.buffer) - len(_MAGIC) + 1)


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc.get("content-length", len(rest)))]
    http, payload = {}, block
    if warc.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(head)
    kind, digest = warc.get("warc-type"), warc.get("warc-payload-digest")
    size = len(payload)
    if kind == "revisit":  # the block ends with the headers, which tell the length of the payload
        size, payload = int(http.get("content-length", 0)), None
    bare = lambda name: warc[name].strip("<>") if name in warc else None
    return kind, bare("warc-record-id"), warc.get("warc-target-uri"), bare("warc-refers-to"), digest, size, payload


def read_archives(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the archives (path, bytes), whatever wrote them.

    ``payload`` is the body of a response and null for a revisit, whose
    ``payload_bytes`` and ``payload_digest`` tell what it refers to. Bytes
    between records that are no WARC record are passed over.
    """
    splits = archives.select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), "bytes", F.lit(split_bytes))).alias("start")
    ).where("start < bytes")
    parts = shuffle_parallelism(archives.sparkSession)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows: list[tuple] = []
                size = 0
                for row in _records(path, start, start + split_bytes):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > _BATCH:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return splits.repartition(parts, "path", "start").mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    kinds = (text, number, text, text, text, text, text, number, pa.binary())
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archived_pages(archives: DataFrame) -> DataFrame:
    """Pages read back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    The digest of a response is taken from its payload, that of a revisit from
    its header.
    """
    page = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) as long)")
    stated = F.regexp_replace("payload_digest", "^sha256:", "")
    return read_archives(archives).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), stated).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
