"""Conversion of legacy ARC archives to WARC, and reading WARC files back.

An ARC file starts with a ``filedesc`` record that names its version.  Version 1
headers have five fields (URL, IP address, date, type, length), version 2 headers ten.
Records are found by their declared lengths alone, so a payload may hold
anything, header lines included.

Converted records get an identifier derived from their content and place, an
ISO 8601 date, a type and digests.  Of records with equal payloads the one with the
smallest ``rank`` is a ``response``; of equal ranks, that first by archive and
position.  The others become ``revisit`` records that refer to it and carry no payload.

Each record is a gzip member of its own, so a reader can start at any record's offset.
"""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BytesIO
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.llm.staging import small_batches, staged
from bookingscope.session import fresh_dir
from bookingscope.sources.storage import open_store

# Fields of a record's header line, by archive version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}

# Equal payloads of at least this many bytes are stored once.
LEAST_REVISIT_BYTES = 0

# A WARC file is closed once it holds this many compressed bytes, so that it fits in one task's memory.
FILE_BYTES = 64 * 2**20

# Files being written lie in this folder below the others, where readers pass over them.
UNFINISHED = "_unfinished"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"
RECORD_COLUMNS = (
    "archive string, position long, rank long, url string, ip string, date string, "
    "http_header binary, payload binary, payload_digest string"
)


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Header, with its blank line, and payload of an HTTP response; other blocks are all payload.

    Lines may end in CR LF or in a bare LF, as old servers sent both.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank = re.search(rb"\n\r?\n", block)
    end = blank.end() if blank else len(block)
    return block[:end], block[end:]


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return b32encode(sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, block) of each record after the ``filedesc`` record.

    Header fields are split from the right, as old URLs may hold spaces.
    A truncated last record raises ValueError.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        if not line:
            at = end + 1 if end >= 0 else len(content)
            continue
        length = int(line.rpartition(b" ")[2])
        block = content[end + 1 : end + 1 + length]
        if end < 0 or len(block) < length:
            raise ValueError(f"record at byte {at} is cut off")
        if fields is None:
            if not line.startswith(b"filedesc:"):
                raise ValueError("an ARC file starts with a filedesc record")
            fields = ARC_FIELDS[block.split(None, 1)[0]]
        else:
            values = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
            yield at, dict(zip(fields, values, strict=True)), block
        at = end + 1 + length


def iso_date(date: str) -> str:
    """``yyyyMMddHHmmss`` as ISO 8601; dates with fewer digits are filled up."""
    digits = (re.sub(r"\D", "", date) + "00000101000000"[len(re.sub(r"\D", "", date)) :])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as rows ``path`` and ``content`` (plain or gzip).

    ``rank`` orders records for deduplication: the number in an
    ``X-Archive-Rank`` header where there is one, else a hash of the place.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("archive", pa.string()), ("position", pa.int64()), ("rank", pa.int64())]
            + [(name, pa.string()) for name in ("url", "ip", "date")]
            + [("http_header", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string())]
        )
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for position, fields, block in arc_records(content.as_py()):
                    header, payload = http_parts(block)
                    ranked = re.search(rb"\nX-Archive-Rank: (-?\d+)\r?\n", header)
                    rank = int(ranked[1]) if ranked else int(sha1(f"{path}@{position}".encode()).hexdigest()[:15], 16)
                    rows.append(
                        (path, position, rank, fields["url"], fields["ip"], iso_date(fields["date"]))
                        + (header, payload, payload_digest(payload))
                    )
                columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, schema.types, strict=True)], schema=schema
                )

    return archives.select("path", "content").mapInArrow(parse, RECORD_COLUMNS)


def record_id(digest: str, date: str, archive: str, position: int) -> str:
    """The same record always gets the same identifier."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{digest} {date} {position} {archive}')}>"


def _warc_record(row: dict) -> bytes:
    """One WARC record as a gzip member."""
    first = row["first"]
    revisit = first is not None and (first["archive"], first["position"]) != (row["archive"], row["position"])
    block = row["http_header"] + (b"" if revisit else row["payload"])
    names = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(row["payload_digest"], row["date"], row["archive"], row["position"]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": "sha1:" + row["payload_digest"],
        "WARC-Block-Digest": "sha1:" + payload_digest(block),
        "Content-Type": "application/http; msgtype=response" if row["http_header"] else "text/plain",
        "X-Archive-Rank": str(row["rank"]),
        "X-Payload-Length": str(len(row["payload"])),
    }
    if revisit:
        names["WARC-Profile"] = REVISIT_PROFILE
        names["WARC-Refers-To"] = record_id(row["payload_digest"], first["date"], first["archive"], first["position"])
        names["X-Refers-To-Rank"] = str(first["rank"])
    names["Content-Length"] = str(len(block))
    head = "\r\n".join(["WARC/1.0", *(f"{k}: {v}" for k, v in names.items()), "", ""]).encode()
    return zlib.compress(head + block + RECORD_END, wbits=31)


def write_warc(
    records: DataFrame, path: str, least_bytes: int = LEAST_REVISIT_BYTES, file_bytes: int = FILE_BYTES
) -> None:
    """Write :func:`read_arc` records as ``*.warc.gz`` files into the new folder ``path``.

    The first record of each payload is found from digests alone, and only
    payloads that occur twice are looked up again.  Tasks write under names of
    their own.  Only files of tasks that succeeded are then moved into place,
    so a lost executor leaves neither gaps nor repeats.
    """
    store, base = open_store(path)
    if store.get_file_info(base).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    store.create_dir(f"{base}/{UNFINISHED}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(path)
        part, attempt, n, out = TaskContext.get().partitionId(), uuid4().hex, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out = store.open_output_stream(f"{base}/{UNFINISHED}/{attempt}-{n}", compression=None)
                out.write(_warc_record(row))
                if out.tell() >= file_bytes:
                    out.close()
                    n, out = n + 1, None
        if out is not None:
            out.close()
            n += 1
        names = [f"{attempt}-{i}" for i in range(n)], [f"{part:05}-{i:05}.warc.gz" for i in range(n)]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in names], ["written", "name"])

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(path)
        for batch in batches:
            for written, name in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                # A file that is gone was moved by an earlier attempt of this task.
                if store.get_file_info(f"{base}/{UNFINISHED}/{written}").type != fs.FileType.NotFound:
                    store.move(f"{base}/{UNFINISHED}/{written}", f"{base}/{name}")
            yield batch

    small_batches(records.sparkSession)
    firsts = (
        records.where(F.length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min(F.struct("rank", "archive", "position", "date")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("payload_digest", "first")
    )
    joined = records.join(staged(firsts, "repeated-payloads"), "payload_digest", "left")
    joined = joined.withColumn("first", F.when(F.length("payload") >= least_bytes, F.col("first")))
    files = staged(joined.mapInArrow(write, "written string, name string"), "warc-files")
    files.mapInArrow(move, files.schema).write.format("noop").mode("overwrite").save()
    store.delete_dir(f"{base}/{UNFINISHED}")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record, found by declared lengths; gzip is unpacked record by record."""
    stream = BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record, but {version[:80]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name] = value.strip()
        length = int(fields["Content-Length"])
        block = stream.read(length)
        if len(block) < length or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"{fields['WARC-Record-ID']} is cut off")
        yield fields, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``.

    Digests and lengths of responses are taken anew from the payload read; a
    revisit has those that its header declares.  A payload that doesn't match
    its declared digest raises ValueError.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["rank", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    kind, declared = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    size, refers = int(fields["X-Payload-Length"]), fields.get("X-Refers-To-Rank")
                    if kind == "response":
                        payload = http_parts(block)[1]
                        if payload_digest(payload) != declared or len(payload) != size:
                            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    refers = None if refers is None else int(refers)
                    rows.append((int(fields["X-Archive-Rank"]), fields["WARC-Target-URI"], size, declared, kind, refers))
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    small_batches(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        parse,
        "rank long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


def convert_archives(archives: DataFrame, path: str | None = None) -> DataFrame:
    """Convert ARC files (``path``, ``content``) to WARC files and read those back.

    The WARC files go to ``path``, by default a new folder under the shared one.
    """
    spark = archives.sparkSession
    path = path or fresh_dir(spark, "warc")
    write_warc(read_arc(archives), path)
    return read_warc(spark, path)
