"""WARC records in ZIP packages, written and read by many tasks.

A package is a ZIP file with two stored members: ``archive/data.warc.gz`` with
the records, each compressed on its own, and ``indexes/index.tsv`` with the
position of each.  As stored members are plain ranges of the file, a reader takes
the directory at its end, with its ZIP64 parts, looks up the index, and then
reads records by range without extracting a member.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.tsv"
# Bytes of records that one range read fetches, unless a single record is longer.
RANGE_BYTES = 4_000_000
# Ranges that a task reads one after another, when there are many.
TASK_RANGES = 16

READ_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
)


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` into packages in ``folder``; returns their ``path``.

    ``pages`` has ``page_id``, ``url``, ``payload`` (binary, null counts as
    empty) and ``refers_to``.  Where that is null the record is a ``response``
    with the payload; otherwise a ``revisit`` that names the record with the
    same payload and keeps only its length and digest.  Each task writes one
    package under a name of its own, so a task that runs again leaves an
    unlisted file and no damage.  ``date`` is the time of the capture.  A page
    without ``page_id`` gets a random record id, and reads back without one.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.zip"
        index, at = [], 0
        with system.open_output_stream(posixpath.join(base, name)) as out, zipfile.ZipFile(out, "w") as package:
            with package.open(_stored(RECORDS), "w", force_zip64=True) as member:
                for batch in (b for part in ((first,), batches) for b in part):
                    for page in batch.to_pylist():
                        record = gzip.compress(_record(page, date), compresslevel=6, mtime=0)
                        member.write(record)
                        index.append(f"{at}\t{len(record)}\n")
                        at += len(record)
            package.writestr(_stored(INDEX), "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

    columns = pages.select("page_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return materialize(columns.mapInArrow(tasks, "path string"), "packages")


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the packages in ``path``, read in ranges of up to ``range_bytes``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``
    (null for a revisit), ``payload_bytes`` and ``payload_digest``, the SHA-1 in
    hexadecimal.  Both are those of the full payload: taken from the payload
    itself, or from what a revisit notes.
    """
    parts = materialize(
        packages.select("path").mapInArrow(
            lambda batches: _record_ranges(batches, range_bytes), "path string, start long, lengths array<int>"
        ),
        "record-ranges",
    )
    # The ranges themselves are small rows: without a number of its own, Spark would give them all to one task.
    ranges, cores = parts.count(), packages.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(ranges, cores), ranges // TASK_RANGES)
    return parts.repartition(tasks, "path", "start").mapInArrow(_read_records, READ_SCHEMA)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    path = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _stored(name: str) -> zipfile.ZipInfo:
    return zipfile.ZipInfo(name)


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"] or b""
    revisit = page["refers_to"] is not None
    name = uuid.uuid4().urn if page["page_id"] is None else f"urn:page:{page['page_id']}"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"] is not None:
        # A control character would break the header.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member of a ZIP file that can be read by range.

    ``file`` has ``seek`` and ``read``.  Compressed members are left out.
    """

    def take(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 65_557 - 20)
    tail = take(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide_end,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", take(wide_end, 56), 32)
    directory, at, found = take(start, length), 0, {}
    for _ in range(count):
        method, packed, full, name_length, extra_length, comment_length, offset = struct.unpack_from(
            "<10xH8xLLHHH8xL", directory, at
        )
        name = directory[at + 46 : at + 46 + name_length].decode("utf-8")
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        # Numbers that do not fit in 32 bits stand in the ZIP64 field, in this order.
        wide = iter(_wide_numbers(extra))
        full, packed, offset = (next(wide) if n == 0xFFFFFFFF else n for n in (full, packed, offset))
        if method == 0:
            local_name, local_extra = struct.unpack_from("<HH", take(offset, 30), 26)
            found[name] = (offset + 30 + local_name + local_extra, full)
        at += 46 + name_length + extra_length + comment_length
    return found


def _wide_numbers(extra: bytes) -> list[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return [n for (n,) in struct.iter_unpack("<Q", extra[at + 4 : at + 4 + length // 8 * 8])]
        at += 4 + length
    return []


def _record_ranges(batches: Iterator[pa.RecordBatch], range_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records that are read together, from each package's index."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = _file_system(path)
            with system.open_input_file(name) as file:
                members = stored_members(file, file.size())
                start, length = members[INDEX]
                file.seek(start)
                entries = [tuple(map(int, line.split(b"\t"))) for line in file.read(length).splitlines()]
            runs: list[tuple[int, list[int]]] = []
            for offset, size in entries:
                if not runs or offset + size - runs[-1][0] > range_bytes:
                    runs.append((offset, []))
                runs[-1][1].append(size)
            base = members[RECORDS][0]
            columns = [[path] * len(runs), [base + r[0] for r in runs], [r[1] for r in runs]]
            kinds = [pa.string(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names=["path", "start", "lengths"]
            )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
    for batch in batches:
        for run in batch.to_pylist():
            system, name = _file_system(run["path"])
            with system.open_input_file(name) as file:
                file.seek(run["start"])
                data = file.read(sum(run["lengths"]))
            rows, at = [], 0
            for length in run["lengths"]:
                rows.append(_parsed(gzip.decompress(data[at : at + length])))
                at += length
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    numbered = lambda name: name.startswith("<urn:page:")
    page = lambda field: int(fields[field][len("<urn:page:") : -1]) if numbered(fields.get(field, "")) else None
    common = page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To")
    if fields["WARC-Type"] == "revisit":
        length = int(http.rpartition(b"Content-Length: ")[2])
        return *common, None, length, fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return *common, payload, len(payload), hashlib.sha1(payload).hexdigest()


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads, the largest ``page_id``, null for that page itself.

    Payloads under ``min_bytes`` always stay on their own.  Where one ``page_id``
    has several payloads, each is judged by itself.
    """
    long = F.octet_length("payload") >= min_bytes
    digested = pages.drop("refers_to").withColumn("_digest", F.when(long, F.sha2("payload", 256)))
    digests = digested.where(long).select("page_id", "_digest")
    last = digests.groupBy("_digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    repeated = digests.distinct().join(last.where("first < refers_to"), "_digest").where("page_id < refers_to")
    return digested.join(repeated.drop("first"), ["page_id", "_digest"], "left").select(*pages.drop("refers_to").columns, "refers_to")
