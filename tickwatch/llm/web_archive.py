"""Web archives packaged as ZIP files, written and read back record by record.

A package holds a WARC file, whose records are compressed one by one, and an index of their
places, both stored without ZIP compression. The reader parses the ZIP directory (ZIP64 too)
at the end of a package, finds the two members, and then reads only the byte ranges of the
records it needs; nothing is extracted.

Records with equal payloads are stored once: the one with the largest page_id is a response
and the others are revisits that refer to it. Tasks write packages under names of their own
and a stored list names the finished ones, so a task that is run again leaves no double.

Packages are opened through the file systems that Arrow supports (local, HDFS, S3, GCS).
Defined results: a null html is an empty payload, a null url an empty address. Rows that
repeat a page_id with the same payload are all responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shared import read_table, save_table
from tickwatch.plans.workspace import arrow_address, new_run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
CHUNK = 1 << 22  # bytes of record data handed on at a time
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


@dataclass(frozen=True)
class Member:
    """Where the data of a stored ZIP member lies."""

    start: int
    size: int


def _read_at(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def zip_members(file, size: int) -> dict[str, Member]:
    """Members of the ZIP file by name, from its central directory."""
    tail_start = max(size - 65_557, 0)  # the end record and the longest comment
    tail = _read_at(file, tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        signature, _, end64 = struct.unpack("<4sIQ", _read_at(file, tail_start + at - 20, 16))
        if signature == b"PK\x06\x07":
            count, length, start = struct.unpack_from("<QQQ", _read_at(file, end64, 56), 32)
    directory, found, at = _read_at(file, start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        at += 46 + name_size + extra_size + note_size
        place = 0
        while place + 4 <= len(extra):
            kind, width = struct.unpack_from("<HH", extra, place)
            if kind == 1:  # ZIP64: only the values that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, place + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            place += 4 + width
        if method == 0:
            names = struct.unpack("<HH", _read_at(file, offset + 26, 4))
            found[name] = Member(offset + 30 + sum(names), packed)
    return found


def warc_record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One WARC record: a response, or a revisit that keeps only the HTTP headers."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    kind, more = "response", ""
    if refers_to is not None:
        kind, more = "revisit", f"WARC-Refers-To: <urn:page:{refers_to}>\r\n"
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{more}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a WARC record. payload is None for a revisit, payload_bytes is not."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = {k: re.search(r":page:(-?\d+)>", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    page, refers = (int(m[1]) if m else None for m in number.values())
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page, "url": fields.get("WARC-Target-URI", ""), "record_type": fields["WARC-Type"],
            "refers_to": refers, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": length, "payload": None if revisit else payload}


def _open(path: str):
    system, inner = fs.FileSystem.from_uri(arrow_address(path))
    return system, inner


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (page_id, url, html, refers_to) to packages; gives the path of each."""
        system, inner = _open(folder)
        system.create_dir(inner, recursive=True)
        body, index, done = io.BytesIO(), [], []

        def close() -> None:
            name = f"{uuid.uuid4().hex}.wacz"
            with system.open_output_stream(f"{inner}/{name}") as out:
                with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                    package.writestr(ARCHIVE, body.getbuffer())
                    package.writestr(INDEX, "\n".join(index))
            done.append((f"{folder}/{name}", len(index)))
            body.seek(0)
            body.truncate()
            index.clear()

        for batch in batches:
            for page, url, html, refers in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                payload = (html.as_py() or "").encode("utf-8")
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                start = body.tell()
                body.write(gzip.compress(warc_record(page.as_py(), url.as_py() or "", payload, digest,
                                                     refers.as_py(), date), 3, mtime=0))
                index.append(json.dumps({"page": page.as_py(), "offset": start, "length": body.tell() - start}))
                if body.tell() >= PACKAGE_BYTES:
                    close()
        if index:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return write


def write_packages(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) as packages in folder; returns path and records of each."""
    digest = F.sha1(F.coalesce(pages["html"], F.lit("")))
    rows = pages.select(pages["page_id"], pages["url"], pages["html"], digest.alias("digest"))
    repeated = save_table(rows.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))
    return save_table(rows.mapInArrow(_writer(folder, date), "path string, records long"), "packages")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Package paths to the byte range of every record, read from the stored index."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, inner = _open(path)
            with system.open_input_file(inner) as file:
                members = zip_members(file, file.size())
                index = _read_at(file, members[INDEX].start, members[INDEX].size).decode()
            rows = [json.loads(line) for line in index.split("\n")]
            start = members[ARCHIVE].start
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(rows)), pa.array([start + r["offset"] for r in rows], pa.int64()),
                 pa.array([r["length"] for r in rows], pa.int64())], ["path", "start", "length"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges to parsed records."""
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload", pa.binary())])
    path, file = None, None
    for batch in batches:
        rows, held = [], 0
        for place in batch.to_pylist():
            if place["path"] != path:
                path = place["path"]
                system, inner = _open(path)
                file = system.open_input_file(inner)
            rows.append(parse_record(gzip.decompress(_read_at(file, place["start"], place["length"]))))
            held += rows[-1]["payload_bytes"]
            if held >= CHUNK:
                yield pa.RecordBatch.from_pylist(rows, kinds)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in column path."""
    places = save_table(packages.select("path").mapInArrow(_places, "path string, start long, length long"), "places")
    return places.repartition("path", F.floor(F.col("start") / CHUNK)).sortWithinPartitions("path", "start") \
        .mapInArrow(_records, RECORDS)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page, read the packages back and describe each record."""
    packages = write_packages(read_table(spark, data_dir, "pages"), new_run_dir(spark, "web-archive"))
    return read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
