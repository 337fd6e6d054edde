"""Web archives packaged as ZIP files, read in place.

A package holds WARC files and an index of each as stored members. Each record is
compressed on its own, so it can be read without the others. The
reader takes a member's place from the ZIP's central directory, or from its
ZIP64 extension in large packages, the records' places from the index, and then reads just those
ranges, in any number of tasks and without unpacking anything. Packages of other writers
are read alike, if a CDXJ index lists their records.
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

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladle.llm.common import keep, located, read, spread
from ladle.session import run_folder

#: A WARC member is closed, and the next one begun, beyond this size.
MEMBER_BYTES = 256 << 20
#: Records are read in ranges of about this size.
RANGE_BYTES = 4 << 20
_ID = "urn:page:"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit without payload of the response ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": None if page_id is None else f"<{_ID}{page_id}>",
            "WARC-Target-URI": None if url is None else " ".join(url.split()),
            "WARC-Refers-To": None if refers_to is None else f"<{_ID}{refers_to}>",
            "WARC-Profile": None if refers_to is None else
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block), 6, mtime=0)


def write_packages(pages: DataFrame, folder: str, member_bytes: int = MEMBER_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages in ``folder``; returns their paths.

    Of pages with equal payloads, the one with the largest page_id is stored in full
    and the others refer to it. A null html is an empty payload. Rows that repeat
    the largest page_id are stored in full too, as are equal pages without any id.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    repeated = keep(pages.groupBy("sha1").agg(F.max("page_id").alias("full_id"),
                                              F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"))
    rows = pages.join(repeated, "sha1", "left").select(
        "page_id", "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("full_id")), F.col("full_id")).alias("refers_to"))
    located(folder)[0].create_dir(located(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(r["page_id"], r["url"], r["html"].encode("utf-8", "replace"), r["refers_to"])
                   for batch in batches for part in range(0, batch.num_rows, 500)
                   for r in batch.slice(part, 500).to_pylist())
        record = next(records, None)
        if record is None:
            return
        # A name of its own for every attempt: only those whose path is returned count.
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, name = located(path)
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w") as package:
            number = 0
            while record is not None:
                index, at = [], 0
                with package.open(f"archive/{number:05}.warc.gz", "w", force_zip64=True) as member:
                    while record is not None and at < member_bytes:
                        member.write(record)
                        index.append({"offset": at, "length": len(record)})
                        at += len(record)
                        record = next(records, None)
                package.writestr(f"indexes/{number:05}.json",
                                 "".join(json.dumps(line) + "\n" for line in index))
                number += 1
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return keep(rows.mapInArrow(write, "path string"))


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """{name: (offset of the data, size)} of a ZIP file's stored members.

    Compressed ones are left out, unless they are archives or indexes: then the file is refused.
    """
    size = file.size()
    begin = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - begin, begin)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        place = struct.unpack_from("<Q", file.read_at(20, begin + end - 20), 8)[0]
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, place), 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        (flags, method, _, _, packed, full, n_name, n_extra, n_comment, _, _, _, offset
         ) = struct.unpack_from("<HHIIIIHHHHHII", directory, at + 8)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, k = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # 8-byte values for those that are full of ones above, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full, packed, offset = (next(values) if v == 0xFFFFFFFF else v
                                        for v in (full, packed, offset))
            k += 4 + n
        if method == 0:
            local = file.read_at(30, offset)
            found[name] = (offset + 30 + sum(struct.unpack_from("<HH", local, 26)), full)
        elif name.startswith(("archive/", "indexes/")):
            raise ValueError(f"member {name} is compressed")
        at += 46 + n_name + n_extra + n_comment
    return found


_RANGE = pa.schema([("path", pa.string()), ("begin", pa.int64()), ("length", pa.int64())])
_PAGE = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                   ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _indexed(file: pa.NativeFile, places: dict[str, tuple[int, int]]) -> dict[str, list[tuple[int, int]]]:
    """{archive member: (offset, length) of its records}, from every index in a package.

    A line's fields are a JSON object, after a sort key in CDXJ indexes. Without a file name they belong
    to the archive that the index is named after.
    """
    found: dict[str, list[tuple[int, int]]] = {n: [] for n in places if n.startswith("archive/") and places[n][1]}
    for name, (begin, size) in places.items():
        if not name.startswith("indexes/"):
            continue
        own = name.replace("indexes/", "").removesuffix(".json") + ".warc.gz"
        for line in _unzipped(file.read_at(size, begin)).splitlines():
            fields = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
            if {"offset", "length"} <= fields.keys():
                archive = "archive/" + fields.get("filename", own).removeprefix("archive/")
                if archive in found:
                    found[archive].append((int(fields["offset"]), int(fields["length"])))
    return found


def _ranges(file: pa.NativeFile, range_bytes: int) -> Iterator[tuple[int, int]]:
    """(begin, length) of adjoining whole records, from the indexes in a package."""
    places = members(file)
    for name, records in _indexed(file, places).items():
        if not records:
            raise ValueError(f"no index lists the records of {name}")
        begin, first, end = places[name][0], 0, 0
        for offset, length in sorted(set(records)):
            if end > first and (offset != end or end - first + length > range_bytes):
                yield begin + first, end - first
            if offset != end or end - first + length > range_bytes:
                first = offset
            end = offset + length
        yield begin + first, end - first


def _unzipped(data: bytes) -> bytes:
    if not data.startswith(b"\x1f\x8b"):
        return data
    with gzip.open(io.BytesIO(data)) as file:
        return file.read()


def _fields(head: bytes) -> dict[str, str]:
    """The header fields below a first line, by their names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix(f"<{_ID}").removesuffix(">")
    return int(number) if re.fullmatch("-?[0-9]+", number) else None


def _parse(data: bytes) -> Iterator[dict]:
    """The responses and revisits among whole records; other types are no pages."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = _fields(data[at:end])
        block = data[end + 4:end + 4 + int(head["content-length"])]
        at = end + 4 + len(block) + 4
        if head["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        full, stated = head["warc-type"] == "response", _fields(http).get("content-length")
        yield {"page_id": _page_number(head.get("warc-record-id")), "record_id": head.get("warc-record-id"),
               "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
               "refers_to": _page_number(head.get("warc-refers-to")),
               "payload_digest": digest(payload) if full else
               head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "payload_bytes": len(payload) if full else int(stated) if stated else None,
               "payload": payload if full else None}


def read_packages(paths: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every page of the packages at ``paths`` (path); a revisit has no payload of its own.

    ``page_id`` and ``refers_to`` are null where a record's id is not made from a page_id.
    Payloads are as recorded, with any transfer or content encoding.

    ``payload_digest`` (SHA-1 in base 32) and ``payload_bytes`` are computed from a
    response's payload, and for a revisit are those its record states.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch[0].to_pylist():
                store, name = located(path)
                with store.open_input_file(name) as file:
                    yield pa.RecordBatch.from_pylist(
                        [{"path": path, "begin": b, "length": n}
                         for b, n in _ranges(file, range_bytes)], _RANGE)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                store, name = located(place["path"])
                with store.open_input_file(name) as file:
                    yield pa.RecordBatch.from_pylist(
                        list(_parse(_unzipped(file.read_at(place["length"], place["begin"])))), _PAGE)

    ranges = spread(paths.select("path"), "path").mapInArrow(locate, from_arrow_schema(_RANGE))
    return spread(ranges, "path", "begin").mapInArrow(parse, from_arrow_schema(_PAGE))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to packaged web archives, and list what the archives hold."""
    paths = write_packages(read(spark, data_dir, "pages"), run_folder(spark, "web_archive"))
    return read_packages(paths).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                       "refers_to")
