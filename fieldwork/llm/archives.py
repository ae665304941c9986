"""Web archives packaged as ZIP files: read single records without unpacking.

Such a package stores, uncompressed, one or more ``archive/*.warc.gz`` members,
in which every record is a gzip stream of its own, and ``indexes/*.cdxj``
members that say where each record lies. The reader parses the ZIP directory
(also its 64-bit form), turns the indexes into byte ranges of the package, and
reads only those. Files are opened through Arrow, so a path may be a local
folder shared by all executors or any store that Arrow has a URI for.
"""

from __future__ import annotations

import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.runtime import new_output_dir

# a package is read by several tasks, each of about this many bytes
TASK_BYTES = 16 << 20
MIN_REVISIT_BYTES = 100
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, declared_digest string, "
           "payload binary")

END, END_64, LOCATOR_64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF

# characters of addresses that an index keeps as they are
RESERVED = ":/?#[]@!$&'()*+,;=%"


def _open(path: str):
    files, inner = pa.fs.FileSystem.from_uri(path)
    return files.open_input_file(inner)


def _read(file, offset: int, length: int) -> bytes:
    data = file.read_at(length, offset)
    if len(data) != length:
        raise ValueError(f"expected {length} bytes at {offset}, found {len(data)}: the package is cut off")
    return data


def stored_members(file) -> Iterator[tuple[str, int, int]]:
    """Name, offset and length of each uncompressed member of a ZIP file, from its directory."""
    size = file.size()
    tail_at = max(0, size - 22 - FULL_16)
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20):end].startswith(LOCATOR_64):
        record = _read(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if not record.startswith(END_64):
            raise ValueError("the 64-bit end of the ZIP directory is missing")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at = _read(file, start, length), 0
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("the ZIP directory is damaged")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        at += 46 + name_length + extra_length + comment_length
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, the values that do not fit their 32 bits
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == FULL_32 else full
                packed = next(wide) if packed == FULL_32 else packed
                header = next(wide) if header == FULL_32 else header
            extra = extra[4 + n:]
        if method == 0:
            local = _read(file, header, 30)
            if not local.startswith(LOCAL):
                raise ValueError(f"{name}: its header is not where the ZIP directory says")
            yield name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed


def record_ranges(packages: DataFrame) -> DataFrame:
    """``path``, ``offset`` and ``length`` of the records of the packages in column ``path``.

    An archive member that no index names becomes one range.
    """
    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def ranges(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with _open(path) as file:
                    members = {name: (at, n) for name, at, n in stored_members(file)}
                    indexed = set()
                    for name, (at, n) in members.items():
                        if name.startswith("indexes/") and name.endswith((".cdx", ".cdxj")):
                            # a line has an encoded address, a time and the record's place
                            for line in filter(None, _read(file, at, n).decode().split("\n")):
                                entry = json.loads(line.split(" ", 2)[2])
                                member = f"archive/{entry['filename']}"
                                indexed.add(member)
                                rows.append((path, members[member][0] + int(entry["offset"]), int(entry["length"])))
                    rows += [(path, at, n) for name, (at, n) in members.items()
                             if name.startswith("archive/") and name not in indexed and n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else ([], [], []), schema)], schema=schema)

    return packages.select("path").mapInArrow(ranges, "path string, offset bigint, length bigint")


def _records(data: bytes) -> Iterator[bytes]:
    """The gzip streams in ``data``, unpacked."""
    while data:
        stream = zlib.decompressobj(31)
        record = stream.decompress(data)
        if not stream.eof:
            raise ValueError("an archive record is cut off")
        yield record
        data = stream.unused_data


def parse_record(record: bytes) -> dict:
    """The fields of one WARC record; the payload of an HTTP message is what follows its headers."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (
        line.partition(":") for line in head.decode().split("\r\n")[1:])}
    payload = body[:int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "declared_digest": fields.get("warc-payload-digest"), "payload": payload}


def read_archives(packages: DataFrame) -> DataFrame:
    """One row per record of the packages in column ``path``; a revisit has an empty payload.

    A package that is cut off or damaged raises an error. No packages give no rows.
    """
    schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string())
                        for c in RECORDS.split(", ")])
    ranges = record_ranges(packages)
    spread = ranges.repartition("path", (F.col("offset") / TASK_BYTES).cast("long")).sortWithinPartitions(
        "path", "offset")

    def read(batches):
        path = file = None
        for batch in batches:
            rows, held = [], 0
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if name != path:
                    if file is not None:
                        file.close()
                    path, file = name, _open(name)
                for record in _records(_read(file, offset, length)):
                    rows.append(parse_record(record))
                    held += len(record)
                if held >= TASK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)
        if file is not None:
            file.close()

    return spread.mapInArrow(read, RECORDS)


def mark_revisits(pages: DataFrame, key: str, payload: Column) -> DataFrame:
    """Add ``payload``, ``digest`` and ``refers_to``: the smallest key with an equal payload, null for that one.

    Payloads under 100 bytes are never revisits. A null payload is empty. Rows
    with a null key are never revisits either. Columns with the names of the
    added ones are replaced.
    """
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    digests = pages.select(F.col(key).alias("_key"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("n"))
    digests = digests.where(F.col("n") >= MIN_REVISIT_BYTES)
    firsts = digests.groupBy("digest").agg(F.min("_key").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.drop("n").join(firsts.drop("n"), "digest").where("_key != refers_to").select(
        "_key", "refers_to").distinct()
    return pages.drop("refers_to").withColumn("payload", body).withColumn("digest", F.sha2("payload", 256)).join(
        revisits, F.col(key) == F.col("_key"), "left").drop("_key")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write a package per partition below ``folder`` and return their ``path``.

    ``records`` has ``record_id``, ``target_uri``, ``payload``, ``digest`` and
    ``refers_to`` (a record id, or null for a response). Each attempt of a task
    writes a file of its own; the returned table names those of the attempts
    that succeeded.
    """
    schema = pa.schema([("path", pa.string())])

    def write(batches):
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        files, inner = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(inner)
        name = f"{uuid.uuid4().hex}.wacz"
        index, offset = [], 0
        with files.open_output_stream(f"{inner}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open("archive/data.warc.gz", "w", force_zip64=True) as member:
                for batch in chain([first], batches):
                    for row in batch.to_pylist():
                        record = zlib.compress(_record(row), 6, 31)
                        member.write(record)
                        index.append(f"{quote(row['target_uri'] or '-', safe=RESERVED)} - " + json.dumps(
                            {"filename": "data.warc.gz", "offset": offset, "length": len(record)}))
                        offset += len(record)
            package.writestr("indexes/index.cdxj", "\n".join(index))
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}"}], schema)

    written = new_output_dir(records.sparkSession, "archives", "packages")
    records.select("record_id", "target_uri", "payload", "digest", "refers_to").mapInArrow(
        write, "path string").write.parquet(written)
    return records.sparkSession.read.parquet(written)


def _record(row: dict) -> bytes:
    """A row as a WARC record: a response with its payload, or a revisit of another record without."""
    revisit = row["refers_to"] is not None
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else row["payload"])
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", row["record_id"]),
            ("WARC-Target-URI", row["target_uri"]), ("WARC-Refers-To", row["refers_to"]),
            ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"
