"""WARC records in ZIP packages: writing web pages, and reading records by range.

A package is a ZIP file whose stored members under ``archive/`` hold records,
each compressed by itself, and whose members under ``indexes/`` say in CDXJ
lines where each record lies. A reader fetches the end of the file, follows the
central directory (with its ZIP64 fields) to the indexes, and then reads only
the byte ranges it wants; nothing is unpacked to disk. Packages from other
writers may have several archives and indexes, and records that aren't
compressed; a record that no index names is not read.

Of pages with equal payloads of at least ``min_revisit`` bytes, the one with
the largest id is stored as a response and the others as revisits of it.

Defined cases: a null payload is an empty one; a page without a URL has no
target header; a null id ranks below all others, so such a page is a revisit
wherever a page with an id has its payload; rows that share both payload and
the largest id are all responses; an empty table gives no packages and an
empty result; other columns are not stored. Of records from other writers, a
payload is what follows the HTTP header, as it was transferred, or the whole
content where there is none; a digest other than SHA-1 is null.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import stored
from riskframe.operators.joins import left_join_known
from riskframe.sources import io

ARCHIVES, INDEXES = "archive/", "indexes/"
RECORDS, INDEX = "data.warc.gz", "index.cdxj"
#: Bytes of neighbouring records that one read fetches.
RANGE = 8 << 20
#: Bytes of records after which a writer starts another package.
PACKAGE = 512 << 20

RECORD = "record_type string, record_id string, url string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def _urn(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _target(url: str) -> str:
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]")


def sort_key(url: str) -> str:
    """The address with its host turned round, as index lines begin: ``com,example)/page``."""
    host, _, path = url.rpartition("://")[2].partition("/")
    name, colon, port = host.lower().partition(":")
    return ",".join(reversed(name.split("."))) + colon + port + ")/" + path


def record(page: dict) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    payload = page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if page["revisit"] else "response", "WARC-Record-ID": _urn(page["page_id"]), "WARC-Date": page["date"]}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = _target(page["url"])
    if page["revisit"]:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _urn(page["first_id"]),
        }
    body = http if page["revisit"] else http + payload
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + body + b"\r\n\r\n") + pack.flush()


def write_package(path: str, records: Iterator[tuple[dict, bytes]]) -> int:
    """Write records, each after the fields of its index line, as a package; returns how many there were.

    Of the fields, ``url`` and ``timestamp`` also begin the line.
    """
    files, name = fs.FileSystem.from_uri(path)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    at, index = 0, []
    with files.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVES + RECORDS, "w", force_zip64=True) as member:
            for fields, data in records:
                member.write(data)
                place = {"filename": RECORDS, "offset": str(at), "length": str(len(data))}
                index.append(f"{sort_key(fields['url'])} {fields['timestamp']} {json.dumps(fields | place)}\n")
                at += len(data)
        package.writestr(INDEXES + INDEX, "".join(sorted(index)))
    return len(index)


def write_pages(
    pages: DataFrame, folder: str, *, min_revisit: int = 1000, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> DataFrame:
    """Store ``pages`` as packages under ``folder``; returns their ``path`` and number of ``records``.

    A task that is run again writes packages under new names, and only the
    names that are returned count.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Small payloads have no key, so that the many equal ones among them don't meet in one task.
    rows = rows.withColumn("large_digest", F.when(F.octet_length("payload") >= min_revisit, F.col("digest")))
    repeated = (
        rows.where("large_digest is not null").groupBy("large_digest")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("times")).where("times > 1")
    )
    rows = left_join_known(rows, repeated, "large_digest")
    revisit = F.col("times").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    rows = rows.select("page_id", "url", "payload", "digest", "first_id", revisit.alias("revisit"))

    def write(batches):
        pages = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
        page = next(pages, None)
        while page is not None:
            path, size = f"{folder}/{uuid.uuid4().hex}.wacz", 0

            def records():
                nonlocal page, size
                while page is not None and size < PACKAGE:
                    data = record(page | {"date": date})
                    yield {
                        "url": _target(page["url"] or _urn(page["page_id"])), "timestamp": re.sub(r"\D", "", date),
                        "mime": "warc/revisit" if page["revisit"] else "text/html", "status": "200",
                    }, data
                    size += len(data)
                    page = next(pages, None)

            yield pa.RecordBatch.from_pydict({"path": [path], "records": [write_package(path, records())]})

    return stored(rows.mapInArrow(write, "path string, records long"), "packages")


def zip_members(path: str) -> list[tuple[str, int, int]]:
    """Name, first byte and size of every stored member, from the ZIP's directories alone."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        size = file.size()
        tail = file.read_at(min(size, 65_557 + 20), max(0, size - 65_557 - 20))
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError(f"{path} has no central directory")
        count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
        if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
            (far,) = struct.unpack("<Q", tail[end - 12 : end - 4])
            count, length, start = struct.unpack("<QQQ", file.read_at(56, far)[32:56])
        entries, at, members = file.read_at(length, start), 0, []
        for _ in range(count):
            (method,) = struct.unpack("<H", entries[at + 10 : at + 12])
            packed, full, n_name, n_extra, n_comment = struct.unpack("<IIHHH", entries[at + 20 : at + 34])
            (offset,) = struct.unpack("<I", entries[at + 42 : at + 46])
            member = entries[at + 46 : at + 46 + n_name].decode()
            extra = entries[at + 46 + n_name : at + 46 + n_name + n_extra]
            at += 46 + n_name + n_extra + n_comment
            while len(extra) >= 4:
                kind, n = struct.unpack("<HH", extra[:4])
                if kind == 1:
                    # The ZIP64 field holds, in this order, only what is too large for the entry.
                    wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                    full = next(wide) if full == 0xFFFFFFFF else full
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    offset = next(wide) if offset == 0xFFFFFFFF else offset
                extra = extra[4 + n :]
            if method == 0:
                local = struct.unpack("<HH", file.read_at(4, offset + 26))
                members.append((member, offset + 30 + sum(local), packed))
    return members


def _inflated(data: bytes) -> bytes:
    """``data`` with its gzip members unpacked, if it has any."""
    return gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data


def record_ranges(path: str) -> Iterator[dict]:
    """Runs of neighbouring records, from all indexes of a package.

    Each has the ``start`` and ``size`` of the bytes to read and, within them,
    the first byte (``at``) and length (``n``) of every record.
    """
    members = {name: (start, size) for name, start, size in zip_members(path)}
    files, name = fs.FileSystem.from_uri(path)
    found = set()
    with files.open_input_file(name) as file:
        for member, (start, size) in members.items():
            if member.startswith(INDEXES) and re.search(r"\.cdxj?(\.gz)?$", member):
                for line in _inflated(file.read_at(size, start)).splitlines():
                    _, brace, fields = line.partition(b" {")
                    if brace:
                        entry = json.loads(b"{" + fields)
                        found.add((members[ARCHIVES + entry["filename"]][0] + int(entry["offset"]), int(entry["length"])))
    run = None
    for first, length in sorted(found):
        if run is None or first + length - run["start"] > RANGE:
            if run is not None:
                yield run
            run = {"start": first, "size": 0, "records": []}
        run["records"].append({"at": first - run["start"], "n": length})
        run["size"] = first + length - run["start"]
    if run is not None:
        yield run


def _sha1_hex(digest: str | None) -> str | None:
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(data: bytes) -> dict:
    """One record, compressed or not."""
    head, _, rest = _inflated(data).partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in re.findall(r"^([\w-]+):[ \t]*(.*?)\r?$", head.decode(errors="replace"), re.M)}
    http, payload = b"", rest[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    stated = re.search(rb"^Content-Length:\s*(\d+)", http, re.M | re.I)
    return {
        "record_type": fields["warc-type"], "record_id": fields["warc-record-id"], "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"), "payload": None if revisit else payload,
        "payload_bytes": len(payload) if not revisit else int(stated[1]) if stated else None,
        "payload_digest": _sha1_hex(fields.get("warc-payload-digest")),
    }


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record that the packages in column ``path`` list, read by range."""
    place = pa.list_(pa.struct({"at": pa.int64(), "n": pa.int64()}))
    run_schema = pa.schema({"path": pa.string(), "start": pa.int64(), "size": pa.int64(), "records": place})

    def ranges(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for run in record_ranges(path):
                    yield pa.RecordBatch.from_pylist([run | {"path": path}], schema=run_schema)

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                run = batch.slice(row, 1).to_pylist()[0]
                files, name = fs.FileSystem.from_uri(run["path"])
                with files.open_input_file(name) as file:
                    data = file.read_at(run["size"], run["start"])
                held, size = [], 0
                for record in run["records"]:
                    held.append(parse_record(data[record["at"] : record["at"] + record["n"]]))
                    size += len(held[-1]["payload"] or b"")
                    if size > RANGE:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    text = {n: pa.string() for n in ("record_type", "record_id", "url", "refers_to")}
    schema = pa.schema(text | {"payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()})
    runs = packages.select("path").mapInArrow(ranges, "path string, start long, size long, records array<struct<at: long, n: long>>")
    # A fixed number of tasks: the ranges are small rows, but what they stand for is not.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartition(tasks, "path", "start").mapInArrow(read, RECORD)


def _page_id(urn: str):
    return F.nullif(F.regexp_extract(urn, r"^<urn:page:(.*)>$", 1), F.lit("")).cast("long")


def archive_pages(spark: SparkSession, pages: DataFrame, **columns) -> DataFrame:
    """Write ``pages`` to packages in the shared folder and return what their records say of each page.

    The size and digest of a response are those of the payload read back.
    """
    folder = io.output_root(spark, "warc")
    records = read_packages(write_pages(pages, folder, **columns))
    return records.select(
        _page_id("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )
