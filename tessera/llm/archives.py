"""Web archives: WARC records packed into ZIP files, and read in place.

An archive is a ZIP file whose members are stored, not compressed: the records
in ``archive/data.warc.gz``, each compressed on its own, and their places in
``indexes/index.cdxj``. A reader takes the members' places from the ZIP
directory and each record's from the index, and slices just those bytes out.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.session import fresh_folder
from tessera.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Smaller payloads are always written in full.
LEAST_REVISITED = 100
ARCHIVE_BYTES = 32 << 20
READ = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"


def plan_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_bytes, payload_digest and refers_to.

    Of equal payloads of at least 100 bytes, the page with the smallest id
    keeps its payload and the others refer to it. A null html is an empty
    payload; a page without an id never stands for others.
    """
    sized = pages.select(
        "page_id",
        "url",
        "html",
        F.octet_length(F.coalesce("html", F.lit(""))).cast("long").alias("payload_bytes"),
        F.sha2(F.coalesce("html", F.lit("")), 256).alias("payload_digest"),
    )
    first = stored(
        sized.where(F.col("payload_bytes") >= LEAST_REVISITED)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated-payloads",
    )
    other = (F.col("first") != F.col("page_id")) | F.col("page_id").isNull()
    return sized.join(first, "payload_digest", "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_record(page: dict) -> bytes:
    """One compressed WARC record; a page that refers to another is written without its payload."""
    revisit = page["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else page["html"] or b"")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page["page_id"]),
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Refers-To": _name(page["refers_to"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "X-Payload-Length": page["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_record(data: bytes) -> dict:
    """Fields of one compressed WARC record; the digest is taken from the payload where there is one."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    page = lambda name: int(number) if (number := fields.get(name, "::>").rpartition(":")[2][:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "url": fields.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
    }


def pack(records: list[bytes]) -> bytes:
    """A ZIP file with the records and their index as stored members; its comment is a line break."""
    at, lines = 0, []
    for record in records:
        lines.append(json.dumps({"offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(RECORDS, b"".join(records))
        archive.writestr(INDEX, "\n".join(lines))
        archive.comment = b"\n"
    return out.getvalue()


def directory(archive: memoryview) -> dict[str, tuple[int, int]]:
    """Offset and size of every stored member of a ZIP file, also of one in the ZIP64 format."""
    end = bytes(archive[-66_000:]).rfind(b"PK\5\6") + max(0, len(archive) - 66_000)
    count, _, start = struct.unpack_from("<HII", archive, end + 10)
    if (count == 0xFFFF or start == 0xFFFFFFFF) and bytes(archive[end - 20 : end - 16]) == b"PK\6\7":
        (end64,) = struct.unpack_from("<Q", archive, end - 12)
        count, _, start = struct.unpack_from("<QQQ", archive, end64 + 32)
    members = {}
    for _ in range(count):
        method, size, full, name, extra, comment, at = struct.unpack_from("<10xH8xIIHHH8xI", archive, start)
        fields = archive[start + 46 + name : start + 46 + name + extra]
        while len(fields) >= 4:
            kind, length = struct.unpack_from("<HH", fields)
            if kind == 1:  # 64-bit values stand here, in this order, for those that are all ones
                wide = iter(struct.unpack_from(f"<{length // 8}Q", fields, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                size = next(wide) if size == 0xFFFFFFFF else size
                at = next(wide) if at == 0xFFFFFFFF else at
            fields = fields[4 + length :]
        if method == 0:
            local_name, local_extra = struct.unpack_from("<HH", archive, at + 26)
            members[bytes(archive[start + 46 : start + 46 + name]).decode()] = at + 30 + local_name + local_extra, size
        start += 46 + name + extra + comment
    return members


def records_of(archive: bytes) -> Iterator[bytes]:
    """The compressed records of an archive, each sliced out at the place that the index gives."""
    view = memoryview(archive)
    members = directory(view)
    at, size = members[INDEX]
    first = members[RECORDS][0]
    for line in bytes(view[at : at + size]).splitlines():
        place = json.loads(line)
        yield bytes(view[first + place["offset"] : first + place["offset"] + place["length"]])


def write_archives(planned: DataFrame, folder: str) -> None:
    """Write the records of ``planned`` as archives of about 32 MB to the new ``folder``.

    Spark's text writer puts each value into a file of its own and ends it with
    a line break, the comment that closes the ZIP file. So archives reach any
    storage that Spark writes to, and a failed task leaves none behind.
    """

    def build(batches):
        records, size = [], 0
        for batch in batches:
            for page in batch.to_pylist():
                records.append(write_record(page))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(records)[:-1]], pa.binary())], ["archive"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([pack(records)[:-1]], pa.binary())], ["archive"])

    blocks = planned.withColumn("html", F.col("html").cast("binary")).mapInArrow(build, "archive binary")
    blocks.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``."""

    def read(batches):
        schema = pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
            ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in records_of(content.as_py()):
                    rows.append(read_record(record))
                    size += len(rows[-1]["payload"] or b"")
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, READ)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back and list the records."""
    folder = fresh_folder(spark, "archives")
    write_archives(plan_records(read_table(spark, data_dir, "pages")), folder)
    return read_archives(spark, folder).drop("url", "payload")
