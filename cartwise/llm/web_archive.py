"""WARC archives of web pages, written and read in chunks.

Tasks write gzip-compressed archives to the shared folder and list them in a table.
Reading gives a table of chunks: record, chunk number and bytes, with the digest of the
payload so far. No record is held whole, however large its payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.shared import new_folder, staged

CHUNK = 1 << 20
ARCHIVE = 1 << 28
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100


def _record_id(page: int | None, digest: str, number: int) -> str:
    return f"<urn:page:{'' if page is None else page}:{digest[:16]}:{number}>"


def _page_of(record_id: str | None) -> int | None:
    page = record_id.split(":")[2] if record_id else ""
    return int(page) if page else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page and return the archives' paths (``path``, ``records``).

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: an empty payload). Of equal
    payloads of at least LEAST_SHARED bytes, the page with the smallest page_id holds the
    response; the others, repeated rows included, are revisits of it. Pages without a
    page_id are revisits if another page can hold the payload, else responses. Names are
    new for each attempt, and only archives of finished tasks are listed.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    shared = pages.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("same"), "first")
    # Staged, so that the join is chosen by the table's measured size.
    pages = pages.join(staged(shared, "shared-payloads"), F.col("digest") == F.col("same"), "left").drop("same")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        seen: dict[tuple, int] = {}
        out, path, records = None, "", 0
        for batch in batches:
            for page, url, html, digest, first in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "first"))):
                page, digest, first = page.as_py(), digest.as_py(), first.as_py()
                number = seen[page, digest] = seen.get((page, digest), -1) + 1
                payload = memoryview(html.as_buffer())
                revisit = first is not None and (page != first or number > 0)
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
                target = "".join(c for c in url.as_py() if c.isprintable())
                head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page, digest, number)}",
                        f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
                        f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response",
                        f"Content-Length: {len(http) + (0 if revisit else len(payload))}"]
                if revisit:
                    head += [f"WARC-Refers-To: {_record_id(first, digest, 0)}",
                             "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(path, compression=None), 0
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(member.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http))
                for at in range(0, 0 if revisit else len(payload), CHUNK):
                    out.write(member.compress(payload[at:at + CHUNK]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                records += 1
                if out.tell() > ARCHIVE:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return staged(pages.repartition("page_id", "digest").mapInArrow(write, "path string, records long"), "archives")


def _unpacked(source: pa.NativeFile) -> Iterator[bytes]:
    """The decompressed bytes of all gzip members, at most CHUNK at a time."""
    member = zlib.decompressobj(31)
    while data := source.read(CHUNK):
        while data:
            yield member.decompress(data, CHUNK)
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(31)


def read_chunks(archives: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """The chunks of all records in the listed archives.

    Columns: ``page_id``, ``record_type``, ``refers_to``, ``chunk`` (0, 1, ...), ``end``
    (payload bytes up to and with this chunk), ``digest`` (hex SHA-256 of those), ``last``
    and, with_data, ``data``. A revisit has one chunk without data that carries the
    length and digest its header states. A payload that doesn't match its header's digest
    is an error.
    """
    fields = "page_id long, record_type string, refers_to long, chunk long, end long, digest string, last boolean, data binary"
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int64()),
                        ("end", pa.int64()), ("digest", pa.string()), ("last", pa.bool_()), ("data", pa.binary())])

    def records(source: pa.NativeFile) -> Iterator[tuple]:
        parts, held = _unpacked(source), b""

        def upto(mark: bytes) -> bytes | None:
            nonlocal held
            while mark not in held:
                more = next(parts, None)
                if more is None:
                    return None
                held += more
            head, _, held = held.partition(mark)
            return head

        while (head := upto(b"\r\n\r\n")) is not None:
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
            stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            row = _page_of(fields["WARC-Record-ID"]), fields["WARC-Type"], _page_of(fields.get("WARC-Refers-To"))
            left = int(fields["Content-Length"]) - len(upto(b"\r\n\r\n")) - 4
            if row[1] == "revisit":
                yield *row, 0, int(fields["X-Payload-Length"]), stated, True, None
            else:
                digest, end, chunk = hashlib.sha256(), 0, 0
                while True:
                    if left and not held:
                        held = next(parts)
                        continue
                    data, held = held[:min(left, CHUNK)], held[min(left, CHUNK):]
                    left -= len(data)
                    end += len(data)
                    digest.update(data)
                    if not left and digest.hexdigest() != stated:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    yield *row, chunk, end, digest.hexdigest(), not left, data if with_data else None
                    chunk += 1
                    if not left:
                        break
            upto(b"\r\n\r\n")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for row in records(source):
                        rows.append(row)
                        size += 200 + len(row[-1] or b"")
                        if size > 8 * CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # The list itself is tiny; without a number of its own, Spark would read all archives in one task.
    return archives.repartition(archives.count() or 1, "path").mapInArrow(read, fields)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each record."""
    archive = new_folder(spark, "warc")
    chunks = read_chunks(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archive), archive, with_data=False)
    return chunks.where("last").select("page_id", F.col("end").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                                       "record_type", "refers_to")
