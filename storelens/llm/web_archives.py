"""WARC archives of web pages, written and read in chunks.

Each task writes one archive of gzipped records. A file counts only once its
name stands in the table of archives, which Spark writes as a whole; files of
lost or repeated tasks are never read. Archives are read as a table of chunks:
one row per record and chunk number, with the digest and length of the payload
so far, so that no task holds a whole large payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, read_table
from storelens.sources.tables import run_dir

CHUNK = 64 << 10
_PLAIN_URL = "".join(map(chr, range(0x21, 0x7F)))
CHUNKS = "page_id long, url string, record_type string, refers_to long, chunk_no int, data binary, payload_bytes long, payload_digest string, last boolean"


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _headers(row: dict, payload: memoryview) -> bytes:
    """WARC and HTTP headers of a page's record. The HTTP length is that of
    the full payload, which a revisit leaves out."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(row['page_id'])}", f"WARC-Date: {row['date']}",
        f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload))}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(payload))}",
    ]
    if row["url"] is not None:
        lines.insert(3, f"WARC-Target-URI: {quote(row['url'], safe=_PLAIN_URL)}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_urn(row['refers_to'])}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id and refers_to of the pages whose payload, of ``least_bytes`` or
    more, another page with a larger id has too: the largest such id."""
    light = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("sha1"))
    shared = light.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    return light.join(shared, "sha1").where("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> str:
    """Write a record per row of ``pages`` (page_id, url, html) below
    ``path``, a folder that all executors reach.

    A null html is an empty payload. A page without an id is always a
    response; rows with equal ids and payloads are alike.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = pages.withColumn("sha1", F.sha1("html")).join(revisits(pages, least_bytes), ["page_id", "sha1"], "left").select("page_id", "url", "html", "refers_to")
    folder = f"{path}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = pafs.FileSystem.from_uri(folder)
        store.create_dir(where, recursive=True)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{where}/{name}", compression=None) as file:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch[c][i].as_py() for c in ("page_id", "url", "refers_to")} | {"date": date}
                    payload = memoryview(batch["html"][i].as_buffer())
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    file.write(packer.compress(_headers(row, payload)))
                    if row["refers_to"] is None:
                        for at in range(0, len(payload), CHUNK):
                            file.write(packer.compress(payload[at : at + CHUNK]))
                    file.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    n += 1
        if n:
            yield batch_of(archive=[f"{folder}/{name}"], records=pa.array([n], pa.int64()))

    rows.mapInArrow(write, "archive string, records long").write.parquet(f"{path}/written")
    return path


class _Unpacked:
    """Bytes of a file of gzip members, at most so many at a time."""

    def __init__(self, file) -> None:
        self.file, self.held, self.packed, self.member = file, b"", b"", zlib.decompressobj(31)

    def _more(self) -> bool:
        while True:
            if self.member.eof:
                self.packed, self.member = self.member.unused_data, zlib.decompressobj(31)
            if not self.packed:
                self.packed = self.file.read(CHUNK)
                if not self.packed:
                    return False
            new = self.member.decompress(self.packed, CHUNK)
            self.packed = b"" if self.member.eof else self.member.unconsumed_tail
            if new:
                self.held += new
                return True

    def head(self) -> list[str]:
        """The lines up to an empty one; none at the end of the file."""
        while b"\r\n\r\n" not in self.held:
            if not self._more():
                return []
        head, _, self.held = self.held.partition(b"\r\n\r\n")
        return head.decode().split("\r\n")

    def read(self, most: int) -> bytes:
        while len(self.held) < most and self._more():
            pass
        out, self.held = self.held[:most], self.held[most:]
        return out


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_records(file, chunk: int = CHUNK, with_data: bool = True) -> Iterator[dict]:
    """The chunks of every record of an open archive."""
    source = _Unpacked(file)
    while lines := source.head():
        warc = _fields(lines)
        url = warc.get("warc-target-uri")
        row = {"page_id": _page(warc["warc-record-id"]), "url": url, "record_type": warc["warc-type"], "refers_to": _page(warc.get("warc-refers-to"))}
        http = _fields(source.head())
        size = int(http["content-length"])
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "data": None, "payload_bytes": size, "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"), "last": True}
        else:
            sha1, done, number = hashlib.sha1(), 0, 0
            while number == 0 or done < size:
                data = source.read(min(chunk, size - done))
                if len(data) < min(chunk, size - done):
                    raise ValueError(f"archive ends within record {warc['warc-record-id']}")
                sha1.update(data)
                done += len(data)
                yield row | {"chunk_no": number, "data": data if with_data else None, "payload_bytes": done, "payload_digest": _digest(sha1), "last": done == size}
                number += 1
        source.read(4)


def read_chunks(spark: SparkSession, path: str, chunk: int = CHUNK, with_data: bool = True) -> DataFrame:
    """The chunk table of all archives below ``path``. ``payload_bytes`` and
    ``payload_digest`` run up to each chunk; those of the last one are the
    payload's. A revisit has one row with its full payload's."""
    archives = spark.read.schema("archive string, records long").parquet(f"{path}/written")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_no", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for archive in batch["archive"].to_pylist():
            store, where = pafs.FileSystem.from_uri(archive)
            with store.open_input_stream(where, compression=None) as file:
                rows = []
                for row in read_records(file, chunk, with_data):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(archives.count(), 1)
    return map_batches(archives.repartition(tasks), each, CHUNKS)


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as archives and return each record as read back."""
    path = write_archives(read_table(spark, tables, "pages"), run_dir(spark, "web-archives", tables))
    return read_chunks(spark, path, with_data=False).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
