"""Web pages as WARC archives that can be read record by record.

Writers are fastest when a whole archive is one gzip stream, but such a file can
only be read from its start. Each task therefore writes its pages as one stream,
and a normaliser then inflates every file once, writes each record as a gzip
member of its own, and lists the members' offsets in a sidecar file (``.idx``:
record, offset and length, tab-separated). While it rewrites, it turns a page
whose payload another page has already into a revisit record that refers there.
Payloads are never shuffled; only their digests are compared.

Files have new names in every attempt, and only those that a finished task
reports are read, so lost or repeated tasks leave no trace in the result.

Odd rows: a null or empty page has an empty payload; of repeated rows the first
is the response; a null URL is replaced by the record's own URN.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.tables import keep, read
from weighline.session import fresh_dir

#: Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 128 << 20
#: Payloads shorter than this are stored every time.
LEAST_REVISIT_BYTES = 0
DATE = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 20

WRITTEN = "archive string, record long, page_id long, url string, payload_bytes long, payload_digest string"
INDEX = "archive string, record long, offset long, length long"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _head(kind: str, fields: dict[str, object], length: int) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {DATE}", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {length}"]
    return "\r\n".join([*lines, "", ""]).encode()


def response_record(page_id: int | None, url: str | None, payload: bytes) -> bytes:
    """A page as an uncompressed response record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = "".join(f"%{ord(c):02X}" if c in "\r\n\t " else c for c in url or _urn(page_id).strip("<>"))
    fields = {
        "WARC-Record-ID": _urn(page_id), "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    return _head("response", fields, len(http) + len(payload)) + http + payload + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """Header fields (with ``version``) and content of the next record; None at the end."""
    version = stream.readline()
    if not version:
        return None
    fields = {"version": version.decode().strip()}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(":")
        fields[name] = value.strip()
    content = stream.read(int(fields["Content-Length"]))
    stream.read(4)
    return fields, content


def _as_revisit(fields: dict[str, str], content: bytes, original: int | None) -> bytes:
    http = content[: content.index(b"\r\n\r\n") + 4]
    kept = {k: fields[k] for k in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Payload-Digest", "Content-Type")}
    kept |= {"WARC-Refers-To": _urn(original), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return _head("revisit", kept, len(http)) + http + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) below ``folder``, each archive as one gzip stream; lists the records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out = name = packer = None
        rows: list[tuple] = []
        size = 0
        names = [part.split()[0] for part in WRITTEN.split(", ")]

        def finish() -> pa.RecordBatch:
            out.write(packer.flush())
            out.close()
            return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows])

        for batch in batches:
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                if out is None:
                    name, rows, size = f"{uuid.uuid4().hex}.warc.gz", [], 0
                    out, packer = files.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(1, wbits=31)
                payload = (html or "").encode("utf-8", "replace")
                out.write(packer.compress(response_record(page_id, url, payload)))
                rows.append((name, len(rows), page_id, url, len(payload), digest(payload)))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    yield finish()
                    out = None
        if out is not None:
            yield finish()

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(write, WRITTEN)


def normalise_archives(records: DataFrame, folder: str, target: str) -> DataFrame:
    """Rewrite archives with a gzip member for each record and a sidecar index; lists the members.

    ``records`` has archive and record, and for revisits the page they refer to in
    ``original`` with ``is_revisit`` set. One archive's records are bounded by its size.
    """

    def rewrite(rows: pa.Table) -> pa.Table:
        source, base = fs.FileSystem.from_uri(folder)
        files, to = fs.FileSystem.from_uri(target)
        files.create_dir(to, recursive=True)
        name = rows.column("archive")[0].as_py()
        revisits = {r["record"]: r["original"] for r in rows.to_pylist() if r["is_revisit"]}
        new, offset, members = f"{uuid.uuid4().hex}.warc.gz", 0, []
        with source.open_input_stream(f"{base}/{name}", compression=None) as packed, files.open_output_stream(f"{to}/{new}", compression=None) as out:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=packed), READ_BYTES)
            while found := read_record(stream):
                fields, content = found
                record = len(members)
                if record in revisits:
                    plain = _as_revisit(fields, content, revisits[record])
                else:
                    own = {k: v for k, v in fields.items() if k not in ("version", "WARC-Type", "WARC-Date", "Content-Length")}
                    plain = _head(fields["WARC-Type"], own, len(content)) + content + b"\r\n\r\n"
                member = gzip.compress(plain, 6, mtime=0)
                out.write(member)
                members.append((record, offset, len(member)))
                offset += len(member)
        with files.open_output_stream(f"{to}/{new}.idx", compression=None) as index:
            index.write("".join(f"{r}\t{o}\t{n}\n" for r, o, n in members).encode())
        record, offsets, lengths = zip(*members, strict=True)
        return pa.table({"archive": [new] * len(members), "record": pa.array(record, pa.int64()), "offset": offsets, "length": lengths})

    # The rows are few and small, so Spark would give all archives to one task.
    archives = max(1, records.select("archive").distinct().count())
    chosen = records.select("archive", "record", "original", "is_revisit").repartition(archives, "archive")
    return chosen.groupBy("archive").applyInArrow(rewrite, INDEX)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read each listed member by its offset; digests and sizes of responses are those of the payload read."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        name = file = None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if archive != name:
                    name, file = archive, files.open_input_file(f"{base}/{archive}")
                fields, content = read_record(io.BytesIO(gzip.decompress(file.read_at(length, offset))))
                http, _, payload = content.partition(b"\r\n\r\n")
                revisit = fields["WARC-Type"] == "revisit"
                size = int(http.rpartition(b"Content-Length:")[2]) if revisit else len(payload)
                sha1 = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload)
                refers_to = _page_id(fields["WARC-Refers-To"]) if revisit else None
                rows.append((_page_id(fields["WARC-Record-ID"]), size, sha1, fields["WARC-Type"], refers_to))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in PAGES.split(", ")])

    archives = max(1, index.select("archive").distinct().count())
    return index.repartition(archives, "archive").sortWithinPartitions("archive", "offset").mapInArrow(load, PAGES)


def archive_pages(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write pages as archives below ``folder`` (a URI every executor can reach); lists the members.

    The archives and their sidecar files are in ``folder``/records.
    """
    written = keep(write_archives(pages, f"{folder}/streams"), "written_records")
    place = F.struct("page_id", "archive", "record")
    firsts = written.groupBy("payload_digest", "payload_bytes").agg(F.min(place).alias("first"))
    marked = written.join(firsts, ["payload_digest", "payload_bytes"]).select(
        "archive", "record", F.col("first.page_id").alias("original"),
        ((place != F.col("first")) & (F.col("payload_bytes") >= least_revisit_bytes)).alias("is_revisit"),
    )
    return keep(normalise_archives(marked, f"{folder}/streams", f"{folder}/records"), "archive_index")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's pages, read the archives back and describe each record."""
    target = fresh_dir(spark, "archives")
    return read_archives(archive_pages(read(spark, folder, "pages"), target), f"{target}/records")
