"""WARC archives: write pages as gzipped records and read archives back record by record.

Every record is a gzip member of its own.  A page whose payload equals another
page's is written as a revisit record that refers to the full one.  The reader
decompresses a stream piece by piece, finds each record's end by its content
length and checks the digests, so its memory does not depend on archive or record
size.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitpay.llm.tables import stored
from visitpay.session import job_output
from visitpay.sinks.files import AtomicFile, open_input

PIECE = 1 << 18
RECORD_URI = "urn:record:"
INDEX_SCHEMA = ("archive string, record_id string, record_type string, target_uri string, "
                "refers_to string, payload_bytes long, payload_digest string, error string")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _uri(ident: str | None) -> str:
    return f"<{RECORD_URI}{quote(ident or '', safe='')}>"


def _ident(uri: str | None) -> str | None:
    return unquote(uri[len(RECORD_URI) + 1:-1]) or None if uri else None


def record(ident: str | None, url: str | None, payload: bytes, refers_to: str | None,
           date: str) -> bytes:
    """One gzip member holding a response, or a revisit if ``refers_to`` is given."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_uri(ident)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}" if url else None,
            f"WARC-Refers-To: {_uri(refers_to)}" if refers_to is not None else None,
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            if refers_to is not None else None,
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
            f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    lines = "\r\n".join(x for x in head if x) + "\r\n\r\n"
    return pack.compress(lines.encode()) + pack.compress(block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 1,
                   date: str = "1970-01-01T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Write one record for every page; one archive file per task.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the largest id is stored whole and the others refer to it.  A null page text is an
    empty payload; a null url leaves the target out.  An empty table writes no file.
    Returns one row per file: ``archive``, ``records``, ``bytes``.
    """
    folder = job_output(pages.sparkSession, "archives", out_dir)
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"))
            .withColumn("digest", F.sha1("html")))
    shared = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("whole"), F.count(F.lit(1)).alias("n")).where("n > 1")
              .drop("n"))
    refers = F.when(F.col("id") != F.col("whole"), F.col("whole"))
    rows = rows.join(shared, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "html",
        refers.cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        name, count = f"part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with AtomicFile(folder, name) as out:
            batch = first
            while batch is not None:
                for i in range(batch.num_rows):
                    ident, url, html, refers_to = (batch.column(c)[i].as_py() for c in range(4))
                    out.write(record(ident, url, html.encode(), refers_to, date))
                count += batch.num_rows
                batch = next(batches, None)
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"folder": [folder], "archive": [name],
                                          "records": pa.array([count], pa.int64()),
                                          "bytes": pa.array([size], pa.int64())})

    return stored(rows.mapInArrow(write, "folder string, archive string, records long, bytes long"),
                  "archive-files")


class _Members:
    """Bytes of one gzip member after another, decompressed piece by piece."""

    def __init__(self, stream):
        self.stream, self.rest, self.buffer = stream, b"", bytearray()
        self.inflate = None

    def open_next(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        while self.inflate is not None and not self.inflate.eof:  # skip what was left unread
            self.buffer.clear()
            self._more()
        if self.inflate is not None:
            self.rest = self.inflate.unused_data
        self.buffer.clear()
        self.rest = self.rest or self.stream.read(PIECE)
        self.inflate = zlib.decompressobj(31)
        return bool(self.rest)

    def _more(self) -> None:
        data = self.inflate.unconsumed_tail or self.rest or self.stream.read(PIECE)
        self.rest = b""
        if not data:
            raise ValueError("the archive ends within a record")
        self.buffer += self.inflate.decompress(data, PIECE)

    def line(self) -> str:
        while (end := self.buffer.find(b"\r\n")) < 0:
            if self.inflate.eof:
                raise ValueError("a record ends within its header")
            self._more()
        line = self.buffer[:end].decode()
        del self.buffer[:end + 2]
        return line

    def headers(self) -> dict[str, str]:
        out = {}
        while line := self.line():
            name, _, value = line.partition(":")
            out[name.lower()] = value.strip()
        return out

    def read(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.buffer:
                if self.inflate.eof:
                    raise ValueError("a record is shorter than its content length")
                self._more()
            piece = bytes(self.buffer[:size])
            del self.buffer[:size]
            size -= len(piece)
            yield piece


def read_records(stream) -> Iterator[dict]:
    """Index entries of an archive's records, in order.

    A record whose digest differs has an ``error``; damage that hides where the next
    record starts ends the archive with an entry that has only an ``error``.
    """
    members = _Members(stream)
    try:
        while members.open_next():
            members.line()
            head = members.headers()
            entry = {"record_id": _ident(head.get("warc-record-id")),
                     "record_type": head.get("warc-type"), "target_uri": head.get("warc-target-uri"),
                     "refers_to": _ident(head.get("warc-refers-to")),
                     "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:")}
            block, payload, http, length = hashlib.sha1(), hashlib.sha1(), b"", None
            for piece in members.read(int(head["content-length"])):
                block.update(piece)
                if length is None:
                    http += piece
                    top, gap, piece = http.partition(b"\r\n\r\n")
                    if not gap:
                        continue
                    length = next(int(x.split(b":")[1]) for x in top.split(b"\r\n")
                                  if x.lower().startswith(b"content-length:"))
                payload.update(piece)
            found = base64.b32encode(payload.digest()).decode()
            wrong = (f"sha1:{base64.b32encode(block.digest()).decode()}" != head.get("warc-block-digest")
                     or entry["record_type"] == "response" and found != entry["payload_digest"])
            yield entry | {"payload_bytes": length, "error": "digest differs" if wrong else None}
    except (ValueError, KeyError, StopIteration, zlib.error) as damage:
        yield {"error": f"unreadable from here on: {damage}"}


def read_archives(files: DataFrame) -> DataFrame:
    """Index of every record in the archives ``folder``/``archive``, one archive per task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split(" ")[0] for x in INDEX_SCHEMA.split(", ")]
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
        for batch in batches:
            for file in batch.to_pylist():
                with open_input(file["folder"], file["archive"]) as stream:
                    rows = []
                    for entry in read_records(stream):
                        rows.append({"archive": file["archive"]} | entry)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = files.select("folder", "archive")
    return files.repartition(max(1, files.count())).mapInArrow(read, INDEX_SCHEMA)
