"""Web archives (WARC): writing pages and reading records back in order.

Every record is a gzip member of its own. The reader inflates a file piece by piece,
cuts records by their stated content length and checks their digests.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.columns import quoted, text_slices
from farelens.session import fresh_folder, settled
from farelens.sources.tables import table_path

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, valid boolean, error string"
)
_READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_COMPRESSION = 3
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def archive_record(page_id: str, url: str, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One gzip member holding a response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{quote(page_id, safe='')}>",
        f"WARC-Target-URI: {quote(url, safe=':/?&=#%+,;@~!$()*[]')}",
        f"WARC-Date: {date}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>", f"WARC-Profile: {_REVISIT}"]
    packer = zlib.compressobj(_COMPRESSION, zlib.DEFLATED, 31)
    parts = [packer.compress("\r\n".join([*head, "", ""]).encode()), packer.compress(block)]
    return b"".join([*parts, packer.compress(b"\r\n\r\n"), packer.flush()])


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Writes one record per page into archives under ``folder``, one file per task.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is a response and the others are revisits of it. Null payloads and
    urls are empty; null ids are empty and refer to no page.

    Spark's text writer puts one byte after every row. A gzip member ends in a zero
    byte unless the record has 16 MB or more (then an empty member follows it), so
    the writer is asked to add just that byte. This works on any file system.
    """
    rows = pages.select(
        F.col(quoted(key)).alias("id"), F.coalesce(F.col(quoted(url)), F.lit("")).alias("url"),
        F.coalesce(F.col(quoted(payload)).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first_id")
    )
    records = rows.join(settled(shared, "shared-payloads"), "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).cast("string").alias("refers_to"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = zlib.compressobj(_COMPRESSION, zlib.DEFLATED, 31).flush()
        for batch in batches:
            for part in text_slices(batch, "payload"):
                members = []
                for page_id, target, data, first in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    member = archive_record(page_id, target, data, date, first)
                    member = member if member[-1] == 0 else member + empty
                    members.append(member[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    packed = records.mapInArrow(pack, "member binary")
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


class _Member:
    """Reads the inflated bytes of the gzip member that starts at ``at``."""

    def __init__(self, data: memoryview, at: int):
        self.data, self.at = data, at
        self.inflater = zlib.decompressobj(31)
        self.held = bytearray()

    def _more(self) -> bool:
        if self.inflater.eof:
            return False
        piece = self.inflater.unconsumed_tail
        if not piece:
            piece = self.data[self.at : self.at + _READ_BYTES]
            self.at += len(piece)
            if not len(piece):
                raise EOFError("the archive ends inside a record")
        self.held += self.inflater.decompress(piece, _READ_BYTES * 16)
        return True

    def line(self) -> bytes:
        while (end := self.held.find(b"\r\n")) < 0:
            if not self._more():
                raise EOFError("a record ends inside its header")
        found = bytes(self.held[:end])
        del self.held[: end + 2]
        return found

    def exactly(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self._more():
                raise EOFError("a record is shorter than its content length")
        found = bytes(self.held[:size])
        del self.held[:size]
        return found

    def end(self) -> int:
        """Reads on to the member's end and returns where the next one starts."""
        while self._more():
            pass
        return self.at - len(self.inflater.unused_data)

    def is_empty(self) -> bool:
        while not self.held and self._more():
            pass
        return not self.held


def read_records(data: bytes) -> Iterator[dict[str, object]]:
    """The records of one archive in order; a damaged one yields its error and ends the archive."""
    view, at = memoryview(data), 0
    while at < len(view):
        member = _Member(view, at)
        try:
            if member.is_empty():
                at = member.end()
                continue
            if not member.line().startswith(b"WARC/"):
                raise ValueError("a member does not begin with a record")
            head = {}
            while line := member.line():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                head[name.strip().lower()] = value.strip()
            block = member.exactly(int(head["content-length"]))
            if bytes(member.exactly(4)) != b"\r\n\r\n":
                raise ValueError("a record is longer than its content length")
            at = member.end()
        except (EOFError, ValueError, KeyError, zlib.error) as problem:
            yield {"valid": False, "error": f"at byte {at}: {problem}"}
            return
        http, payload = b"", block
        if head.get("content-type", "").lower().startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        stated = [v for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"]
        is_revisit = head.get("warc-type") == "revisit"
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        valid = head.get("warc-block-digest", "").removeprefix("sha1:") in ("", sha1_base32(block))
        yield {
            "record_id": _page_of(head.get("warc-record-id")), "record_type": head.get("warc-type"),
            "target_uri": head.get("warc-target-uri"), "refers_to": _page_of(head.get("warc-refers-to")),
            "payload_digest": digest, "payload_bytes": int(stated[0]) if is_revisit and stated else len(payload),
            "payload": None if is_revisit else payload,
            "valid": valid and (is_revisit or digest in ("", sha1_base32(payload))), "error": None,
        }


def _page_of(uri: str | None) -> str | None:
    return None if uri is None else unquote(uri.strip("<>").removeprefix("urn:page:"))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, in the order of each file.

    ``valid`` says whether the digests agree with the content. A damaged record gives
    a row with ``error``, and its archive is read no further. An empty archive has no
    records. Each archive is held by one task, inflated record by record. Records of other
    kinds than HTTP traffic, such as extracted texts, are all payload.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    schema = [f for f in RECORD_SCHEMA.split(", ") if with_payload or not f.startswith("payload binary")]
    names = [f.split()[0] for f in schema]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    types = [kinds[f.split()[1]] for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict[str, object]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types, strict=True)], names
            )

        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, held = [], 0
                for record in read_records(content.as_py()):
                    rows.append(record | {"archive": path.as_py()})
                    held += (record.get("payload_bytes") or 0) if with_payload else 1000
                    if held > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return files.mapInArrow(run, ", ".join(schema))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the whole ``pages`` table and lists the records as read back from the archives.

    Pages without an id keep a null one.
    """
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    folder = fresh_folder(spark, "archives")
    write_archives(pages, folder)
    return read_archives(spark, folder, with_payload=False).select(
        F.col("record_id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"),
        "valid",
    )
