"""Web archives: write crawled pages, make the archives seekable, read them back.

A crawler's archive is often one gzip stream over all records, which can only
be read from its start.  The normaliser inflates such a file once, rewrites
every record as a gzip member of its own and lists the members' offsets in an
index file beside the archive, so that any record can be read alone.  While
rewriting, payloads that another record holds become revisit records.

Files are written by the tasks through ``pyarrow.fs`` below the shared work
folder.  Every attempt of a task writes files of its own name, and only those
of the attempt that succeeded are listed in the tables that lead to them.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices, tidy
from strata.session import scratch_folder, written

# Uncompressed bytes after which a new archive begins.
FILE_BYTES = 64 << 20
LEVEL = 4
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, date: str) -> bytes:
    """A response record with the page as its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": RECORD.format("" if page_id is None else page_id), "WARC-Date": date,
              "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    return build(fields, head + payload)


def build(fields: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}\r\n" for name, value in {**fields, "Content-Length": len(block)}.items() if value != ""]
    return b"".join([b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"])


def parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record in an uncompressed stream."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            more = stream.read(max(1 << 16, size - len(held)))
            if not more:
                return False
            held.extend(more)
        return True

    while fill(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                raise ValueError("the archive ends within a record's header")
        lines = held[:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields.pop("Content-Length"))
        if not fill(end + 4 + size + 4):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[end + 4 : end + 4 + size])
        del held[: end + 8 + size]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as archives of one gzip stream each; returns (file, page_id, digest, bytes) per record.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored, a null
    page is an empty payload.  The result must be stored before it is used
    twice, as computing it writes the files.
    """
    @tidy
    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        place.create_dir(root, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, size = None, FILE_BYTES
        for batch in slices(batches, "html"):
            rows = []
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                if size >= FILE_BYTES:
                    if out:
                        out.write(packer.flush())
                        out.close()
                    name, packer, size = f"crawl-{uuid.uuid4().hex}.warc.gz", zlib.compressobj(LEVEL, wbits=31), 0
                    out = place.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode()
                raw = record(page_id, url, payload, date)
                out.write(packer.compress(raw))
                size += len(raw)
                rows.append((name, page_id, payload_digest(payload), len(payload)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)],
                names=["file", "page_id", "digest", "bytes"])
        if out:
            out.write(packer.flush())
            out.close()

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        save, "file string, page_id long, digest string, bytes long")


def revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Per archive, the records whose payload the record with the largest page_id of that payload holds."""
    large = records.where(F.col("bytes") >= least_bytes)
    holders = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.min("page_id").alias("least")).where("least < holder")
    again = large.join(holders, "digest").where("page_id < holder")
    return again.groupBy("file").agg(F.collect_list(F.struct("page_id", "digest", "holder")).alias("again"))


def normalise(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives of one gzip stream with a member per record and an index beside them.

    ``files`` has ``file``, a name in ``folder``, and ``again``, the records to
    turn into revisits (or null).  Returns the names of the new archives; the
    index of ``x.warc.gz`` is ``x.index``, a JSON line per record with its
    offset, length, id and type.
    """
    @tidy
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, again in zip(batch.column("file").to_pylist(), batch.column("again").to_pylist(), strict=True):
                holder = {(RECORD.format(a["page_id"]), f"sha1:{a['digest']}"): a["holder"] for a in again or []}
                name, offset, index = f"records-{uuid.uuid4().hex}", 0, []
                with (place.open_input_stream(f"{root}/{file}", compression="gzip") as stream,
                      place.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out):
                    for fields, block in parse(stream):
                        if (to := holder.get((fields["WARC-Record-ID"], fields.get("WARC-Payload-Digest")))) is not None:
                            fields |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": RECORD.format(to)}
                            block = block[: block.index(b"\r\n\r\n") + 4]
                        packer = zlib.compressobj(LEVEL, wbits=31)
                        member = packer.compress(build(fields, block)) + packer.flush()
                        out.write(member)
                        index.append({"offset": offset, "length": len(member), "id": fields["WARC-Record-ID"], "type": fields["WARC-Type"]})
                        offset += len(member)
                with place.open_output_stream(f"{root}/{name}.index", compression=None) as out:
                    out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
                yield pa.RecordBatch.from_arrays([pa.array([f"{name}.warc.gz"])], names=["file"])

    return files.select("file", "again").mapInArrow(rewrite, "file string")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """All records of normalised archives, each read alone by its index entry.

    Returns page_id, payload_bytes and payload_digest (of the full payload,
    for revisits as their headers state them), record_type, refers_to and the
    payload, which a revisit lacks.
    """
    def page(urn: str | None) -> int | None:
        number = urn[len(RECORD.format("")) - 1 : -1] if urn else ""
        return int(number) if number else None

    @tidy
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            with place.open_input_stream(f"{root}/{name.removesuffix('.warc.gz')}.index", compression=None) as listed:
                index = [json.loads(line) for line in listed.read().splitlines()]
            with place.open_input_file(f"{root}/{name}") as archive:
                for at in range(0, len(index), 500):
                    rows = []
                    for entry in index[at : at + 500]:
                        archive.seek(entry["offset"])
                        raw = zlib.decompress(archive.read(entry["length"]), wbits=31)
                        fields, block = next(parse(pa.BufferReader(raw)))
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                        rows.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To")),
                                     payload if fields["WARC-Type"] == "response" else None))
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return files.select("file").mapInArrow(
        load, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> tuple[DataFrame, str]:
    """Write pages as seekable archives without repeated payloads; returns the archives' names and folder.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id holds the payload and the others revisit it.  Pages that
    also share their page_id all hold it, as does a page without page_id.
    """
    folder = scratch_folder(pages.sparkSession, "archives")
    records = written(write_archives(pages, f"{folder}/warc"), f"{folder}/records")
    files = records.select("file").distinct().join(revisits(records, least_bytes), "file", "left")
    # One archive per task: each is a unit of work of about equal size.
    count = max(1, files.count())
    return written(normalise(files.repartition(count), f"{folder}/warc"), f"{folder}/files"), f"{folder}/warc"
