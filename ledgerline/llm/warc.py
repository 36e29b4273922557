"""Web archives (WARC) of captured pages, with a two-level index to read them back.

Captures are written as one compressed member each, so any can be read by its
file, offset and length. The index sorts them by reversed-host URL key into
compressed blocks. A sparse directory keeps the first key of each block: a
lookup bisects the directory, reads one block by range, bisects that, and
reads the captures it names.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.sources.tables import new_workspace

#: Payloads from this size on are stored once; later equal ones only refer to the first.
LEAST_SHARED_BYTES = 100
#: Size at which a task starts its next archive file, and index lines of a block.
ARCHIVE_BYTES, BLOCK_LINES = 1 << 30, 3000
#: Captures per index partition, about; each partition has its own part of the directory.
PARTITION_CAPTURES = 1_000_000

#: Part of an archive file that one task reads.
SLICE_BYTES = 8 << 20

_UNSAFE = re.compile(r"[\x00-\x20\x7F]")


def _escaped(url: str) -> str:
    return _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)


def url_key(url: str | None, page_id: int | None) -> str:
    """The sort key of a capture: host labels reversed, then the rest of the URL, then the page."""
    _, found, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)(.*)", rest if found else url or "", re.S).groups()
    return f"{_escaped(','.join(reversed(host.lower().split('.'))))}){_escaped(path)} {'' if page_id is None else page_id}"


def _folder(uri: str) -> tuple[FileSystem, str]:
    files, path = FileSystem.from_uri(uri)
    return files, path.rstrip("/")


def _record(url: str | None, page_id: int | None, refers_to: int | None, payload: bytes, digest: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    header = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        f"WARC-Target-URI: {_escaped(url or 'about:blank')}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}"]
    if page_id is not None:
        header.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """One capture's fields; checks that a stored payload has the digest its header states."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")}
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged capture of page {number['Page-ID']}")
    return {"page_id": number["Page-ID"], "record_type": fields["WARC-Type"], "refers_to": number["Refers-To-Page-ID"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "payload": payload if fields["WARC-Type"] == "response" else None}


@dataclass
class Archive:
    """A folder of archive and index files, the first key of each index partition, and the size of all captures."""

    folder: str
    first_keys: list[str]
    captures_bytes: int


def _first_captures(pages: DataFrame) -> DataFrame:
    """The captures that repeat an earlier payload, and which page has it: ``page, digest, refers_to``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    facts = staged(pages.select(F.col("page_id").alias("page"), F.sha2(payload, 256).alias("digest"),
                                F.octet_length(payload).alias("bytes")).filter(F.col("bytes") >= LEAST_SHARED_BYTES), "digests")
    first = facts.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    again = facts.join(first, "digest").filter("not page <=> refers_to")
    return again.select("page", F.xxhash64("digest").alias("digest"), "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str | None = None, archive_bytes: int = ARCHIVE_BYTES,
                  block_lines: int = BLOCK_LINES, partition_captures: int = PARTITION_CAPTURES) -> Archive:
    """Write one capture per row of ``pages`` (``page_id, url, html``), and the index.

    The payload is the html in UTF-8; null is empty. Of equal payloads of at
    least 100 bytes, the smallest page's is stored, and the others refer to it;
    a null page id comes last. Without a ``folder`` a new one in the shared work
    folder is used. Files of failed attempts may stay; the index never names them.
    """
    spark = pages.sparkSession
    folder = folder or new_workspace(spark, "archive").root

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _folder(folder)
        files.create_dir(path)
        out, name, at = None, "", 0
        for batch in batches:
            keys, places = [], []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= archive_bytes:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                payload = (html or "").encode("utf-8", "surrogatepass")
                data = gzip.compress(_record(url, page_id, refers_to, payload, hashlib.sha256(payload).hexdigest()), 5, mtime=0)
                out.write(data)
                keys.append(url_key(url, page_id))
                places.append(f"{name} {at} {len(data)}")
                at += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(places, pa.string())], ["key", "place"])
        if out:
            out.close()

    again = _first_captures(pages)
    digest = F.xxhash64(F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256))
    rows = pages.select("page_id", "url", "html", digest.alias("of")).join(
        again, F.col("page_id").eqNullSafe(F.col("page")) & (F.col("of") == F.col("digest")), "left")
    captures = staged(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "key string, place string"), "captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _folder(folder)
        part = TaskContext.get().partitionId()
        name, at, lines, directory = f"{part:06}-{uuid.uuid4().hex}.index.gz", 0, [], []
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            def close_block() -> None:
                nonlocal at
                data = gzip.compress("\n".join(lines).encode("utf-8", "surrogatepass"), 5, mtime=0)
                out.write(data)
                directory.append(f"{lines[0].rsplit(' ', 3)[0]}\t{at}\t{len(data)}")
                at += len(data)
                lines.clear()

            for batch in batches:
                for key, place in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    lines.append(f"{key} {place}")
                    if len(lines) >= block_lines:
                        close_block()
            if lines:
                close_block()
        if directory:
            with files.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write("\n".join(directory).encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array([directory[0].split("\t")[0]]), pa.array([name])], ["key", "name"])

    # Keys end in the page id, so one URL captured very often still spreads over partitions.
    size = F.substring_index("place", " ", -1).cast("bigint")
    facts = captures.agg(F.count("*").alias("captures"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    parts = -(-facts.captures // partition_captures) or 1
    ordered = captures.repartitionByRange(parts, "key").sortWithinPartitions("key")
    written = staged(ordered.mapInArrow(index, "key string, name string"), "partitions").orderBy("key").collect()
    spark.createDataFrame([(r.name,) for r in written], "name string").coalesce(1).write.text(f"{folder}/partitions")
    return Archive(folder, [f"{r.key}\t{r.name}" for r in written], facts.bytes)


def find_captures(archive: Archive, wanted: DataFrame) -> DataFrame:
    """Where the captures of ``wanted`` (``page_id, url``) lie: ``file, at, size``.

    Each capture is found once, however often it is wanted; a page that the
    archive lacks gives no row.
    """
    first_keys, folder = archive.first_keys, archive.folder

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [k.split("\t")[0] for k in first_keys]
        for batch in batches:
            own = [url_key(u, p) for p, u in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            # A partition may start amid equal keys, so these go to every partition that can hold them.
            spans = [(max(bisect_left(keys, k) - 1, 0), bisect_right(keys, k)) for k in own]
            pairs = [(p, k) for k, (a, b) in zip(own, spans) for p in range(a, b)]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in pairs], pa.int32()), pa.array([k for _, k in pairs], pa.string())],
                                             ["part", "key"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _folder(folder)
        part, block_at, before = None, None, None
        for batch in batches:
            found = []
            for p, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (p, key) == before:
                    continue
                before = (p, key)
                if p != part:
                    part, block_at = p, None
                    name = first_keys[p].split("\t")[1]
                    source = files.open_input_file(f"{path}/{name}")
                    with files.open_input_file(f"{path}/{name}.directory") as f:
                        blocks = [line.split("\t") for line in f.read().decode("utf-8", "surrogatepass").split("\n")]
                    starts = [b[0] for b in blocks]
                for b in range(max(bisect_left(starts, key) - 1, 0), bisect_right(starts, key)):
                    if b != block_at:
                        data = source.read_at(int(blocks[b][2]), int(blocks[b][1]))
                        lines = [x.rsplit(" ", 3) for x in gzip.decompress(data).decode("utf-8", "surrogatepass").split("\n")]
                        keys, block_at = [x[0] for x in lines], b
                    found += [lines[i][1:] for i in range(bisect_left(keys, key), bisect_right(keys, key))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([int(x[1]) for x in found], pa.int64()),
                 pa.array([int(x[2]) for x in found], pa.int64())], ["file", "at", "size"])

    routed = wanted.select("page_id", "url").mapInArrow(route, "part int, key string")
    # A slice of the keys of a partition goes to one task, in order, so it reads each block once.
    slices = F.pmod(F.xxhash64("key"), F.lit(8))
    ordered = routed.repartition("part", slices).sortWithinPartitions("part", "key")
    return ordered.mapInArrow(look_up, "file string, at bigint, size bigint")


def read_captures(archive: Archive, places: DataFrame, with_payload: bool = True) -> DataFrame:
    """The captures at ``places``: ``page_id, record_type, refers_to, payload_bytes, payload_digest, payload``.

    The payload of one that refers to another is null; its size and digest are those of the full payload.
    """
    folder = archive.folder
    schema = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _folder(folder)
        name, source = None, None
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                records = []
                for file, at, size in zip(*(c.to_pylist() for c in part.columns)):
                    if file != name:
                        name, source = file, files.open_input_file(f"{path}/{file}")
                    record = parse_record(zlib.decompress(source.read_at(size, at), 31))
                    if not with_payload:
                        record["payload"] = None
                    records.append(record)
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], t) for n, t in zip(names, types)], names)

    # In order of file and offset, a task reads forwards. Large files are shared by several tasks. The
    # places are tiny beside what they lead to, so the archive's size tells how many tasks there are.
    parts = 2 * archive.captures_bytes // SLICE_BYTES + 1
    return (places.repartition(parts, "file", F.floor(F.col("at") / SLICE_BYTES)).sortWithinPartitions("file", "at")
            .mapInArrow(read, schema))
