"""Web archives with a two-level index: write captures, find them, read them back.

Each task streams its pages into one archive of the WARC format, a compressed
member per record, and reports where every record lies.  A payload that
several pages share is stored once; the other pages get revisit records.

The index lists captures by host in reversed order, then path, so that pages
of one site lie together.  Sorted ranges of it are shards, each a file of
compressed blocks and a sparse directory with the first key of every block.
A lookup searches the shards' first keys, then the directory, reads one block
and in it finds the place of the record.  Places are then read in the order in
which they lie in the archives.

Files go to the shared folder under names that no other attempt uses; only
those that a finished task reports are ever read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched, groupby
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailflow.llm.rows import ROWS_PER_BATCH, field, map_batches
from retailflow.session import stored
from retailflow.sources.files import open_path

# Payloads under this size are always stored: a revisit record would save nothing.
LEAST_SHARED = 1000
LINES_PER_BLOCK = 3000
# A task reads about this much of an archive back.
BYTES_PER_TASK = 32 << 20
CRLF = b"\r\n"


def open_folder(folder: str) -> fs.SubTreeFileSystem:
    """The file system under a folder that Spark names, such as file:/x or hdfs://y/x."""
    system, path = open_path(folder)
    system.create_dir(path, recursive=True)
    return fs.SubTreeFileSystem(path, system)


def page_mark(page: object) -> str:
    """A page's id within keys and record ids, without blanks; empty if it has none."""
    return "" if page is None else f":{quote(str(page), safe='')}"


def marked_page(mark: str) -> str | None:
    return unquote(mark[1:]) if mark else None


def capture_key(url: str | None, page: object) -> str:
    """Sort key of a capture: reversed host, then path and query, then page."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        rest = f"{f':{parts.port}' if parts.port else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}"
    except ValueError:  # not a web address
        host, rest = "", f"){url}"
    return f"{quote(host + rest, safe='/:?&=,)%+~;@!$*()')} {page_mark(page)}"


def _block(headers: dict[str, object], first: str) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    return "\r\n".join(lines).encode() + 2 * CRLF


def write_record(page: object, url: str | None, payload: bytes, digest: str, original: object, captured: str) -> bytes:
    """One compressed record: the payload, or a reference if ``original`` holds it."""
    http = _block({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}, "HTTP/1.1 200 OK")
    body = http if original is not None else http + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page{page_mark(page)}>",
        "WARC-Target-URI": quote(url or "", safe="/:?&=,%+~;@!$*()#[]'"),
        "WARC-Date": captured,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if original is None else f"<urn:page{page_mark(original)}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_block(headers, "WARC/1.1") + body + 2 * CRLF) + packer.flush()


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if ": " in line)


def read_record(member: bytes) -> dict:
    """What a record says of its page; digest and size of a stored payload are taken anew."""
    head, _, body = zlib.decompress(member, wbits=31).partition(2 * CRLF)
    headers = _headers(head)
    http, _, payload = body[: int(headers["Content-Length"])].partition(2 * CRLF)
    response = headers["WARC-Type"] == "response"
    said = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {
        "page": marked_page(headers["WARC-Record-ID"][9:-1]),
        "payload_bytes": len(payload) if response else int(_headers(http)["Content-Length"]),
        "payload_digest": hashlib.sha1(payload).hexdigest() if response else said,
        "record_type": headers["WARC-Type"],
        "refers_to": marked_page(headers.get("WARC-Refers-To", "")[9:-1]),
    }


def write_archives(
    pages: DataFrame, folder: str, captured: str, id_column: str = "page_id", url_column: str = "url", body_column: str = "html"
) -> DataFrame:
    """Write all pages below ``folder``; returns ``(key, archive, start, size)`` per record.

    Of equal payloads the page with the largest id stores it.  A null body is
    an empty payload, a null address an empty one; every row gives a record,
    repeated rows too.  A page without an id always stores its own payload.
    """
    rows = pages.select(
        field(pages, id_column).cast("string").alias("page"),
        field(pages, id_column).alias("id"),
        field(pages, url_column).alias("url"),
        F.coalesce(field(pages, body_column), F.lit("")).alias("body"),
    ).withColumn("digest", F.sha1("body"))
    shared = (
        rows.filter(F.octet_length("body") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    rows = rows.join(shared, "digest", "left").select(
        "page", "url", "body", "digest", F.when(F.col("id") != F.col("original"), F.col("original").cast("string")).alias("original")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with open_folder(folder).open_output_stream(name, compression=None) as out:
            for batch in batches:
                placed = []
                for row in batch.to_pylist():
                    record = write_record(row["page"], row["url"], row["body"].encode(), row["digest"], row["original"], captured)
                    out.write(record)
                    placed.append((capture_key(row["url"], row["page"]), name, at, len(record)))
                    at += len(record)
                if placed:
                    columns = [pa.array(c) for c in zip(*placed, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "archive", "start", "size"])

    return stored(map_batches(rows, write, "key string, archive string, start long, size long"), "captures")


def write_index(captures: DataFrame, folder: str) -> None:
    """Write the two-level index of all captures below ``folder``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (" ".join(map(str, row.values())) for batch in batches for row in batch.to_pylist())
        name, at, directory, system = uuid.uuid4().hex, 0, [], open_folder(folder)
        with system.open_output_stream(f"{name}.blocks", compression=None) as out:
            for block in batched(lines, LINES_PER_BLOCK):
                packed = zlib.compress("\n".join(block).encode())
                out.write(packed)
                directory.append((_key(block[0]), at, len(packed)))
                at += len(packed)
        if directory:
            with system.open_output_stream(f"{name}.directory", compression=None) as out:
                out.write("\n".join(" ".join(map(str, entry)) for entry in directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], ["first", "shard"])

    ranges = captures.repartitionByRange("key").sortWithinPartitions("key")
    shards = map_batches(ranges, write, "first string, shard string").collect()
    with open_folder(folder).open_output_stream("shards") as out:
        out.write("\n".join(f"{first} {shard}" for first, shard in sorted(map(tuple, shards))).encode())


def _key(line: str) -> str:
    """The first two words of a line: address and page."""
    return " ".join(line.split(" ", 2)[:2])


class CaptureIndex:
    """Finds records by key; keeps the directory, block and file it used last."""

    def __init__(self, folder: str):
        self.system = open_folder(folder)
        self.kept: dict[str, tuple] = {}

    @cached_property
    def shards(self) -> list[tuple[str, str]]:
        lines = self._text("shards").splitlines()
        return [(_key(line), line.rsplit(" ", 1)[1]) for line in lines]

    def _text(self, name: str) -> str:
        with self.system.open_input_file(name) as f:
            return f.read().decode()

    def _directory(self, shard: str) -> list[tuple[str, int, int]]:
        """First key, start and size of every block of a shard."""
        return [(_key(x), *map(int, x.split(" ")[2:])) for x in self._text(f"{shard}.directory").splitlines()]

    def _last(self, level: str, name: object, load: Callable[[], object]) -> object:
        if self.kept.get(level, (None,))[0] != name:
            self.kept[level] = name, load()
        return self.kept[level][1]

    def _block(self, shard: str, start: int, size: int) -> list[str]:
        return zlib.decompress(self.read(f"{shard}.blocks", start, size)).decode().split("\n")

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Archive, start and size of every record under a key; all of them lie in one shard."""
        # A shard that begins with the key holds it; otherwise the one before does.
        at = bisect_left(self.shards, key, key=lambda s: s[0])
        if at == len(self.shards) or self.shards[at][0] != key:
            at -= 1
        if at < 0:
            return
        shard = self.shards[at][1]
        directory = self._last("directory", shard, lambda: self._directory(shard))
        # The first records of a key can end the block before one that begins with it.
        for first, start, size in directory[max(0, bisect_left(directory, key, key=lambda d: d[0]) - 1) :]:
            if first > key:
                return
            block = self._last("block", (shard, start), lambda: self._block(shard, start, size))
            for line in block[bisect_left(block, key, key=_key) :]:
                if _key(line) != key:
                    return
                archive, place, length = line.split(" ")[2:]
                yield archive, int(place), int(length)

    def read(self, name: str, start: int, size: int) -> bytes:
        """A range of a file, which stays open until another one is read."""
        return self._last("file", name, lambda: self.system.open_input_file(name)).read_at(size, start)


def read_pages(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Look up every page in the index and read its records from the archives.

    Keys are dealt in the order of the index, so a task reads few blocks, each
    once.  The places found are dealt anew by stretches of the archives, so
    tasks read like amounts, each from one end to the other.  Pages that were
    never written give no row, and a page named twice is read once.
    """
    kind = dict(pages.dtypes)[id_column]
    columns = "page string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    schema = to_arrow_schema(StructType.fromDDL(columns))
    places = to_arrow_schema(StructType.fromDDL("archive string, start long, size long"))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(capture_key, *[c.to_pylist() for c in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string())], ["key"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder)
        keys = (k for batch in batches for k in batch.column(0).to_pylist())
        found = (place for k, _ in groupby(keys) for place in index.find(k))
        for part in batched(found, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], schema=places)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder)
        for batch in batches:
            records = [read_record(index.read(*place.values())) for place in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(records, schema=schema)

    archives = open_folder(folder).get_file_info(fs.FileSelector(""))
    written = sum(f.size for f in archives if f.base_name.endswith(".warc.gz"))
    tasks = max(pages.sparkSession.sparkContext.defaultParallelism, 2 * written // BYTES_PER_TASK)
    keys = map_batches(pages.select(field(pages, url_column), field(pages, id_column).cast("string")), key, "key string")
    found = map_batches(keys.repartitionByRange("key").sortWithinPartitions("key"), find, "archive string, start long, size long")
    stretch = F.floor(F.col("start") / BYTES_PER_TASK)
    dealt = found.repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "start")
    return map_batches(dealt, read, columns).select(
        F.col("page").cast(kind).alias(id_column), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
