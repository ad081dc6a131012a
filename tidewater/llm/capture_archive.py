"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member.  The index sorts
captures by reversed-host URL key into compressed blocks; a sparse directory
holds the first key of each block.  A lookup searches the directory by halves,
reads the blocks that can hold the key, and then just the records' byte ranges.
Files are written through Arrow's file systems, so the folder may be local,
HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import small, stored
from tidewater.session import join_path

#: Captures per index block, and bytes after which a new archive file is begun.
BLOCK_ROWS, ARCHIVE_BYTES = 2000, 1 << 30
#: Records of equal payloads of at least this many bytes are written once and revisited.
MIN_REVISIT_BYTES = 0

ENTRIES = "url_key string, page_id long, archive string, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder's URI."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then the rest; null counts as empty."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
        rest = f"{parts.path or '/'}{'?' + parts.query if parts.query else ''}"
    except ValueError:
        host, rest = "", url
    return quote(f"{','.join(reversed(host.split('.')))}){rest}", safe="/:?#[]@!$&'()*+,;=%~")


def payload_digest(html: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes; null counts as empty."""
    return F.arrow_udf(lambda column: pa.array([_digest((h or "").encode()) for h in column.to_pylist()]), "string")(html)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member; a revisit leaves the payload out and names the record that holds it."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:capture:{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {quote(url or '', safe='/:?#[]@!$&()*+,;=%~')}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:capture:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n") + packer.flush()


def read_record(member: bytes) -> tuple:
    """(page id, payload bytes, digest, type, refers to) of a gzip member; a damaged payload raises ValueError."""
    head, _, block = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    digest = named["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(held) if (held := named.get(name, "").removeprefix("<urn:capture:").rstrip(">")) else None
    if named["WARC-Type"] == "response" and _digest(payload) != digest:
        raise ValueError(f"the payload of capture {number('WARC-Record-ID')} is damaged")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    return number("WARC-Record-ID"), length, digest, named["WARC-Type"], number("WARC-Refers-To")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a WARC record; returns the stored index entries (see ``ENTRIES``).

    Of pages with equal payloads the one of the largest id holds it and the
    others revisit it.  Pages without an id hold their own payload.  A task
    that runs again writes new files; only those named by the entries count.
    """
    digests = stored(pages.where("page_id IS NOT NULL").select("page_id", F.coalesce(F.octet_length("html"), F.lit(0)).alias("bytes"), payload_digest(F.col("html")).alias("digest")), "payload-digests")
    latest = digests.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(digests.join(latest, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct(), "revisits")
    rows = pages.select("page_id", "url", "html").join(small(revisits), "page_id", "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        name, out, at = "", None, 0
        for batch in batches:
            entries = []
            for page_id, url, html, refers_to in zip(*[column.to_pylist() for column in batch.columns]):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"captures-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = _record(page_id, url, (html or "").encode(), refers_to)
                out.write(member)
                entries.append((url_key(url), page_id, name, at, len(member)))
                at += len(member)
            yield _batch(entries, ENTRIES)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, ENTRIES), "captures")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(list(column), kinds[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def write_index(entries: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Sort the entries into compressed blocks; returns (first key, name) of every index part in key order.

    Each part has a directory of its own: first key, offset and length of its
    blocks.  The list has one item per part, however many captures there are.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, held, at, directory, out = f"index-{uuid.uuid4().hex}", [], 0, [], None

        def flush(rows: list) -> None:
            nonlocal at
            block = zlib.compress("\n".join(map(json.dumps, rows)).encode())
            out.write(block)
            directory.append((rows[0][0], at, len(block)))
            at += len(block)

        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            held += zip(*[column.to_pylist() for column in batch.columns])
            while len(held) >= BLOCK_ROWS:
                flush(held[:BLOCK_ROWS])
                held = held[BLOCK_ROWS:]
        if out is not None:
            if held:
                flush(held)
            out.close()
            with store.open_output_stream(f"{root}/{name}.directory", compression=None) as file:
                file.write(json.dumps(directory).encode())
            if directory:
                yield _batch([(directory[0][0], name)], "first_key string, part string")

    ordered = entries.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id", "archive", "offset")
    parts = stored(ordered.mapInArrow(write, "first_key string, part string"), "index-parts")
    return sorted((row["first_key"], row["part"]) for row in parts.collect())


def look_up(urls: DataFrame, parts: list[tuple[str, str]], folder: str, url: str = "url") -> DataFrame:
    """Index entries of all captures of the given URLs; unknown URLs give none, repeated ones count once."""
    firsts = [first for first, _ in parts]

    def parts_of(column: pa.Array) -> pa.Array:
        keys = map(url_key, column.to_pylist())
        return pa.array([{"key": key, "parts": [name for _, name in parts[max(0, bisect_left(firsts, key) - 1):bisect_right(firsts, key)]]} for key in keys],
                        pa.struct([("key", pa.string()), ("parts", pa.list_(pa.string()))]))

    found = urls.select(F.arrow_udf(parts_of, "key string, parts array<string>")(F.col(url)).alias("k")).select("k.key", F.explode("k.parts").alias("part")).distinct()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        part, directory, file, block, rows, keys = None, [], None, None, [], []
        for batch in batches:
            out = []
            for key, name in zip(*[column.to_pylist() for column in batch.columns]):
                if name != part:
                    part, file, block = name, store.open_input_file(f"{root}/{name}"), None
                    with store.open_input_file(f"{root}/{name}.directory") as held:
                        directory = json.loads(held.read())
                    starts = [first for first, _, _ in directory]
                for at in range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key)):
                    if at != block:
                        _, offset, length = directory[at]
                        file.seek(offset)
                        block, rows = at, [json.loads(line) for line in zlib.decompress(file.read(length)).split(b"\n")]
                        keys = [row[0] for row in rows]
                    out += map(tuple, rows[bisect_left(keys, key):bisect_right(keys, key)])
            yield _batch(out, ENTRIES)

    return found.repartition("part").sortWithinPartitions("part", "key").select("key", "part").mapInArrow(search, ENTRIES)


def read_captures(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records behind index entries (see ``RECORDS``); each archive is read front to back by byte ranges."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        archive, file = None, None
        for batch in batches:
            out = []
            for name, offset, length in zip(*[column.to_pylist() for column in batch.columns]):
                if name != archive:
                    archive, file = name, store.open_input_file(f"{root}/{name}")
                file.seek(offset)
                out.append(read_record(file.read(length)))
            yield _batch(out, RECORDS)

    dealt = entries.select("archive", "offset", "length").repartition("archive", F.floor(F.col("offset") / (ARCHIVE_BYTES >> 6)))
    return dealt.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)


def archive_round_trip(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages under a new folder, then look every URL up in the index and read its captures."""
    archives = join_path(folder, "archives")
    parts = write_index(write_archives(pages, archives), archives)
    return read_captures(look_up(pages.select("url"), parts, archives), archives)
