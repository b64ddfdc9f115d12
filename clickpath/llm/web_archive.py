"""WARC archives of web pages, and a two-level index of their captures.

Pages become gzip-compressed WARC records, one member each, written by Spark's own file writer so that a
lost task leaves nothing behind and any file system works. Captures are indexed by their URL with the host
reversed (``com,example,www)/path``), sorted, and packed into compressed blocks of lines. A sparse directory
keeps the first and last key of each block: a lookup finds its blocks there and binary-searches the lines.
Reading captures loads the archive files whole and unpacks just the byte ranges that the lines name. Joins move
ids and byte ranges; payloads and archives stay where they are read while the other side can be broadcast.

Pages with the same payload of at least 100 bytes are stored once: that with the smallest id is the response,
the others revisit it. Defined results: a null page is an empty payload; a null URL is indexed under ``-``;
repeated rows of one page are written as often as they occur.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.joins import join_dimension
from clickpath.session import fresh_dir, scratch_tables, stored
from clickpath.sources.tables import read_table

LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 5_000
LINES_PER_BLOCK = 3_000

#: Pages carry no capture time; records get this one unless another is given.
CAPTURED = "1970-01-01T00:00:00Z"

#: Begins the target of records whose page has no URL.
NO_URL = "urn:page:"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_URL = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)(?::\d+)?([^#]*)", re.I)


def encoded_url(url: str) -> str:
    """The URL as records name it; encoding it again changes nothing."""
    return quote(url, safe=":/?#[]@!$&()*+,;=%~")


def reversed_host_key(url: str | None) -> str:
    """``https://www.example.com/a?b#c`` becomes ``com,example,www)/a?b``; a URL and its encoded form have one key."""
    if not url or url.startswith(NO_URL):
        return "-"
    url = encoded_url(url)
    m = _URL.match(url)
    if not m:
        return quote(url, safe="/?&=%:,")
    host = quote(unquote(m[1]).lower(), safe="[]")
    return ",".join(reversed(host.split("."))) + ")" + quote(m[2] or "/", safe="/?&=%:,;+@!$'()*~")


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One WARC record as a gzip member."""
    body = _HTTP + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {encoded_url(url or f'{NO_URL}{page_id}')}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"Page-ID: {page_id}",
        f"Page-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to)}", f"Refers-To-Page: {refers_to}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    return fields, body.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, captured: str = CAPTURED) -> None:
    """Writes a record for each page into gzip-compressed WARC files under ``folder``."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.cast("binary").alias("payload"))
    same = F.struct(F.octet_length("payload").alias("bytes"), F.xxhash64("payload").alias("a"), F.xxhash64(F.lit("second"), "payload").alias("b"))
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
                member = make_record(*row, captured)
                # The writer ends each row with a zero byte, which is the last byte of any member that holds under
                # 16 MiB; a longer one is followed by an empty member.
                if member[-1]:
                    member += zlib.compress(b"", wbits=31)
                out.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    with scratch_tables(pages.sparkSession, "payload-keys") as keep:
        known = keep(pages.select("page_id", same.alias("same")).where(F.col("same.bytes") >= LEAST_SHARED_BYTES))
        firsts = known.groupBy("same").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
        revisits = keep(known.join(firsts, "same").where("page_id <> refers_to").select("page_id", "refers_to").distinct())
        rows = join_dimension(pages, revisits, "page_id", "left").select("page_id", "url", "payload", "refers_to")
        packed = rows.mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
        packed.write.option("lineSep", "\0").option("encoding", "ISO-8859-1").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member that is not empty."""
    at = 0
    while at < len(data):
        z, out, end = zlib.decompressobj(31), [], at
        while not z.eof and end < len(data):
            out.append(z.decompress(data[end : end + 65536]))
            end += 65536
        end = min(end, len(data)) - len(z.unused_data)
        content = b"".join(out)
        if content:
            yield at, end - at, content
        at = end


LINE = "url_key string, page_id long, archive string, start long, length long"


def index_captures(spark: SparkSession, archives: str, folder: str, lines_per_block: int = LINES_PER_BLOCK) -> None:
    """Writes the index of all captures in ``archives``: blocks of lines in the order of their keys."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, data in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                rows = []
                for start, length, content in _members(data.as_py()):
                    fields, _ = parse_record(content)
                    rows.append({"url_key": reversed_host_key(fields["WARC-Target-URI"]), "page_id": int(fields["Page-ID"]), "archive": path, "start": start, "length": length})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), lines_per_block):
                rows = list(zip(*(c.to_pylist() for c in b.slice(at, lines_per_block).columns), strict=True))
                block = zlib.compress("\n".join("\t".join(map(str, r)) for r in rows).encode())
                yield pa.RecordBatch.from_pylist([{"first_key": rows[0][0], "last_key": rows[-1][0], "n_lines": len(rows), "block": block}])

    files = spark.read.format("binaryFile").load(archives).where("length > 0").select("path", "content")
    lines = files.mapInArrow(scan, LINE).repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id", "start")
    lines.mapInArrow(pack, "first_key string, last_key string, n_lines long, block binary").write.parquet(folder)


def _lines(block: bytes, keys: Iterable[str] | None = None) -> pa.RecordBatch:
    """The lines of a block, or those of the given keys, found by binary search."""
    lines = [x.split("\t") for x in zlib.decompress(block).decode().split("\n")]
    if keys is not None:
        names, found = [x[0] for x in lines], []
        for k in keys:
            found += lines[bisect_left(names, k) : bisect_right(names, k)]
        lines = found
    columns = list(zip(*lines, strict=True)) or [()] * 5
    kinds = [str, int, str, int, int]
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(map(k, c), t) for k, c, t in zip(kinds, columns, types, strict=True)], ["url_key", "page_id", "archive", "start", "length"])


def captures(index: DataFrame, urls: list[str] | None = None) -> DataFrame:
    """Index lines of the given URLs, or of all captures."""
    if urls is not None:
        return find_captures(index, index.sparkSession.createDataFrame([(u,) for u in urls], "url string"))
    return index.select("block").mapInArrow(lambda batches: (_lines(x.as_py()) for b in batches for x in b.column(0)), LINE)


def find_captures(index: DataFrame, urls: DataFrame) -> DataFrame:
    """Index lines of all URLs in the column ``url``; a URL asked for twice is found once, one without captures not at all.

    Every task holds the directory, which has one line for about 3,000 captures: some 20 MB for a billion of them.
    """
    directory = sorted(map(tuple, index.select("first_key", "last_key").distinct().collect()))
    shared = index.sparkSession.sparkContext.broadcast(directory)

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array({reversed_host_key(u) for u in b.column(0).to_pylist()}, pa.string())], ["url_key"])

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = shared.value
        lasts = [last for _, last in blocks]
        for b in batches:
            asked: dict[tuple[str, str], list[str]] = {}
            for key in b.column(0).to_pylist():
                at = bisect_left(lasts, key)
                while at < len(blocks) and blocks[at][0] <= key:
                    asked.setdefault(blocks[at], []).append(key)
                    at += 1
            if asked:
                yield pa.RecordBatch.from_pylist([{"first_key": first, "last_key": last, "keys": keys} for (first, last), keys in asked.items()])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, keys in zip(b.column(0), b.column(1), strict=True):
                yield _lines(block.as_py(), keys.as_py())

    # In the order of keys, a batch asks for neighbouring blocks, so that each block is sent to few batches.
    keys = urls.select(F.col("url").cast("string")).mapInArrow(keyed, "url_key string").distinct().repartitionByRange("url_key").sortWithinPartitions("url_key")
    asked = keys.mapInArrow(placed, "first_key string, last_key string, keys array<string>")
    return index.join(asked, ["first_key", "last_key"]).select("block", "keys").mapInArrow(find, LINE)


def read_captures(spark: SparkSession, archives: str, lines: DataFrame) -> DataFrame:
    """Unpacks the records that index lines name; every archive file is loaded whole."""
    wanted = lines.groupBy("archive").agg(F.collect_list(F.struct("start", "length")).alias("ranges"))
    files = spark.read.format("binaryFile").load(archives).select(F.col("path").alias("archive"), "content")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for data, ranges in zip(b.column(0), b.column(1), strict=True):
                data, rows = data.as_buffer(), []
                for r in ranges.as_py():
                    fields, payload = parse_record(zlib.decompress(data.slice(r["start"], r["length"]), wbits=31))
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record of page {fields['Page-ID']}")
                    refers = fields.get("Refers-To-Page")
                    rows.append((int(fields["Page-ID"]), int(fields["Page-Length"]), digest, kind, refers and int(refers), payload if kind == "response" else None))
                columns = list(zip(*rows, strict=True))
                for at in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 500], t) for c, t in zip(columns, kinds, strict=True)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return join_dimension(files, stored(wanted, "byte-ranges"), "archive").select("content", "ranges").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, indexes the captures, and reads the records of every page's URL back through the index."""
    folder = fresh_dir(spark, "web-archive")
    pages = read_table(spark, root, "pages")
    write_archives(pages, f"{folder}/warc")
    index_captures(spark, f"{folder}/warc", f"{folder}/index")
    lines = find_captures(spark.read.parquet(f"{folder}/index"), pages)
    return read_captures(spark, f"{folder}/warc", lines).drop("payload")
