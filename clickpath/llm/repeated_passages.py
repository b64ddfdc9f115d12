"""Removal of passages that an earlier document already holds, by a radix sort of suffixes of limited depth.

A passage repeats if 50 bytes of it start in a document with a smaller id. Suffixes are therefore sorted by
their first 50 bytes only, most significant digit first. The first digit of a suffix is the least 24-byte
piece of these 50 bytes; neighbouring suffixes mostly share it, so a text has few different ones. Suffixes
whose first digit occurs in no other document leave the sort. The second digit is all 50 bytes; suffixes
with the same one are the repeated passages.

Digits are compared by 64-bit keys. Texts are held in blocks of neighbouring ids, which send each of their
digits once and learn which ones occur elsewhere; within a block the texts themselves tell.

Defined results: a null text is empty; texts under 50 bytes keep everything; repeated rows with one id are
not earlier than each other, so both keep their text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.ranges import BLOCK_BYTES, blocks_for, with_id_range
from clickpath.llm.words import mixed, pack, power_tables, prefix_hashes, slices, split_points, unpack
from clickpath.operators.joins import join_dimension
from clickpath.session import stored
from clickpath.sources.tables import read_table

DEPTH = 50
PIECE = 24

#: First digits a task gathers before it sends them off.
GATHERED = 4_000_000

_U = np.uint64
SENT = "pass int, bucket int, block double, keys binary, flags binary"


def _sent(rows: list[tuple]) -> pa.Table:
    kinds = [("pass", pa.int32()), ("bucket", pa.int32()), ("block", pa.float64()), ("keys", pa.binary()), ("flags", pa.binary())]
    return pa.Table.from_pylist([dict(zip((n for n, _ in kinds), r, strict=True)) for r in rows], pa.schema(kinds))


class Suffixes:
    """All suffixes of a slice of texts that have 50 bytes, with their digits."""

    def __init__(self, data: np.ndarray, starts: np.ndarray) -> None:
        self.sums, self.turns = prefix_hashes(data), power_tables(len(data))[1]
        n = max(0, len(data) - DEPTH + 1)
        inside = np.ones(n, dtype=bool)
        for s in starts[1:]:
            inside[max(0, s - DEPTH + 1) : s] = False
        self.at = np.flatnonzero(inside)
        if not len(self.at):
            self.runs, self.first = np.empty(0, np.int64), np.empty(0, _U)
            return
        least = mixed((self.sums[PIECE:] - self.sums[:-PIECE]) * self.turns[: len(data) - PIECE + 1])
        width, span = 1, DEPTH - PIECE + 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: n], least[span - width :][:n])[self.at]
        new = np.ones(len(least), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (np.diff(self.at) > 1)
        self.runs = np.flatnonzero(new)  # where the first digit changes
        self.first = least[self.runs]

    def second(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and second digits of the suffixes in the chosen runs."""
        at = self.at[np.repeat(chosen, np.diff(np.append(self.runs, len(self.at))))]
        return at, mixed((self.sums[at + DEPTH] - self.sums[at]) * self.turns[at])


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    cuts = split_points(keys, buckets)
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a)


def shared_first_digits(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block, the first digits that occur in at least two documents."""

    def send(gathered: dict[float, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for block, parts in gathered.items():
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            rows = [(1, k, block, pack(keys[s]), np.packbits(counts[s] > 1).tobytes()) for k, s in _by_bucket(keys, buckets)]
            yield from _sent(rows).to_batches()

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = defaultdict(list), 0
        for b in batches:
            names = b.column(0).to_pylist()
            for first, last, data, starts in slices(b.column(1)):
                found = Suffixes(data, starts)
                cuts = np.searchsorted(found.at[found.runs], starts)
                for row, (a, z) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), first):
                    if z > a:
                        gathered[names[row]].append(np.unique(found.first[a:z]))
                        size += z - a
            if size >= GATHERED:
                yield from send(gathered)
                gathered, size = defaultdict(list), 0
        yield from send(gathered)

    def tell(table: pa.Table) -> pa.Table:
        keys = [unpack(x.as_py(), np.uint64) for x in table["keys"]]
        twice = [np.unpackbits(np.frombuffer(x.as_py(), dtype=np.uint8), count=len(k)) for x, k in zip(table["flags"], keys, strict=True)]
        known, which = np.unique(np.concatenate(keys), return_inverse=True)
        shared = np.bincount(which, weights=1 + np.concatenate(twice), minlength=len(known))[which] > 1
        parts = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
        bucket = table["bucket"][0].as_py()
        return _sent([(1, bucket, block, pack(k[s]), None) for block, k, s in zip(table["block"].to_pylist(), keys, parts, strict=True) if s.any()])

    return blocks.select("block", "text").mapInArrow(ask, SENT).groupBy("bucket").applyInArrow(tell, SENT)


def _second_digits(texts: pa.Table, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places in the block's joined texts, and second digits, of suffixes that are still in the sort."""
    known = [unpack(k.as_py(), np.uint64) for n, k in zip(told["pass"].to_pylist(), told["keys"], strict=True) if n == 1]
    shared = np.unique(np.concatenate(known)) if known else np.empty(0, _U)
    places, keys, before = [np.empty(0, np.int64)], [np.empty(0, _U)], 0
    for chunk in texts["text"].chunks:
        for _, _, data, starts in slices(chunk):
            if len(shared):
                found = Suffixes(data, starts)
                near = np.minimum(np.searchsorted(shared, found.first), len(shared) - 1)
                at, digits = found.second(shared[near] == found.first)
                places.append(at + before)
                keys.append(digits)
            before += len(data)
    return np.concatenate(places), np.concatenate(keys)


def in_earlier_blocks(blocks: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """For each block, whether each of its second digits, in order, occurs in a block before it."""

    def ask(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not len(texts):
            return _sent([])
        keys = np.unique(_second_digits(texts, told)[1])
        block = texts["block"][0].as_py()
        return _sent([(2, k, block, pack(keys[s]), None) for k, s in _by_bucket(keys, buckets)])

    def tell(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [unpack(x.as_py(), np.uint64) for x in table["keys"]]
        _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])
        earlier = np.split(first[which] < np.repeat(ends - [len(k) for k in keys], [len(k) for k in keys]), ends[:-1])
        bucket = table["bucket"][0].as_py()
        return _sent([(2, bucket, block, np.array([len(e)]).tobytes(), np.packbits(e).tobytes()) for block, e in zip(table["block"].to_pylist(), earlier, strict=True)])

    asked = blocks.select("block", "text").groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(ask, SENT)
    return asked.groupBy("bucket").applyInArrow(tell, SENT)


def later_copies(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_key`` of documents whose whole text an earlier document has."""
    same = F.struct(F.octet_length("text").alias("bytes"), F.col("text_key"), F.xxhash64(F.lit("second"), "text").alias("second"))
    known = stored(rows.select("doc_id", same.alias("same")), "text-keys")
    firsts = known.groupBy("same").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(known.join(firsts, "same").where("doc_id > first").select("doc_id", "same.text_key").distinct(), "text-keys")


def remove_repeated_passages(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, sizes before and after, and the ``kept`` bytes of each document.

    Copies of a whole earlier text need no sort: they lose everything, or nothing if they are short.
    """
    buckets = blocks_for(docs, block_bytes)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    rows = join_dimension(rows, later_copies(rows).withColumn("copy", F.lit(True)), ["doc_id", "text_key"], "left")
    size = F.octet_length("text").cast("long")
    long = size >= DEPTH
    copies = rows.where("copy").select(
        "doc_id", size.alias("n_bytes"), F.when(long, size).otherwise(0).alias("n_removed"), long.cast("long").alias("n_spans"),
        F.when(long, F.lit(b"")).otherwise(F.col("text").cast("binary")).alias("kept"),
    )
    rows = rows.where("copy is null").select("doc_id", "text")
    blocks = with_id_range(rows, buckets, "block")
    shared = stored(shared_first_digits(blocks, buckets), "suffixes")
    earlier = stored(in_earlier_blocks(blocks, shared, buckets), "suffixes")

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        texts = texts.take(np.argsort(texts["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(), kind="stable"))
        ids = texts["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        places, keys = _second_digits(texts, told)
        data = b"".join(t.as_py().encode() for t in texts["text"])
        sizes = np.array([len(t.as_py().encode()) for t in texts["text"]])
        ends = np.cumsum(sizes)
        covered = np.zeros(len(data) + 1, dtype=np.int32)
        if len(keys):
            told = told.filter(pc.equal(told["pass"], 2)).sort_by("bucket")
            flags = np.concatenate([np.unpackbits(np.frombuffer(f.as_py(), dtype=np.uint8), count=int(np.frombuffer(n.as_py(), dtype=np.int64)[0])) for n, f in zip(told["keys"], told["flags"], strict=True)])
            _, first, which = np.unique(keys, return_index=True, return_inverse=True)
            owner = ids[np.searchsorted(ends, places, "right")]
            gone = places[(flags[which] > 0) | (owner[first[which]] < owner)]
            covered += np.bincount(gone, minlength=len(covered)).astype(np.int32)
            covered -= np.bincount(gone + DEPTH, minlength=len(covered)).astype(np.int32)
        kept = np.cumsum(covered)[:-1] == 0
        data, out = np.frombuffer(data, dtype=np.uint8), []
        for a, b in zip(ends - sizes, ends, strict=True):
            k = kept[a:b]
            spans = int(np.count_nonzero(~k[1:] & k[:-1])) + int(len(k) > 0 and not k[0])
            out.append((len(k), len(k) - int(np.count_nonzero(k)), spans, data[a:b][k].tobytes()))
        columns = list(zip(*out, strict=True))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.table([texts["doc_id"], *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    told = shared.unionByName(earlier)
    cuts = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cuts.unionByName(copies)


def corpus_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    out = remove_repeated_passages(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
