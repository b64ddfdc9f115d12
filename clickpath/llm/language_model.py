"""Language-model scores from a weighted backoff automaton.

The model's n-grams are states. A state has an arc for each word seen after it, and a failure arc to the
state of its shorter history; the weights come from hierarchical Dirichlet smoothing,

    p(w | h) = (count(h w) + STRENGTH * p(w | shorter h)) / (count(h) + STRENGTH),

so an unseen word costs the failure weights on the way down to the word frequencies. Reading a text from
left to right, each word leads from the current state to the next and adds its log-probability.

No task holds the whole model. Texts are grouped in blocks; each block asks for the counts of just the
n-grams it contains, and these make the part of the automaton that its texts can reach. What a block asks
and what it contributes to the counts are the same list, so it travels once.

Defined results: a null text is an empty one, which is scored by its end alone; repeated rows train and are
scored each time; rows without an id train the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.ranges import BLOCK_BYTES, blocks_for, with_id_range
from clickpath.llm.words import mixed, pack, slices, split_points, unpack, word_keys
from clickpath.session import fresh_dir
from clickpath.sources.tables import read_table

ORDER = 2
STRENGTH = 10.0

_U = np.uint64
_END = mixed(np.array([0x656E64], dtype=_U))[0]
_TURN = _U(0x9FB21C651E98DF25)


def _with_ends(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Appends the end token to each text."""
    return np.insert(keys, starts[1:], _END), starts + np.arange(len(starts))


def _tokens(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in texts.chunks:
        for _, _, data, starts in slices(chunk):
            yield _with_ends(*word_keys(data, starts))


def _block_tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    parts = list(_tokens(texts))
    sizes = np.concatenate([np.diff(s) for _, s in parts])
    return np.concatenate([k for k, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])


def _histories(keys: np.ndarray, starts: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n up to ``order``: keys of the n-grams that end at each token, and whether the text has one."""
    place = np.arange(len(keys)) - np.repeat(starts[:-1], np.diff(starts))
    grams = keys
    yield grams, np.ones(len(keys), dtype=bool)
    for n in range(2, order + 1):
        before = np.concatenate([[_U(0)], grams[:-1]])
        grams = mixed(before * _TURN + keys)
        yield grams, place >= n - 1


ASKED = "n int, bucket int, block double, keys binary, counts binary"
TOLD = "n int, bucket int, block double, counts binary, tokens long, types long"


def count_ngrams(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """For each block and bucket: total training counts of the block's n-grams, in the order of their keys.

    Rows without a block hold a bucket's number of training tokens and of different words.
    """
    def ask(table: pa.Table) -> pa.Table:
        keys, starts = _block_tokens(table["text"])
        train = np.repeat(~table["held_out"].to_numpy(), np.diff(starts))
        rows = []
        for n, (grams, there) in enumerate(_histories(keys, starts, order), 1):
            known, which = np.unique(grams[there], return_inverse=True)
            counts = np.bincount(which, weights=train[there], minlength=len(known)).astype(np.int64)
            cuts = split_points(known, buckets)
            rows += [(n, k, table["block"][0].as_py(), pack(known[a:b]), pack(counts[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        kinds = [pa.int32(), pa.int32(), pa.float64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["n", "bucket", "block", "keys", "counts"])

    def tell(table: pa.Table) -> pa.Table:
        n, bucket = table["n"][0].as_py(), table["bucket"][0].as_py()
        keys = [unpack(x.as_py(), np.uint64) for x in table["keys"]]
        counts = [unpack(x.as_py(), np.int64) for x in table["counts"]]
        known, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, weights=np.concatenate(counts), minlength=len(known)).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])
        told = [pack(totals[w]) for w in np.split(which, ends[:-1])]
        size = len(told)
        return pa.table(
            [
                pa.array([n] * (size + 1), pa.int32()), pa.array([bucket] * (size + 1), pa.int32()),
                pa.array([*table["block"].to_pylist(), None], pa.float64()), pa.array([*told, None], pa.binary()),
                pa.array([None] * size + [int(totals.sum())], pa.int64()), pa.array([None] * size + [int((totals > 0).sum())], pa.int64()),
            ],
            ["n", "bucket", "block", "counts", "tokens", "types"],
        )

    return blocks.groupBy("block").applyInArrow(ask, ASKED).groupBy("n", "bucket").applyInArrow(tell, TOLD)


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, order: int = ORDER, strength: float = STRENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores texts with a model of those whose ``held_out`` is false.

    ``base_score`` is the log10-probability under word frequencies alone, ``score`` under the automaton.
    """
    spark = docs.sparkSession
    n_blocks = blocks_for(docs, block_bytes)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = with_id_range(rows, n_blocks, "block")
    path = fresh_dir(spark, "ngram-counts") + "/counts"
    count_ngrams(blocks, order, n_blocks).write.parquet(path)
    counts = spark.read.schema(TOLD).parquet(path)
    size = counts.where("n = 1 and block is null").agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = size[0] or 0, size[1] or 0

    def read(texts: pa.Table, told: pa.Table) -> pa.Table:
        keys, starts = _block_tokens(texts["text"])
        told = told.sort_by([("n", "ascending"), ("bucket", "ascending")])
        level, parts = told["n"].to_numpy(), told["counts"]
        p = known = before = None
        for n, (grams, there) in enumerate(_histories(keys, starts, order), 1):
            counted = np.concatenate([unpack(parts[int(i)].as_py(), np.int64) for i in np.flatnonzero(level == n)] or [np.empty(0, np.int64)])
            seen = np.zeros(len(keys))
            if there.any():
                seen[there] = counted[np.unique(grams[there], return_inverse=True)[1]]
            if n == 1:
                p = base = (seen + 0.5) / (tokens + 0.5 * (types + 1))
                known = seen > 0
            else:
                # An arc where the history has been followed by this word, else the failure weight alone.
                history = np.concatenate([[0.0], before[:-1]])
                p = np.where(there, (seen + strength * p) / (history + strength), p)
            before = seen
        add = lambda x: np.add.reduceat(x, starts[:-1])
        return pa.table(
            [
                texts["doc_id"], texts["held_out"], pa.array(np.diff(starts), pa.int64()), pa.array(add(known.astype(np.int64)), pa.int64()),
                pa.array(np.full(len(texts), tokens), pa.int64()), pa.array(add(np.log10(base))), pa.array(add(np.log10(p))),
            ],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    told = counts.where("block is not null").select("block", "n", "bucket", "counts")
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(read, SCORES)


def with_held_out_fifth(docs: DataFrame) -> DataFrame:
    """Marks about a fifth of the documents, by the CRC-32 of their id, to be kept out of training."""
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them."""
    return score_documents(with_held_out_fifth(read_table(spark, root, "documents").select("doc_id", "text")))
