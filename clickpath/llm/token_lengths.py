"""Token counts: the exact histogram of encoded document lengths, and what every context limit keeps.

Documents are aggregated by their encoded length. Sums over the histogram from the longest length down
then answer, for every limit at once, how many documents exceed it and how many tokens remain when each
document is cut there. The histogram has at most as many rows as there are different lengths.

Defined results: a null text counts as empty and has no tokens; an empty table gives an empty histogram;
repeated rows count each time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.session import stored
from clickpath.sources.tables import read_table

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A task forgets the counts of known chunks when it has this many.
CACHE_CHUNKS = 400_000

#: Lengths per block of the suffix sums.
BLOCK = 1024


def load_encoding(ranks: bytes):
    import base64

    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


class TokenCounter(dict):
    """Counts tokens of texts; keeps the count of each chunk it has met.

    The split pattern never joins text across a single space that a visible character follows, so a text
    is the sum of its chunks cut there. Texts with other runs of white space after a space are encoded whole.
    """

    _runs = re.compile(r" (?=\s|$)")

    def __init__(self, encoding) -> None:
        super().__init__()
        self._encode = encoding.encode_ordinary

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHE_CHUNKS:
            self.clear()
        self[chunk] = n = len(self._encode(" " + chunk))
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self._runs.search(text):
            return len(self._encode(text))
        first, *rest = text.split(" ")
        return len(self._encode(first)) + sum(map(self.__getitem__, rest))


def with_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document under the rank file at ``vocabulary``."""
    with open(vocabulary, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(load_encoding(ranks.value))
        for b in batches:
            n = [counter.count(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long")


def length_histogram(counted: DataFrame) -> DataFrame:
    """One row per encoded length, taken as a context limit.

    ``n_docs`` have just this length; ``docs_over`` are longer; ``tokens_within`` is what remains of all
    documents when each is cut at the limit; ``share_fitting`` is the share of documents that need no cut.
    """
    hist = stored(counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")), "token-lengths")
    hist = hist.withColumn("__block", F.floor(F.col("n_tokens") / BLOCK))
    hist = hist.withColumn("__tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = hist.groupBy("__block").agg(F.sum("n_docs").alias("__d"), F.sum("__tokens").alias("__t"))
    after = W.orderBy(F.desc("__block")).rowsBetween(W.unboundedPreceding, -1)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    blocks = blocks.select(
        "__block",
        *[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("__d", "__t")],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in ("__d", "__t")],
    )
    longer = W.partitionBy("__block").orderBy(F.desc("n_tokens")).rowsBetween(W.unboundedPreceding, -1)
    over = lambda c, block: F.coalesce(F.sum(c).over(longer), F.lit(0)) + F.col(block)
    out = hist.join(blocks, "__block").withColumns({"docs_over": over("n_docs", "__d_after"), "tokens_over": over("__tokens", "__t_after")})
    return out.select(
        F.col("n_tokens").alias("token_limit"),
        "n_docs",
        "docs_over",
        (F.col("__t_all") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_within"),
        F.col("__t_all").alias("total_tokens"),
        (1 - F.col("docs_over") / F.col("__d_all")).alias("share_fitting"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The row of each given context limit, whether or not a document has just that length.

    Between two lengths, each longer document keeps one more token for each step of the limit, so the nearest
    shorter length answers. An empty histogram gives no rows.
    """
    limit = F.col("limit")
    shorter = F.max_by(F.struct("token_limit", "docs_over", "tokens_within", "share_fitting"), F.when(F.col("token_limit") <= limit, F.col("token_limit")))
    rows = histogram.withColumn("limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))).groupBy("limit")
    rows = rows.agg(
        F.sum(F.when(F.col("token_limit") == limit, F.col("n_docs")).otherwise(0)).alias("n_docs"),
        F.sum("n_docs").alias("all_docs"),
        F.first("total_tokens").alias("total_tokens"),
        shorter.alias("shorter"),
    )
    docs_over = F.coalesce("shorter.docs_over", "all_docs")
    return rows.select(
        limit.alias("token_limit"),
        "n_docs",
        docs_over.alias("docs_over"),
        (F.coalesce("shorter.tokens_within", F.lit(0)) + docs_over * (limit - F.coalesce("shorter.token_limit", F.lit(0)))).alias("tokens_within"),
        "total_tokens",
        F.coalesce("shorter.share_fitting", F.lit(0.0)).alias("share_fitting"),
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of all documents do not exceed."""
    return histogram.where(F.col("share_fitting") >= share).agg(F.min("token_limit").alias("n_tokens"))


def corpus_token_lengths(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """What every context limit keeps of the corpus; the vocabulary defaults to one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(with_token_counts(read_table(spark, root, "documents"), path))
