"""Removal of lines that resemble an earlier line, by an exact set-similarity join.

The tokens of a line are its five-word shingles. Two lines with a Jaccard similarity of 0.8 or more share a
token among the first few of each, whatever order all tokens are put in. This serves twice:

1. With tokens in the order of their hashes, lines are set aside unless other lines have at least three of their
   first tokens. For each token more that is looked at, similar lines share one more.
2. The tokens of the lines left are counted and ordered from rare to frequent. Only lines that meet in this
   shorter list of rare tokens are compared, and only if their sizes and the places of the shared token still
   allow the similarity.

Lines with the same tokens are one entry throughout. A line goes if any line before it, in the order of
documents and lines, is similar. One match is enough, so entries are first compared with the earliest ones that
share a token with them; only those without a match there are compared with all the others before them.

Everything is a DataFrame operation. Defined results: a null text is empty; a line with under five words is
one token; lines without words stay; rows with the same id and text are one document and keep the same
lines; other columns are carried along, but for ``n_lines`` and ``n_removed``, which are replaced; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.llm.words import WORD, let, word_array
from clickpath.operators.joins import join_dimension
from clickpath.session import scratch_tables, stored
from clickpath.sources.tables import read_table

WIDTH = 5

#: As many of its first tokens, in the order of their hashes, does a line share with any similar one.
SHARED_FIRST = 3

#: Tokens found in more lines than this are put behind all others, by their number.
USUAL_LINES = 16

#: Earliest lines of a prefix token that others are compared with first.
EARLIEST = 8

#: Shared tokens are broadcast up to this size of their table.
SHARED_BYTES = 16 << 20


def line_tokens(line: Column) -> Column:
    """Hashes of a line's distinct shingles, in ascending order."""
    words = F.transform(word_array(line), lambda word: F.xxhash64(word))
    window = lambda w: lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, WIDTH)))
    windows = lambda w: F.transform(F.slice(w, F.lit(1), F.size(w) - (WIDTH - 1)), window(w))
    short = lambda w: F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    return F.sort_array(F.array_distinct(let(words, lambda w: F.when(F.size(w) >= WIDTH, windows(w)).otherwise(short(w)))))


def prefix(tokens: Column, shared: int = 1) -> Column:
    """The first tokens of a line, of which any similar line has ``shared`` among its own first ones.

    ``shared`` may be up to 3; lines of up to three tokens resemble only equal ones.
    """
    return F.slice(tokens, F.lit(1), F.size(tokens) - F.ceil(F.size(tokens) * 4 / 5).cast("int") + shared)


def shared_tokens(lines: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``entry`` and ``n_shared``: over all its lines, how many tokens of their ``prefix`` another entry has in its own."""
    shown = lines.where("size > 3").select("entry", F.explode("prefix").alias("token"))
    ends = shown.groupBy("token").agg(F.min("entry").alias("a"), F.max("entry").alias("b"))
    shared = join_dimension(shown, keep(ends.where("a != b").select("token")), "token", "left_semi", SHARED_BYTES)
    return shared.groupBy("entry").agg(F.count(F.lit(1)).alias("n_shared"))


def rare_first(entries: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Puts the frequent ones of each entry's ``tokens`` last, by the number of entries that have them."""
    each = entries.select("entry", F.explode("tokens").alias("token"))
    frequent = each.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > USUAL_LINES)
    own = join_dimension(each, keep(frequent), "token").groupBy("entry").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("__frequent"))
    last = F.col("__frequent.token")
    ordered = F.when(last.isNull(), F.col("tokens")).otherwise(F.concat(F.array_except("tokens", last), last))
    return entries.join(own, "entry", "left").withColumn("tokens", ordered).drop("__frequent")


def _overlap_allows(a: str, b: str) -> Column:
    """Length and positional filters for two prefix entries that share a token."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    left = F.least(size_a - F.col(f"{a}.at"), size_b - F.col(f"{b}.at"))
    return (5 * size_a >= 4 * size_b) & (5 * size_b >= 4 * size_a) & (9 * left >= 4 * (size_a + size_b))


def _meeting(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of an entry of ``a`` and an earlier one of ``b`` that share a prefix token and may be similar."""
    same = (F.col("a.token") == F.col("b.token")) & (F.col("b.place") < F.col("a.place")) & _overlap_allows("a", "b")
    return a.alias("a").join(b.alias("b"), same).select(F.col("a.entry").alias("entry"), F.col("b.entry").alias("earlier")).distinct()


def _verified(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Entries of ``pairs`` (``entry``, ``earlier``) whose Jaccard similarity is 0.8 or more."""
    pairs = pairs.join(tokens.select("entry", F.col("tokens").alias("__a")), "entry")
    pairs = pairs.join(tokens.select(F.col("entry").alias("earlier"), F.col("tokens").alias("__b")), "earlier")
    common = F.size(F.array_intersect("__a", "__b"))
    return pairs.where(100 * common >= 80 * (F.size("__a") + F.size("__b") - common)).select("entry").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``__row`` and ``__gone``, the numbers (from 0) of its lines that resemble an earlier one; ``docs`` has ``__row``."""
    # Lines without words are told by the text: a filter on the tokens would have them made twice.
    lines = docs.select("__row", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(WORD))
    place = F.struct(F.col("doc_id"), F.col("__row"), F.col("line_no"))
    with scratch_tables(docs.sparkSession, "lines") as keep:
        keyed = lines.select(place.alias("place"), line_tokens(F.col("line")).alias("tokens"))
        every = keep(keyed.select("place", F.xxhash64("tokens").alias("entry"), F.size("tokens").alias("size"), prefix(F.col("tokens"), SHARED_FIRST).alias("prefix")))
        firsts = every.groupBy("entry").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n_lines"))

        similar = firsts.join(shared_tokens(every, keep), "entry").where(F.col("n_shared") >= SHARED_FIRST * F.col("n_lines"))
        near = keep(similar.select("entry", "place", F.col("place.__row").alias("__row"), F.col("place.line_no").alias("line_no")))
        again = join_dimension(lines.select("__row", "line_no", "line"), near, ["__row", "line_no"])
        tokens = keep(again.select("entry", "place", line_tokens(F.col("line")).alias("tokens")).dropDuplicates(["entry"]))

        shown = keep(rare_first(tokens, keep).select("entry", "place", F.size("tokens").alias("size"), F.posexplode(prefix(F.col("tokens"))).alias("at", "token")))
        early = shown.withColumn("__n", F.row_number().over(W.partitionBy("token").orderBy("place"))).where(F.col("__n") <= EARLIEST)
        found = keep(_verified(_meeting(shown, early), tokens))
        rest = shown.join(found, "entry", "left_anti")
        found = found.unionByName(_verified(_meeting(rest, shown), tokens))

        status = firsts.join(found.withColumn("__gone", F.lit(True)), "entry", "left").select("entry", F.col("place").alias("first"), "__gone")
        out = every.select("place", "entry").join(status, "entry").where(F.col("__gone") | (F.col("place") != F.col("first")))
        return stored(out.groupBy("place.__row").agg(F.collect_set("place.line_no").alias("__gone")), "repeated-lines")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Takes lines that resemble an earlier one out of ``text``; adds ``n_lines`` and ``n_removed``."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    out = join_dimension(docs, repeated_lines(docs.select("__row", "doc_id", "text")), "__row", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.coalesce(F.array_contains("__gone", i), F.lit(False)))
    out = out.withColumns({"n_lines": F.size(lines), "n_removed": F.coalesce(F.size("__gone"), F.lit(0))})
    return out.withColumn("text", F.when(F.col("n_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))).drop("__row", "__gone")


def corpus_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that resemble an earlier line of the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
