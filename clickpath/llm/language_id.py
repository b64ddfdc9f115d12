"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams, learned from labelled texts. A text gets
the language whose profile ranks the text's own most frequent n-grams most alike: each n-gram adds the distance
between its two ranks, or the length of a profile if the language's profile lacks it.

N-grams have one to three letters; a blank stands for the edge of a word. Counts cover whole texts and all labelled
rows. They are added up in the tasks before they are shuffled, so a language may hold most rows. A profile has
``PROFILE`` rows, so what is sent to the tasks grows with the number of languages only.

Defined results: null texts and texts without a letter are ``und`` with score 0, and so are all texts if no row has
a label. Equal distances go to the first language in alphabetical order. Repeated rows count as often as they occur.
Result columns replace input columns of the same name; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpath.sources.tables import read_table

#: N-grams in a profile, of a language or of a text.
PROFILE = 400
UNKNOWN = "und"

#: Characters of a text that are worked on at a time.
_PIECE = 1 << 18
#: Bits of a character; three of them fit one number.
_BITS = 21
_BLANK = 32


def letters_only(text: Column) -> Column:
    """Small letters with single blanks between and around the words."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "), F.lit(" "))


def ngram_counts(letters: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, each as one number, and how often they occur."""
    grams, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for k in range(0, len(letters), _PIECE):
        code = np.frombuffer((letters[k : k + _PIECE + 2] + "  ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        n = min(_PIECE, len(letters) - k)
        a, b, c = code[:n], code[1 : n + 1], code[2 : n + 2]
        pairs = a << _BITS | b
        triples = (pairs << _BITS | c)[b != _BLANK]
        found = np.concatenate([a[a != _BLANK], pairs[(a != _BLANK) | (b != _BLANK)], triples])
        new, n_new = np.unique(found, return_counts=True)
        if k == 0:
            grams, counts = new, n_new
        else:
            grams, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n_new])).astype(np.int64)
    return grams, counts


def learn_profiles(docs: DataFrame) -> DataFrame:
    """The most frequent n-grams of each language in ``lang``: ``lang, gram, rank``, ranks starting at 0."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in batch.to_pandas().groupby("lang")["letters"]:
                grams, counts = ngram_counts("".join(texts))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    labelled = docs.where(F.col("lang").isNotNull()).select("lang", letters_only(F.col("text")).alias("letters"))
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("rank", rank).where(F.col("rank") < PROFILE).select("lang", "gram", "rank")


def language_of(profiles: DataFrame):
    """A function of a :func:`letters_only` column that gives the nearest language and a score from 0 to 1."""
    table = profiles.toPandas().pivot(index="gram", columns="lang", values="rank").sort_index()
    langs, known = [str(c) for c in table.columns], table.index.to_numpy(dtype=np.int64)
    # The last row stands for n-grams that no profile has.
    ranks = np.vstack([table.to_numpy(dtype=np.float64), np.full(len(langs), np.nan)])

    def nearest(letters: str) -> tuple[str, float]:
        grams, counts = ngram_counts(letters)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        top = grams[np.lexsort((grams, -counts))[:PROFILE]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        apart = np.abs(ranks[at] - np.arange(len(top))[:, None])
        distance = np.where(np.isnan(apart), PROFILE, apart).sum(axis=0)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (PROFILE * len(top))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to documents; only their text is looked at."""
    found = docs.withColumn("__found", language_of(profiles)(letters_only(F.col("text"))))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("lang_pred", "score")}).drop("__found")


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them, chosen by a checksum of the id."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify_languages(docs.drop("lang"), learn_profiles(docs.where("NOT held_out"))).select("doc_id", "held_out", "lang_pred", "score")
