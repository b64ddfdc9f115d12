"""Document fingerprints by consistent weighted sampling.

The terms of a document are its five-word shingles, weighted by how often they occur. Each of 64 samples
draws gamma-distributed variables from the term's key and keeps the term with the smallest score. Two
documents keep the same one with a probability equal to their generalised Jaccard similarity (sum of the
smaller weights over sum of the larger), so the share of equal samples estimates it.

Defined results: texts with under five words have one term, their whole word sequence; null texts, empty
texts and texts without words share one fingerprint, which is unlike all others; repeated rows have equal
fingerprints; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickpath.llm.ranges import with_id_range
from clickpath.llm.words import mixed, shingle_keys, slices, word_keys
from clickpath.sources.tables import read_table

SAMPLES = 64
_U = np.uint64
_OTHERS = _U(0xD6E8FEB86659FD93), _U(0xA0761D6478BD642F)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from 64-bit keys."""
    return ((x >> _U(11)).astype(np.float64) + 0.5) * 2.0**-53


def weighted_scores(x: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Scores of terms with a weight over 1, on the scale of ``x``, their scores at weight 1.

    A term of weight 1 has the score c * exp(-r * (1 - b)), where r and c are gamma variables of shape 2 and b is
    uniform. That product is exponentially distributed, so the key itself gives it as a uniform number. Given the
    product, r * (1 - b) and r * b follow from two more uniform numbers. Each level that the weight reaches then
    divides the score by exp(r); two weights that reach the same level have the same score.
    """
    score = -np.log1p(-_uniform(x))
    above = np.log1p(-np.log(_uniform(mixed(x + _OTHERS[0]))) / score)
    below = -np.log(_uniform(mixed(x + _OTHERS[1])))
    r = above + below
    level = np.floor((log_weights + below) / r)
    # Single precision hides the last bits, in which processors may differ.
    lower = (-np.expm1(-score * np.exp(-r * level))).astype(np.float32).astype(np.float64)
    return np.where(level > 0, (np.minimum(lower, 1 - 2.0**-24) * 2.0**64).astype(_U), x)


def weighted_terms(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct keys with their counts, and where each row begins."""
    keys = keys.copy()
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        keys[a:b].sort()
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    at = np.flatnonzero(new)
    return keys[at], np.diff(np.append(at, len(keys))), np.searchsorted(at, starts)


def sample_terms(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16-bit samples, one row per document; zeros for documents without terms."""
    out = np.zeros((len(starts) - 1, SAMPLES), dtype=np.uint16)
    full = np.flatnonzero(np.diff(starts) > 0)
    if not len(full):
        return out
    heavy = np.flatnonzero(weights > 1)
    log_weights = np.log(weights[heavy])
    scores, high, begins = np.empty_like(keys), np.empty_like(keys), starts[full]
    for k in range(SAMPLES):
        one, two = mixed(np.array([2 * k + 1, 2 * k + 2], dtype=_U)) | _U(1)
        np.multiply(keys, one, out=scores)
        np.right_shift(scores, _U(32), out=high)
        scores ^= high
        scores *= two
        if len(heavy):
            scores[heavy] = weighted_scores(scores[heavy], log_weights)
        out[full, k] = mixed(np.minimum.reduceat(scores, begins)) >> _U(48)
    return out


def text_fingerprints(texts: pa.Array) -> list[str]:
    out: list[str] = []
    for _, _, data, starts in slices(texts):
        keys, begins = shingle_keys(*word_keys(data, starts, lower=False))
        out += [row.tobytes().hex() for row in sample_terms(*weighted_terms(keys, begins))]
    return out


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replaces text columns by their fingerprints and SHA-256 digests; ``columns`` maps them to new names."""
    kept = [c for c in df.columns if c not in columns]
    plain = df.select(*kept, *columns)
    schema = ", ".join([*(f"`{c}` {t}" for c, t in df.select(*kept).dtypes), *(f"`{c}` string, `{c}_sha256` string" for c in columns.values())])
    names = [*kept, *(n for c in columns.values() for n in (c, f"{c}_sha256"))]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = []
            for texts in b.columns[len(kept) :]:
                digests = [hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in texts.cast(pa.large_binary())]
                made += [pa.array(text_fingerprints(texts), pa.string()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([*b.columns[: len(kept)], *made], names)

    return plain.mapInArrow(work, schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal samples of two fingerprints: an estimate of their texts' generalised Jaccard similarity."""
    rows = lambda x: np.frombuffer(bytes.fromhex("".join(x)), dtype=np.uint16).reshape(-1, SAMPLES)
    return pd.Series((rows(a) == rows(b)).mean(axis=1))


def with_next_row(docs: DataFrame) -> DataFrame:
    """Deals documents into ranges of ``doc_id`` so that each can see the one that follows it.

    Adds ``__range`` and ``__lent``: the first document of each range is lent to the range before it, and
    that of the first range to the last. Rows without an id come first.
    """
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    placed = with_id_range(docs, 4 * docs.rdd.getNumPartitions()).withColumn("__id", number)
    firsts = placed.groupBy("__range").agg(F.min("__id").alias("__id"))
    order = W.orderBy("__range")
    before = F.coalesce(F.lag("__range").over(order), F.last("__range").over(order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
    firsts = firsts.select("__id", before.alias("__to"))  # one row per range
    lent = placed.join(F.broadcast(firsts), "__id").withColumns({"__range": F.col("__to"), "__lent": F.lit(1)})
    return placed.withColumn("__lent", F.lit(0)).select(*docs.columns, "__range", "__lent").unionByName(lent.select(*docs.columns, "__range", "__lent"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike the fingerprints are.

    In the edited copy the first characters of the next document replace the last quarter.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_next_row(docs.select("doc_id", text.alias("text"))).withColumn("n_chars", F.length("text").cast("long"))
    order = W.partitionBy("__range").orderBy("__lent", F.asc_nulls_first("doc_id"), "n_chars")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring(F.lead("text").over(order), F.lit(1), quarter))
    rows = add_fingerprints(rows.withColumn("edited", F.coalesce(edited, "text")), {"text": "fingerprint", "edited": "edited_fingerprint"})
    rows = rows.withColumn("__next", F.coalesce(F.lead("fingerprint").over(order), "fingerprint")).where("__lent = 0")
    return rows.select(
        "doc_id", "n_chars", F.col("edited_fingerprint_sha256").alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("__next")).alias("near_next"),
    )


def corpus_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy of each and with the next document."""
    return compare_with_edits(read_table(spark, root, "documents"))
