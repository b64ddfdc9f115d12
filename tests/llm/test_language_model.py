"""Counts and scores of the language model against a plain walk through its n-grams."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpath.llm.language_model import STRENGTH, score_documents, with_held_out_fifth

# Texts made up for the test; rows without an id, repeated rows, and rows without words are among them.
ROWS = [
    (1, "The cat sat on the mat", False), (1, "The cat sat on the mat", False), (2, "the dog sat", True), (3, None, False),
    (4, "", True), (None, "the cat ran", None), (5, " \t\n", False), (6, "éa ÉA the the the", True), (7, "sat cat sat cat", False),
]


def _tokens(text):
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*small.split(), None]


def _expected():
    words, pairs = Counter(), Counter()
    for _, text, held_out in ROWS:
        if not held_out:
            tokens = _tokens(text)
            words.update(tokens)
            pairs.update(zip(tokens, tokens[1:]))
    total = sum(words.values())
    out = []
    for doc_id, text, held_out in ROWS:
        tokens, base, score = _tokens(text), 0.0, 0.0
        for before, word in zip([0, *tokens], tokens):
            p = (words[word] + 0.5) / (total + 0.5 * (len(words) + 1))
            base += math.log10(p)
            if before != 0:
                p = (pairs[before, word] + STRENGTH * p) / (words[before] + STRENGTH)
            score += math.log10(p)
        known = sum(words[t] > 0 for t in tokens)
        out.append((doc_id or 0, bool(held_out), len(tokens), known, total, round(base, 8), round(score, 8)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 8])
def test_scores(spark, block_bytes):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, held_out boolean")
    got = [(r[0] or 0, *r[1:5], round(r[5], 8), round(r[6], 8)) for r in score_documents(docs, block_bytes=block_bytes).collect()]
    assert sorted(got) == _expected()


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).collect() == []


def test_held_out_fifth(spark):
    got = with_held_out_fifth(spark.range(200).select(F.col("id").alias("doc_id"))).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in got)
