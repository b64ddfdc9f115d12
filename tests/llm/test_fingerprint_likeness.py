"""The share of equal samples against the generalised Jaccard similarity of weighted terms."""

import numpy as np
import pytest

from clickpath.llm.fingerprints import compare_with_edits, sample_terms


def _likeness(keys, left, right):
    """Samples of two versions of each row of keys; terms of weight 0 are absent."""
    samples = []
    for weights in (left, right):
        there = weights > 0
        starts = np.concatenate([[0], np.cumsum(np.tile(there, len(keys)).reshape(len(keys), -1).sum(axis=1))])
        samples.append(sample_terms(keys[:, there].ravel(), np.tile(weights[there], len(keys)), starts))
    return float((samples[0] == samples[1]).mean())


@pytest.mark.parametrize(("terms", "rows"), [(3, 3000), (2000, 120), (20_000, 60)])
@pytest.mark.parametrize(("heavy", "light"), [((10, 2), (1, 1)), ((1, 10), (1, 2)), ((3, 2), (1, 0)), ((1, 1), (1, 0))])
def test_likeness_of_weighted_terms(terms, rows, heavy, light):
    keys = np.random.default_rng(terms).integers(0, 1 << 64, (rows, terms), dtype=np.uint64)
    first = np.arange(terms) % 2 == 0
    left, right = (np.where(first, heavy[k], light[k]) for k in (0, 1))
    truth = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert _likeness(keys, left, right) == pytest.approx(truth, abs=0.02)


def test_repeated_and_odd_rows(spark):
    texts = ["one two three four five six seven eight"] * 3 + [None, "", " \n", "short text"]
    docs = spark.createDataFrame([(k // 2, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = compare_with_edits(docs).collect()
    assert len(rows) == len(texts)
    assert len({r.fingerprint for r in rows}) == 3
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert compare_with_edits(docs.limit(0)).collect() == []
