"""Removed passages against a search over all windows, with documents in one block and in many."""

import hashlib

import pytest

from clickpath.llm.repeated_passages import remove_repeated_passages

# Made up for the test: a shared passage inside other text, overlapping repeats, equal texts, short, null and non-ASCII ones.
PASSAGE = "".join(hashlib.sha256(bytes([k])).hexdigest() for k in range(3))
TEXTS = {
    1: "start " + PASSAGE + " end", 2: PASSAGE[20:120] + "é" * 40, 3: None, 4: "", 5: "x" * 49, 6: "x" * 49, 7: "ab" * 60,
    8: "b" + "ab" * 70, 9: "start " + PASSAGE + " end", 10: PASSAGE[:50] + "-" + PASSAGE[60:110] + "-" + PASSAGE[:49], 11: "é" * 30,
}


def _expected():
    seen, out = set(), []
    for doc_id, text in TEXTS.items():
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        spans = sum(k - 1 not in gone for k in gone)
        out.append((doc_id, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)))
        seen.update(windows)
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_removed_passages(spark, block_bytes):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    got = remove_repeated_passages(docs, block_bytes).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == _expected()


def test_repeated_rows_do_not_repeat_each_other(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (2, PASSAGE)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed, r.n_spans) for r in remove_repeated_passages(docs).collect())
    assert got == [(1, 0, 0), (1, 0, 0), (2, len(PASSAGE), 1)]
