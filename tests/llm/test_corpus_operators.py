"""Corpus operators against plain Python on small rows, odd ones among them."""

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpath.llm.fingerprints import compare_with_edits
from clickpath.llm.language_model import score_documents
from clickpath.llm.line_dedup import remove_repeated_lines
from clickpath.llm.quality_rules import judge_documents, learn_rules
from clickpath.llm.repeated_passages import remove_repeated_passages
from clickpath.llm.source_mix import mix_sources, route_words, weighted_targets
from clickpath.llm.token_lengths import length_histogram
from clickpath.llm.web_archive import captures, index_captures, read_captures, write_archives

# Texts invented for the test: copies, near copies, shared passages, blanks, a very long text, null.
BASE = " ".join(f"word{i * 7919 % 1000}" for i in range(120))
TEXTS = {
    0: BASE,
    1: BASE.upper(),
    2: BASE.replace("word919", "other"),
    3: "short text",
    4: "Short  text",
    5: None,
    6: "",
    7: " \n\t\n",
    8: "intro line\n" + BASE[:300] + "\nshort text\nshort text",
    9: "é\u00a0ü \U0001f600 " * 40,
    10: "aa " * 5000,
    11: BASE,
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(w):
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, -1) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_lines(docs):
    seen, expected = [], {}
    for i, text in TEXTS.items():
        kept = []
        for line in (text or "").split("\n"):
            s = shingles(words(line))
            if not s or not any(100 * len(s & t) >= 80 * len(s | t) for t in seen):
                kept.append(line)
            if s:
                seen.append(s)
        expected[i] = "\n".join(kept)
    out = remove_repeated_lines(docs)
    assert {r.doc_id: r.text for r in out.collect()} == expected
    assert set(docs.columns) <= set(out.columns)


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for i, text in TEXTS.items():
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + d for k, w in enumerate(windows) if w in seen for d in range(50)}
        seen |= set(windows)
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(docs).collect()} == expected


def test_language_model(docs):
    held = docs.withColumn("held_out", F.col("doc_id") % 4 == 1)
    tokens = {i: [*words(lower(t)), None] for i, t in TEXTS.items()}
    train = [t for i, t in tokens.items() if i % 4 != 1]
    one, two = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(t, t[1:], strict=False))
    p1 = lambda w: (one[w] + 0.5) / (one.total() + 0.5 * (len(one) + 1))
    p2 = lambda u, w: (two[u, w] + 10 * p1(w)) / (one[u] + 10)
    for r in score_documents(held).collect():
        t = tokens[r.doc_id]
        assert r.base_score == pytest.approx(sum(math.log10(p1(w)) for w in t))
        assert r.score == pytest.approx(math.log10(p1(t[0])) + sum(math.log10(p2(u, w)) for u, w in zip(t, t[1:], strict=False)))


def test_fingerprints(docs):
    rows = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    for i in TEXTS:
        text, other = TEXTS[i] or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        n = len(text) // 4
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - n] + other[:n]).encode()).hexdigest()
    assert rows[0].fingerprint == rows[11].fingerprint and rows[5].fingerprint == rows[7].fingerprint
    assert rows[11].near_next == 1.0 and 0.4 < rows[0].near_edited < 0.9


def test_quality_statistics(docs):
    for r in judge_documents(docs, []).collect():
        w = words(TEXTS[r.doc_id])
        grams = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {i + d for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for d in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.kept == (len(w) >= 10 and 5 * len(again) <= len(w))


def test_rules_find_a_threshold():
    import numpy as np

    x = np.random.default_rng(1).random((600, 2))
    rules = learn_rules({"a": x[:, 0], "b": x[:, 1]}, (x[:, 0] > 0.7) & (x[:, 1] > 0.5))
    assert {(c.feature, c.above) for c in rules[0]} == {("a", True), ("b", True)}


def test_mix(docs):
    assert weighted_targets({"a": 10, "b": 10, None: 100}) == {"a": 22.5, "b": 30.0, None: 67.5}
    # The pattern of both sources serves the one that its own documents cannot fill.
    flow = route_words({"a": (10, ("a",)), "ab": (10, ("a", "b")), "b": (10, ("b",))}, {"a": 5, "b": 20})
    assert flow == {"a": 5, "ab": 10, "b": 10}
    rows = mix_sources(docs).collect()
    assert len(rows) == len(TEXTS) and all(r["size"] == len(words(TEXTS[r.doc_id])) and 0 <= r.copies <= 3 for r in rows)


def test_mix_passes_over_long_documents(spark):
    # Invented sizes: one document far longer than the others in each of two sources, and a repeated row.
    sizes = [(i, "ab"[i % 2], 9_000 if i < 2 else 20 + i % 17) for i in range(2_000)]
    rows = [(i, "w " * n, s) for i, s, n in [*sizes, sizes[7]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        mix = mix_sources(docs, seed).collect()
        for source in "ab":
            own = [r for r in mix if r.source == source]
            assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 20
        assert len({r.copies for r in mix if r.doc_id == 7}) == 1


def test_length_histogram(spark):
    lengths = [0, 3, 3, 2000, 5000]
    rows = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    expected = {n: (lengths.count(n), sum(x > n for x in lengths), sum(min(x, n) for x in lengths)) for n in lengths}
    assert {r.token_limit: (r.n_docs, r.docs_over, r.tokens_within) for r in rows} == expected


def test_archive_round_trip(spark, scratch_dir):
    html = {1: "<p>é</p>" * 50, 2: "<p>é</p>" * 50, 3: None, 4: "tiny", 5: "tiny"}
    pages = spark.createDataFrame([(i, f"https://www.example.org/{i}?q=ü" if i != 4 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    write_archives(pages, f"{scratch_dir}/warc")
    index_captures(spark, f"{scratch_dir}/warc", f"{scratch_dir}/index")
    index = spark.read.parquet(f"{scratch_dir}/index")
    got = {r.page_id: r for r in read_captures(spark, f"{scratch_dir}/warc", captures(index)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert all(bytes(r.payload or b"") == (html[i] or "").encode() for i, r in got.items() if i != 2)
    assert [r.page_id for r in captures(index, ["https://www.example.org/5?q=ü"]).collect()] == [5]
