"""Language profiles: counts against plain Python, and accuracy on texts that were not learned from."""

import random
from collections import Counter

import pytest

from clickpath.llm import language_id
from clickpath.llm.language_id import identify_languages, learn_profiles, ngram_counts

# Word parts of three languages that are invented for the test.
PARTS = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "tum", "ger", "ost"], "cc": ["да", "ми", "ло", "не"]}


def invented(lang, n, rng):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(n))


def plain_counts(letters):
    grams = Counter()
    for word in letters.split():
        padded = f" {word} "
        grams.update(c for c in word)
        grams.update(padded[i : i + 2] for i in range(len(padded) - 1))
        grams.update(padded[i : i + 3] for i in range(len(padded) - 2))
    return grams


@pytest.mark.parametrize("piece", [5, 1 << 18])
def test_counts(monkeypatch, piece):
    monkeypatch.setattr(language_id, "_PIECE", piece)
    letters = " the cat é \U0001d4d0 satthe th "
    grams, counts = ngram_counts(letters)
    names = ["".join(chr(g >> s & 0x1FFFFF) for s in (42, 21, 0) if g >> s) for g in grams.tolist()]
    assert dict(zip(names, counts.tolist(), strict=True)) == plain_counts(letters)


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    rows = [(i, invented(lang, 40, rng), lang) for i in range(40) for lang in PARTS]
    profiles = learn_profiles(spark.createDataFrame(rows + [(99, "KA lo", None), (99, None, "aa")], "doc_id long, text string, lang string"))
    assert {r.lang for r in profiles.collect()} == set(PARTS)
    fresh = [(lang, invented(lang, 12, rng).upper(), 0.5) for _ in range(20) for lang in PARTS]
    odd = [("und", t, 0.5) for t in (None, "", " 12 -- \n", "4711")]
    found = identify_languages(spark.createDataFrame(fresh + odd, "truth string, text string, score double"), profiles).collect()
    assert len(found) == len(fresh + odd)
    assert all(r.lang_pred == r.truth and 0 <= r.score <= 1 for r in found)


def test_long_texts_empty_tables_and_no_labels(spark):
    docs = spark.createDataFrame([("kalo " * 200_000, "aa"), ("schtum", "bb")], "text string, lang string")
    profiles = learn_profiles(docs)
    assert [r.lang_pred for r in identify_languages(docs, profiles).orderBy("lang").collect()] == ["aa", "bb"]
    assert identify_languages(docs.limit(0), profiles).collect() == []
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, profiles.limit(0)).collect()} == {("und", 0.0)}
