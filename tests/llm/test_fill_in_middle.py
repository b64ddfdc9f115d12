"""Rearranged texts against a plain reading of the rules, and back to the exact text."""

import hashlib
import re

from pyspark.sql import functions as F

from clickpath.llm.fill_in_middle import fill_in_middle, rearranged, restored, restored_text

# Texts invented for the test; some hold a sentinel or nothing but blanks.
TEXTS = ["", None, " ", "a", " a  b\n", "é ü x \U0001f600 <P <S M> ><", "one <M> two", "\t\n", "word " * 30_000, "x" * 300_000, "a b", "a b"]
UNITS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def expected(i, text, seed):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(UNITS, text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return text, "plain", len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return out, form, len(units), len(prefix), len(middle)


def test_rearranging_and_back(spark):
    # The form column of the input clashes with the result's; the last row repeats and has no id.
    rows = [(i, text, "old") for i, text in enumerate(TEXTS * 15)] + [(None, "no id at all", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for seed in (42, 7):
        made = fill_in_middle(docs, seed).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
        assert len(made) == len(rows)
        assert {r.form for r in made} == {"plain", "spm", "psm"}
        for r in made:
            assert (r.output, r.form, r.n, r.prefix_chars, r.middle_chars) == expected(r.doc_id, r.text, seed)
            assert r.back == (r.text or "")
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_every_pair_of_cuts():
    text = "aé <b> c".encode()
    for form in ("psm", "spm"):
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                assert restored(rearranged(text, a, b, form), form) == text
