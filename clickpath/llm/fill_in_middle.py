"""Fill-in-the-middle training texts: a document is cut into prefix, middle and suffix, which change places.

A text is cut between units; a unit is a word with the blanks before it, or the blanks after the last word. The
three parts get the sentinels ``<P>``, ``<M>`` and ``<S>`` in one byte buffer, where two neighbouring blocks change
places by three reversals. Reading back does the same exchange again and takes the sentinels out, which gives the
exact text.

Forms: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain`` is the text as it was. The
cuts and the form follow from the seed and ``doc_id`` alone, so reruns and repeated rows agree.

Defined results: null texts count as empty; empty texts and texts that hold a sentinel stay plain. A null
``doc_id`` is drawn for like an empty one. Result columns replace input columns of the same name; an empty table
gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from clickpath.sources.tables import read_table

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
SENTINELS = (PREFIX, MIDDLE, SUFFIX)

_CUT = StructType().add("n", LongType()).add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", BinaryType())
_BLANKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def unit_ends(text: bytes) -> np.ndarray:
    """The byte after each unit."""
    inside = ~_BLANKS[np.frombuffer(text, dtype=np.uint8)]
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    return ends if not len(inside) or inside[-1] else np.append(ends, len(text))


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Lets the blocks before and after ``border`` change places by reversing each of them and then both."""
    for a, b in ((start, border), (border, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its parts, cut at the bytes ``first`` and ``second``, marked and in the order of ``form``."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle = first + len(PREFIX)
    exchange(buffer, 0 if form == "spm" else middle, second + len(PREFIX + MIDDLE), len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that :func:`rearranged` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, border = (0, buffer.index(PREFIX)) if form == "spm" else (buffer.index(SUFFIX), buffer.index(MIDDLE))
    exchange(buffer, start, border, len(buffer))
    for sentinel in SENTINELS:
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))


@F.pandas_udf(_CUT)
def _cut(texts: pd.Series, forms: pd.Series, draw1: pd.Series, draw2: pd.Series) -> pd.DataFrame:
    rows = []
    for text, form, a, b in zip(texts, forms, draw1, draw2, strict=True):
        ends = np.append(0, unit_ends(text))
        if form == "plain":
            rows.append((len(ends) - 1, None, None, text))
            continue
        first, second = (int(ends[x]) for x in sorted((a % len(ends), b % len(ends))))
        rows.append((len(ends) - 1, _characters(text[:first]), _characters(text[first:second]), rearranged(text, first, second, form)))
    return pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars", "output"]).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})


@F.pandas_udf(BinaryType())
def _restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    return pd.Series([restored(output, form) for output, form in zip(outputs, forms, strict=True)], dtype=object)


def fill_in_middle(docs: DataFrame, seed: int = 42, cut_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Adds ``output``, its ``form``, the number of units ``n``, and the characters in prefix and middle.

    About ``cut_percent`` of the documents are cut, and of these ``suffix_first_percent`` get the form ``spm``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = [text.contains(s.decode()) for s in SENTINELS]
    form = (
        F.when((text == "") | marked[0] | marked[1] | marked[2] | (draws[2] % 100 >= cut_percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    cut = docs.withColumn("form", form).withColumn("__cut", _cut(text.cast("binary"), F.col("form"), draws[0], draws[1]))
    parts = {c: F.col(f"__cut.{c}") for c in ("n", "prefix_chars", "middle_chars")}
    return cut.withColumns(parts | {"output": F.col("__cut.output").cast("string")}).drop("__cut")


def restored_text(output: Column, form: Column) -> Column:
    """The exact text behind an ``output`` and its ``form``."""
    return _restore(output.cast("binary"), form).cast("string")


def corpus_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Rearranges all documents and reads each text back from the result; texts are given as SHA-256 digests."""
    made = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
