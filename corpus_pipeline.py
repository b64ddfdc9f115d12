"""Prepares the corpus for training: poor documents go, then repeated lines, then near copies; the sources are
mixed to their weights, and the mix is encoded as pieces.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``docs`` is what the stage before it kept;
``folder`` holds the tables, of which the first stage reads the labels. All stages but the last return the
columns of the documents. A document that the mix takes twice is there twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.line_dedup import remove_repeated_lines
from clickpath.llm.quality_rules import fit_quality_rules, judge_documents
from clickpath.llm.sentence_pieces import default_model, encode_documents
from clickpath.llm.shingle_join import first_of_each_group
from clickpath.llm.source_mix import mixed_documents
from clickpath.llm.words import WORD
from clickpath.session import stored
from clickpath.sources.tables import read_table


def _own_columns(docs: DataFrame) -> DataFrame:
    """Puts all columns but id and text in ``__own``, where no operator's column can replace them."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("__"), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("__own"))


def _restored(out: DataFrame, columns: list[str]) -> DataFrame:
    return out.select(*(F.col(c) if c in ("doc_id", "text") else F.col("__own")[c].alias(c) for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the base checks or a learned rule reject."""
    rules = fit_quality_rules(docs, read_table(spark, folder, "labels"))
    return _restored(judge_documents(_own_columns(docs), rules).where("kept"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes repeated lines out of the texts; documents without a word left go."""
    out = _restored(remove_repeated_lines(_own_columns(docs)).where(F.col("text").rlike(WORD)), docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return first_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_documents(docs, default_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
