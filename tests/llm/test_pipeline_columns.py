"""The first stages keep the documents' own columns, also those named like a statistic."""

import os

from pyspark.sql import functions as F

from clickpath.sources.tables import read_table
from corpus_pipeline import drop_repeated_lines, keep_good_documents


def test_own_columns_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plain = read_table(spark, folder, "documents")
    own = {name: F.concat(F.lit(name), F.col("doc_id")) for name in ("n_words", "kept", "n_lines", "n_removed")}
    docs = plain.withColumns(own)
    good = keep_good_documents(spark, docs, folder)
    assert 0 < good.count() == keep_good_documents(spark, plain, folder).count()
    for out in (good, drop_repeated_lines(spark, docs, folder)):
        assert out.columns == docs.columns
        rows = out.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in own)
        assert {r.source for r in rows} <= {r.source for r in plain.select("source").distinct().collect()}
